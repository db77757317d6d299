"""Upsert batches into warehouse tables, rewriting only the affected partitions."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpcast.operators import merge
from pumpcast.operators.checks import require_empty
from pumpcast.operators.observed import WriteFn, write_with_metrics
from pumpcast.operators.ranges import reduce_by_key_range
from pumpcast.operators.ranking import first_per_key
from pumpcast.sources.scratch import Scratch
from pumpcast.sources.warehouse import Warehouse
from pumpcast.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchSummary:
    """A batch's row count, affected partitions and content-based fingerprint."""

    rows: int
    parts: tuple[int, ...]
    fingerprint: str


def summarize_batch(
    warehouse: Warehouse, table: Table, batch: DataFrame
) -> BatchSummary:
    """Summarize a batch for a month-partitioned table in one pass."""
    return _build_batch_summary(
        *batch.agg(*_summary_aggregates(warehouse, table).values()).first()
    )


def write_and_summarize(
    warehouse: Warehouse, table: Table, write: WriteFn, batch: DataFrame
) -> tuple[DataFrame, BatchSummary]:
    """Write and summarize a month-partitioned table's batch in one pass, returning both results."""
    written, metrics = write_with_metrics(
        write, batch, **_summary_aggregates(warehouse, table)
    )
    return written, _build_batch_summary(**metrics)


def _summary_aggregates(warehouse: Warehouse, table: Table) -> dict[str, Column]:
    return {
        "count": F.count("*"),
        "parts": F.collect_set(warehouse.part_of(table)),
        "checksum": F.sum(F.xxhash64(*table.columns).cast("decimal(28, 0)")),
    }


def _build_batch_summary(
    count: int, parts: Sequence[int], checksum: Decimal | None
) -> BatchSummary:
    return BatchSummary(
        count, tuple(sorted(parts)), f"batch-{count}-{abs(int(checksum or 0)):x}"
    )


def ambiguous_rows_table(table: Table) -> Table:
    """Return the quarantine table for staged rows that could not be merged into `table`."""
    return Table(f"quarantine_{table.name}", table.columns, is_log=True)


def upsert_batch(
    warehouse: Warehouse,
    table: Table,
    batch: DataFrame,
    summary: BatchSummary | None = None,
) -> BatchSummary:
    """Upsert a materialized batch whose keys are unique and non-null. Idempotent.

    Pass a precomputed `summary` to avoid an extra scan of the batch.
    """
    warehouse.finish_rewrite(table)
    summary = summary or summarize_batch(warehouse, table, batch)
    if summary.rows:
        merged = merge.upsert_by_key(
            warehouse.read(table, summary.parts), batch, table.keys
        )
        warehouse.rewrite(table, merged, summary.parts)
    log.info("merged %d rows into %s", summary.rows, table.name)
    return summary


def stage_and_merge(
    warehouse: Warehouse,
    table: Table,
    staging: Table,
    batch: DataFrame,
    strict: bool = False,
) -> BatchSummary:
    """Overwrite the staging table with an arbitrary batch and merge it into `table`.

    Multiple rows matching one existing key are quarantined or, with `strict`, fail the job before
    the table is written. Rows with a null key are inserted by every merge, so a job that finds an
    interrupted write of the same batch only completes that write instead of merging again.
    """

    def write_staging(df: DataFrame) -> DataFrame:
        # The batch may be read from the staging table itself.
        warehouse.rewrite(staging, df)
        return warehouse.read(staging)

    staged, summary = write_and_summarize(warehouse, table, write_staging, batch)
    if warehouse.finish_rewrite(table) == summary.fingerprint or not summary.rows:
        return summary

    existing = warehouse.read(table, summary.parts)
    with Scratch(warehouse.spark) as scratch:
        classified = scratch.save(merge.classify_batch(existing, staged, table.keys))
        ambiguous = merge.filter_by_action(merge.AMBIGUOUS, classified)
        if strict:
            require_empty(
                ambiguous.select(*table.keys), f"a key of {table.name} is staged twice"
            )
        warehouse.record(ambiguous_rows_table(table), ambiguous, summary.fingerprint)
        merged = merge.merge_classified_batch(existing, classified, table.keys)
        warehouse.rewrite(table, merged, summary.parts, summary.fingerprint)
    log.info("merged a batch of %d rows into %s", summary.rows, table.name)
    return summary


def insert_missing(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    """Insert and return the rows, one per key, whose key is not yet in the table.

    Existing rows are never updated, so the operation is idempotent.
    """
    warehouse.finish_rewrite(table)
    new_rows = Scratch(warehouse.spark).save(
        merge.find_new_rows(warehouse.read(table), df, table.keys)
    )
    log.info(
        "added %d missing rows to %s",
        append_rows(warehouse, table, new_rows),
        table.name,
    )
    return new_rows


def append_rows(warehouse: Warehouse, table: Table, df: DataFrame) -> int:
    """Atomically append a materialized DataFrame to a table and return the appended row count."""
    summary = summarize_batch(warehouse, table, df)
    if summary.rows:
        existing = warehouse.read(table, summary.parts)
        warehouse.rewrite(
            table, existing.unionByName(df[list(table.columns)]), summary.parts
        )
    return summary.rows


def upsert_by_precedence(
    warehouse: Warehouse, table: Table, df: DataFrame, order: Sequence[Column]
) -> list[int]:
    """Upsert `df`, keeping each key's first row by `order`, and return the affected partitions.

    The result does not depend on how rows are batched, ordered or replayed, which makes this a
    safe streaming sink. One shuffle both deduplicates the rows and clusters them by partition.
    `df` is read several times, so it should be materialized.
    """
    parts = warehouse.parts_of(table, df)
    if parts:
        warehouse.finish_rewrite(table)
        combined = warehouse.read(table, parts).unionByName(df.select(*table.columns))
        deduplicate = partial(first_per_key, order=order)
        deduplicated = reduce_by_key_range(
            combined, table.sort_by, deduplicate, warehouse.part_of(table)
        )
        warehouse.rewrite(table, deduplicated, parts, is_clustered=True)
    return parts
