"""Storage layer for the Parquet tables that the jobs maintain.

Monthly tables are partitioned by month and by a hash bucket of their `bucket_by` key. Jobs read
and rewrite only the partitions affected by a batch.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.errors import RunRefused
from pumpcast.sources.parquet import create_literal_df, scan_files, table_path
from pumpcast.sources.paths import SUCCESS_MARKER, TempFolder, SharedPath
from pumpcast.sources.scratch import create_session_folder
from pumpcast.tables import Table

# Partition columns for monthly tables and log tables.
MONTH_PARTITION_COLUMN = "part_month"
BUCKET_PARTITION_COLUMN = "part_bucket"
RUN_PARTITION_COLUMN = "part_run"

DEFAULT_BUCKETS = 8

# Run ID assigned to log rows copied from upstream.
UPSTREAM_RUN = "upstream"

# Rewrites of up to this many partitions skip the shuffle: each task writes a file per partition.
SMALL_PARTITION_COUNT = 4

# Near-duplicate rows compress so well that a byte limit alone could leave a row group with too
# many rows for one task.
ROW_GROUP_ROWS = 500_000

# Marker files for a published backup, the warehouse root and the warehouse's bucket count.
PUBLISHED_MARKER = "_PUBLISHED"
WAREHOUSE_MARKER = "_WAREHOUSE"
BUCKET_COUNT_MARKER_PREFIX = "_BUCKETS-"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table's current rows from a warehouse or a plain folder of tables."""
    return read_with_runs(spark, folder, table).select(*table.columns)


def read_with_runs(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Like `read_table`, but include `part_run` for log tables to allow partition pruning."""
    if not SharedPath(spark, f"{folder}/{WAREHOUSE_MARKER}").exists():
        return _with_upstream_run(table, scan_files(spark, folder, table))
    warehouse = Warehouse(spark, folder)
    warehouse.require(table)
    return warehouse.read_log(table) if table.is_log else warehouse.read(table)


def find_unpublished_backup(root: SharedPath, table: Table) -> SharedPath | None:
    """Return the backup of an interrupted rewrite, if any. The table may then be inconsistent."""
    for backup in _backup_dir(root, table).children():
        if (backup / SUCCESS_MARKER).exists() and not (
            backup / PUBLISHED_MARKER
        ).exists():
            return backup
    return None


class Warehouse:
    """Tables stored under one root folder. Supports one writer per table at a time.

    A table that has not been written yet is read from the read-only `upstream` folder, or is empty
    if it is missing there too. The first load therefore migrates the table, and a trial run can
    use production data without modifying it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        upstream: str | None = None,
        buckets: int | None = None,
    ):
        """Open or create the warehouse at `root`, or a session-scoped one if `root` is omitted.

        `buckets` is fixed when the first table is written. Aim for a few gigabytes per bucket per
        month. A session-scoped warehouse receives no later batches and defaults to one bucket.
        """
        self.spark = spark
        self.root = (
            SharedPath(spark, root)
            if root
            else create_session_folder(spark, "warehouse")
        )
        if upstream and not SharedPath(spark, upstream).exists():
            raise FileNotFoundError(f"there is no folder {upstream}")
        has_separate_upstream = upstream and str(SharedPath(spark, upstream)) != str(
            self.root
        )
        self.upstream = upstream if has_separate_upstream else None
        self._planned_buckets = buckets or (DEFAULT_BUCKETS if root else 1)
        self._fixed_buckets = None
        names = [entry.name for entry in self.root.children()]
        if WAREHOUSE_MARKER not in names and any(
            name.endswith(".parquet") for name in names
        ):
            raise ValueError(
                f"{root} holds tables of another writer; pass it as upstream instead"
            )

    @property
    def buckets(self) -> int:
        """The number of hash buckets per month."""
        if self._fixed_buckets is None and (self.root / WAREHOUSE_MARKER).exists():
            counts = [
                entry.name.partition(BUCKET_COUNT_MARKER_PREFIX)[2]
                for entry in self.root.children()
            ]
            self._fixed_buckets = int(max(counts) or 1)
        return self._fixed_buckets or self._planned_buckets

    def part_of(self, table: Table) -> Column:
        """Return each row's partition ID. IDs are consistent across tables with the same keys."""
        return self._part_number(*self._partitions(table).values())

    def parts_of(self, table: Table, rows: DataFrame) -> list[int]:
        """Collect the distinct partition IDs of `rows`. The count is bounded by months x buckets."""
        return sorted(rows.agg(F.collect_set(self.part_of(table))).first()[0])

    def holds(self, table: Table) -> bool:
        """Return whether the table has been written to this warehouse."""
        folder = self._folder(table)
        if table.is_log:
            return folder.exists()
        return (folder / SUCCESS_MARKER).exists() or find_unpublished_backup(
            self.root, table
        ) is not None

    def require(self, *tables: Table) -> None:
        """Raise `RunRefused` if any of the tables has not been written yet."""
        missing = [table.name for table in tables if not self.holds(table)]
        if missing:
            raise RunRefused(f"{self.root} does not hold {', '.join(missing)} yet")

    def read(
        self, table: Table, partition_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table's current rows, optionally limited to the given partitions."""
        df = (
            self.read_log(table)
            if table.is_log
            else self._current_rows(table, partition_ids)
        )
        if partition_ids is not None:
            df = df.filter(self._is_in(table, partition_ids))
        return df.select(*table.columns)

    def read_log(self, log_table: Table, since: date | None = None) -> DataFrame:
        """Read a log table with `part_run`. `since` excludes runs named after earlier dates."""
        if not self.holds(log_table):
            df = self._upstream_rows(log_table)
        elif self.has_recorded(log_table, UPSTREAM_RUN):
            df = self._scan(log_table, self._folder(log_table))
        else:
            df = self._scan(log_table, self._folder(log_table)).unionByName(
                self._upstream_rows(log_table)
            )
        is_recent = (F.col(RUN_PARTITION_COLUMN) >= str(since)) | (
            F.col(RUN_PARTITION_COLUMN) == UPSTREAM_RUN
        )
        return df.filter(is_recent) if since else df

    def replace(
        self, table: Table, rows: DataFrame, is_clustered: bool = False
    ) -> DataFrame:
        """Overwrite a table and return the stored result. `rows` must not depend on the table.

        Set `is_clustered` to skip the shuffle when each task's rows already span few partitions.
        """
        self.finish_rewrite(table)
        rows = (
            self._partitioned(table, rows)
            if is_clustered
            else self._clustered(table, rows)
        )
        self._write(table, rows, self._folder(table))
        return self._scan(table, self._folder(table)).select(*table.columns)

    def replace_parts(self, table: Table, rows: DataFrame) -> None:
        """Like `replace`, but overwrite only the partitions present in `rows`."""
        self.finish_rewrite(table)
        self._write(
            table, self._clustered(table, rows), self._folder(table), self.holds(table)
        )

    def rewrite(
        self,
        table: Table,
        rows: DataFrame,
        partition_ids: Collection[int] | None = None,
        change_id: str = "change",
        is_clustered: bool = False,
    ) -> None:
        """Overwrite a table, or the `partition_ids` that `rows` covers, with rows derived from it.

        Spark deletes the old files before all new ones are in place, so the rows are written to a
        backup first. If this job is interrupted, readers use the backup and the next writer
        publishes it. See `replace` for `is_clustered`.
        """
        self.finish_rewrite(table)
        skip_shuffle = is_clustered or (
            partition_ids is not None and len(partition_ids) <= SMALL_PARTITION_COUNT
        )
        rows = (
            self._partitioned(table, rows)
            if skip_shuffle
            else self._clustered(table, rows)
        )
        if not self.holds(table):
            if partition_ids is not None:
                unchanged_df = self._current_rows(table).filter(
                    ~self._is_in(table, partition_ids)
                )
                rows = rows.unionByName(self._clustered(table, unchanged_df))
            self._write(table, rows, self._folder(table))
            return
        backup = TempFolder(_backup_dir(self.root, table), change_id)
        self._write(table, rows, backup)
        self._publish(table, backup)
        backup.remove()

    def finish_rewrite(self, table: Table) -> str | None:
        """Complete an interrupted rewrite, if there is one, and return its `change_id`."""
        backup = find_unpublished_backup(self.root, table)
        if backup is None:
            return None
        self._publish(table, backup)
        (backup / PUBLISHED_MARKER).touch()
        return backup.name.rpartition(".")[0]

    def record(self, log_table: Table, rows: DataFrame, run: str) -> DataFrame:
        """Write a run's rows to a log table and return them. A rerun overwrites them."""
        self._write(
            log_table,
            rows.select(*log_table.columns),
            self._folder(log_table) / f"{RUN_PARTITION_COLUMN}={run}",
        )
        return self.recorded(log_table, run)

    def recorded(self, log_table: Table, run: str) -> DataFrame:
        """Read the rows that one run wrote to a log table."""
        return self._scan(
            log_table, self._folder(log_table) / f"{RUN_PARTITION_COLUMN}={run}"
        ).drop(RUN_PARTITION_COLUMN)

    def has_recorded(self, log_table: Table, run: str) -> bool:
        """Return whether a run's write to a log table has completed."""
        return (
            self._folder(log_table) / f"{RUN_PARTITION_COLUMN}={run}" / SUCCESS_MARKER
        ).exists()

    def take_over(self, table: Table) -> None:
        """Copy a table from upstream if not already copied, removing the dependency on upstream."""
        if table.is_log and not self.has_recorded(table, UPSTREAM_RUN):
            self.record(table, self._upstream_rows(table), UPSTREAM_RUN)
        elif not table.is_log and not self.holds(table):
            self.rewrite(table, self.read(table))

    def _folder(self, table: Table) -> SharedPath:
        return SharedPath(self.spark, table_path(str(self.root), table))

    def _partitions(self, table: Table) -> dict[str, Column]:
        """Return the partition columns: the month as yyyyMM (0 for null), then the bucket if any."""
        if not table.month_of:
            return {}
        month = F.coalesce(
            F.year(table.month_of) * 100 + F.month(table.month_of), F.lit(0)
        )
        if self.buckets == 1:
            return {MONTH_PARTITION_COLUMN: month}
        return {
            MONTH_PARTITION_COLUMN: month,
            BUCKET_PARTITION_COLUMN: F.pmod(
                F.xxhash64(table.bucket_by), self.buckets
            ).cast("int"),
        }

    def _part_number(self, month: Column, bucket: Column | int = 0) -> Column:
        return month.cast("long") * self.buckets + bucket

    def _is_in(self, table: Table, partition_ids: Collection[int]) -> Column:
        return self._part_number(*map(F.col, self._partitions(table))).isin(
            *partition_ids
        )

    def _partitioned(self, table: Table, rows: DataFrame) -> DataFrame:
        partition_cols = [
            value.alias(name) for name, value in self._partitions(table).items()
        ]
        return rows.select(*table.columns, *partition_cols)

    def _clustered(self, table: Table, rows: DataFrame) -> DataFrame:
        """Rebalance each partition into a few evenly sized files, splitting large ones across tasks.

        The write sorts by partition anyway. Also sorting by key shrinks files and later shuffles.
        """
        rows = self._partitioned(table, rows)
        partition_cols = self._partitions(table)
        if not partition_cols:
            return rows
        return rows.hint("rebalance", *partition_cols).sortWithinPartitions(
            *partition_cols, *table.sort_by
        )

    def _publish(self, table: Table, backup: SharedPath) -> None:
        self._write(
            table, self._scan(table, backup), self._folder(table), bool(table.month_of)
        )

    def _scan(
        self,
        table: Table,
        folder: SharedPath,
        partition_ids: Collection[int] | None = None,
    ) -> DataFrame:
        """Read a folder with its partition columns. `partition_ids` avoids listing other months."""
        partition_fields = [f"{name} int" for name in self._partitions(table)]
        schema = ", ".join(
            [
                table.ddl,
                *(
                    [f"{RUN_PARTITION_COLUMN} string"]
                    if table.is_log
                    else partition_fields
                ),
            ]
        )
        months = sorted(
            {partition_id // self.buckets for partition_id in partition_ids or ()}
        )
        month_paths = [folder / f"{MONTH_PARTITION_COLUMN}={month}" for month in months]
        paths = [str(path) for path in month_paths if path.exists()] or [str(folder)]
        return (
            self.spark.read.schema(schema)
            .option("basePath", str(folder))
            .parquet(*paths)
        )

    def _upstream_rows(self, table: Table) -> DataFrame:
        if self.upstream:
            backup = find_unpublished_backup(
                SharedPath(self.spark, self.upstream), table
            )
            if (
                backup
                or SharedPath(self.spark, table_path(self.upstream, table)).exists()
            ):
                return read_with_runs(self.spark, self.upstream, table)
        return _with_upstream_run(table, create_literal_df(self.spark, table))

    def _current_rows(
        self, table: Table, partition_ids: Collection[int] | None = None
    ) -> DataFrame:
        backup = find_unpublished_backup(self.root, table)
        if backup is None:
            if self.holds(table):
                return self._scan(table, self._folder(table), partition_ids)
            return self._partitioned(table, self._upstream_rows(table))
        df = self._scan(table, backup)
        if table.month_of:
            is_rewritten = self._is_in(table, self.parts_of(table, df))
            df = df.unionByName(
                self._scan(table, self._folder(table)).filter(~is_rewritten)
            )
        return df

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        folder: SharedPath,
        dynamic_overwrite: bool = False,
    ) -> None:
        if not (self._fixed_buckets or (self.root / WAREHOUSE_MARKER).exists()):
            self._fixed_buckets = self._planned_buckets
            (self.root / f"{BUCKET_COUNT_MARKER_PREFIX}{self.buckets}").touch()
            (self.root / WAREHOUSE_MARKER).touch()
        (
            rows.write.mode("overwrite")
            .option(
                "partitionOverwriteMode", "dynamic" if dynamic_overwrite else "static"
            )
            .option("parquet.block.row.count.limit", ROW_GROUP_ROWS)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(str(folder), partitionBy=list(self._partitions(table)) or None)
        )


def _backup_dir(root: SharedPath, table: Table) -> SharedPath:
    return root / "_rewrites" / table.name


def _with_upstream_run(table: Table, rows: DataFrame) -> DataFrame:
    return (
        rows.withColumn(RUN_PARTITION_COLUMN, F.lit(UPSTREAM_RUN))
        if table.is_log
        else rows
    )
