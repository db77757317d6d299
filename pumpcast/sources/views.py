"""Register a warehouse's tables and views by name in any session, without a metastore.

Each view is stored as a SQL file in the warehouse's `_views` directory. Temporary views are defined
as SQL over paths, which Spark re-resolves for every query, so they reflect later writes.
"""

from collections.abc import Iterable
from contextlib import suppress

from pyspark.errors import AnalysisException

from pumpcast.sources.parquet import table_path
from pumpcast.sources.paths import SharedPath
from pumpcast.sources.warehouse import Warehouse, find_unpublished_backup
from pumpcast.tables import Table


def store_view(warehouse: Warehouse, name: str, query: str) -> None:
    """Persist a view definition over stored tables so that later sessions can register it."""
    view_file = warehouse.root / "_views" / f"{name}.sql"
    if not view_file.exists() or view_file.read_text() != query:
        view_file.write_text(query)


def register_views(warehouse: Warehouse, tables: Iterable[Table]) -> None:
    """Register the given tables and all stored views as temporary views. Nothing is written."""
    for table in tables:
        _register_table(warehouse, table)
    for view_file in (warehouse.root / "_views").children():
        _create_temp_view(
            warehouse, view_file.name.removesuffix(".sql"), view_file.read_text()
        )


def _create_temp_view(warehouse: Warehouse, name: str, query: str) -> None:
    warehouse.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")


def _register_table(warehouse: Warehouse, table: Table) -> None:
    """Register a table as a view, using a snapshot if it has no files or an interrupted rewrite."""
    df = warehouse.read(table)
    base_dir = str(warehouse.root) if warehouse.holds(table) else warehouse.upstream
    # Count in the JVM, since `inputFiles` would transfer a large table's file names one by one.
    has_files = len(df._jdf.inputFiles()) > 0
    if has_files and not find_unpublished_backup(
        SharedPath(warehouse.spark, base_dir), table
    ):
        cast_exprs = [
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in table.columns.items()
        ]
        escaped_path = table_path(base_dir, table).replace("`", "``")
        # If the files lack a column, fall back to the DataFrame read with the declared schema.
        with suppress(AnalysisException):
            _create_temp_view(
                warehouse,
                table.name,
                f"SELECT {', '.join(cast_exprs)} FROM parquet.`{escaped_path}`",
            )
            return
    df.createOrReplaceTempView(table.name)
