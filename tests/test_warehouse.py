"""Tests for warehouse tables: which files a merge rewrites, and recovery from a mid-merge crash."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pumpcast import RejectedInput, Warehouse
from pumpcast.plans.star.facts import read_weather_facts
from pumpcast.plans.upserts import (
    ambiguous_rows_table,
    upsert_by_precedence,
    stage_and_merge,
)
from pumpcast.plans.weather.staged import merge_weather
from pumpcast.sources.scratch import Scratch, get_checkpoint_dir
from pumpcast.sources.warehouse import read_table
from pumpcast.tables import INGESTION_STATE, LISTING_PAGES, WEATHER, WEATHER_STAGING
from tests.support import (
    Stop,
    day,
    list_files_by_partition,
    create_df,
    collect_sorted_tuples,
    write_table,
)

JANUARY = day("2024-01-10")
FEBRUARY = day("2024-02-10")
MARCH = day("2024-03-10")


def make_weather_rows(*date_temp_pairs):
    return [
        {"date": date, "location_key": "a", "temp_max": temp_max}
        for date, temp_max in date_temp_pairs
    ]


BATCH = make_weather_rows((FEBRUARY, 20.0), (MARCH, 30.0), (None, 40.0))
EXPECTED_MERGED_ROWS = [
    (None, 0.0),
    (None, 40.0),
    (JANUARY, 1.0),
    (FEBRUARY, 20.0),
    (MARCH, 30.0),
]


@pytest.fixture
def stocked(warehouse, data_dir):
    write_table(
        data_dir,
        WEATHER,
        make_weather_rows((JANUARY, 1.0), (FEBRUARY, 2.0), (None, 0.0)),
    )
    warehouse.take_over(WEATHER)
    return warehouse


def merge_weather_rows(warehouse, rows, strict=False):
    batch_df = create_df(warehouse.spark, WEATHER, rows)
    stage_and_merge(warehouse, WEATHER, WEATHER_STAGING, batch_df, strict)


def read_max_temps(warehouse):
    return collect_sorted_tuples(warehouse.read(WEATHER), "date", "temp_max")


def simulate_crash_during_commit(monkeypatch, job, dir_to_delete):
    """Crash a job in the worst case: Spark has deleted the old files but not committed new ones."""

    def failing_publish(*_args):
        shutil.rmtree(dir_to_delete)
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Warehouse, "_publish", failing_publish)
        job()


def test_merge_leaves_other_partitions_and_upstream_unchanged(
    stocked, target, data_dir
):
    files_before = list_files_by_partition(target, WEATHER)
    upstream_path = Path(data_dir, f"{WEATHER.name}.parquet")
    original_bytes = upstream_path.read_bytes()
    merge_weather_rows(stocked, BATCH)
    files_after = list_files_by_partition(target, WEATHER)
    assert read_max_temps(stocked) == EXPECTED_MERGED_ROWS
    assert [
        month for month in files_before if files_before[month] == files_after[month]
    ] == ["part_month=202401"]
    assert upstream_path.read_bytes() == original_bytes
    assert not list(Path(target, "_rewrites", WEATHER.name).iterdir())


def test_crash_during_commit_loses_no_data(spark, stocked, target, monkeypatch):
    february_dir = Path(target, f"{WEATHER.name}.parquet", "part_month=202402")
    simulate_crash_during_commit(
        monkeypatch, lambda: merge_weather_rows(stocked, BATCH), february_dir
    )
    restarted = Warehouse(spark, target)
    assert read_max_temps(restarted) == EXPECTED_MERGED_ROWS

    merge_weather_rows(restarted, BATCH)
    assert read_max_temps(restarted) == EXPECTED_MERGED_ROWS
    assert february_dir.exists()

    merge_weather_rows(restarted, BATCH)
    assert read_max_temps(restarted) == [
        (None, 0.0),
        (None, 40.0),
        *EXPECTED_MERGED_ROWS[1:],
    ]


def test_readers_see_interrupted_write_as_complete(spark, stocked, target, monkeypatch):
    february_dir = Path(target, f"{WEATHER.name}.parquet", "part_month=202402")
    simulate_crash_during_commit(
        monkeypatch, lambda: merge_weather_rows(stocked, BATCH), february_dir
    )
    assert (
        collect_sorted_tuples(read_table(spark, target, WEATHER), "date", "temp_max")
        == EXPECTED_MERGED_ROWS
    )
    assert (
        collect_sorted_tuples(read_weather_facts(spark, target), "date", "temp_max")
        == EXPECTED_MERGED_ROWS[2:]
    )
    assert read_max_temps(Warehouse(spark, upstream=target)) == EXPECTED_MERGED_ROWS


@pytest.mark.parametrize("as_stream", [False, True])
def test_single_location_upsert_rewrites_only_one_bucket(spark, target, as_stream):
    warehouse = Warehouse(spark, target, buckets=8)
    existing_rows = [
        {"date": MARCH, "location_key": str(key), "temp_max": 1.0} for key in range(100)
    ]
    warehouse.replace(WEATHER, create_df(spark, WEATHER, existing_rows))
    files_before = list_files_by_partition(target, WEATHER)
    batch = [existing_rows[7] | {"temp_max": 2.0}]
    reopened = Warehouse(spark, target, buckets=3)
    if as_stream:
        upsert_by_precedence(
            reopened, WEATHER, create_df(spark, WEATHER, batch), [F.desc("temp_max")]
        )
    else:
        merge_weather_rows(reopened, batch)
    (old_files,), (new_files,) = (
        files_before.values(),
        list_files_by_partition(target, WEATHER).values(),
    )
    assert (len(old_files), len(old_files & new_files)) == (8, 7)
    assert read_max_temps(warehouse) == [(MARCH, 1.0)] * 99 + [(MARCH, 2.0)]


def test_next_merge_completes_interrupted_write_first(
    spark, stocked, target, monkeypatch
):
    february_dir = Path(target, f"{WEATHER.name}.parquet", "part_month=202402")
    simulate_crash_during_commit(
        monkeypatch, lambda: merge_weather_rows(stocked, BATCH), february_dir
    )
    merge_weather_rows(Warehouse(spark, target), make_weather_rows((MARCH, 33.0)))
    assert read_max_temps(stocked) == [*EXPECTED_MERGED_ROWS[:-1], (MARCH, 33.0)]


def test_unpartitioned_table_recovers_from_crash(spark, warehouse, target, monkeypatch):
    def add_entity(entity):
        entity_df = create_df(
            spark, INGESTION_STATE, [{"source": "anp", "entity": entity}]
        )
        warehouse.rewrite(
            INGESTION_STATE, warehouse.read(INGESTION_STATE).union(entity_df)
        )

    add_entity("a")
    simulate_crash_during_commit(
        monkeypatch, lambda: add_entity("b"), Path(target, "ingestion_state.parquet")
    )
    add_entity("c")
    assert collect_sorted_tuples(warehouse.read(INGESTION_STATE), "entity") == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_ambiguous_rows_are_quarantined_or_fail_strict_merge(stocked):
    batch = [*BATCH, *make_weather_rows((JANUARY, 8.0), (JANUARY, 9.0))]
    rows_before = read_max_temps(stocked)
    with pytest.raises(RejectedInput, match="staged twice"):
        merge_weather_rows(stocked, batch, strict=True)
    assert read_max_temps(stocked) == rows_before

    merge_weather_rows(stocked, batch)
    assert read_max_temps(stocked) == EXPECTED_MERGED_ROWS
    assert collect_sorted_tuples(
        stocked.read(ambiguous_rows_table(WEATHER)), "temp_max"
    ) == [(8.0,), (9.0,)]


def test_warehouse_can_merge_its_own_staging_table(spark, stocked, target):
    stocked.replace(WEATHER_STAGING, create_df(spark, WEATHER_STAGING, BATCH))
    merge_weather(spark, target, target=target)
    assert read_max_temps(stocked) == EXPECTED_MERGED_ROWS
    assert stocked.read(WEATHER_STAGING).count() == len(BATCH)


def test_log_extends_upstream_and_rerun_overwrites_its_own_rows(
    spark, warehouse, data_dir
):
    write_table(data_dir, LISTING_PAGES, [{"page_id": 1}])
    for page_id, run_id in [(2, str(JANUARY)), (3, str(MARCH)), (4, str(MARCH))]:
        warehouse.record(
            LISTING_PAGES,
            create_df(spark, LISTING_PAGES, [{"page_id": page_id}]),
            run_id,
        )
    assert collect_sorted_tuples(warehouse.read(LISTING_PAGES), "page_id") == [
        (1,),
        (2,),
        (4,),
    ]
    warehouse.take_over(LISTING_PAGES)
    for reader in (warehouse, Warehouse(spark, str(warehouse.root))):
        assert collect_sorted_tuples(reader.read(LISTING_PAGES), "page_id") == [
            (1,),
            (2,),
            (4,),
        ]
        assert collect_sorted_tuples(
            reader.read_log(LISTING_PAGES, since=MARCH), "page_id"
        ) == [(1,), (4,)]


def test_rejects_target_dir_containing_external_tables(spark, data_dir):
    write_table(data_dir, WEATHER, [])
    with pytest.raises(ValueError, match="another writer"):
        Warehouse(spark, data_dir)


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    with Scratch(spark) as scratch:
        (file_uri,) = scratch.save(spark.range(3).coalesce(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    path = Path(file_uri.removeprefix("file:"))
    assert path.is_relative_to(checkpoint_dir.removeprefix("file:"))
    assert not path.exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
