"""Tests for loading locations from CSV and grouping location aliases."""

import pytest

from pumpcast.plans.locations.aliases import location_alias_groups
from pumpcast.plans.locations.load import load_locations
from pumpcast.sources.csv import write_csv
from pumpcast.statements import load_statement
from pumpcast.tables import LOCATIONS
from tests.support import (
    assert_same_rows,
    read_rows,
    run_sql,
    collect_sorted_tuples,
    write_table,
)

HEADER = ",".join(LOCATIONS.columns)


def test_csv_round_trip_preserves_all_values(warehouse, data_dir, small_dir, tmp_path):
    texts = [
        None,
        "",
        " ",
        " São João ",
        "a,b",
        '"',
        '""',
        "\\",
        "\\N",
        "a\nb",
        "a\r\nb",
        "#x",
    ]
    edge_case_rows = [
        {"location_key": text, "region": text, "latitude": 1e-7 / 3} for text in texts
    ]
    write_table(
        data_dir, LOCATIONS, [*read_rows(small_dir, LOCATIONS), *edge_case_rows, {}]
    )
    write_csv(warehouse.read(LOCATIONS).repartition(3), str(tmp_path / "csv"))
    loaded_df = load_locations(warehouse, str(tmp_path / "csv"))
    assert_same_rows(loaded_df, run_sql(data_dir, load_statement("flagged_locations")))


# These malformed files are synthetic test data.
@pytest.mark.parametrize(
    "content",
    [
        f"{HEADER}\nb,B,RJ,Sudeste,south,2\n",
        f"{HEADER}\nb,B,RJ\n",
        f"{HEADER}\nb,B,RJ,Sudeste,1,2,3\n",
        "city,location_key,state,region,latitude,longitude\nB,b,RJ,Sudeste,1,2\n",
    ],
)
def test_malformed_csv_fails_and_leaves_table_unchanged(warehouse, tmp_path, content):
    (tmp_path / "good.csv").write_text(f"{HEADER}\na,A,RJ,Sudeste,1,2\n")
    (tmp_path / "bad.csv").write_text(content)
    load_locations(warehouse, str(tmp_path / "good.csv"))
    with pytest.raises(Exception, match="bad.csv"):
        load_locations(warehouse, str(tmp_path / "bad.csv"))
    assert collect_sorted_tuples(warehouse.read(LOCATIONS), "location_key") == [("a",)]


def test_aliases_match_transitively_on_name_or_coordinates_ignoring_blanks(
    spark, data_dir
):
    rows = [
        ("d", "São  João", "RJ", 1.0, 1.0),
        ("c", " sao joão", "rj", 0.0, 2.0),
        ("b", "Other", "RJ", -0.0, 2.0),
        ("b", "Third", "RJ", None, None),
        ("a", "third", "RJ", None, 2.0),
        ("e", "São João", "SP", None, 2.0),
        ("f", " ", "SP", 5.0, 5.0),
        ("g", "", "SP", None, None),
        (None, "Third", "RJ", 5.0, 5.0),
    ]
    columns = ("location_key", "city", "state", "latitude", "longitude")
    write_table(data_dir, LOCATIONS, [dict(zip(columns, row)) for row in rows])
    expected = [(key, "a", 4) for key in "abcd"] + [(key, key, 1) for key in "efg"]
    assert collect_sorted_tuples(location_alias_groups(spark, data_dir)) == expected
