"""Load the location list from CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpcast.functions.conditions import first_matching_label, all_not_null
from pumpcast.operators.checks import find_duplicate_keys
from pumpcast.operators.joins import salted_join
from pumpcast.sources.csv import read_csv
from pumpcast.sources.warehouse import Warehouse
from pumpcast.tables import LOCATIONS


def flag_locations(locations_df: DataFrame) -> DataFrame:
    """Add a `problem` column with the reason, if any, that downstream jobs cannot use a row."""
    problem_conditions = {
        "no_key": F.isnull("location_key"),
        "repeated_key": F.isnotnull("row_count"),
        "no_coordinates": ~all_not_null("latitude", "longitude"),
    }
    duplicate_keys_df = find_duplicate_keys(locations_df, "location_key")
    return salted_join(
        locations_df, duplicate_keys_df, ["location_key"], "left"
    ).select(
        *locations_df.columns, first_matching_label(problem_conditions).alias("problem")
    )


def load_locations(warehouse: Warehouse, csv_dir: str) -> DataFrame:
    """Overwrite the locations table from a CSV directory and return it with invalid rows flagged.

    Invalid rows are still loaded. A malformed line fails the job and leaves the table unchanged.
    """
    warehouse.rewrite(LOCATIONS, read_csv(warehouse.spark, csv_dir, LOCATIONS))
    return flag_locations(warehouse.read(LOCATIONS))
