"""Group location keys that refer to the same place, so each place is fetched only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.functions.conditions import all_not_null
from pumpcast.functions.text import normalize_text
from pumpcast.operators.components import connected_components, build_shared_token_edges
from pumpcast.operators.joins import salted_join
from pumpcast.sources.scratch import Scratch
from pumpcast.sources.warehouse import read_table
from pumpcast.tables import LOCATIONS


def find_alias_groups(locations_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each key with its connected component's minimum key (`group_key`) and `group_size`.

    Two keys are linked if they have the same coordinates, or the same state and city after
    normalizing case, accents and whitespace. Links are transitive.
    """
    valid_df = locations_df.filter(all_not_null("location_key"))
    coordinates_df = valid_df.filter(all_not_null("latitude", "longitude")).select(
        "location_key", F.struct("latitude", "longitude").alias("spot")
    )
    names_df = (
        valid_df.withColumns(
            {name: normalize_text(F.col(name)) for name in ("state", "city")}
        )
        .filter("state != '' AND city != ''")
        .select("location_key", F.struct("state", "city").alias("name"))
    )
    edges_df = build_shared_token_edges(coordinates_df, "location_key", "spot").union(
        build_shared_token_edges(names_df, "location_key", "name")
    )
    components_df = connected_components(edges_df, scratch).toDF(
        "location_key", "group_key"
    )

    group_sizes_df = components_df.groupBy("group_key").agg(
        (F.count("*") + 1).alias("group_size")
    )
    key_groups_df = scratch.save(
        valid_df.select("location_key")
        .distinct()
        .join(components_df, "location_key", "left")
        .withColumn("group_key", F.coalesce("group_key", "location_key"))
    )
    return salted_join(key_groups_df, group_sizes_df, ["group_key"], "left").select(
        "location_key",
        "group_key",
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def location_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alias group of every key in the locations table under `data_dir`."""
    return find_alias_groups(read_table(spark, data_dir, LOCATIONS), Scratch(spark))
