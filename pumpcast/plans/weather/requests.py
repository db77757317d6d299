"""Build and send requests to the weather API."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpcast.functions.conditions import any_of, all_not_null
from pumpcast.functions.statuses import OK, request_failure_conditions
from pumpcast.operators.checks import require_empty, require_non_empty
from pumpcast.operators.ranking import greatest_per_key
from pumpcast.plans.landing import read_responses_for_day, land_responses
from pumpcast.plans.weather.responses import VARIABLES, validate_responses
from pumpcast.settings import DAYS_BACK, DEFAULT_RUN_DAY
from pumpcast.sources.http import Transport, fetch_urls
from pumpcast.sources.warehouse import Warehouse, read_table
from pumpcast.tables import LOCATIONS, WEATHER_RESPONSES, Table

ENDPOINT = "https://api.open-meteo.com/v1/forecast"
QUERY_PARAMETERS = (
    "latitude",
    "longitude",
    "daily",
    "timezone",
    "start_date",
    "end_date",
)
TIMEOUT_SECONDS = 30

LOCATION_COLUMNS = ("location_key", "latitude", "longitude")


def filter_geocoded_locations(locations_df: DataFrame) -> DataFrame:
    """Keep the locations that have both coordinates, which a weather request requires."""
    return locations_df.filter(all_not_null("latitude", "longitude"))


def get_geocoded_keys(locations_df: DataFrame) -> DataFrame:
    """Return the distinct non-null location keys that have coordinates in at least one row."""
    return (
        filter_geocoded_locations(locations_df)
        .filter(all_not_null("location_key"))[["location_key"]]
        .distinct()
    )


def deduplicate_geocoded_locations(locations_df: DataFrame) -> DataFrame:
    """Return one row per geocoded key, keeping its greatest non-null (latitude, longitude) pair."""
    geocoded_df = locations_df.filter(all_not_null(*LOCATION_COLUMNS)).select(
        *LOCATION_COLUMNS
    )
    return greatest_per_key(geocoded_df, ["location_key"], ["latitude", "longitude"])


def require_geocoded(locations_df: DataFrame) -> None:
    """Fail the run if no location has coordinates."""
    require_non_empty(
        filter_geocoded_locations(locations_df),
        f"no row of {LOCATIONS.name} has coordinates",
    )


def build_requests(
    locations_df: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    """Build one request per row, covering `first_day` through `last_day` inclusive."""
    return locations_df.select(
        *LOCATION_COLUMNS,
        F.lit(",".join(VARIABLES.values())).alias("daily"),
        F.lit("UTC").alias("timezone"),
        first_day.cast("string").alias("start_date"),
        last_day.cast("string").alias("end_date"),
    )


def plan_requests(
    locations_df: DataFrame, run_day: date, days_back: int = DAYS_BACK
) -> DataFrame:
    """Build one request per geocoded row, covering the run day and `days_back` days before it."""
    first_day = run_day - timedelta(days_back)
    return build_requests(
        filter_geocoded_locations(locations_df), F.lit(first_day), F.lit(run_day)
    )


def request_url(endpoint: str = ENDPOINT) -> Column:
    """Return a column expression for the URL of a planned request."""
    query_params = [
        F.concat(F.lit(f"{name}="), F.url_encode(F.col(name).cast("string")))
        for name in QUERY_PARAMETERS
    ]
    return F.concat(F.lit(f"{endpoint}?"), F.concat_ws("&", *query_params))


def fetch_requests(
    warehouse: Warehouse,
    log_table: Table,
    requests_df: DataFrame,
    run_time: datetime,
    transport: Transport = fetch_urls,
    endpoint: str = ENDPOINT,
) -> DataFrame:
    """Send requests, land each response or transport error in `log_table`, and return the rows."""
    urls_df = requests_df.select(*LOCATION_COLUMNS, request_url(endpoint).alias("url"))
    body = F.make_valid_utf8(F.col("content").cast("string"))
    responses_df = transport(urls_df, TIMEOUT_SECONDS, {}).withColumn("body", body)
    return land_responses(warehouse, log_table, responses_df, run_time)


def fetch_weather(
    warehouse: Warehouse,
    locations_df: DataFrame,
    run_time: datetime,
    days_back: int = DAYS_BACK,
    *,
    transport: Transport = fetch_urls,
    endpoint: str = ENDPOINT,
    strict: bool = True,
) -> DataFrame:
    """Call the API once per geocoded location, then land and return the responses.

    A failed request is also landed, and then fails the job if `strict` is enabled. A rerun on the
    same UTC day only requests locations with no valid response yet, regardless of HTTP status.
    """
    run_day = run_time.astimezone(timezone.utc).date()
    require_geocoded(locations_df)

    validated_df = validate_responses(
        read_responses_for_day(warehouse, WEATHER_RESPONSES, run_day)
    )
    is_usable = F.bool_or(F.col("verdict") == OK).alias("is_usable")
    completed_df = (
        validated_df.groupBy(*LOCATION_COLUMNS).agg(is_usable).filter("is_usable")
    )
    pending_df = plan_requests(
        locations_df[LOCATION_COLUMNS].subtract(completed_df[LOCATION_COLUMNS]),
        run_day,
        days_back,
    )
    landed_df = fetch_requests(
        warehouse, WEATHER_RESPONSES, pending_df, run_time, transport, endpoint
    )

    if strict:
        failed_df = landed_df.filter(any_of(request_failure_conditions().values()))
        require_empty(
            failed_df["location_key", "status", "error"], "a call for weather failed"
        )
    return landed_df


def weather_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    run_day: date = DEFAULT_RUN_DAY,
    days_back: int = DAYS_BACK,
) -> DataFrame:
    """Plan the run day's weather API requests without sending them."""
    return plan_requests(read_table(spark, data_dir, LOCATIONS), run_day, days_back)
