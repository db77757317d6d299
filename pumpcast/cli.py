"""Command-line interface for running the jobs from a scheduler."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields, replace
from datetime import date, datetime, timezone
from functools import partial

from pumpcast import settings
from pumpcast.errors import RejectedInput, RunRefused
from pumpcast.plans.daily import run_day_jobs, summarize_tables
from pumpcast.plans.full_run import fetch_and_load_day
from pumpcast.plans.locations.load import load_locations
from pumpcast.plans.prices.feeds import PriceRunConfig
from pumpcast.plans.prices.fetch import fetch_prices
from pumpcast.plans.prices.limits import DAILY_LIMITS, NO_LIMITS, Limits
from pumpcast.plans.prices.load import load_all_feeds, load_main_feed
from pumpcast.plans.prices.policies import CATCH_UP, IN_PAGE_ORDER
from pumpcast.plans.star.checks import run_star_checks
from pumpcast.plans.star.models import build_star
from pumpcast.plans.star.staleness import compare_published_models
from pumpcast.plans.weather.backfill import backfill_weather
from pumpcast.plans.weather.load import load_weather
from pumpcast.plans.weather.requests import ENDPOINT, fetch_weather
from pumpcast.plans.weather.text import load_weather_text
from pumpcast.session import build_session
from pumpcast.sources.csv import read_csv
from pumpcast.sources.http import MAX_CONNECTIONS, fetch_urls
from pumpcast.sources.warehouse import Warehouse
from pumpcast.tables import (
    INGESTION_STATE,
    LOCATIONS,
    PRICE_FEEDS,
    SOURCE_TABLES,
    WEATHER_TEXT,
)

log = logging.getLogger("pumpcast")

EXIT_CHECKS_FAILED = 1
EXIT_RUN_REJECTED = 3

# Maps each `--all-feeds` mode to its policy and the maximum workbooks loaded per feed per run.
FEED_MODES = {
    "one-file": (IN_PAGE_ORDER, 1),
    "backfill": (IN_PAGE_ORDER, None),
    "catch-up": (CATCH_UP, 1),
}


def _copy_source_tables(warehouse: Warehouse, _args: argparse.Namespace) -> None:
    """Copy all source tables from upstream, making the warehouse self-contained."""
    for table in SOURCE_TABLES:
        warehouse.take_over(table)


def _load_locations(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Overwrite the locations table from a directory of CSV files."""
    load_locations(warehouse, args.csv_folder).groupBy("problem").count().show()


def _load_feeds(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Overwrite the price feed configuration from a directory of CSV files."""
    warehouse.rewrite(
        PRICE_FEEDS, read_csv(warehouse.spark, args.csv_folder, PRICE_FEEDS)
    )


def _fetch_weather(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Fetch weather for every geocoded location, and fail if any request fails."""
    fetch_weather(
        warehouse,
        warehouse.read(LOCATIONS),
        args.run.run_time,
        args.days_back,
        transport=args.transport,
        strict=not args.lenient,
    )


def _fetch_prices(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Download the listing pages and their new workbooks."""
    feeds = warehouse.read(PRICE_FEEDS)
    state = warehouse.read(INGESTION_STATE)
    fetch_prices(warehouse, feeds, state, args.run, transport=args.transport)


def _backfill_weather(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Backfill the days missing from bronze weather before the trailing window."""
    fetch_kwargs = {"transport": args.transport, "endpoint": args.endpoint}
    backfill_weather(warehouse, args.run.run_time, args.days_back, **fetch_kwargs)


def _load_weather_text(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Parse the weather rows that arrived as text, and add the valid ones to bronze."""
    load_weather_text(warehouse, warehouse.read(WEATHER_TEXT), args.strict)


def _load_weather(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge the run day's landed weather into bronze."""
    load_weather(warehouse, [args.run.run_day], args.days_back, args.strict)


def _load_prices(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge new workbooks into bronze, and advance the bookmarks."""
    if args.all_feeds:
        policy, max_files = FEED_MODES[args.all_feeds]
        limits = replace(args.run.limits, files=getattr(args, "files", max_files))
        load_all_feeds(warehouse, replace(args.run, limits=limits), policy)
    else:
        load_main_feed(warehouse, args.run)


def _build_gold(warehouse: Warehouse, _args: argparse.Namespace) -> None:
    """Rebuild the gold tables."""
    build_star(warehouse)


def _run_checks(warehouse: Warehouse, _args: argparse.Namespace) -> int:
    """Run the data quality checks. The exit status is 1 if any fails."""
    result = run_star_checks(warehouse)
    result.report.show(truncate=False)
    return 0 if result.passed else EXIT_CHECKS_FAILED


def _check_gold(warehouse: Warehouse, _args: argparse.Namespace) -> int:
    """Compare the gold fact table with silver. The exit status is 1 if gold is stale."""
    stale_df = compare_published_models(warehouse.spark, str(warehouse.root))
    problem_counts = dict(stale_df.groupBy("problem").count().collect())
    log.info("rows on which gold is behind: %s", problem_counts or "none")
    return EXIT_CHECKS_FAILED if problem_counts else 0


def _run_daily(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Run or resume both loads, the build and the checks. Exit with 3 if a load is rejected."""
    weather_kwargs = {"days_back": args.days_back, "strict": args.strict}
    if args.fetch:
        result = fetch_and_load_day(
            warehouse, args.run, transport=args.transport, **weather_kwargs
        )
        rejected = result.refused
    else:
        rejected = run_day_jobs(warehouse, args.run, **weather_kwargs)
    summarize_tables(warehouse).show(truncate=False)
    return EXIT_RUN_REJECTED if rejected else 0


COMMANDS = {
    "take-over": _copy_source_tables,
    "load-locations": _load_locations,
    "load-feeds": _load_feeds,
    "fetch-weather": _fetch_weather,
    "fetch-prices": _fetch_prices,
    "backfill-weather": _backfill_weather,
    "load-weather": _load_weather,
    "load-weather-text": _load_weather_text,
    "load-prices": _load_prices,
    "build": _build_gold,
    "check": _run_checks,
    "check-gold": _check_gold,
    "daily": _run_daily,
}


def limit(text: str) -> int | None:
    """Parse a limit argument as a positive integer, or None for `off`."""
    if text != "off" and int(text) < 1:
        raise ValueError(text)
    return None if text == "off" else int(text)


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse command-line arguments. Without `--run-day`, the run uses the current UTC time."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--warehouse", required=True, help="the folder of stored tables"
    )
    common.add_argument(
        "--upstream", help="a folder with the tables that are not stored yet"
    )
    common.add_argument(
        "--run-day", type=date.fromisoformat, help="default: today, in UTC"
    )
    common.add_argument("--days-back", type=int, default=settings.DAYS_BACK)
    common.add_argument("--lookback-weeks", type=int, default=settings.LOOKBACK_WEEKS)
    common.add_argument(
        "--site-origin", default=settings.SITE_ORIGIN, help="for relative links"
    )
    common.add_argument(
        "--day-first", action="store_true", help="read 06/01/2024 as 6 January"
    )
    common.add_argument(
        "--connections", type=int, default=MAX_CONNECTIONS, help="HTTP calls at once"
    )
    common.add_argument(
        "--strict", action="store_true", help="fail instead of quarantining"
    )
    common.add_argument(
        "--buckets", type=int, help="parts per month, for a new warehouse"
    )
    common.add_argument(
        "--daily-limits", action="store_true", help=f"start from {DAILY_LIMITS}"
    )
    limit_names = [field.name for field in fields(Limits)]
    for name in limit_names:
        flag = f"--max-{name.replace('_', '-')}"
        common.add_argument(
            flag, dest=name, type=limit, default=argparse.SUPPRESS, metavar="N|off"
        )

    parser = argparse.ArgumentParser(prog="pumpcast")
    subparsers = parser.add_subparsers(dest="command", required=True)
    command_parsers = {
        name: subparsers.add_parser(name, parents=[common], help=command.__doc__)
        for name, command in COMMANDS.items()
    }
    command_parsers["load-locations"].add_argument("csv_folder")
    command_parsers["load-feeds"].add_argument("csv_folder")
    command_parsers["fetch-weather"].add_argument(
        "--lenient", action="store_true", help="land failed calls without failing"
    )
    command_parsers["backfill-weather"].add_argument("--endpoint", default=ENDPOINT)
    command_parsers["daily"].add_argument(
        "--fetch",
        action="store_true",
        help="make the day's calls first, and load every feed",
    )
    command_parsers["load-prices"].add_argument(
        "--all-feeds", choices=FEED_MODES, help="load every feed, not just the main one"
    )

    args = parser.parse_args(argv)
    now = None if args.run_day else datetime.now(timezone.utc)
    run_day = args.run_day or now.date()
    limit_overrides = {
        name: getattr(args, name) for name in limit_names if name in args
    }
    limits = replace(
        DAILY_LIMITS if args.daily_limits else NO_LIMITS, **limit_overrides
    )
    args.run = PriceRunConfig(
        run_day, args.lookback_weeks, args.site_origin, args.day_first, now, limits
    )
    args.transport = partial(fetch_urls, connections=args.connections)
    return args


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    warehouse = Warehouse(build_session(), args.warehouse, args.upstream, args.buckets)
    try:
        return COMMANDS[args.command](warehouse, args) or 0
    except (RunRefused, RejectedInput) as error:
        log.error("%s: %s", args.command, error)
        return EXIT_RUN_REJECTED
