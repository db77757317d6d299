"""Operators on date series.

A series has at most one row per key and date. Its size is therefore bounded by the date range,
however skewed the key was before deduplication, so window functions over it are safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

# Consecutive days encoded in one 64-bit mask, leaving headroom for bit shifts.
DAYS_PER_MASK = 62


def date_ordered_window(keys: Sequence[str], date_col: str = "date") -> WindowSpec:
    """Return a per-key window ordered by date. Windows derived from it share one sort."""
    return Window.partitionBy(*keys).orderBy(F.unix_date(date_col))


def day_range_window(
    keys: Sequence[str], start: int, end: int, date_col: str = "date"
) -> WindowSpec:
    """Return a window from `start` to `end` calendar days relative to each row's date."""
    return date_ordered_window(keys, date_col).rangeBetween(start, end)


def find_gaps(
    df: DataFrame, keys: Sequence[str], date_col: str, step_days: int = 1
) -> DataFrame:
    """Return one row per gap in a key's dates, with the first and last missing date.

    The input may contain duplicates. Dates are encoded as bitmasks before the shuffle, and only the
    endpoints of consecutive runs are sorted.
    """
    offset = f"pmod(unix_date({date_col}), {DAYS_PER_MASK})"
    masks = df.groupBy(*keys, F.expr(f"date_sub({date_col}, {offset}) AS origin")).agg(
        F.expr(f"bit_or(shiftleft(1L, {offset})) AS days")
    )

    def find_set_bits(mask: str) -> Column:
        return F.expr(
            f"filter(sequence(0, {DAYS_PER_MASK}), bit -> getbit({mask}, bit) = 1)"
        )

    run_starts = find_set_bits("days & ~shiftleft(days, 1)")
    run_ends = find_set_bits("days & ~shiftright(days, 1)")
    runs = masks.select(
        *keys,
        "origin",
        F.inline(F.arrays_zip(run_starts.alias("first"), run_ends.alias("last"))),
    ).withColumns(
        {endpoint: F.date_add("origin", endpoint) for endpoint in ("first", "last")}
    )
    previous_end = F.lag("last").over(date_ordered_window(keys, "first"))
    return runs.select(
        *keys,
        F.date_add(previous_end, step_days).alias("gap_start"),
        F.date_sub("first", step_days).alias("gap_end"),
    ).filter("gap_start <= gap_end")


def group_by_consecutive_days(
    series: DataFrame, keys: Sequence[str], date_col: str = "date"
) -> GroupedData:
    """Group each key's rows into maximal runs of consecutive days (gaps and islands)."""
    run_key = F.date_sub(
        date_col, F.row_number().over(date_ordered_window(keys, date_col))
    )
    return series.withColumn("run", run_key).groupBy(*keys, "run")


def fill_missing_days(
    series: DataFrame,
    keys: Sequence[str],
    interpolated: Sequence[str],
    date_col: str = "date",
) -> DataFrame:
    """Add a row for every missing day within a series, flagging original rows as `observed`.

    Missing values in `interpolated` columns are linearly interpolated between the nearest known
    values, and stay null if either side has none. Other columns are null on added days.
    """
    window = date_ordered_window(keys, date_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    neighbor_cols = {
        "last_day": F.coalesce(F.date_sub(F.lead(date_col).over(window), 1), date_col)
    }
    for name in interpolated:
        point = f"if({name} IS NULL, NULL, named_struct('day', {date_col}, 'value', {name}))"
        neighbor_cols[f"{name}_before"] = F.expr(f"last({point}) IGNORE NULLS").over(
            running_window
        )
        # An unbounded following frame would be rescanned for every row; `lead` takes one pass.
        neighbor_cols[f"{name}_after"] = F.expr(f"lead({point}) IGNORE NULLS").over(
            window
        )

    day = F.col("filled_day")
    is_observed = day == F.col(date_col)

    def fill_column(name: str) -> Column:
        if name not in interpolated:
            return F.when(is_observed, F.col(name))
        before = F.col(f"{name}_before")
        after = F.col(f"{name}_after")
        fraction = F.try_divide(
            F.datediff(day, before.day), F.datediff(after.day, before.day)
        )
        interpolated_value = before.value + (after.value - before.value) * fraction
        return F.when(day == before.day, before.value).otherwise(interpolated_value)

    filled_cols = [
        fill_column(name).alias(name)
        for name in series.columns
        if name not in (*keys, date_col)
    ]
    return (
        series.withColumns(neighbor_cols)
        .withColumn("filled_day", F.explode(F.sequence(date_col, "last_day")))
        .select(*keys, day.alias(date_col), is_observed.alias("observed"), *filled_cols)
    )
