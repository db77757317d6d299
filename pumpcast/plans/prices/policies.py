"""Which of its workbooks a feed loads.

A policy chooses among a feed's loadable links, and gives each chosen one a `run_no`, counting the
daily runs that it stands for, and a `precedence`, the lowest of which wins a contested price.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpcast.operators.joins import shuffle_unless_small
from pumpcast.operators.ranking import RANK_COLUMN, top_n_per_key
from pumpcast.plans.prices.feeds import new_links
from pumpcast.plans.prices.limits import Limits


class LinkSelectionPolicy(NamedTuple):
    """The choice among the links that give prices, and whether it also needs the covered ones."""

    choose: Callable[[DataFrame, Limits], DataFrame]
    looks_behind_cutoff: bool = False


def first_loadable(links: DataFrame, limits: Limits) -> DataFrame:
    """Each feed's links in page order, as many as the limit on files allows, in one run.

    A feed's first choice takes precedence over another's second. Without a limit there is no
    choice, and the link that is higher up its page does.
    """
    if limits.files is None:
        return links.withColumns({"run_no": F.lit(1), "precedence": F.col("link_pos")})
    first = top_n_per_key(links, ["entity"], ["link_pos"], limits.files)
    return first.withColumn("run_no", F.lit(1)).withColumnRenamed(
        RANK_COLUMN, "precedence"
    )


def until_settled(links: DataFrame, _limits: Limits) -> DataFrame:
    """The links that runs of one file each would load, each with the `cutoff` it would meet.

    Each run's cutoff is the watermark that the run before it left, even if that moved back. A feed
    has settled when a run finds nothing, or a link that it has loaded already. Since a feed has
    only one page's links, all of its runs are played through in one row, with no job per run.
    """
    in_page_order = F.array_sort(
        F.collect_list(F.struct("link_pos", "week_end", "new_watermark"))
    )
    per_feed = links.groupBy("entity", "cutoff").agg(in_page_order.alias("links"))

    def add_run(runs: Column, _: Column) -> Column:
        cutoff = F.coalesce(
            F.try_element_at(runs, F.lit(-1))["new_watermark"], F.col("cutoff")
        )
        link = F.get(new_links(cutoff), 0)
        run = F.struct(
            link["link_pos"].alias("link_pos"),
            link["new_watermark"].alias("new_watermark"),
            cutoff.alias("cutoff"),
        )
        is_unloaded = ~F.array_contains(runs["link_pos"], link["link_pos"])
        return F.when(is_unloaded, F.array_append(runs, run)).otherwise(runs)

    no_runs = F.array().cast(
        "array<struct<link_pos: int, new_watermark: date, cutoff: date>>"
    )
    runs = per_feed.select(
        "entity",
        F.posexplode(F.aggregate("links", no_runs, add_run)).alias("position", "run"),
    ).selectExpr("entity", "run.link_pos", "run.cutoff", "position + 1 AS run_no")
    chosen = links.drop("cutoff").join(
        shuffle_unless_small(runs), ["entity", "link_pos"]
    )
    return chosen.withColumn("precedence", -F.col("run_no"))


IN_PAGE_ORDER = LinkSelectionPolicy(first_loadable)
CATCH_UP = LinkSelectionPolicy(until_settled, looks_behind_cutoff=True)
