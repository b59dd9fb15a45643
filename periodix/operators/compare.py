"""Period comparison tables: subtotals by tier, growth rates and report order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodix.functions.numbers import growth
from periodix.settings import DEFAULT_SETTINGS, ReportSettings


def tier_rollup(
    per_city: DataFrame,
    measures: list[str],
    settings: ReportSettings = DEFAULT_SETTINGS,
    with_cities: bool = True,
) -> DataFrame:
    """City rows, one subtotal per tier and one grand total, per report date, in one aggregation.

    ``per_city`` has one row per (report_date, tier, city). Each level sums its
    own cities, so ratios computed afterwards come from sums, never means.
    Subtotal rows carry city TOTAL; the grand total carries tier ALL.
    """
    keys = ["report_date", "tier", "city"]
    sets = [["report_date", "tier"], ["report_date"]]
    if with_cities:
        sets = [keys] + sets
    g = per_city.groupingSets(sets, *keys).agg(
        *[F.sum(m).alias(m) for m in measures], F.grouping_id().alias("__gid")
    )
    return g.select(
        "report_date",
        F.when(F.col("__gid") == 3, F.lit(settings.all_tier)).otherwise(F.col("tier")).alias("tier"),
        F.when(F.col("__gid") >= 1, F.lit(settings.total_city)).otherwise(F.col("city")).alias("city"),
        *measures,
    )


def tier_rank(tier: Column | str, settings: ReportSettings = DEFAULT_SETTINGS) -> Column:
    """Position of a tier in report order: listed tiers, unknown tiers, UNMAPPED, then ALL."""
    t = F.col(tier) if isinstance(tier, str) else tier
    n = len(settings.tier_order)
    listed = F.array_position(F.array(*[F.lit(x) for x in settings.tier_order]), t).cast("int")
    return (
        F.when(t == settings.all_tier, F.lit(n + 3))
        .when(t == settings.unmapped_tier, F.lit(n + 2))
        .when(listed > 0, listed)
        .otherwise(F.lit(n + 1))
    )


#: Columns that order the rows of any report table, compared one after another.
POSITION = ("_major", "_name", "_last", "_number", "_minor")


def report_position(df: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> list[Column]:
    """The columns ``POSITION`` for the rows of a report table, in the order in which readers see them.

    Trends go by period and like-for-like growth by market. Tables with tiers go by tier
    in report order; within a tier, inventory by growth (null last) and then
    city, all others by city with the subtotal last. Audits go by data set and city,
    config entries by table and city.
    """
    names = set(df.columns)
    major = name = last = number = minor = F.lit(None)
    period = names & {"week_start", "month_start"}
    if period:
        major = F.unix_date(period.pop())
    elif "config" in names:
        name = F.col("config")
    elif "tier" in names:
        major, name = tier_rank("tier", settings), F.col("tier")
        if "inventory_area" in names:
            last, number = F.col("pop").isNull().cast("int"), F.round("pop", 9)
        elif "city" in names:
            last = (F.col("city") == settings.total_city).cast("int")
    else:
        name = F.col("dataset" if "dataset" in names else "market")
    if "city" in names:
        minor = F.col("city")
    kinds = ("int", "string", "int", "double", "string")
    return [c.cast(kind).alias(to) for c, kind, to in zip((major, name, last, number, minor), kinds, POSITION)]


def finish_four_period(rolled: DataFrame) -> DataFrame:
    """Cast the four period sums and last year to double and add pop and yoy."""
    return rolled.select(
        "report_date",
        "tier",
        "city",
        *[F.col(p).cast("double").alias(p) for p in ("p3", "p2", "p1", "p0")],
        growth("p0", "p1").alias("pop"),
        growth("p0", "ly").alias("yoy"),
        F.col("ly").cast("double").alias("ly"),
    )


def finish_mtd(rolled: DataFrame) -> DataFrame:
    return rolled.select(
        "report_date",
        "tier",
        F.col("cur").cast("double").alias("cur"),
        F.col("prev").cast("double").alias("prev"),
        F.col("ly").cast("double").alias("ly"),
        growth("cur", "prev").alias("pop"),
        growth("cur", "ly").alias("yoy"),
    )
