"""One value per city and day, reconciled from overlapping sources by fixed priority.

New homes: primary, project, observation feed, secondary. Resale: primary,
secondary. The first source with any row for a city-day wins, even if its value
is NULL -- a reported gap is not overridden by a lower source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodix.operators.reconcile import first_by_priority
from periodix.settings import DEFAULT_SETTINGS, ReportSettings
from periodix.sources import deals
from periodix.sources.deals import DateRanges
from periodix.sources.tables import Sources

NEW_SOURCES = ("primary", "project", "feed", "secondary")
RESALE_SOURCES = ("primary", "secondary")


def new_deals(src: Sources, ranges: DateRanges = None, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """(city, data_date, deal_area DECIMAL, source_rank) of new homes, in 10,000 m²."""
    frames = [
        deals.primary_new_area(src, ranges, settings),
        deals.project_new_area(src, ranges, settings),
        deals.feed_daily_area(src, ranges, settings),
        deals.secondary_new_area(src, ranges, settings),
    ]
    return first_by_priority(frames, ["city", "data_date"], "deal_area")


def resale_deals(src: Sources, ranges: DateRanges = None) -> DataFrame:
    """(city, data_date, deal_units, source_rank) of resale homes."""
    frames = [deals.primary_resale_units(src, ranges), deals.secondary_resale_units(src, ranges)]
    return first_by_priority(frames, ["city", "data_date"], "deal_units")


def daily_new_deals(src: Sources, ranges: DateRanges = None, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Public shape: city, data_date, deal_area DOUBLE (10,000 m²)."""
    return new_deals(src, ranges, settings).select("city", "data_date", F.col("deal_area").cast("double").alias("deal_area"))


def daily_resale_deals(src: Sources, ranges: DateRanges = None) -> DataFrame:
    """Public shape: city, data_date, deal_units BIGINT."""
    return resale_deals(src, ranges).select("city", "data_date", "deal_units")


def source_coverage(src: Sources, ranges: DateRanges = None, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """(market, city, source, days): how many city-days each source supplied, per market and city.

    Shows how much of each city's series rests on the fallback sources, which
    the reconciliation otherwise hides. One aggregation over the reconciled
    days, whose winning source is already known.
    """
    out = None
    for market, frame, names in (
        ("new", new_deals(src, ranges, settings), NEW_SOURCES),
        ("resale", resale_deals(src, ranges), RESALE_SOURCES),
    ):
        name_of = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("source_rank"))
        part = frame.groupBy("city", name_of.alias("source")).agg(F.count("*").alias("days")).select(
            F.lit(market).alias("market"), "city", "source", "days"
        )
        out = part if out is None else out.unionByName(part)
    return out


def source_agreement(src: Sources, ranges: DateRanges = None, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """How far the second source is from the official one, per market and city, over the days that both report.

    ``deviation`` adds up absolute daily differences, so errors of opposite sign
    don't cancel, as a share of the official total (NULL if that is 0).
    """
    keys = ["city", "data_date"]
    out = None
    for market, value, official, second in (
        ("new", "deal_area", deals.primary_new_area(src, ranges, settings), deals.secondary_new_area(src, ranges, settings)),
        ("resale", "deal_units", deals.primary_resale_units(src, ranges), deals.secondary_resale_units(src, ranges)),
    ):
        a, b = (
            first_by_priority([df], keys, value).where(F.col(value).isNotNull()).select(*keys, F.col(value).alias(name))
            for df, name in ((official, "a"), (second, "b"))
        )
        part = a.join(b, keys).groupBy("city").agg(
            F.count("*").alias("shared_days"),
            F.sum("a").cast("double").alias("primary_total"),
            F.sum("b").cast("double").alias("secondary_total"),
            F.sum(F.abs(F.col("b") - F.col("a"))).cast("double").alias("difference"),
        )
        part = part.select(
            F.lit(market).alias("market"), "city", "shared_days", "primary_total", "secondary_total",
            F.when(F.col("primary_total") != 0, F.col("difference") / F.col("primary_total")).alias("deviation"),
        )
        out = part if out is None else out.unionByName(part)
    return out
