"""The monthly report: trends, four-month comparisons, inventory change and like-for-like YTD.

Report dates are month-ends. Monthly panels are zero-filled on non-working
days for opted-in cities and then filled from the third-party supplement.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodix.functions.numbers import growth
from periodix.plans import calendar as cal
from periodix.plans import common
from periodix.plans.panels import labelled_panels
from periodix.settings import DEFAULT_SETTINGS, ReportSettings
from periodix.sources.literal import literal_table
from periodix.sources.tables import Sources

DEFAULT_REPORT_DATE = date(2025, 6, 30)
MARKETS = ["new", "resale"]


def _dates(report_dates) -> list[date]:
    if isinstance(report_dates, (date, str)):
        report_dates = [report_dates]
    return [cal.check_monthly(d) for d in report_dates]


def compare(src: Sources, market: str, report_dates, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Four months by city, tier and total, with month-on-month and year-on-year growth."""
    return common.four_period_compare(
        src, market, _dates(report_dates), cal.monthly_compare_slots, settings, supplement=True
    )


def trend(src: Sources, market: str, report_dates, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Totals of the last six months: report_date, month_start, label, value."""
    return common.monthly_trend_frame(
        common.trend(src, market, _dates(report_dates), cal.monthly_trend_slots, settings, supplement=True)
    )


def inventory(src: Sources, report_dates, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Month-end inventory by city and total, with the area change on the previous month-end."""
    pairs = []
    for e in _dates(report_dates):
        d = cal.monthly_inventory_dates(e)
        pairs.append((e, d["current"], d["previous"]))
    return common.inventory_change(src, pairs, settings)


def panels(src: Sources, market: str, report_date=DEFAULT_REPORT_DATE, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    (e,) = _dates(report_date)
    return labelled_panels(src, market, cal.monthly_spans(e), settings, supplement=True)


def zero_day_stats(
    src: Sources, report_dates, settings: ReportSettings = DEFAULT_SETTINGS, panels: dict[str, DataFrame] | None = None
) -> DataFrame:
    return common.zero_day_stats(src, MARKETS, _dates(report_dates), cal.zero_day_slots, settings, panels)


def zero_day_failures(src: Sources, report_dates, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Cities with too many zero days: report_date, market, period, city, zero_days, days."""
    st = zero_day_stats(src, report_dates, settings)
    return st.where("fails").select(
        "report_date",
        "market",
        F.col("slot").alias("period"),
        "city",
        F.col("zero_days").cast("bigint").alias("zero_days"),
        F.col("days").cast("int").alias("days"),
    )


EXCLUSION_SETS = {"pop": ("month", "prev_month"), "yoy": ("month", "ly_month"), "ytd": ("ytd", "ly_ytd")}


def exclusion_sets(src: Sources, report_dates, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Cities failing either period of a comparison: report_date, comparison, market, city."""
    fails = zero_day_failures(src, report_dates, settings)
    # Each failing period lands in every comparison that uses it, in one pass
    # over the failures rather than one union branch (and one panel build) per set.
    sets_of = None
    for period in dict.fromkeys(p for periods in EXCLUSION_SETS.values() for p in periods):
        names = F.array(*[F.lit(name) for name, periods in EXCLUSION_SETS.items() if period in periods])
        cond = F.col("period") == period
        sets_of = F.when(cond, names) if sets_of is None else sets_of.when(cond, names)
    return fails.select(
        "report_date", F.explode(sets_of).alias("comparison"), "market", "city"
    ).distinct()


def ytd_like_for_like(
    src: Sources, report_dates, settings: ReportSettings = DEFAULT_SETTINGS, panels: dict[str, DataFrame] | None = None
) -> DataFrame:
    """YTD growth per market over cities kept in both years.

    A city failing the zero-day test in YTD or last year's YTD is dropped from
    both sums; ``excluded`` counts the dropped cities.
    """
    dates = _dates(report_dates)
    st = zero_day_stats(src, dates, settings, panels).where(F.col("slot").isin("ytd", "ly_ytd"))
    per_city = st.groupBy("report_date", "market", "city").agg(
        F.sum(F.when(F.col("slot") == "ytd", F.col("total"))).alias("cur"),
        F.sum(F.when(F.col("slot") == "ly_ytd", F.col("total"))).alias("ly"),
        F.bool_or("fails").alias("dropped"),
    )
    agg = per_city.groupBy("report_date", "market").agg(
        F.coalesce(F.sum(F.when(~F.col("dropped"), F.col("cur"))), F.lit(0)).alias("cur"),
        F.coalesce(F.sum(F.when(~F.col("dropped"), F.col("ly"))), F.lit(0)).alias("ly"),
        F.count_if("dropped").alias("excluded"),
    )
    keys = literal_table(src.spark, [(e, m) for e in dates for m in MARKETS], "report_date DATE, market STRING")
    full = keys.join(agg, ["report_date", "market"], "left")
    return full.select(
        "report_date",
        "market",
        F.coalesce(F.col("cur").cast("double"), F.lit(0.0)).alias("cur"),
        F.coalesce(F.col("ly").cast("double"), F.lit(0.0)).alias("ly"),
        growth(F.coalesce("cur", F.lit(0)), F.coalesce("ly", F.lit(0))).alias("yoy"),
        F.coalesce(F.col("excluded"), F.lit(0)).cast("bigint").alias("excluded"),
    )
