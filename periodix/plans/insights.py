"""Views that help people judge the figures: outliers, holiday sales, and which home sizes sell."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodix.functions.dates import is_weekend
from periodix.functions.numbers import growth, rescale
from periodix.plans import calendar as cal
from periodix.plans.daily import new_deals, resale_deals
from periodix.plans.history import filled_panels
from periodix.plans.panels import VALUE
from periodix.settings import DEFAULT_SETTINGS, ReportSettings
from periodix.sources import config
from periodix.sources.tables import Sources

SIZE_SEGMENTS = ("below_90sqm", "90_144sqm", "above_144sqm")


def _median(ordered: Column) -> Column:
    """The median of a sorted array that is not empty: the middle value, or the mean of the middle two."""
    n = F.size(ordered)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def _usual(values: Column) -> Column:
    """One struct in an array: the median of ``values`` and the median distance from it.

    Each step hands its result to the next through an array of one element, so
    every figure's values are sorted twice, however often the results are used.
    """
    ordered = F.array(F.sort_array(values))
    middle = F.transform(ordered, lambda v: F.struct(v.alias("ordered"), _median(v).alias("expected")))
    far = F.transform(
        middle,
        lambda m: F.struct(
            m["expected"].alias("expected"),
            F.sort_array(F.transform(m["ordered"], lambda v: F.abs(v - m["expected"]))).alias("distances"),
        ),
    )
    return F.transform(far, lambda m: F.struct(m["expected"].alias("expected"), _median(m["distances"]).alias("spread")))


def suspicious_figures(
    src: Sources, settings: ReportSettings = DEFAULT_SETTINGS, days: int = 56, least: int = 4, factor: int = 8
) -> DataFrame:
    """Reported figures far from what the city usually has on such days.

    A figure is compared with those of the ``days`` before it that are also on
    working, or also on non-working, days: it is listed if it is more than ``factor``
    times their median distance away from their median. ``report_date`` is
    the first weekly report that uses it.
    """
    new = new_deals(src, None, settings).join(config.new_cities(src, settings), "city", "left_semi")
    resale = resale_deals(src).join(config.resale_cities(src), "city", "left_semi")
    figures = None
    for market, df in (("new", new), ("resale", resale)):
        part = df.select(F.lit(market).alias("market"), "city", "data_date", F.col(VALUE[market]).cast("double").alias("value"))
        figures = part if figures is None else figures.unionByName(part)
    holidays = src.holidays.select(F.col("holiday_date").alias("data_date"), F.lit(True).alias("holiday")).distinct()
    off = is_weekend("data_date") | F.coalesce("holiday", F.lit(False))
    figures = figures.where("value is not null").join(holidays, "data_date", "left").withColumn("off", off)
    earlier = Window.partitionBy("market", "city", "off").orderBy(F.unix_date("data_date")).rangeBetween(-days, -1)
    judged = figures.withColumn("usual", F.collect_list("value").over(earlier)).where(F.size("usual") >= least)
    judged = judged.select("market", "city", "data_date", "value", F.inline(_usual(F.col("usual"))))
    distance = F.round(F.abs(F.col("value") - F.col("expected")), 9)
    return judged.where((F.col("spread") > 0) & (distance > F.round(factor * F.col("spread"), 9))).select(
        "market",
        "city",
        "data_date",
        F.next_day("data_date", "Sun").alias("report_date"),
        "value",
        "expected",
        "spread",
        F.when(F.col("value") > F.col("expected"), "high").otherwise("low").alias("direction"),
    )


def holidays_of(src: Sources, years: list[int]) -> DataFrame:
    """(year, number, start, days): unbroken runs of holidays within a year, numbered by date."""
    dates = src.holidays.select("holiday_date", F.year("holiday_date").alias("year")).where(F.col("year").isin(*years)).distinct()
    # Dates of one run keep the same distance from their position in the year.
    position = F.row_number().over(Window.partitionBy("year").orderBy("holiday_date"))
    runs = dates.withColumn("run", F.date_sub("holiday_date", position)).groupBy("year", "run").agg(
        F.min("holiday_date").alias("start"), F.count("*").cast("int").alias("days")
    )
    number = F.row_number().over(Window.partitionBy("year").orderBy("start"))
    return runs.select("year", number.alias("number"), "start", "days")


def holiday_sales(src: Sources, year: int, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Sales during each public holiday of ``year`` by market and tier, against last year's and the week before.

    Holidays have no names, so last year's is the one at the same place in the
    year's order. Lengths differ, so growth compares sums per day.
    """
    this = holidays_of(src, [year]).select("number", F.col("start").alias("holiday_start"), "days")
    last = holidays_of(src, [year - 1]).select("number", F.col("start").alias("ly_start"), F.col("days").alias("ly_days"))
    pairs = this.join(last, "number", "left").drop("number")

    def span(name: str, start: Column, days: Column) -> Column:
        return F.when(start.isNotNull(), F.struct(F.lit(name).alias("part"), start.alias("start"), F.date_add(start, days - 1).alias("end")))

    start, ly_start = F.col("holiday_start"), F.col("ly_start")
    spans = F.array_compact(
        F.array(
            span("total", start, F.col("days")),
            span("before_total", F.date_sub(start, 7), F.lit(7)),
            span("ly_total", ly_start, F.col("ly_days")),
        )
    )
    days = pairs.select("holiday_start", F.explode(spans).alias("s"))
    days = days.select("holiday_start", "s.part", F.explode(F.sequence("s.start", "s.end")).alias("data_date"))
    figures = filled_panels(src, (date(year - 1, 1, 1), date(year, 12, 31)), settings)
    parts = ("total", "before_total", "ly_total")
    value = F.col("value").cast("decimal(24,6)")
    per_city = figures.join(days, "data_date").groupBy("holiday_start", "market", "city").agg(
        *[F.coalesce(F.sum(F.when(F.col("part") == p, value)), F.lit(0)).alias(p) for p in parts]
    )
    tiers = config.tier_of(per_city, src, settings).groupingSets(
        [["holiday_start", "market", "tier"], ["holiday_start", "market"]], "holiday_start", "market", "tier"
    )
    sums = tiers.agg(*[F.sum(p).cast("double").alias(p) for p in parts], F.grouping("tier").alias("every"))
    per_day = {"total": F.col("days"), "before_total": F.lit(7), "ly_total": F.col("ly_days")}
    pace = {p: F.col(p) / n for p, n in per_day.items()}
    return sums.join(pairs, "holiday_start").select(
        "holiday_start",
        "market",
        F.when(F.col("every") == 1, F.lit(settings.all_tier)).otherwise(F.col("tier")).alias("tier"),
        "days",
        "total",
        "before_total",
        "ly_start",
        "ly_days",
        F.when(ly_start.isNotNull(), F.col("ly_total")).alias("ly_total"),
        growth(pace["total"], pace["ly_total"]).alias("yoy"),
        growth(pace["total"], pace["before_total"]).alias("uplift"),
    )


def monthly_size_mix(src: Sources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Monthly new-home deals by size band and tier: units, area, the band's share of units and its change on last year."""
    property_type, _ = settings.new_routes["official_residential"]
    rows = src.primary_deals.where(
        (F.col("date_type") == "day")
        & (F.col("dimension_type") == "city")
        & (F.col("property_type") == property_type)
        & F.col("segment").isin(*SIZE_SEGMENTS)
    ).join(config.official_pairs(src, settings), ["city", "property_type"], "left_semi")
    # A present figure counts above a missing one, so the highest struct is the row that counts.
    best = F.struct(F.col("deal_area").isNotNull().alias("a"), "deal_area", F.col("deal_units").isNotNull().alias("u"), "deal_units")
    rows = rows.groupBy("city", "data_date", "segment").agg(F.max(best).alias("v"))
    per_city = rows.groupBy("city", F.trunc("data_date", "MM").alias("month_start"), "segment").agg(
        F.sum("v.deal_units").alias("deal_units"), F.sum("v.deal_area").alias("deal_area")
    )
    keys = ["month_start", "tier", "segment"]
    sums = config.tier_of(per_city, src, settings).groupingSets([keys, ["month_start", "segment"]], *keys).agg(
        F.coalesce(F.sum("deal_units"), F.lit(0)).alias("deal_units"),
        F.coalesce(rescale(F.sum("deal_area"), settings.area_scale), F.lit(0)).cast("double").alias("deal_area"),
        F.grouping("tier").alias("every"),
    )
    sums = sums.withColumn("tier", F.when(F.col("every") == 1, F.lit(settings.all_tier)).otherwise(F.col("tier")))
    units = F.sum("deal_units").over(Window.partitionBy("month_start", "tier"))
    shares = sums.withColumn("share", F.when(units != 0, F.col("deal_units") / units))
    number = F.year("month_start") * 12 + F.month("month_start")
    year_before = Window.partitionBy("tier", "segment").orderBy(number).rangeBetween(-12, -12)
    return shares.select(
        *keys, "deal_units", "deal_area", "share", (F.col("share") - F.max("share").over(year_before)).alias("share_change")
    )
