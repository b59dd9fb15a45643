"""Whole-span panels and the weekly and monthly history built on them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodix.functions.dates import short_month_label, week_start
from periodix.plans.panels import VALUE, WHOLE_SPAN, market_panel
from periodix.settings import DEFAULT_SETTINGS, ReportSettings
from periodix.sources.tables import Sources

Span = tuple[date, date]


def zero_filled_new(src: Sources, span: Span = WHOLE_SPAN, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Routed new-home cities x every day of ``span``, zero-filled on non-working days.

    Columns: city, data_date, deal_area DOUBLE, filled (a zero was written).
    """
    p = market_panel(src, "new", [span], settings)
    return p.select(
        "city",
        "data_date",
        F.col("deal_area").cast("double").alias("deal_area"),
        (F.coalesce(F.col("source"), F.lit("")) == "zero_fill").alias("filled"),
    )


def filled_panels(src: Sources, span: Span = WHOLE_SPAN, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Both markets over ``span`` after zero-fill (new homes) and the supplement fill.

    Columns: market, city, data_date, value DOUBLE, source.
    """
    out = None
    for market, value in VALUE.items():
        p = market_panel(src, market, [span], settings, supplement=True).select(
            F.lit(market).alias("market"), "city", "data_date", F.col(value).cast("double").alias("value"), "source"
        )
        out = p if out is None else out.unionByName(p)
    return out


def weekly_history(src: Sources, span: Span = WHOLE_SPAN, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per market and Sunday-to-Saturday week overlapping ``span``: value and the days inside the span.

    New homes are zero-filled; there is no supplement fill in weekly figures.
    """
    out = None
    for market, value in VALUE.items():
        p = market_panel(src, market, [span], settings).select("data_date", F.col(value).alias("v"))
        out_m = p.groupBy(week_start("data_date").alias("week_start")).agg(F.sum("v").alias("value"))
        out_m = out_m.withColumn("market", F.lit(market))
        out = out_m if out is None else out.unionByName(out_m)
    grid = _grid(_weeks_frame(src, span), list(VALUE))
    return grid.join(out, ["market", "week_start"], "left").select(
        "market",
        "week_start",
        F.coalesce(F.col("value"), F.lit(0)).cast("double").alias("value"),
        "days",
    )


def _weeks_frame(src: Sources, span: Span) -> DataFrame:
    s, e = span
    return (
        src.spark.range(1)
        .select(F.explode(F.sequence(F.lit(s), F.lit(e))).alias("d"))
        .groupBy(week_start("d").alias("week_start"))
        .agg(F.count("*").cast("int").alias("days"))
    )


def _grid(weeks: DataFrame, markets: list[str]) -> DataFrame:
    """Every (market, week): the week table with a literal market array exploded, not a cross join."""
    return weeks.select(F.explode(F.array(*[F.lit(m) for m in markets])).alias("market"), "week_start", "days")


def monthly_history(src: Sources, span: Span = WHOLE_SPAN, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per market and calendar month of ``span``: the filled total and its 'yy-M' label."""
    p = filled_panels(src, span, settings)
    sums = p.groupBy("market", F.trunc("data_date", "MM").alias("month_start")).agg(
        F.sum(F.col("value").cast("decimal(24,6)")).alias("value")
    )
    s, e = span
    months = src.spark.range(1).select(
        F.explode(F.sequence(F.trunc(F.lit(s), "MM"), F.trunc(F.lit(e), "MM"), F.expr("interval 1 month"))).alias(
            "month_start"
        )
    )
    grid = months.select(F.explode(F.array(*[F.lit(m) for m in VALUE])).alias("market"), "month_start")
    return grid.join(sums, ["market", "month_start"], "left").select(
        "market",
        "month_start",
        short_month_label("month_start").alias("label"),
        F.coalesce(F.col("value").cast("double"), F.lit(0.0)).alias("value"),
    )


def fill_summary(src: Sources, span: Span = WHOLE_SPAN, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per market and month: city-days reported, zero-filled, filled from the supplement, and still missing.

    Tracks how much of the monthly figures comes from fills rather than
    reports, over the whole span, from one pass over the filled panels.
    """
    p = filled_panels(src, span, settings)
    source = F.col("source")
    return p.groupBy("market", F.trunc("data_date", "MM").alias("month_start")).agg(
        F.count_if(source == "reported").alias("reported"),
        F.count_if(source == "zero_fill").alias("zero_filled"),
        F.count_if(source == "supplement").alias("supplemented"),
        F.count_if(source.isNull()).alias("missing"),
    )


def estimated_gaps(filled: DataFrame) -> DataFrame:
    """Fill what is still missing by the mean of the same weekday in the four weeks before.

    ``filled`` has one row per market, city and day without missing days. Weeks
    without a value are left out of the mean; estimates never feed others.
    """
    by_day = Window.partitionBy("market", "city").orderBy("data_date")
    figure = F.col("value").cast("decimal(24,6)")
    earlier = F.array_compact(F.array(*[F.lag(figure, 7 * k).over(by_day) for k in (1, 2, 3, 4)]))
    total = "aggregate(earlier, cast(0 as decimal(28,6)), (a, x) -> cast(a + x as decimal(28,6)))"
    mean = F.expr(f"cast({total} as double) / nullif(size(earlier), 0)")
    rows = filled.withColumn("earlier", earlier).withColumn("mean", mean)
    estimated = F.col("value").isNull() & F.col("mean").isNotNull()
    return rows.select(
        "market",
        "city",
        "data_date",
        F.coalesce("value", "mean").alias("value"),
        F.when(estimated, F.lit("estimate")).otherwise(F.col("source")).alias("source"),
    )
