"""Report building blocks shared by the weekly and monthly reports.

Each function takes a list of report dates and computes all of them in one
plan, tagged by ``report_date``; a single report is the one-date case, so a
backfill over a year is the same job as today's report, not a loop of jobs.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodix.functions.dates import report_week_label, report_week_no, short_month_label
from periodix.functions.numbers import growth
from periodix.operators.compare import finish_four_period, finish_mtd, tier_rollup
from periodix.operators.slots import slot_stats, slot_sums
from periodix.plans.calendar import Slot, day_set, slot_days, slot_frame
from periodix.plans.panels import VALUE, market_panel
from periodix.settings import DEFAULT_SETTINGS, ReportSettings
from periodix.sources import config, deals
from periodix.sources.literal import literal_table
from periodix.sources.tables import Sources

SlotRule = Callable[[date], list[Slot]]


def _slots(dates: list[date], rule: SlotRule) -> list[Slot]:
    return [s for d in dates for s in rule(d)]


def _panel(src: Sources, market: str, slots: list[Slot], settings: ReportSettings, supplement: bool) -> DataFrame:
    return market_panel(src, market, day_set(slots), settings, supplement=supplement)


def four_period_compare(
    src: Sources,
    market: str,
    dates: list[date],
    rule: SlotRule,
    settings: ReportSettings = DEFAULT_SETTINGS,
    supplement: bool = False,
    panel: DataFrame | None = None,
) -> DataFrame:
    """Four periods p3..p0 and last year by city, tier and total, with pop and yoy.

    Columns: report_date, tier, city, p3, p2, p1, p0, pop, yoy, ly. ``panel``
    replaces the panel built from the sources, e.g. by a reviewed copy.
    """
    slots = _slots(dates, rule)
    value = VALUE[market]
    panel = panel if panel is not None else _panel(src, market, slots, settings, supplement)
    names = ["p3", "p2", "p1", "p0", "ly"]
    per_city = slot_sums(panel, slot_days(src.spark, slots, settings.broadcast_row_limit), ["city"], value, names)
    per_city = config.tier_of(per_city, src, settings)
    return finish_four_period(tier_rollup(per_city, names, settings))


def mtd_compare(
    src: Sources,
    market: str,
    dates: list[date],
    rule: SlotRule,
    settings: ReportSettings = DEFAULT_SETTINGS,
    panel: DataFrame | None = None,
) -> DataFrame:
    """Month-to-date by tier and total against last month and last year.

    Cities are first reduced to one row per (report date, city), so the
    subtotal aggregation only sees cities, never days.
    """
    slots = _slots(dates, rule)
    value = VALUE[market]
    panel = panel if panel is not None else _panel(src, market, slots, settings, False)
    names = ["cur", "prev", "ly"]
    per_city = slot_sums(panel, slot_days(src.spark, slots, settings.broadcast_row_limit), ["city"], value, names)
    per_city = config.tier_of(per_city, src, settings)
    return finish_mtd(tier_rollup(per_city, names, settings, with_cities=False))


def trend(
    src: Sources,
    market: str,
    dates: list[date],
    rule: SlotRule,
    settings: ReportSettings = DEFAULT_SETTINGS,
    supplement: bool = False,
    panel: DataFrame | None = None,
) -> DataFrame:
    """Total over all configured cities per slot: (report_date, period_start, value DOUBLE).

    Every slot of the calendar yields a row, 0 when it has no value.
    """
    slots = _slots(dates, rule)
    value = VALUE[market]
    panel = panel if panel is not None else _panel(src, market, slots, settings, supplement)
    days = slot_days(src.spark, slots, settings.broadcast_row_limit)
    sums = (
        panel.select("data_date", value)
        .join(days, "data_date")
        .groupBy("report_date", "slot")
        .agg(F.sum(value).alias("value"))
    )
    frame = slot_frame(src.spark, slots)
    return frame.join(sums, ["report_date", "slot"], "left").select(
        "report_date",
        F.col("start_date").alias("period_start"),
        F.coalesce(F.col("value"), F.lit(0)).cast("double").alias("value"),
    )


def weekly_trend_frame(df: DataFrame) -> DataFrame:
    return df.select(
        "report_date",
        F.col("period_start").alias("week_start"),
        report_week_no("period_start").cast("int").alias("week_no"),
        report_week_label("period_start").alias("label"),
        "value",
    )


def monthly_trend_frame(df: DataFrame) -> DataFrame:
    return df.select(
        "report_date",
        F.col("period_start").alias("month_start"),
        short_month_label("period_start").alias("label"),
        "value",
    )


def inventory_change(
    src: Sources,
    pairs: list[tuple[date, date, date]],
    settings: ReportSettings = DEFAULT_SETTINGS,
    snapshots: DataFrame | None = None,
) -> DataFrame:
    """Inventory by city and total with the area change on an earlier snapshot.

    ``pairs`` holds (report_date, current_snapshot, previous_snapshot). A city
    row exists for every city of the current snapshot; its pop compares with its
    own previous area (NULL if it was absent). The total sums each snapshot over
    its own cities -- not like for like, as the report has always shown it.
    """
    dates = sorted({d for _, c, p in pairs for d in (c, p)})
    snaps = snapshots if snapshots is not None else deals.inventory_snapshots(src, dates, settings)
    roles = literal_table(
        src.spark,
        [(r, "cur", c) for r, c, _ in pairs] + [(r, "prev", p) for r, _, p in pairs],
        "report_date DATE, role STRING, snapshot_date DATE",
    )
    joined = snaps.join(F.broadcast(roles), "snapshot_date")
    is_cur = F.col("role") == "cur"
    is_prev = F.col("role") == "prev"
    aggs = [
        F.max(is_cur.cast("int")).alias("in_cur"),
        F.sum(F.when(is_cur, F.col("inventory_units"))).alias("inventory_units"),
        F.sum(F.when(is_cur, F.col("inventory_area"))).alias("inventory_area"),
        F.sum(F.when(is_prev, F.col("inventory_area"))).alias("prev_area"),
    ]
    per_city = joined.groupBy("report_date", "city").agg(*aggs).where(F.col("in_cur") == 1)
    per_city = config.tier_of(per_city, src, settings)
    totals = joined.groupBy("report_date").agg(*aggs[1:])
    totals = roles.select("report_date").distinct().join(totals, "report_date", "left").select(
        "report_date",
        F.lit(settings.all_tier).alias("tier"),
        F.lit(settings.total_city).alias("city"),
        "inventory_units",
        "inventory_area",
        "prev_area",
    )
    rows = per_city.select("report_date", "tier", "city", "inventory_units", "inventory_area", "prev_area").unionByName(
        totals
    )
    return rows.select(
        "report_date",
        "tier",
        "city",
        F.col("inventory_units").cast("bigint").alias("inventory_units"),
        F.col("inventory_area").cast("double").alias("inventory_area"),
        growth("inventory_area", "prev_area").alias("pop"),
    )


def zero_day_stats(
    src: Sources,
    markets: list[str],
    dates: list[date],
    rule: SlotRule,
    settings: ReportSettings = DEFAULT_SETTINGS,
    panels: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Per (report_date, market, slot, city): total, zero_days, null_days, days, fails.

    A city fails a period when its zero days are strictly more than the
    configured fraction (a third) of the period's calendar days.
    """
    slots = _slots(dates, rule)
    days = slot_days(src.spark, slots, settings.broadcast_row_limit)
    out = None
    for market in markets:
        value = VALUE[market]
        panel = panels[market] if panels else _panel(src, market, slots, settings, True)
        st = slot_stats(panel, days, ["city"], value).withColumn("market", F.lit(market))
        out = st if out is None else out.unionByName(st)
    return out.withColumn(
        "fails", F.col("zero_days") * settings.zero_day_den > F.col("days") * settings.zero_day_num
    )
