"""How much published weekly figures change afterwards, through late and revised source rows."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodix.functions.numbers import growth
from periodix.plans import calendar as cal
from periodix.plans.panels import VALUE, market_panel
from periodix.settings import DEFAULT_SETTINGS, ReportSettings
from periodix.sources.tables import Sources

#: Hour of the report morning at which the figures are taken.
REPORT_HOUR = 8


def known_on_report_morning(src: Sources, hour: int = REPORT_HOUR) -> Sources:
    """``src`` as it was when each day was first reported: without the rows that were loaded later.

    A day is reported on the Sunday after it, so the time up to which its rows
    count follows from the day itself. That makes it a plain filter, and any number of
    report dates needs one pass. Project figures carry no load time and always count.
    """

    def in_time(loaded: str, day: Column) -> Column:
        morning = F.next_day(day, "Sun").cast("timestamp_ntz") + F.expr(f"interval {hour} hours")
        return F.col(loaded) <= morning

    return src.with_tables(
        primary_deals=src.primary_deals.where(in_time("loaded_at", F.col("data_date"))),
        secondary_deals=src.secondary_deals.where(in_time("loaded_at", F.col("data_date"))),
        revision_feed=src.revision_feed.where(in_time("create_time", F.to_date("data_time"))),
    )


def weekly_restatement(src: Sources, report_dates: list[date], settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """(report_date, market, published, restated, revision, changed_days) of each report's last week.

    Sources are reconciled and gaps filled anew from the rows known at the time,
    so an early fallback figure may have stood in for a late official one.
    """
    weeks = [cal.Slot(r, "week", r - timedelta(days=7), r - timedelta(days=1)) for r in map(cal.check_weekly, report_dates)]
    ranges, known = cal.day_set(weeks), known_on_report_morning(src)
    days = cal.slot_days(src.spark, weeks, settings.broadcast_row_limit)
    out = None
    for market, value in VALUE.items():
        now, then = (
            market_panel(source, market, ranges, settings).select("city", "data_date", F.col(value).alias(name))
            for source, name in ((src, "now"), (known, "then"))
        )
        sums = now.join(then, ["city", "data_date"]).join(days, "data_date").groupBy("report_date").agg(
            F.sum("then").alias("published"),
            F.sum("now").alias("restated"),
            F.count_if(~F.col("now").eqNullSafe(F.col("then"))).alias("changed_days"),
        )
        frame = cal.slot_frame(src.spark, weeks).select("report_date", F.lit(market).alias("market"))
        part = frame.join(sums, "report_date", "left")
        out = part if out is None else out.unionByName(part)
    total = {c: F.coalesce(F.col(c), F.lit(0)).cast("double") for c in ("published", "restated")}
    return out.select(
        "report_date",
        "market",
        *[c.alias(name) for name, c in total.items()],
        F.round(growth(total["restated"], total["published"]), 4).alias("revision"),
        F.coalesce("changed_days", F.lit(0)).cast("bigint").alias("changed_days"),
    )
