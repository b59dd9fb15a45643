"""Inventory views over many report dates: months of supply, and the latest known figures."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodix.functions.numbers import growth
from periodix.plans import calendar as cal
from periodix.plans.panels import market_panel
from periodix.settings import DEFAULT_SETTINGS, ReportSettings
from periodix.sources import deals
from periodix.sources.tables import Sources


def months_of_supply(
    src: Sources, month_ends: list[date], settings: ReportSettings = DEFAULT_SETTINGS, months: int = 6
) -> DataFrame:
    """(report_date, city, inventory_area, monthly_area, months_of_supply) for every month-end, with a TOTAL row each.

    The pace is the mean monthly area of the ``months`` up to the month-end, from
    the filled new-home panel. Days are first added up to months, so the rolling
    sums only see one row per city and month. The total divides sums, so large
    cities weigh more.
    """
    ends = sorted(map(cal.check_monthly, month_ends))
    first = cal.add_months(cal.first_of_month(ends[0]), 1 - months)
    panel = market_panel(src, "new", [(first, ends[-1])], settings, supplement=True)
    by_month = panel.groupBy("city", F.last_day("data_date").alias("report_date")).agg(F.sum("deal_area").alias("area"))
    number = F.year("report_date") * 12 + F.month("report_date")
    recent = Window.partitionBy("city").orderBy(number).rangeBetween(1 - months, 0)
    pace = by_month.select("city", "report_date", F.coalesce(F.sum("area").over(recent), F.lit(0)).alias("sold"))
    stock = deals.inventory_snapshots(src, ends, settings).where("inventory_area is not null")
    per_city = stock.withColumnRenamed("snapshot_date", "report_date").join(pace, ["city", "report_date"])
    rows = per_city.groupingSets([["report_date", "city"], ["report_date"]], "report_date", "city").agg(
        F.sum("inventory_area").cast("double").alias("inventory_area"),
        (F.sum("sold").cast("double") / months).alias("monthly_area"),
        F.grouping("city").alias("is_total"),
    )
    return rows.select(
        "report_date",
        F.when(F.col("is_total") == 1, F.lit(settings.total_city)).otherwise(F.col("city")).alias("city"),
        "inventory_area",
        "monthly_area",
        F.when(F.col("monthly_area") != 0, F.col("inventory_area") / F.col("monthly_area")).alias("months_of_supply"),
    )


def latest_known(src: Sources, report_dates: list[date], settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Weekly inventory per city and in total, a city's latest earlier figure standing in for a missing Saturday.

    Columns: report_date, city, snapshot_date, inventory_units, inventory_area,
    pop. Each figure holds until the city's next one, so it is repeated for the
    Saturdays in between instead of being looked up for each. ``report_dates``
    must be consecutive Sundays; pop compares with the week before.
    """
    dates = sorted(map(cal.check_weekly, report_dates))
    first, last = dates[0] - timedelta(days=1), dates[-1] - timedelta(days=1)
    known = deals.inventory_snapshots(src, None, settings).where(
        F.col("inventory_area").isNotNull() & (F.col("snapshot_date") <= F.lit(last))
    )
    following = F.lead("snapshot_date").over(Window.partitionBy("city").orderBy("snapshot_date"))
    begin = F.greatest(F.next_day(F.date_sub("snapshot_date", 1), "Sat"), F.lit(first))
    end = F.coalesce(F.date_sub(following, 1), F.lit(last))
    saturdays = F.when(begin <= end, F.sequence(begin, end, F.expr("interval 7 days")))
    rows = known.withColumn("saturdays", saturdays).select(
        F.explode("saturdays").alias("saturday"), "city", "snapshot_date", "inventory_units", "inventory_area"
    )
    totals = rows.groupBy("saturday").agg(
        F.lit(settings.total_city).alias("city"),
        F.lit(None).cast("date").alias("snapshot_date"),
        F.coalesce(F.sum("inventory_units"), F.lit(0)).alias("inventory_units"),
        F.sum("inventory_area").alias("inventory_area"),
    )
    before = F.lag("inventory_area").over(Window.partitionBy("city").orderBy("saturday"))
    return rows.unionByName(totals).select(
        F.date_add("saturday", 1).alias("report_date"),
        "city",
        "snapshot_date",
        F.col("inventory_units").cast("bigint").alias("inventory_units"),
        F.col("inventory_area").cast("double").alias("inventory_area"),
        growth("inventory_area", before).alias("pop"),
    )
