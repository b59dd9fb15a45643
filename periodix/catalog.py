"""Ready-made jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the input tables
(one Parquet file per table) and returns a DataFrame. Defaults follow the
standard report run: weekly report date 2025-06-22, monthly 2025-06-30, and the
full 2024-2025 span for whole-span tables. Jobs that write tables put them in a
fresh folder below ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodix.operators.panel import date_spine as build_spine
from periodix.plans import audit, calendar as cal, calendar_tables, daily, history, insights, inventory, jobs, monthly, restatement
from periodix.plans import review, weekly
from periodix.plans.panels import WHOLE_SPAN, public_panel
from periodix.session import run_folder
from periodix.sources import config, deals, ingest
from periodix.sources.published import publish, read_report_table, read_report_tables
from periodix.sources.tables import Sources

WEEKLY_DATE = weekly.DEFAULT_REPORT_DATE
MONTHLY_DATE = monthly.DEFAULT_REPORT_DATE
BACKFILL_SUNDAYS = (date(2025, 1, 5), date(2025, 12, 28))
BACKFILL_MONTHS = (date(2025, 1, 31), date(2025, 12, 31))

FOUR_PERIOD = ["tier", "city", "p3", "p2", "p1", "p0", "pop", "yoy", "ly"]
MTD = ["tier", "cur", "prev", "ly", "pop", "yoy"]
INVENTORY = ["tier", "city", "inventory_units", "inventory_area", "pop"]
YTD = ["market", "cur", "ly", "yoy", "excluded"]


def _src(spark: SparkSession, root: str) -> Sources:
    return Sources(spark, root)


def _sundays() -> list[date]:
    return cal.sundays(*BACKFILL_SUNDAYS)


def _month_ends() -> list[date]:
    return cal.month_ends(*BACKFILL_MONTHS)


# --- daily figures and sources -------------------------------------------------------------------


def daily_new_deals(spark: SparkSession, root: str) -> DataFrame:
    return daily.daily_new_deals(_src(spark, root))


def daily_resale_deals(spark: SparkSession, root: str) -> DataFrame:
    return daily.daily_resale_deals(_src(spark, root))


def scan_revision_feed(spark: SparkSession, root: str) -> DataFrame:
    return deals.feed_daily_area(_src(spark, root)).select(
        "city", "data_date", F.col("deal_area").cast("double").alias("deal_area")
    )


def scan_new_primary(spark: SparkSession, root: str) -> DataFrame:
    """Official new-home area per city and day from the primary source, each distinct row once."""
    return _distinct_area(deals.primary_new_area(_src(spark, root)))


def scan_new_secondary(spark: SparkSession, root: str) -> DataFrame:
    """The same figures from the second source, city names cleaned before matching the config."""
    return _distinct_area(deals.secondary_new_area(_src(spark, root)))


def scan_project_summary(spark: SparkSession, root: str) -> DataFrame:
    """New-home area summed from projects for project-routed cities, as given (10,000 m²)."""
    return _distinct_area(deals.project_new_area(_src(spark, root)))


def scan_resale_primary(spark: SparkSession, root: str) -> DataFrame:
    """Resale units per city and day of configured (city, property type) pairs, primary source."""
    return deals.primary_resale_units(_src(spark, root)).distinct()


def scan_resale_secondary(spark: SparkSession, root: str) -> DataFrame:
    """Resale units from the second source, city names cleaned before matching the config."""
    return deals.secondary_resale_units(_src(spark, root)).distinct()


def window_latest_revision(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of every observation of the feed, all districts and types."""
    return deals.latest_revisions(_src(spark, root)).select(
        "district", "type", "data_time", "create_time", F.col("area").cast("double").alias("area")
    )


def _distinct_area(df: DataFrame) -> DataFrame:
    return df.select("city", "data_date", F.col("deal_area").cast("double").alias("deal_area")).distinct()


def scan_inventory_snapshot(spark: SparkSession, root: str, snapshot_date: date = date(2025, 6, 21)) -> DataFrame:
    return weekly.snapshot(_src(spark, root), snapshot_date)


def scan_supplement(spark: SparkSession, root: str) -> DataFrame:
    return deals.latest_supplement(_src(spark, root)).select(
        "market", "city", "data_date", F.col("value").cast("double").alias("value")
    )


def scan_config_tables(spark: SparkSession, root: str) -> DataFrame:
    return config.config_entries(_src(spark, root))


def filter_config_routes(spark: SparkSession, root: str) -> DataFrame:
    return config.new_routes(_src(spark, root)).select("city", "route", "zero_fill")


def holiday_calendar(spark: SparkSession, root: str, years: tuple[int, ...] = (2024, 2025)) -> DataFrame:
    h = _src(spark, root).holidays
    return h.where(F.year("holiday_date").isin(*years)).select("holiday_date").distinct()


def join_tier_lookup(spark: SparkSession, root: str) -> DataFrame:
    return config.tier_lookup(_src(spark, root))


def date_spine(spark: SparkSession, root: str, start: date = WHOLE_SPAN[0], end: date = WHOLE_SPAN[1]) -> DataFrame:
    cities = config.new_cities(_src(spark, root)).select("city")
    return build_spine(cities, [(start, end)])


# --- ingest ----------------------------------------------------------------------------------------


def ingest_primary_deals(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "ingest-primary")
    paths = ingest.ingest_primary(_src(spark, root), out)
    return ingest.read_ingested_primary(spark, paths)


def ingest_secondary_deals(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "ingest-secondary")
    return spark.read.parquet(ingest.ingest_secondary(_src(spark, root), out))


# --- calendar tables -------------------------------------------------------------------------------


def date_report_week(spark: SparkSession, root: str) -> DataFrame:
    return calendar_tables.report_weeks(_src(spark, root))


def date_same_weekday_ly(spark: SparkSession, root: str) -> DataFrame:
    return calendar_tables.same_weekday_ly(_src(spark, root))


def date_trailing_interval(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    return calendar_tables.trailing_intervals(_src(spark, root), n)


def date_mtd_ranges(spark: SparkSession, root: str) -> DataFrame:
    return calendar_tables.mtd_ranges(_src(spark, root))


def date_month_ranges(spark: SparkSession, root: str) -> DataFrame:
    return calendar_tables.month_ranges(_src(spark, root))


def date_scan_envelope(spark: SparkSession, root: str) -> DataFrame:
    return calendar_tables.scan_envelopes(_src(spark, root))


def date_recent_periods(spark: SparkSession, root: str) -> DataFrame:
    return calendar_tables.recent_periods(_src(spark, root))


def date_month_label(spark: SparkSession, root: str) -> DataFrame:
    return calendar_tables.month_labels(_src(spark, root))


def string_period_labels(spark: SparkSession, root: str) -> DataFrame:
    """Column headers of the comparison tables for every report date in the data."""
    return calendar_tables.period_headers(_src(spark, root))


def date_default_anchor(spark: SparkSession, root: str) -> DataFrame:
    return calendar_tables.default_anchors(_src(spark, root))


# --- panels and fills ------------------------------------------------------------------------------


def weekly_new_panel(spark: SparkSession, root: str, report_date: date = WEEKLY_DATE) -> DataFrame:
    return weekly.public_panels(_src(spark, root), "new", report_date)


def weekly_resale_panel(spark: SparkSession, root: str, report_date: date = WEEKLY_DATE) -> DataFrame:
    return weekly.public_panels(_src(spark, root), "resale", report_date)


def monthly_new_panel(spark: SparkSession, root: str, report_date: date = MONTHLY_DATE) -> DataFrame:
    return public_panel(monthly.panels(_src(spark, root), "new", report_date), "new")


def monthly_resale_panel(spark: SparkSession, root: str, report_date: date = MONTHLY_DATE) -> DataFrame:
    return public_panel(monthly.panels(_src(spark, root), "resale", report_date), "resale")


def fill_nonworking_zero(spark: SparkSession, root: str) -> DataFrame:
    return history.zero_filled_new(_src(spark, root))


def join_supplement_fill(spark: SparkSession, root: str) -> DataFrame:
    return history.filled_panels(_src(spark, root))


def auto_fill_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The filled panels of both markets, with the remaining gaps estimated from earlier weeks."""
    return history.estimated_gaps(history.filled_panels(_src(spark, root)))


def source_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How well the second source agrees with the official one, per market and city, over the whole span."""
    return daily.source_agreement(_src(spark, root))


def daily_source_coverage(spark: SparkSession, root: str) -> DataFrame:
    """City-days each source supplied after reconciliation, per market and city, over the whole span."""
    return daily.source_coverage(_src(spark, root))


def monthly_fill_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per market and month of the whole span: city-days reported, zero-filled, supplemented and missing."""
    return history.fill_summary(_src(spark, root))


def weekly_trend_history(spark: SparkSession, root: str) -> DataFrame:
    return history.weekly_history(_src(spark, root))


def monthly_trend_history(spark: SparkSession, root: str) -> DataFrame:
    return history.monthly_history(_src(spark, root))


# --- audit -----------------------------------------------------------------------------------------


def agg_missing_days(spark: SparkSession, root: str, report_date: date = WEEKLY_DATE) -> DataFrame:
    return audit.weekly_missing_days(_src(spark, root), report_date)


def except_missing_cities(spark: SparkSession, root: str, snapshot_date: date = date(2025, 6, 21)) -> DataFrame:
    return audit.missing_cities(_src(spark, root), [snapshot_date])


def completeness_audit_weekly(spark: SparkSession, root: str, report_date: date = WEEKLY_DATE) -> DataFrame:
    return audit.weekly_audit(_src(spark, root), report_date)


def completeness_audit_monthly(spark: SparkSession, root: str, report_date: date = MONTHLY_DATE) -> DataFrame:
    return audit.monthly_audit(_src(spark, root), report_date)


# --- weekly report tables --------------------------------------------------------------------------


def weekly_trend_new(spark: SparkSession, root: str, report_date: date = WEEKLY_DATE) -> DataFrame:
    return weekly.trend(_src(spark, root), "new", report_date).drop("report_date")


def weekly_trend_resale(spark: SparkSession, root: str, report_date: date = WEEKLY_DATE) -> DataFrame:
    return weekly.trend(_src(spark, root), "resale", report_date).drop("report_date")


def weekly_compare_new(spark: SparkSession, root: str, report_date: date = WEEKLY_DATE) -> DataFrame:
    return weekly.compare(_src(spark, root), "new", report_date).select(*FOUR_PERIOD)


def weekly_compare_resale(spark: SparkSession, root: str, report_date: date = WEEKLY_DATE) -> DataFrame:
    return weekly.compare(_src(spark, root), "resale", report_date).select(*FOUR_PERIOD)


def mtd_compare_new(spark: SparkSession, root: str, report_date: date = WEEKLY_DATE) -> DataFrame:
    return weekly.mtd(_src(spark, root), "new", report_date).select(*MTD)


def mtd_compare_resale(spark: SparkSession, root: str, report_date: date = WEEKLY_DATE) -> DataFrame:
    return weekly.mtd(_src(spark, root), "resale", report_date).select(*MTD)


def weekly_inventory_change(spark: SparkSession, root: str, report_date: date = WEEKLY_DATE) -> DataFrame:
    return weekly.inventory(_src(spark, root), report_date).select(*INVENTORY)


# --- monthly report tables -------------------------------------------------------------------------


def monthly_trend_new(spark: SparkSession, root: str, report_date: date = MONTHLY_DATE) -> DataFrame:
    return monthly.trend(_src(spark, root), "new", report_date).drop("report_date")


def monthly_trend_resale(spark: SparkSession, root: str, report_date: date = MONTHLY_DATE) -> DataFrame:
    return monthly.trend(_src(spark, root), "resale", report_date).drop("report_date")


def monthly_compare_new(spark: SparkSession, root: str, report_date: date = MONTHLY_DATE) -> DataFrame:
    return monthly.compare(_src(spark, root), "new", report_date).select(*FOUR_PERIOD)


def monthly_compare_resale(spark: SparkSession, root: str, report_date: date = MONTHLY_DATE) -> DataFrame:
    return monthly.compare(_src(spark, root), "resale", report_date).select(*FOUR_PERIOD)


def monthly_inventory_change(spark: SparkSession, root: str, report_date: date = MONTHLY_DATE) -> DataFrame:
    return monthly.inventory(_src(spark, root), report_date).select(*INVENTORY)


def ytd_like_for_like(spark: SparkSession, root: str, report_date: date = MONTHLY_DATE) -> DataFrame:
    return monthly.ytd_like_for_like(_src(spark, root), report_date).select(*YTD)


def agg_zero_day_having(spark: SparkSession, root: str, report_date: date = MONTHLY_DATE) -> DataFrame:
    return monthly.zero_day_failures(_src(spark, root), report_date).drop("report_date")


def union_exclusion_sets(spark: SparkSession, root: str, report_date: date = MONTHLY_DATE) -> DataFrame:
    return monthly.exclusion_sets(_src(spark, root), report_date).select("comparison", "market", "city")


# --- backfills: every report date of a year in one plan ------------------------------------------


def backfill_weekly_compare_new(spark: SparkSession, root: str) -> DataFrame:
    """Computed for every Sunday of 2025 at once and written partitioned by report_date."""
    df = weekly.compare(_src(spark, root), "new", _sundays())
    out = run_folder(spark, "backfill-weekly-compare-new")
    publish({"weekly_compare_new": df}, out, _sundays())
    return read_report_table(spark, out, "weekly_compare_new").select("report_date", *FOUR_PERIOD)


def backfill_weekly_compare_resale(spark: SparkSession, root: str) -> DataFrame:
    return weekly.compare(_src(spark, root), "resale", _sundays()).select("report_date", *FOUR_PERIOD)


def backfill_mtd_compare_new(spark: SparkSession, root: str) -> DataFrame:
    return weekly.mtd(_src(spark, root), "new", _sundays()).select("report_date", *MTD)


def backfill_mtd_compare_resale(spark: SparkSession, root: str) -> DataFrame:
    return weekly.mtd(_src(spark, root), "resale", _sundays()).select("report_date", *MTD)


def backfill_weekly_inventory_change(spark: SparkSession, root: str) -> DataFrame:
    return weekly.inventory(_src(spark, root), _sundays()).select("report_date", *INVENTORY)


def backfill_monthly_compare_new(spark: SparkSession, root: str) -> DataFrame:
    return monthly.compare(_src(spark, root), "new", _month_ends()).select("report_date", *FOUR_PERIOD)


def backfill_monthly_compare_resale(spark: SparkSession, root: str) -> DataFrame:
    return monthly.compare(_src(spark, root), "resale", _month_ends()).select("report_date", *FOUR_PERIOD)


def backfill_monthly_inventory_change(spark: SparkSession, root: str) -> DataFrame:
    return monthly.inventory(_src(spark, root), _month_ends()).select("report_date", *INVENTORY)


def backfill_ytd_like_for_like(spark: SparkSession, root: str) -> DataFrame:
    return monthly.ytd_like_for_like(_src(spark, root), _month_ends()).select("report_date", *YTD)


def backfill_completeness_audit(spark: SparkSession, root: str) -> DataFrame:
    """The weekly completeness audit for every Sunday of 2025, to track data gaps over time."""
    return audit.weekly_audit_history(_src(spark, root), _sundays())


# --- restatements, inventory and insights over many dates ------------------------------------------


def weekly_restatement(spark: SparkSession, root: str) -> DataFrame:
    """How far each weekly total of 2025, as known on the report morning, was changed later."""
    return restatement.weekly_restatement(_src(spark, root), _sundays())


def inventory_months_of_supply(spark: SparkSession, root: str) -> DataFrame:
    """Months needed to sell each city's new homes at its recent pace, for every month-end from June 2024."""
    return inventory.months_of_supply(_src(spark, root), cal.month_ends(date(2024, 6, 30), WHOLE_SPAN[1]))


def inventory_latest_known(spark: SparkSession, root: str) -> DataFrame:
    """Weekly inventory of the whole span, the latest earlier figure standing in for a missing Saturday."""
    return inventory.latest_known(_src(spark, root), cal.sundays(WHOLE_SPAN[0], WHOLE_SPAN[1]))


def suspicious_figures(spark: SparkSession, root: str) -> DataFrame:
    """Reported figures far from the city's usual level, to be checked before the report is made."""
    return insights.suspicious_figures(_src(spark, root))


def holiday_sales_compare(spark: SparkSession, root: str) -> DataFrame:
    """Sales during the public holidays of 2025 against last year's and the week before."""
    return insights.holiday_sales(_src(spark, root), 2025)


def monthly_size_mix(spark: SparkSession, root: str) -> DataFrame:
    """Monthly new-home deals by size band and tier, with shares and their change on last year."""
    return insights.monthly_size_mix(_src(spark, root))


# --- sinks and jobs --------------------------------------------------------------------------------


def sink_report_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish two report dates, publish the second again, and read both back."""
    src = _src(spark, root)
    out = run_folder(spark, "report-tables")
    for r in (date(2025, 6, 15), date(2025, 6, 22), date(2025, 6, 22)):
        publish({"weekly_compare_new": weekly.compare(src, "new", r)}, out, [r])
    return read_report_table(spark, out, "weekly_compare_new").select("report_date", *FOUR_PERIOD, "sort_key")


def sink_review_snapshot(spark: SparkSession, root: str, report_date: date = WEEKLY_DATE) -> DataFrame:
    """Save the six prepared tables twice (the second save overwrites) and count what was written."""
    src = _src(spark, root)
    folder = run_folder(spark, "review-snapshot")
    review.save_review_snapshot(src, report_date, folder)
    review.save_review_snapshot(src, report_date, folder)
    return review.saved_row_counts(spark, folder)


def sort_city_date(spark: SparkSession, root: str, report_date: date = WEEKLY_DATE) -> DataFrame:
    """The six tables saved for review, in the city and day order in which people check and edit them."""
    folder = run_folder(spark, "review-order")
    review.save_review_snapshot(_src(spark, root), report_date, folder)
    return review.saved_rows(spark, folder).select(
        "saved_table", "sort_key", "city", "data_date", F.col("deal_area").cast("double").alias("deal_area"), "deal_units",
        "inventory_units", F.col("inventory_area").cast("double").alias("inventory_area"),
    )


def weekly_report(spark: SparkSession, root: str, report_date: date = WEEKLY_DATE) -> DataFrame:
    return jobs.run_weekly_report(_src(spark, root), report_date, run_folder(spark, "weekly-report"))


def monthly_report(spark: SparkSession, root: str, report_date: date = MONTHLY_DATE) -> DataFrame:
    return jobs.run_monthly_report(_src(spark, root), report_date, run_folder(spark, "monthly-report"))


def weekly_report_sorted(spark: SparkSession, root: str, report_date: date = WEEKLY_DATE) -> DataFrame:
    """The seven weekly tables as readers see them: published, then read back with their row order."""
    out = run_folder(spark, "weekly-report-order")
    jobs.run_weekly_report(_src(spark, root), report_date, out)
    return read_report_tables(spark, out, jobs.WEEKLY_TABLES, report_date).select(
        "report_table", "sort_key", "week_start", "week_no", "label", "value", "tier", "city",
        "p3", "p2", "p1", "p0", "cur", "prev", "pop", "yoy", "ly", "inventory_units", "inventory_area",
    )
