"""The weekly report: trends, four-week comparisons, month-to-date and inventory change.

Report dates are Sundays; the report covers the Sunday-to-Saturday week that
ends the day before. Every function accepts one report date or many; many are
computed together in one plan and tagged with ``report_date``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodix.plans import calendar as cal
from periodix.plans import common
from periodix.plans.panels import labelled_panels, public_panel
from periodix.settings import DEFAULT_SETTINGS, ReportSettings
from periodix.sources import deals
from periodix.sources.tables import Sources

DEFAULT_REPORT_DATE = date(2025, 6, 22)


def _dates(report_dates) -> list[date]:
    if isinstance(report_dates, (date, str)):
        report_dates = [report_dates]
    return [cal.check_weekly(d) for d in report_dates]


def compare(src: Sources, market: str, report_dates, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Four report weeks by city, tier and total, with week-on-week and year-on-year growth."""
    return common.four_period_compare(src, market, _dates(report_dates), cal.weekly_compare_slots, settings)


def mtd(src: Sources, market: str, report_dates, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Month-to-date by tier and total against the same days last month and last year."""
    return common.mtd_compare(src, market, _dates(report_dates), cal.mtd_slots, settings)


def trend(src: Sources, market: str, report_dates, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Totals of the last eight report weeks: report_date, week_start, week_no, label, value."""
    return common.weekly_trend_frame(
        common.trend(src, market, _dates(report_dates), cal.weekly_trend_slots, settings)
    )


def inventory(src: Sources, report_dates, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Saturday inventory by city and total, with the area change on the Saturday before."""
    pairs = []
    for r in _dates(report_dates):
        d = cal.weekly_inventory_dates(r)
        pairs.append((r, d["current"], d["previous"]))
    return common.inventory_change(src, pairs, settings)


def panels(src: Sources, market: str, report_date=DEFAULT_REPORT_DATE, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Current and last-year dense panels of one weekly report (panel 'current' / 'ly')."""
    (r,) = _dates(report_date)
    return labelled_panels(src, market, cal.weekly_spans(r), settings)


def public_panels(src: Sources, market: str, report_date=DEFAULT_REPORT_DATE, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    return public_panel(panels(src, market, report_date, settings), market)



def snapshot(src: Sources, snapshot_date: date, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """(city, snapshot_date, inventory_units, inventory_area DOUBLE) on exactly one date."""
    return deals.inventory_snapshots(src, [cal.as_date(snapshot_date)], settings).select(
        "city",
        "snapshot_date",
        "inventory_units",
        F.col("inventory_area").cast("double").alias("inventory_area"),
    )
