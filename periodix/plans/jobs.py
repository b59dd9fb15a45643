"""The two report jobs: prepare, audit, save for review, then publish the result tables.

The prepared panels and snapshots are written once and every result table is
computed from the written copies. That shares the expensive part (scans,
reconciliation, spine, fills) across all tables, cuts the lineage before the
report stage, and lets a person correct the saved copies before rerunning
only the report stage. All tables of a report are published at the same moment.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodix.plans import audit, review
from periodix.settings import DEFAULT_SETTINGS, ReportSettings
from periodix.sources import published
from periodix.sources.config import invalid_entries
from periodix.sources.tables import Sources

WEEKLY_TABLES = (
    "weekly_trend_new",
    "weekly_trend_resale",
    "weekly_compare_new",
    "weekly_compare_resale",
    "mtd_compare_new",
    "mtd_compare_resale",
    "weekly_inventory_change",
)
MONTHLY_TABLES = (
    "monthly_trend_new",
    "monthly_trend_resale",
    "monthly_compare_new",
    "monthly_compare_resale",
    "monthly_inventory_change",
    "ytd_like_for_like",
)


def _run(src: Sources, report_date, out: str, settings: ReportSettings, review_folder: str | None, period: review.Period) -> DataFrame:
    weekly = period is review.WEEKLY
    day = period.check(report_date)
    folder = review_folder or os.path.join(out, "review" if weekly else "review_monthly", f"report_date={day.isoformat()}")
    if review_folder is None:
        review.save_review_snapshot(src, day, folder, settings, period)
    saved = review.load_review_snapshot(src.spark, folder, period)
    make_report = review.report_from_snapshot if weekly else review.monthly_report_from_snapshot
    tables = make_report(src, day, saved, settings)
    names = list(tables)
    if review_folder is None:
        # audit what was just saved, before anyone edits it, instead of reading the sources again
        find_gaps = audit.weekly_audit if weekly else audit.monthly_audit
        gaps = find_gaps(src, day, settings, panels=review.joined_panels(saved), snapshots=review.joined_snapshots(saved))
        tables["audit_weekly" if weekly else "audit_monthly"] = gaps.withColumn("report_date", F.lit(day))
    tables["unused_config"] = invalid_entries(src, settings).drop("valid").withColumn("report_date", F.lit(day))
    published.publish(tables, out, [day], settings)
    return published.row_counts(src.spark, out, day).where(F.col("table").isin(*names))


def run_weekly_report(
    src: Sources, report_date, out: str, settings: ReportSettings = DEFAULT_SETTINGS, review_folder: str | None = None
) -> DataFrame:
    """Weekly job. Saves the review snapshot and publishes the audit, unused config entries and the seven weekly tables below ``out``.

    Returns (table, report_date, row_count). When ``review_folder`` holds a
    corrected snapshot, the report is computed from it instead of a fresh one.
    """
    return _run(src, report_date, out, settings, review_folder, review.WEEKLY)


def run_monthly_report(
    src: Sources, report_date, out: str, settings: ReportSettings = DEFAULT_SETTINGS, review_folder: str | None = None
) -> DataFrame:
    """Monthly job: the same for the six monthly tables, with gaps also filled from the supplement."""
    return _run(src, report_date, out, settings, review_folder, review.MONTHLY)
