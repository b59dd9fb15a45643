"""Review step between preparing a report and writing it.

The six prepared tables (current and last-year panels per market, current and
previous inventory snapshots) are saved after the fills and before tiers are
attached, in the city and day order in which people check them. A person may edit, add or
delete rows in the saved copies; the report is then computed from the saved
tables, so every change reaches it. The fills are not rerun on reload.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from periodix.operators.ordering import number_rows
from periodix.plans import calendar as cal
from periodix.plans import common, monthly
from periodix.plans.panels import VALUE, labelled_panels
from periodix.session import run_folder
from periodix.settings import DEFAULT_SETTINGS, ReportSettings
from periodix.sources import deals
from periodix.sources.sinks import row_counts, run_concurrently, store_together, write_table
from periodix.sources.tables import Sources

TABLES = ("new_current", "new_ly", "resale_current", "resale_ly", "inventory_current", "inventory_previous")


@dataclass(frozen=True)
class Period:
    """What differs between the weekly and the monthly report while it is prepared."""

    check: Callable[[date | str], date]
    spans: Callable[[date], list[cal.Slot]]
    inventory_dates: Callable[[date], dict[str, date]]
    supplement: bool
    # Fallback entries may be fractions of a unit.
    units: str


WEEKLY = Period(cal.check_weekly, cal.weekly_spans, cal.weekly_inventory_dates, False, "BIGINT")
MONTHLY = Period(cal.check_monthly, cal.monthly_spans, cal.monthly_inventory_dates, True, "DECIMAL(24,6)")


def table_schema(name: str, period: Period = WEEKLY) -> StructType:
    """The columns that a saved table must have, however it was edited."""
    if name.startswith("inventory"):
        return StructType.fromDDL("city STRING, snapshot_date DATE, inventory_units BIGINT, inventory_area DECIMAL(20,2)")
    value = "deal_area DECIMAL(24,6)" if name.startswith("new") else f"deal_units {period.units}"
    return StructType.fromDDL(f"city STRING, data_date DATE, {value}, is_missing INT")


def prepared_rows(
    src: Sources, report_date: date, settings: ReportSettings = DEFAULT_SETTINGS, period: Period = WEEKLY
) -> dict[str, DataFrame]:
    """The rows of the six tables, told apart by ``saved_table``, in one frame per market and one for inventory.

    A snapshot's date is its ``data_date``.
    """
    out = {}
    for market, value in VALUE.items():
        panel = labelled_panels(src, market, period.spans(report_date), settings, supplement=period.supplement)
        saved_table = F.concat(F.lit(f"{market}_"), "panel").alias("saved_table")
        out[market] = panel.select(saved_table, "city", "data_date", value, "is_missing")
    dates = period.inventory_dates(report_date)
    role = None
    for name, day in dates.items():
        is_day = F.col("snapshot_date") == F.lit(day)
        role = F.when(is_day, f"inventory_{name}") if role is None else role.when(is_day, f"inventory_{name}")
    snapshots = deals.inventory_snapshots(src, list(dates.values()), settings).withColumn("saved_table", role)
    return out | {"inventory": snapshots.withColumnRenamed("snapshot_date", "data_date")}


def save_review_snapshot(
    src: Sources, report_date, folder: str, settings: ReportSettings = DEFAULT_SETTINGS, period: Period = WEEKLY
) -> dict[str, str]:
    """Write the six prepared tables below ``folder``, overwriting an earlier save; returns their paths.

    Each market's panel and the snapshots are prepared once, and all rows sorted together. ``sort_key`` numbers each
    table's rows by city and day. With ``share_report_scans`` the deal tables are
    read once for all of them, cut to the report's days.
    """
    r = period.check(report_date)
    ranges = cal.merge_ranges([(x.start, x.end) for x in period.spans(r)])
    scoped, kept = deals.report_scope(src, ranges, list(period.inventory_dates(r).values()), settings.share_report_scans)
    try:
        prepared = prepared_rows(scoped, r, settings, period)
        rows = store_together(prepared, run_folder(src.spark, "prepared-tables"), settings.concurrent_writes)
    finally:
        for df in kept:
            df.unpersist()
    rows = number_rows(rows, ["saved_table"], ["city", "data_date"])
    paths = {name: os.path.join(folder, name) for name in TABLES}
    writes = []
    for name, path in paths.items():
        table = rows.where(F.col("saved_table") == name)
        if name.startswith("inventory"):
            table = table.withColumnRenamed("data_date", "snapshot_date")
        table = table.select(*table_schema(name, period).names, "sort_key")
        writes.append(lambda table=table, path=path: write_table(table, path))
    run_concurrently(writes, settings.concurrent_writes)
    return paths


def saved_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return row_counts(spark, {name: os.path.join(folder, name) for name in TABLES})


def saved_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the six saved tables with their ``sort_key``, as ``prepared_rows`` returns them."""
    out = None
    for name in TABLES:
        table = spark.read.parquet(os.path.join(folder, name)).withColumn("saved_table", F.lit(name))
        table = table.withColumnRenamed("snapshot_date", "data_date")
        out = table if out is None else out.unionByName(table, allowMissingColumns=True)
    return out


def load_review_snapshot(spark: SparkSession, folder: str, period: Period = WEEKLY) -> dict[str, DataFrame]:
    """Read the six saved (possibly edited) tables, cast to their declared columns.

    An edit may widen a column's type, but not drop a column.
    """
    out = {}
    for name in TABLES:
        table, schema = spark.read.parquet(os.path.join(folder, name)), table_schema(name, period)
        missing = [c for c in schema.names if c not in table.columns]
        if missing:
            raise ValueError(f"saved table {name} lacks columns {missing}")
        out[name] = table.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
    return out


def joined_panels(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Both panels of each market below each other; their days do not overlap."""
    return {m: tables[f"{m}_current"].unionByName(tables[f"{m}_ly"]) for m in VALUE}


def joined_snapshots(tables: dict[str, DataFrame]) -> DataFrame:
    return tables["inventory_current"].unionByName(tables["inventory_previous"])


def report_from_snapshot(
    src: Sources, report_date, tables: dict[str, DataFrame], settings: ReportSettings = DEFAULT_SETTINGS
) -> dict[str, DataFrame]:
    """The seven weekly tables computed from saved tables instead of the sources.

    Only the config (tiers) is read from ``src``; all figures come from ``tables``.
    """
    r = cal.check_weekly(report_date)
    out = {}
    panels, inv = joined_panels(tables), cal.weekly_inventory_dates(r)
    for market, panel in panels.items():
        trend = common.trend(src, market, [r], cal.weekly_trend_slots, settings, panel=panel)
        out[f"weekly_trend_{market}"] = common.weekly_trend_frame(trend)
        out[f"weekly_compare_{market}"] = common.four_period_compare(
            src, market, [r], cal.weekly_compare_slots, settings, panel=panel
        )
        out[f"mtd_compare_{market}"] = common.mtd_compare(src, market, [r], cal.mtd_slots, settings, panel=panel)
    out["weekly_inventory_change"] = common.inventory_change(
        src, [(r, inv["current"], inv["previous"])], settings, snapshots=joined_snapshots(tables)
    )
    return out


def monthly_report_from_snapshot(
    src: Sources, report_date, tables: dict[str, DataFrame], settings: ReportSettings = DEFAULT_SETTINGS
) -> dict[str, DataFrame]:
    """The six monthly tables computed from saved tables; only tiers are read from ``src``."""
    e = cal.check_monthly(report_date)
    out = {}
    panels, inv = joined_panels(tables), cal.monthly_inventory_dates(e)
    for market, panel in panels.items():
        trend = common.trend(src, market, [e], cal.monthly_trend_slots, settings, panel=panel)
        out[f"monthly_trend_{market}"] = common.monthly_trend_frame(trend)
        out[f"monthly_compare_{market}"] = common.four_period_compare(
            src, market, [e], cal.monthly_compare_slots, settings, panel=panel
        )
    out["monthly_inventory_change"] = common.inventory_change(
        src, [(e, inv["current"], inv["previous"])], settings, snapshots=joined_snapshots(tables)
    )
    out["ytd_like_for_like"] = monthly.ytd_like_for_like(src, e, settings, panels=panels)
    return out
