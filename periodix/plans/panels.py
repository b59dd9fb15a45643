"""Dense, filled city-by-day panels per market.

``market_panel`` is the single entry point used by every report: it builds the
spine over exactly the days a report needs, joins the reconciled daily figures,
and applies the fills in their fixed order -- zero on non-working days for
opted-in new-home cities first, then the third-party supplement (monthly only).
Because the zeros come first, they block the supplement and count as zero days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodix.operators.panel import date_spine, densify, fill_from, flag_missing, holidays_in, zero_fill_nonworking
from periodix.plans.calendar import Slot, merge_ranges, slot_days
from periodix.plans.daily import new_deals, resale_deals
from periodix.settings import DEFAULT_SETTINGS, ReportSettings
from periodix.sources import config, deals
from periodix.sources.tables import Sources

VALUE = {"new": "deal_area", "resale": "deal_units"}
WHOLE_SPAN = (date(2024, 1, 1), date(2025, 12, 31))


def market_panel(
    src: Sources,
    market: str,
    ranges: list[tuple[date, date]],
    settings: ReportSettings = DEFAULT_SETTINGS,
    zero_fill: bool = True,
    supplement: bool = False,
) -> DataFrame:
    """(city, data_date, value, source) for every configured city of ``market`` and every day of ``ranges``.

    ``value`` is ``deal_area`` (DECIMAL, 10,000 m²) for 'new' and ``deal_units``
    for 'resale'. ``source`` is 'reported', 'zero_fill', 'supplement', or NULL
    while the day is still missing.
    """
    ranges = merge_ranges(ranges)
    value = VALUE[market]
    if market == "new":
        cities = config.new_cities(src, settings)
        facts = new_deals(src, ranges, settings).drop("source_rank")
    elif market == "resale":
        cities = config.resale_cities(src).withColumn("zero_fill", F.lit(False))
        facts = resale_deals(src, ranges).drop("source_rank")
    else:
        raise ValueError(f"unknown market {market!r}")
    panel = densify(date_spine(cities, ranges), facts)
    panel = panel.withColumn("source", F.when(F.col(value).isNotNull(), F.lit("reported")))
    if zero_fill and market == "new":
        hol = holidays_in(src.holidays, ranges, settings.broadcast_row_limit)
        panel = zero_fill_nonworking(panel, value, hol, flag="zero_fill", filled="__zf")
        panel = panel.withColumn("source", F.when(F.col("__zf"), F.lit("zero_fill")).otherwise(F.col("source")))
        panel = panel.drop("__zf")
    if supplement:
        sup = deals.latest_supplement(src, ranges).where(F.col("market") == market)
        # Fallback entries may be fractions, also of units; they are taken as given.
        panel = panel.withColumn(value, F.col(value).cast("decimal(24,6)"))
        panel = fill_from(panel, sup, value, "value", ["city", "data_date"], "__sf")
        panel = panel.withColumn("source", F.when(F.col("__sf"), F.lit("supplement")).otherwise(F.col("source")))
        panel = panel.drop("__sf")
    return panel.select("city", "data_date", value, "source")


def labelled_panels(
    src: Sources,
    market: str,
    spans: list[Slot],
    settings: ReportSettings = DEFAULT_SETTINGS,
    supplement: bool = False,
    panel: DataFrame | None = None,
) -> DataFrame:
    """The panel over each named span, one row per (report_date, panel, city, day).

    All spans share one scan and one spine over the union of their days; the
    span labels are attached by a broadcast join on the day. ``panel`` replaces
    the panel built from the sources by one already prepared (and saved) over
    at least those days.
    """
    value = VALUE[market]
    if panel is None:
        ranges = merge_ranges([(x.start, x.end) for x in spans])
        panel = market_panel(src, market, ranges, settings, supplement=supplement)
    elif "source" not in panel.columns:
        panel = panel.withColumn("source", F.lit(None).cast("string"))
    labels = slot_days(src.spark, spans, settings.broadcast_row_limit)
    out = panel.join(labels, "data_date").select(
        "report_date",
        F.col("slot").alias("panel"),
        "city",
        "data_date",
        value,
        flag_missing(value).alias("is_missing"),
        "source",
    )
    return out


def public_panel(df: DataFrame, market: str) -> DataFrame:
    value = VALUE[market]
    cast = "bigint" if df.schema[value].dataType.simpleString() == "bigint" else "double"
    return df.select("panel", "city", "data_date", F.col(value).cast(cast).alias(value), "is_missing")
