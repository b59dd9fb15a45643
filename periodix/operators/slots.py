"""Aggregate a daily panel over named date ranges of many report dates at once.

The ranges arrive as a slot-day table (report_date, slot, data_date): small,
of a size fixed by the calendar, and broadcast. Joining it to the panel on
``data_date`` and summing conditionally runs in one pass; the join feeds the
partial aggregation inside the same stage, so only per-(report date, key)
partial sums cross the shuffle -- never the expanded rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def slot_sums(panel: DataFrame, slot_days: DataFrame, keys: list[str], value: str, slots: list[str]) -> DataFrame:
    """Wide sums: one row per (report_date, *keys), one column per slot.

    Sums skip NULL; a slot without any non-NULL value gives 0.
    """
    joined = panel.select(*keys, "data_date", value).join(slot_days, "data_date")
    aggs = [F.coalesce(F.sum(F.when(F.col("slot") == s, F.col(value))), F.lit(0)).alias(s) for s in slots]
    return joined.groupBy("report_date", *keys).agg(*aggs)


def slot_stats(panel: DataFrame, slot_days: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Long statistics: one row per (report_date, slot, *keys) present in the panel.

    total (NULL skipped, 0 when none), zero_days (value exactly 0), null_days,
    and days (the slot's calendar length).
    """
    joined = panel.select(*keys, "data_date", value).join(slot_days, "data_date")
    v = F.col(value)
    return joined.groupBy("report_date", "slot", *keys).agg(
        F.coalesce(F.sum(v), F.lit(0)).alias("total"),
        F.count_if(v == 0).alias("zero_days"),
        F.count_if(v.isNull()).alias("null_days"),
        F.max("slot_days").alias("days"),
    )
