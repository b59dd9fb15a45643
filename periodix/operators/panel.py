"""Dense (entity x day) panels: spine, densify, and the two gap fills.

A panel holds one row per configured city and day. A gap -- no row, or a NULL
value -- stays NULL unless a fill applies, so "not reported" is never confused
with zero.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodix.functions.dates import is_weekend


def days_array(ranges: list[tuple[date, date]]):
    """Array column of every day of the given (disjoint, inclusive) ranges."""
    parts = [F.sequence(F.lit(s), F.lit(e)) for s, e in ranges if s <= e]
    if not parts:
        return F.array().cast("array<date>")
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def date_spine(cities: DataFrame, ranges: list[tuple[date, date]]) -> DataFrame:
    """Every row of ``cities`` (distinct on all its columns) paired with every day of ``ranges``.

    The days are generated on the executors by ``explode(sequence)``, per city row.
    The few city rows are dealt out over all cores first, since each becomes as
    many rows as there are days.
    """
    tasks = max(2, cities.sparkSession.sparkContext.defaultParallelism)
    return cities.repartition(tasks, *cities.columns).distinct().select("*", F.explode(days_array(ranges)).alias("data_date"))


def densify(spine: DataFrame, facts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Spine left join facts: gaps appear as NULL, unconfigured entities drop out."""
    return spine.join(facts, keys or ["city", "data_date"], "left")


def holidays_in(holidays: DataFrame, ranges: list[tuple[date, date]] | None, limit: int) -> DataFrame:
    """Distinct holiday dates inside ``ranges``; broadcast when the ranges bound it below ``limit``.

    Holiday dates are unique days, so their count can never exceed the number of
    days in the ranges.
    """
    from periodix.sources.deals import in_ranges

    h = holidays.where(in_ranges("holiday_date", ranges)).select("holiday_date").distinct()
    n_days = sum((e - s).days + 1 for s, e in ranges) if ranges is not None else None
    return F.broadcast(h) if n_days is not None and n_days <= limit else h


def zero_fill_nonworking(
    panel: DataFrame, value: str, holidays: DataFrame, flag: str = "zero_fill", filled: str = "filled"
) -> DataFrame:
    """For rows whose ``flag`` is true, a NULL ``value`` becomes 0 on Saturdays, Sundays and holidays.

    Make-up working days are not considered; other gaps and all non-NULL values
    are unchanged. ``filled`` marks the rows that received a zero.
    """
    hol = holidays.select(F.col("holiday_date").alias("__hd"))
    joined = panel.join(hol, F.col("data_date") == F.col("__hd"), "left")
    nonworking = is_weekend("data_date") | F.col("__hd").isNotNull()
    do_fill = F.col(value).isNull() & F.coalesce(F.col(flag), F.lit(False)) & nonworking
    return joined.withColumn(filled, do_fill).withColumn(
        value, F.when(F.col(filled), F.lit(0).cast(panel.schema[value].dataType)).otherwise(F.col(value))
    ).drop("__hd")


def fill_from(panel: DataFrame, fallback: DataFrame, value: str, fallback_value: str, keys: list[str], filled: str) -> DataFrame:
    """A NULL ``value`` -- never a zero -- takes ``fallback_value`` of the same key, if any."""
    fb = fallback.select(*keys, F.col(fallback_value).alias("__fb"))
    joined = panel.join(fb, keys, "left")
    take = F.col(value).isNull() & F.col("__fb").isNotNull()
    return joined.withColumn(filled, take).withColumn(
        value, F.when(take, F.col("__fb").cast(panel.schema[value].dataType)).otherwise(F.col(value))
    ).drop("__fb")


def flag_missing(value: str) -> F.Column:
    """1 when the value is NULL, else 0."""
    return F.col(value).isNull().cast("int")
