"""Ingest of the raw deal tables: declared schema, validation, quarantine, partitioned write.

Valid official rows land in a table partitioned by ``data_date`` (so report
scans prune to the dates they need); rejected rows go to their own quarantine
table with the first rule they failed. Both come out of one pass: the
deduplication (a shuffle of the whole input) runs once and a ``status``
partition column sends each row to its table.
"""

from __future__ import annotations

import math
import os
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from periodix.sources.day_tasks import deal_by_day, rows_by_day, scans_in_tasks
from periodix.sources.deals import clean_city
from periodix.sources.tables import SCHEMAS, Sources

PROPERTY_TYPES = ("new_residential", "new_all", "resale_residential", "resale_all")
SEGMENTS = ("overall", "below_90sqm", "90_144sqm", "above_144sqm")
DATE_TYPES = ("day", "week", "month")
DIMENSION_TYPES = ("city", "plate")
FIGURES = ("deal_area", "deal_units", "inventory_units", "inventory_area")
# Order of rows inside an ingested day: the filter columns of the report scans first.
CLUSTER_COLUMNS = ("dimension_type", "date_type", "property_type", "segment", "city")

# Rows that one task compares when repeated rows are dropped; bounds its memory.
ROWS_PER_TASK = 200_000
# The same for tasks that also sort and write their rows, and so hold them twice.
ROWS_PER_WRITING_TASK = ROWS_PER_TASK // 2


def writing_tasks(sizes: dict[date | None, int]) -> int:
    return max(1, math.ceil(sum(sizes.values()) / ROWS_PER_WRITING_TASK))


def distinct_rows(df: DataFrame, sizes: dict[date | None, int] | None = None) -> DataFrame:
    """Each distinct row once, in as many tasks as the number of rows asks for.

    Rows are dealt out before they are compared, so neither a large input file
    nor a small number of shuffle partitions makes a task hold more of them.
    With ``sizes``, the rows of each ``data_date``, a task gets neighbouring days
    and can write them by day as they are.
    """
    if sizes is None:
        tasks = max(1, math.ceil(df.count() / ROWS_PER_TASK))
        return df.repartition(tasks, *df.columns).distinct()
    return deal_by_day(df, sizes, writing_tasks(sizes), df.columns).distinct().drop("task")


def _not_in(col: str, values: tuple[str, ...]) -> Column:
    return ~F.coalesce(F.col(col).isin(*values), F.lit(False))


def reject_reason() -> Column:
    """First failing rule of a primary row, NULL when the row is valid."""
    bad_category = (
        _not_in("property_type", PROPERTY_TYPES)
        | _not_in("segment", SEGMENTS)
        | _not_in("date_type", DATE_TYPES)
        | _not_in("dimension_type", DIMENSION_TYPES)
    )
    bad_district = ((F.col("dimension_type") == "plate") & F.col("district").isNull()) | (
        (F.col("dimension_type") == "city") & F.col("district").isNotNull()
    )
    negative = None
    for c in FIGURES:
        part = F.coalesce(F.col(c) < 0, F.lit(False))
        negative = part if negative is None else negative | part
    return (
        F.when(bad_category, F.lit("bad_category"))
        .when(bad_district, F.lit("bad_district"))
        .when(negative, F.lit("negative"))
    )


def flag_primary(src: Sources, sizes: dict[date | None, int] | None = None) -> DataFrame:
    """Every distinct primary row with its ``reject_reason``; ``sizes`` as in ``distinct_rows``."""
    return distinct_rows(src.primary_deals, sizes).withColumn("reject_reason", reject_reason())


def ingest_primary(src: Sources, out: str) -> dict[str, str]:
    """Write valid and rejected rows below ``out`` in one job; returns the root and both table paths.

    Layout: ``<root>/status=valid/data_date=.../`` and
    ``<root>/status=rejected/data_date=.../``; each status folder is a table of
    its own (a folder exists only when rows landed in it). Rows are moved once:
    the tasks that drop repeated rows hold neighbouring days and write them. A date
    holding a large share of the rows is split over many tasks instead of landing
    in one, and small dates are packed together. Inside a task the rows are sorted
    by day and then by the report filter columns, so the writer needs no extra sort
    and each file's row groups are narrow in those columns.
    """
    sizes = rows_by_day(src.primary_deals)
    flagged = flag_primary(src, sizes).withColumn(
        "status", F.when(F.col("reject_reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    )
    root = os.path.join(out, "primary")
    with scans_in_tasks(src.spark, writing_tasks(sizes)):
        (
            # rows sorted inside each day file by the columns reports filter on, so
            # Parquet row-group statistics let a city-level scan skip district rows
            flagged.sortWithinPartitions("status", "data_date", *CLUSTER_COLUMNS)
            .write.mode("overwrite")
            .partitionBy("status", "data_date")
            .parquet(root)
        )
    return {
        "root": root,
        "valid": os.path.join(root, "status=valid"),
        "rejected": os.path.join(root, "status=rejected"),
    }


PRIMARY_COLUMNS = (
    "city", "data_date", "property_type", "segment", "date_type", "dimension_type", "district",
    "deal_area", "deal_units", "inventory_units", "inventory_area", "loaded_at",
)


def read_ingested_primary(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Valid and quarantined rows read back as one table with ``reject_reason``."""
    cols = list(PRIMARY_COLUMNS) + ["reject_reason"]
    return spark.read.parquet(paths["root"]).select(*cols)


def ingested_sources(src: Sources, paths: dict[str, str]) -> Sources:
    """``src`` with primary_deals replaced by the ingested valid rows.

    The valid table is partitioned by ``data_date``, so the literal date bounds
    of every report scan become partition filters: a report reads the folders of
    its days only, not the whole history.
    """
    valid = src.spark.read.schema(SCHEMAS["primary_deals"]).parquet(paths["valid"])
    return src.with_tables(primary_deals=valid.select(*PRIMARY_COLUMNS))


def clean_secondary(src: Sources) -> DataFrame:
    """Distinct second-source rows with ``raw_city`` as given and ``city`` without trailing ASCII blanks."""
    s = distinct_rows(src.secondary_deals)
    return s.select(
        F.col("dimension_value").alias("raw_city"),
        clean_city("dimension_value").alias("city"),
        "data_date",
        "property_type",
        "segment",
        "date_type",
        "dimension_type",
        "deal_area",
        "deal_units",
        "loaded_at",
    )


def ingest_secondary(src: Sources, out: str) -> str:
    path = os.path.join(out, "secondary_clean")
    clean_secondary(src).write.mode("overwrite").parquet(path)
    return path
