"""Numbering rows in order without gathering a whole group in one task."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodix.session import run_folder


def number_rows(df: DataFrame, groups: list[str], order: list[Column | str], name: str = "sort_key") -> DataFrame:
    """Add ``name``, numbering the rows of each group 1, 2, 3 and so on by ``order``.

    Rows are dealt out by ranges of (groups, order), so a large group is sorted
    by several tasks. A task's rows follow one another; how many rows of the
    group lie in the ranges before it is all that has to be added. The sorted
    rows are kept below the shared checkpoint folder, since the numbers belong to
    these ranges. ``df`` is read twice, first to choose the ranges, so it should
    come from stored rows. Groups must not be null; ties are numbered in any order.
    """
    spark = df.sparkSession
    path = os.path.join(run_folder(spark, "ordered-rows"), "rows")
    ranged = df.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
    ranged = ranged.withColumn("_place", F.monotonically_increasing_id())
    ranged.write.parquet(path)
    rows = spark.read.schema(ranged.schema).parquet(path).withColumn("_range", F.shiftright("_place", 33))
    runs = rows.groupBy(*groups, "_range").agg(F.min("_place").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    shifts = runs.select(*groups, "_range", (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("_shift"))
    numbered = rows.join(shifts, [*groups, "_range"])
    return numbered.select(*df.columns, (F.col("_place") + F.col("_shift")).cast("int").alias(name))
