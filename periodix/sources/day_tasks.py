"""Deals the rows of a table out to tasks by day, so that each task holds a bounded number of rows.

The rows of each day are counted first, which reads one column. With the days in
order, every task then takes the next rows up to its share: small days are packed
together and a large day is spread over several tasks. Hashing the days instead would
fill some tasks with several times the rows of others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodix.sources.literal import literal_table

SCAN_TASKS = "spark.sql.files.minPartitionNum"


def rows_by_day(rows: DataFrame) -> dict[date | None, int]:
    """Number of rows of each ``data_date``; days are bounded by the calendar."""
    return {r["data_date"]: r["n"] for r in rows.groupBy("data_date").agg(F.count("*").alias("n")).collect()}


def deal_by_day(rows: DataFrame, sizes: dict[date | None, int], tasks: int, key: Sequence[str]) -> DataFrame:
    """``rows`` with their ``task``, moved to it; ``sizes`` has the rows of each day.

    Rows with the same ``key`` and day meet in one task, so grouping by ``task`` and
    the key moves no row again.
    """
    share = max(1, math.ceil(sum(sizes.values()) / tasks))
    days, before = [], 0
    for day in sorted(sizes, key=lambda d: d or date.min):
        days.append((day, before, sizes[day]))
        before += sizes[day]
    table = literal_table(rows.sparkSession, days, "task_day DATE, rows_before BIGINT, day_rows BIGINT")
    placed = rows.join(F.broadcast(table), F.col("data_date").eqNullSafe(F.col("task_day")))
    place = F.col("rows_before") + F.pmod(F.xxhash64(*key), "day_rows")
    dealt = placed.withColumn("task", F.floor(place / share).cast("int")).drop("task_day", "rows_before", "day_rows")
    return dealt.repartitionById(tasks, "task")


@contextmanager
def scans_in_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Files that a job inside reads are split for ``tasks`` tasks, where their row groups allow it.

    A task that deals rows out holds all it has read. Split by size alone, well
    compressed files give it more rows than fit in its memory.
    """
    before = spark.conf.get(SCAN_TASKS, None)
    spark.conf.set(SCAN_TASKS, str(max(tasks, int(before or 1))))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SCAN_TASKS)
        else:
            spark.conf.set(SCAN_TASKS, before)
