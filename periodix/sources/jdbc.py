"""Read a filtered, projected table from a relational database over JDBC.

The reader is partitioned on the date column, so a large source is read by
many tasks in parallel instead of one connection, and the date bounds and
constant filters are pushed into the database's WHERE clause by Spark. The
caller supplies the connection options (URL, driver, credentials); none are
kept here.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession


def scan_jdbc(
    spark: SparkSession,
    table: str,
    options: dict[str, str],
    columns: list[str],
    date_column: str,
    start: date,
    end: date,
    num_partitions: int = 64,
    where: Column | None = None,
) -> DataFrame:
    """Rows of ``table`` with ``date_column`` in [start, end], projected to ``columns``.

    Spark splits [start, end] into ``num_partitions`` strides on ``date_column``;
    ``where`` holds further predicates, which Spark pushes down when it can.
    """
    reader = (
        spark.read.format("jdbc")
        .options(**options)
        .option("dbtable", table)
        .option("partitionColumn", date_column)
        .option("lowerBound", start.isoformat())
        .option("upperBound", end.isoformat())
        .option("numPartitions", str(num_partitions))
    )
    df = reader.load()
    df = df.where((df[date_column] >= start) & (df[date_column] <= end))
    if where is not None:
        df = df.where(where)
    return df.select(*columns)
