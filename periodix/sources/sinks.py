"""Writers for prepared tables, and concurrent submission of independent writes."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite one table at ``path`` (whole-table overwrite)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def store_together(frames: dict[str, DataFrame], folder: str, max_workers: int) -> DataFrame:
    """Write ``frames`` below ``folder`` side by side; returns all their rows, columns that one lacks being null."""
    paths = {name: f"{folder}/{name}" for name in frames}
    run_concurrently([lambda df=df, path=paths[name]: df.write.parquet(path) for name, df in frames.items()], max_workers)
    out = None
    for name, df in frames.items():
        part = df.sparkSession.read.schema(df.schema).parquet(paths[name])
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(saved_table, row_count) read back from each written table."""
    out = None
    for name, path in paths.items():
        part = spark.read.parquet(path).agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("saved_table"), "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out


def run_concurrently(actions: list[Callable[[], None]], max_workers: int) -> None:
    """Run independent Spark actions (table writes) from a small pool of driver threads.

    Spark schedules the jobs of several driver threads side by side, so a
    report's many small, independent writes share the executors instead of
    queueing one after another. Every action runs to its end; the first failure
    is raised afterwards.
    """
    if max_workers <= 1 or len(actions) <= 1:
        for action in actions:
            action()
        return
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        futures = [pool.submit(action) for action in actions]
        errors = [f.exception() for f in futures]
    for err in errors:
        if err is not None:
            raise err
