"""Keep the official figures table current while rows load, late and revised ones included.

Each micro-batch is merged with what the table holds for the days it touches,
and these days are written to a folder of their own. Only then does a small
list say that they are found there from now on. No file that readers use is
ever overwritten, so a stop at any point leaves the table as it was before or
after the batch, and a replayed batch is done again or, if already listed, left
out. A batch costs what it changes, not the size of the table. Within a key the
row with the newest ``loaded_at`` wins; at equal ``loaded_at`` the higher
``deal_area`` wins, NULL last. Folders that newer batches have replaced can be
removed at any quiet time.

Rows are dealt out once, by day and for large days by part of a day. Each task then
both finds the latest rows and writes them, so a merge moves and sorts every row
a single time.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from periodix.sources.literal import literal_table
from periodix.sources.tables import SCHEMAS

KEY = ["city", "data_date", "property_type", "segment", "date_type", "dimension_type", "district"]
VALUES = ["deal_area", "deal_units", "inventory_units", "inventory_area", "loaded_at"]
COLUMNS = KEY[:6] + ["district"] + VALUES[:4] + ["loaded_at"]

# Rows of one day that a task merges and writes to one file; larger days are split.
ROWS_PER_FILE = 200_000


def latest_per_key(rows: DataFrame, dealt_by: tuple[str, ...] = ()) -> DataFrame:
    """One row per key (district compared NULL-safe, as grouping does): the latest loaded row.

    ``dealt_by`` names columns that follow from the key and by which the rows are
    already dealt out; they are then not moved again. Rows are sorted by day and a
    hash of the key before the key itself, since numbers compare faster than text.
    """
    order = F.struct(
        F.col("loaded_at").alias("loaded_at"),
        F.col("deal_area").isNotNull().alias("has_area"),
        F.col("deal_area").alias("deal_area"),
        F.col("deal_units").alias("deal_units"),
        F.col("inventory_units").alias("inventory_units"),
        F.col("inventory_area").alias("inventory_area"),
    )
    key_hash = F.xxhash64(*KEY).alias("key_hash")
    best = rows.groupBy("data_date", *dealt_by, key_hash, *[c for c in KEY if c != "data_date"]).agg(F.max(order).alias("w"))
    return best.select(
        "city",
        "data_date",
        "property_type",
        "segment",
        "date_type",
        "dimension_type",
        "district",
        F.col("w.deal_area").alias("deal_area"),
        F.col("w.deal_units").alias("deal_units"),
        F.col("w.inventory_units").alias("inventory_units"),
        F.col("w.inventory_area").alias("inventory_area"),
        F.col("w.loaded_at").alias("loaded_at"),
    )


def _published(spark: SparkSession, target: str) -> DataFrame | None:
    """Which batch wrote which day; None before the first batch."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{target}/published")
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return None
    return spark.read.schema("data_date DATE, batch BIGINT").parquet(f"{target}/published")


def rows_by_day(rows: DataFrame) -> dict[date, int]:
    """Number of rows of each day; days are bounded by the calendar."""
    return {r["data_date"]: r["n"] for r in rows.groupBy("data_date").agg(F.count("*").alias("n")).collect()}


def deal_out(rows: DataFrame, sizes: dict[date, int]) -> DataFrame:
    """``rows`` dealt to tasks by day and ``part``, all rows of a key together; ``sizes`` has the rows of each day.

    There are at least as many tasks as cores, so many small days are written side by side.
    """
    spark = rows.sparkSession
    parts = [(day, math.ceil(n / ROWS_PER_FILE)) for day, n in sorted(sizes.items())]
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(sum(sizes.values()) / ROWS_PER_FILE))
    split = rows.join(F.broadcast(literal_table(spark, parts, "data_date DATE, parts INT")), "data_date")
    split = split.withColumn("part", F.pmod(F.hash(*KEY), "parts")).drop("parts")
    return split.repartition(tasks, "data_date", "part")


def write_days(batch: DataFrame, target: str, batch_id: int, new: dict[date, int] | None = None) -> None:
    """Write the days that ``batch`` touches, merged with the table's rows, to the batch's own folder.

    ``new`` has the batch's rows of each day, if they are already counted.
    """
    new = new or rows_by_day(batch)
    current = read_target(batch.sparkSession, target, list(new))
    held = rows_by_day(current)
    rows = deal_out(current.unionByName(batch), {day: n + held.get(day, 0) for day, n in new.items()})
    merged = latest_per_key(rows, ("part",))
    merged.write.mode("overwrite").partitionBy("data_date").parquet(f"{target}/data/batch={batch_id}")


def publish_days(batch: DataFrame, target: str, batch_id: int, new: dict[date, int] | None = None) -> None:
    """List the batch's days as found in its folder; one file, so all of them at once."""
    days = [(day, batch_id) for day in sorted(new or rows_by_day(batch))]
    listed = literal_table(batch.sparkSession, days, "data_date DATE, batch BIGINT")
    listed.coalesce(1).write.mode("append").parquet(f"{target}/published")


def merge_batch(batch: DataFrame, target: str, batch_id: int) -> None:
    """Upsert ``batch`` into ``target``. The days of one batch are bounded by the calendar."""
    done = _published(batch.sparkSession, target)
    if done is not None and not done.where(F.col("batch") == batch_id).isEmpty():
        return
    batch = batch.select(*COLUMNS)
    new = rows_by_day(batch)
    if new:
        write_days(batch, target, batch_id, new)
        publish_days(batch, target, batch_id, new)


def start_upsert_stream(
    spark: SparkSession,
    source_path: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge Parquet files arriving under ``source_path`` into ``target``, batch by batch.

    The distinct dates of one batch are collected to prune the target read; they
    are bounded by the days one load can cover, not by the table.
    """
    reader = spark.readStream.schema(SCHEMAS["primary_deals"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (
        reader.parquet(source_path)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: merge_batch(df, target, batch_id))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_target(spark: SparkSession, target: str, days: list[date] | None = None) -> DataFrame:
    """The table after the last published batch, or only its ``days``; empty before the first."""
    schema = SCHEMAS["primary_deals"]
    published = _published(spark, target)
    if published is None:
        return spark.createDataFrame([], schema).select(*COLUMNS)
    if days is not None:
        published = published.where(F.col("data_date").isin(*days))
    # One folder a day is read, however many batches have rewritten the day; days are bounded by the calendar.
    newest = published.groupBy("data_date").agg(F.max("batch").alias("batch")).collect()
    paths = [f"{target}/data/batch={r.batch}/data_date={r.data_date}" for r in newest]
    if not paths:
        return spark.createDataFrame([], schema).select(*COLUMNS)
    return spark.read.schema(f"{schema}, batch BIGINT").option("basePath", f"{target}/data").parquet(*paths).select(*COLUMNS)


def replaced_days(spark: SparkSession, target: str) -> DataFrame:
    """(data_date, batch): folders that newer batches have replaced; the owner of the storage may remove them."""
    published = _published(spark, target)
    if published is None:
        return spark.createDataFrame([], "data_date DATE, batch BIGINT")
    newest = published.groupBy("data_date").agg(F.max("batch").alias("batch"))
    return published.distinct().join(newest, ["data_date", "batch"], "left_anti")
