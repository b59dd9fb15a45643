"""Streaming maintenance of the feed city's daily citywide new-home area.

Versions of observations arrive in creation order, possibly days late. Spark's
own aggregation keeps the newest version of each observation, with its state
on disk. Every micro-batch writes the observations that it changed to a folder
of its own, so a batch that is replayed after a restart writes the same rows to the
same place, and a late version updates its past day. Readers take the newest version
of each observation and add up the days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from periodix.settings import DEFAULT_SETTINGS, ReportSettings
from periodix.sources.deals import daily_feed_totals, newest_versions
from periodix.sources.tables import SCHEMAS

OBSERVATION = "data_time TIMESTAMP_NTZ, create_time TIMESTAMP_NTZ, area DECIMAL(30,6), batch BIGINT"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def newest_observations(stream: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per citywide new-home observation that a batch touches, its newest version so far."""
    rows = stream.where((F.col("district") == settings.feed_district) & (F.col("type") == settings.feed_type))
    return newest_versions(rows, ["data_time"])


def start_feed_stream(
    spark: SparkSession,
    source_path: str,
    result_path: str,
    checkpoint: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from Parquet files arriving under ``source_path``.

    ``checkpoint`` holds offsets and state and must be on shared storage; a
    restart with the same checkpoint resumes after the last committed batch.
    """
    reader = spark.readStream.schema(SCHEMAS["revision_feed"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result_path}/batch={batch_id}")

    updates = newest_observations(reader.parquet(source_path), settings)
    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, STATE_ON_DISK)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def read_feed_result(spark: SparkSession, result_path: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """(city, data_date, deal_area DOUBLE): the daily totals after the last finished batch."""
    seen = spark.read.schema(OBSERVATION).parquet(result_path)
    latest = seen.groupBy("data_time").agg(F.max(F.struct("create_time", "area")).alias("v")).select("data_time", "v.area")
    return daily_feed_totals(latest, settings).withColumn("deal_area", F.col("deal_area").cast("double"))
