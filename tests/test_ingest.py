"""Ingest writes each distinct row once, valid rows and quarantined rows to their own tables."""

import os
import re

from pyspark.sql import functions as F

from periodix.plans import weekly
from periodix.session import run_folder
from periodix.sources import day_tasks, ingest
from periodix.sources.tables import Sources
from tests.compare import diff, spark_rows


def test_valid_and_rejected_rows_land_in_their_own_tables(spark, data_root):
    src = Sources(spark, os.path.join(data_root, "odd"))
    paths = ingest.ingest_primary(src, run_folder(spark, "test-ingest"))
    valid = spark.read.parquet(paths["valid"])
    rejected = spark.read.parquet(paths["rejected"])
    # the valid table is partitioned by day and holds no rejected row
    assert "data_date" in valid.columns
    assert valid.where(F.col("reject_reason").isNotNull()).count() == 0
    assert rejected.where(F.col("reject_reason").isNull()).count() == 0
    assert rejected.count() > 0
    distinct_rows = src.primary_deals.distinct().count()
    assert valid.count() + rejected.count() == distinct_rows
    assert ingest.read_ingested_primary(spark, paths).count() == distinct_rows


def test_reports_over_the_ingested_table_prune_days_and_match(spark, data_root):
    src = Sources(spark, os.path.join(data_root, "odd"))
    paths = ingest.ingest_primary(src, run_folder(spark, "test-ingest-report"))
    ingested = ingest.ingested_sources(src, paths)
    got_df = weekly.compare(ingested, "new", "2025-06-22")
    # Plans shorten what is longer than this, such as the path of the table.
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = got_df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    # the primary scan reads only the day folders the report needs
    assert re.search(r"status=v.*PartitionFilters: \[[^\]]*data_date", plan), plan
    valid_rows = ingest.flag_primary(src).where(F.col("reject_reason").isNull()).drop("reject_reason")
    want = spark_rows(weekly.compare(src.with_tables(primary_deals=valid_rows), "new", "2025-06-22"))
    got = spark_rows(got_df)
    assert got == want, diff(got, want)


def test_more_rows_are_compared_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 100)
    rows = spark.range(5000).selectExpr("id % 2500 as a", "if(id % 2500 = 7, null, 'x') as b")
    found = ingest.distinct_rows(rows)
    assert found.rdd.getNumPartitions() == 50
    assert found.count() == 2500


def test_rows_are_moved_once_and_tasks_hold_similar_numbers_of_rows(spark, monkeypatch):
    monkeypatch.setattr(ingest, "ROWS_PER_WRITING_TASK", 200)
    # a third of the rows on one day, some without a day, every row twice
    day = "if(id % 3 = 0, date'2025-01-01', if(id % 50 = 1, null, date_add(date'2025-01-02', int(id % 40))))"
    once = spark.range(2000).selectExpr(f"{day} as data_date", "id as n", "if(id % 7 = 0, null, 'x') as b")
    rows = once.union(once)
    found = ingest.distinct_rows(rows, day_tasks.rows_by_day(rows))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"(?<!Broadcast)Exchange ", plan)) == 1, plan
    held = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert len(held) == 20 and max(held) < 200
    assert sorted(map(str, found.collect())) == sorted(map(str, once.collect()))


def test_an_empty_table_is_ingested(spark, data_root):
    src = Sources(spark, os.path.join(data_root, "odd"))
    none = src.with_tables(primary_deals=src.primary_deals.limit(0))
    assert ingest.flag_primary(none, day_tasks.rows_by_day(none.primary_deals)).count() == 0


def test_the_scan_setting_is_put_back(spark):
    with day_tasks.scans_in_tasks(spark, 50):
        assert spark.conf.get(day_tasks.SCAN_TASKS) == "50"
    assert spark.conf.get(day_tasks.SCAN_TASKS, None) is None
