"""Plan shape: filters reach the scans, calendar tables are broadcast, no Python runs in batch jobs."""

from periodix import catalog


def _formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_report_date_bounds_reach_the_parquet_scan(spark, sf001):
    text = _formatted(catalog.weekly_compare_new(spark, sf001))
    assert "PushedFilters" in text
    assert "GreaterThanOrEqual(data_date,2025-05-25)" in text
    assert "LessThanOrEqual(data_date,2025-06-21)" in text
    assert "GreaterThanOrEqual(data_date,2024-06-16)" in text
    assert "EqualTo(segment,overall)" in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = _formatted(catalog.weekly_compare_resale(spark, sf001))
    for line in text.splitlines():
        if line.startswith("ReadSchema") and "deal_units" in line:
            assert "inventory_area" not in line and "loaded_at" not in line


def test_slot_table_is_broadcast_and_no_python_udf(spark, sf001):
    for name in ("weekly_compare_new", "mtd_compare_resale", "monthly_compare_new", "ytd_like_for_like",
                 "backfill_weekly_compare_resale", "daily_new_deals", "weekly_trend_history"):
        text = _formatted(getattr(catalog, name)(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text, name
        if name not in ("daily_new_deals", "weekly_trend_history"):
            assert "BroadcastExchange" in text, name


def test_priority_reconciliation_is_a_hash_aggregation(spark, sf001):
    text = _formatted(catalog.daily_resale_deals(spark, sf001))
    assert "HashAggregate" in text
    assert "SortAggregate" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_no_cross_joins_in_report_jobs(spark, sf001):
    for name in ("weekly_compare_new", "monthly_compare_resale", "completeness_audit_weekly", "weekly_trend_history",
                 "monthly_trend_history", "except_missing_cities", "backfill_weekly_inventory_change"):
        text = _formatted(getattr(catalog, name)(spark, sf001))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name


def test_calendar_tables_are_plan_literals(spark, sf001):
    # report dates and slots are local relations built on the JVM: no pickled rows, no Python worker
    from periodix.plans import weekly
    from periodix.sources.tables import Sources

    plan = weekly.compare(Sources(spark, sf001), "new", ["2025-06-15", "2025-06-22"])._jdf.queryExecution().executedPlan().toString()
    assert "ExistingRDD" not in plan
    assert "LocalTableScan" in plan


def test_literal_table_keeps_types_and_values(spark):
    from datetime import date, datetime

    from periodix.sources.literal import literal_table

    rows = [(date(2024, 2, 29), "it's", 3, None, datetime(2025, 1, 2, 3, 4, 5)), (date(2025, 1, 1), "a\\b", -1, True, None)]
    schema = "d DATE, s STRING, n BIGINT, b BOOLEAN, t TIMESTAMP_NTZ"
    df = literal_table(spark, rows, schema)
    assert [f.simpleString() for f in df.schema.fields] == ["d:date", "s:string", "n:bigint", "b:boolean", "t:timestamp_ntz"]
    assert [tuple(r) for r in df.collect()] == rows
    assert literal_table(spark, [], schema).count() == 0
