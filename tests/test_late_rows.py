import datetime as dt
import os

import pytest

from periodix.session import run_folder
from periodix.streaming import late_rows


def batch(spark, *rows):
    """Official rows as (city, day of June, area, load hour)."""
    full = [
        (c, dt.date(2025, 6, d), "new_all", "overall", "day", "city", None, str(a), dt.datetime(2025, 7, 1, h)) for c, d, a, h in rows
    ]
    df = spark.createDataFrame(
        full,
        "city string, data_date date, property_type string, segment string, date_type string, dimension_type string,"
        "district string, area string, loaded_at timestamp_ntz",
    )
    return df.selectExpr(
        *late_rows.KEY, "cast(area as decimal(18,2)) deal_area", "1L deal_units", "2L inventory_units",
        "cast(3 as decimal(18,2)) inventory_area", "loaded_at",
    )


@pytest.mark.parametrize("stop", ["before writing is done", "before the list", "after the list"])
def test_a_stop_at_any_step_loses_nothing(spark, stop):
    target = os.path.join(run_folder(spark, "late"), "table")
    first, second = batch(spark, ("a", 1, 10, 1), ("b", 1, 20, 1), ("b", 2, 5, 1)), batch(spark, ("a", 1, 11, 2), ("b", 2, 4, 0))
    late_rows.merge_batch(first, target, 0)
    if stop == "before writing is done":
        late_rows.write_days(second.limit(1), target, 1)
    else:
        late_rows.write_days(second, target, 1)
    if stop == "after the list":
        late_rows.publish_days(second, target, 1)
    else:
        assert sorted(float(r.deal_area) for r in late_rows.read_target(spark, target).collect()) == [5, 10, 20]
    late_rows.merge_batch(second, target, 1)
    found = {(r.city, r.data_date.day): float(r.deal_area) for r in late_rows.read_target(spark, target).collect()}
    assert found == {("a", 1): 11, ("b", 1): 20, ("b", 2): 5}


def test_reading_costs_one_folder_a_day_after_many_batches(spark):
    target = os.path.join(run_folder(spark, "late"), "table")
    assert late_rows.read_target(spark, target).count() == late_rows.replaced_days(spark, target).count() == 0
    for i in range(6):
        late_rows.merge_batch(batch(spark, ("a", 1 + i % 2, i, i), ("b", 3, 7, 1)), target, i)
    table = late_rows.read_target(spark, target)
    assert len({os.path.dirname(f) for f in table.inputFiles()}) == 3
    assert sorted((r.data_date.day, float(r.deal_area)) for r in table.collect()) == [(1, 4), (2, 5), (3, 7)]
    assert late_rows.replaced_days(spark, target).count() == 12 - 3


def test_rows_are_moved_once_and_days_are_written_side_by_side(spark):
    rows = batch(spark, *[("a", d, h, h) for d in range(1, 29) for h in range(3)])
    merged = late_rows.latest_per_key(late_rows.deal_out(rows, late_rows.rows_by_day(rows)), ("part",))
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert merged.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert sorted((r.data_date.day, float(r.deal_area)) for r in merged.collect()) == [(d, 2) for d in range(1, 29)]


def test_a_large_day_is_split_and_keeps_one_row_per_key(spark, monkeypatch):
    monkeypatch.setattr(late_rows, "ROWS_PER_FILE", 10)
    target = os.path.join(run_folder(spark, "late"), "table")
    for i in range(2):
        late_rows.merge_batch(batch(spark, ("small", 2, i, i), *[(f"c{n}", 1, n + i, i) for n in range(60)]), target, i)
    table = late_rows.read_target(spark, target)
    days = [os.path.basename(os.path.dirname(f)) for f in table.inputFiles()]
    assert days.count("data_date=2025-06-01") > 1 and days.count("data_date=2025-06-02") == 1
    assert {r.city: float(r.deal_area) for r in table.collect()} == {"small": 1} | {f"c{n}": n + 1 for n in range(60)}
    assert table.count() == 61
