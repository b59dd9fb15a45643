"""Published report tables: what readers see after reruns, empty reruns, and runs that stop half-way."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from periodix.operators.ordering import number_rows
from periodix.operators.panel import date_spine
from periodix.session import run_folder
from periodix.sources import published

DAYS = [dt.date(2025, 6, 15), dt.date(2025, 6, 22)]


@pytest.fixture
def gaps(spark):
    return spark.createDataFrame([(d, c, "new", 3) for d in DAYS for c in "ba"], "report_date date, city string, dataset string, missing int")


def seen(spark, out, name="audit"):
    table = published.read_report_table(spark, out, name)
    return sorted((r.report_date, r.sort_key, r.city, r.missing) for r in table.collect())


def test_a_date_without_rows_replaces_an_earlier_run(spark, gaps):
    out = run_folder(spark, "report")
    published.publish({"audit": gaps.limit(0)}, out, DAYS[:1])
    assert seen(spark, out) == []
    published.publish({"audit": gaps}, out)
    both = [(d, i, c, 3) for d in DAYS for i, c in ((1, "a"), (2, "b"))]
    assert seen(spark, out) == both
    published.publish({"audit": gaps.where(F.col("city") == "b").withColumn("missing", F.lit(9))}, out, DAYS[1:])
    assert seen(spark, out) == [(d, 1, "b", 9) for d in DAYS]
    published.publish({"audit": gaps.limit(0)}, out, DAYS[1:])
    assert seen(spark, out) == [(DAYS[0], 1, "b", 9)]
    assert published.replaced_runs(spark, out).count() == 2


def test_a_run_that_fails_or_stops_leaves_the_old_report(spark, gaps):
    out = run_folder(spark, "report")
    published.publish({"audit": gaps, "other": gaps}, out, DAYS)
    before = seen(spark, out)
    broken = gaps.withColumn("missing", F.raise_error(F.lit("made to fail")).cast("int"))
    with pytest.raises(Exception, match="made to fail"):
        published.publish({"other": gaps.limit(0), "audit": broken}, out, DAYS)
    assert seen(spark, out) == seen(spark, out, "other") == before
    # All files are written, but the run stops before they are listed.
    published.write_run({"audit": gaps.withColumn("missing", F.lit(0))}, out, "stopped").collect()
    assert seen(spark, out) == before
    with pytest.raises(ValueError, match="unknown"):
        published.read_report_table(spark, out, "unknown")


def test_rows_of_a_large_group_are_numbered_by_several_tasks(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 9 == 0, "small").otherwise("large").alias("g"), (-F.col("id")).alias("v"))
    found = number_rows(rows.repartition(7), ["g"], ["v"], "n")
    for group in ("small", "large"):
        values = sorted((r.n, r.v) for r in found.where(F.col("g") == group).collect())
        assert [n for n, _ in values] == list(range(1, len(values) + 1))
        assert [v for _, v in values] == sorted(v for _, v in values)
    assert number_rows(rows.limit(0), ["g"], ["v"]).count() == 0


def test_spine_is_built_by_several_tasks(spark):
    cities = spark.createDataFrame([(f"c{i}",) for i in range(40)], "city string")
    spine = date_spine(cities, [(dt.date(2025, 1, 1), dt.date(2025, 1, 31))])
    assert spine.count() == 40 * 31
    assert spine.selectExpr("spark_partition_id() as p").distinct().count() > 1
