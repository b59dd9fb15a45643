"""The two report jobs write exactly what the standalone queries return.

The jobs prepare panels once, save them, audit the saved copies and compute
every table from them; the standalone queries compute each table from the
sources. Both routes must agree, on the regular and on the odd tables.
"""

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from periodix import catalog
from periodix.plans import jobs
from periodix.session import run_folder
from periodix.settings import DEFAULT_SETTINGS
from periodix.sources.published import read_report_table
from periodix.sources.tables import Sources
from tests.builders import make_sources
from tests.compare import diff, spark_rows

WEEKLY = {
    "weekly_trend_new": catalog.weekly_trend_new,
    "weekly_trend_resale": catalog.weekly_trend_resale,
    "weekly_compare_new": catalog.weekly_compare_new,
    "weekly_compare_resale": catalog.weekly_compare_resale,
    "mtd_compare_new": catalog.mtd_compare_new,
    "mtd_compare_resale": catalog.mtd_compare_resale,
    "weekly_inventory_change": catalog.weekly_inventory_change,
    "audit_weekly": catalog.completeness_audit_weekly,
}
MONTHLY = {
    "monthly_trend_new": catalog.monthly_trend_new,
    "monthly_trend_resale": catalog.monthly_trend_resale,
    "monthly_compare_new": catalog.monthly_compare_new,
    "monthly_compare_resale": catalog.monthly_compare_resale,
    "monthly_inventory_change": catalog.monthly_inventory_change,
    "ytd_like_for_like": catalog.ytd_like_for_like,
    "audit_monthly": catalog.completeness_audit_monthly,
}


def _written(spark, out, name, report_date, columns):
    return read_report_table(spark, out, name).where(F.col("report_date") == F.lit(report_date)).select(*columns)


@pytest.mark.parametrize("shared", [False, True])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weekly_job_matches_standalone_queries(spark, data_root, folder, shared):
    root = os.path.join(data_root, folder)
    out = run_folder(spark, "test-weekly-job")
    settings = replace(DEFAULT_SETTINGS, share_report_scans=shared)
    summary = {
        r["table"]: r["row_count"]
        for r in jobs.run_weekly_report(Sources(spark, root), catalog.WEEKLY_DATE, out, settings).collect()
    }
    assert set(summary) == set(jobs.WEEKLY_TABLES)
    for name, query in WEEKLY.items():
        want_df = query(spark, root)
        got = spark_rows(_written(spark, out, name, catalog.WEEKLY_DATE, want_df.columns))
        want = spark_rows(want_df)
        assert got == want, f"{name}\n" + diff(got, want)
        if name in summary:
            assert summary[name] == sum(want.values())


@pytest.mark.parametrize("shared", [False, True])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_job_matches_standalone_queries(spark, data_root, folder, shared):
    root = os.path.join(data_root, folder)
    out = run_folder(spark, "test-monthly-job")
    settings = replace(DEFAULT_SETTINGS, share_report_scans=shared)
    summary = {
        r["table"]: r["row_count"]
        for r in jobs.run_monthly_report(Sources(spark, root), catalog.MONTHLY_DATE, out, settings).collect()
    }
    assert set(summary) == set(jobs.MONTHLY_TABLES)
    for name, query in MONTHLY.items():
        want_df = query(spark, root)
        got = spark_rows(_written(spark, out, name, catalog.MONTHLY_DATE, want_df.columns))
        want = spark_rows(want_df)
        assert got == want, f"{name}\n" + diff(got, want)
        if name in summary:
            assert summary[name] == sum(want.values())


def test_concurrent_writes_run_every_action_and_raise_the_failure():
    from periodix.sources.sinks import run_concurrently

    done = []

    def ok(i):
        return lambda: done.append(i)

    def boom():
        raise ValueError("write failed")

    with pytest.raises(ValueError, match="write failed"):
        run_concurrently([ok(1), boom, ok(2), ok(3)], max_workers=3)
    assert sorted(done) == [1, 2, 3]
    run_concurrently([ok(4)], max_workers=1)
    assert 4 in done


def test_report_jobs_publish_unusable_config_entries(spark):
    cfg = [("A", "new_residential", "official", False), ("B", "new_all", "project", False)]
    src = make_sources(spark, cfg_new=cfg, cfg_tier=[("A", "T9", 1)], cfg_resale=[("A", "resale_all"), ("C", "offices")])
    out = run_folder(spark, "config-problems")
    jobs.run_weekly_report(src, catalog.WEEKLY_DATE, out)
    found = read_report_table(spark, out, "unused_config").orderBy("sort_key").collect()
    assert [(r.config, r.city) for r in found] == [("new", "B"), ("resale", "C"), ("tier", "A")]
