"""Hand-worked cases of the report's business rules, on tiny tables built here."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from periodix.functions.numbers import growth
from periodix.plans import calendar as cal
from periodix.plans import daily, monthly, weekly
from periodix.plans.panels import market_panel
from tests.builders import feed, make_sources, primary, project, secondary, supplement

OFFICIAL = [("A", "new_residential", "official", False)]


def one_day(src):
    return {r["city"]: r["deal_area"] for r in daily.daily_new_deals(src).collect()}


def test_primary_wins_and_is_rescaled(spark):
    d = date(2024, 5, 6)
    src = make_sources(spark, cfg_new=OFFICIAL, primary_deals=[primary("A", d, 20000)], secondary_deals=[secondary("A", d, 90000)])
    assert one_day(src) == {"A": 2.0}


def test_null_from_higher_source_hides_lower(spark):
    d = date(2024, 5, 6)
    src = make_sources(spark, cfg_new=OFFICIAL, primary_deals=[primary("A", d, None)], secondary_deals=[secondary("A", d, 90000)])
    assert one_day(src) == {"A": None}


def test_project_is_not_rescaled_and_beats_secondary(spark):
    d = date(2024, 5, 6)
    cfg = [("A", "new_residential", "project", False)]
    src = make_sources(spark, cfg_new=cfg, project_deals=[project("A", d, 3.5)], secondary_deals=[secondary("A", d, 90000)])
    # the secondary source only serves official routes, so A's project value stands
    assert one_day(src) == {"A": 3.5}
    cfg2 = cfg + [("A", "new_all", "official", False)]
    src = make_sources(spark, cfg_new=cfg2, project_deals=[project("A", d, 3.5)],
                       secondary_deals=[secondary("A", d, 90000, ptype="new_all")])
    assert one_day(src) == {"A": 3.5}


def test_within_source_higher_value_wins_nulls_last(spark):
    d = date(2024, 5, 6)
    rows = [primary("A", d, None), primary("A", d, 10000), primary("A", d, 30000), primary("A", d, 30000)]
    src = make_sources(spark, cfg_new=OFFICIAL, primary_deals=rows)
    assert one_day(src) == {"A": 3.0}


def test_secondary_city_matches_after_ascii_blanks_only(spark):
    d = date(2024, 5, 6)
    cfg = OFFICIAL + [("B", "new_residential", "official", False)]
    rows = [secondary("A  ", d, 10000), secondary("B　", d, 20000)]
    src = make_sources(spark, cfg_new=cfg, secondary_deals=rows)
    assert one_day(src) == {"A": 1.0}


def test_feed_latest_version_per_observation_then_daily_sum(spark):
    d = datetime(2024, 5, 6, 9)
    rows = [
        feed(d, "10000", d + timedelta(minutes=5)),
        feed(d, "12000", d + timedelta(hours=2)),
        feed(d.replace(hour=15), "  5000", d.replace(hour=15, minute=3)),
        feed(d.replace(hour=15), "N/A", d.replace(hour=15, minute=1)),
        feed(d.replace(hour=12), "999", d, district="plate-x"),
    ]
    src = make_sources(spark, revision_feed=rows)
    got = {r["data_date"]: r["deal_area"] for r in daily.daily_new_deals(src).collect()}
    assert got == {date(2024, 5, 6): 1.7}


def test_inventory_area_rounds_half_up(spark):
    s = date(2024, 12, 21)
    rows = [primary("A", s, inv_units=3, inv_area=26750), primary("B", s, inv_units=None, inv_area=1250)]
    src = make_sources(spark, cfg_inventory=[("A",), ("B",)], primary_deals=rows)
    got = {r["city"]: (r["inventory_units"], r["inventory_area"]) for r in weekly.snapshot(src, s).collect()}
    assert got == {"A": (3, 2.68), "B": (None, 0.13)}


def test_spine_has_one_row_per_city_and_day(spark):
    from periodix.operators.panel import date_spine

    cities = spark.createDataFrame([("A",), ("B",), ("A",)], "city STRING")
    spine = date_spine(cities, [(date(2024, 1, 1), date(2024, 1, 3))])
    assert spine.count() == 6


def _fill_case(spark, with_supplement):
    cfg = [("Z", "new_residential", "project", True), ("Q", "new_residential", "project", False)]
    days = [date(2024, 10, 1), date(2024, 10, 9), date(2024, 10, 12)]
    sup = [supplement("new", "Z", d, 7, i) for i, d in enumerate(days)] if with_supplement else []
    src = make_sources(spark, cfg_new=cfg, holidays=[(date(2024, 10, 1),)], supplement=sup,
                       project_deals=[project("Q", date(2024, 10, 9), 1.5)])
    p = market_panel(src, "new", [(date(2024, 10, 1), date(2024, 10, 12))], supplement=with_supplement)
    return {(r["city"], r["data_date"]): r["deal_area"] for r in p.collect()}


def test_zero_fill_on_weekends_and_holidays_only(spark):
    got = _fill_case(spark, False)
    assert got[("Z", date(2024, 10, 1))] == 0
    assert got[("Z", date(2024, 10, 9))] is None
    assert got[("Z", date(2024, 10, 12))] == 0
    assert got[("Q", date(2024, 10, 12))] is None
    assert float(got[("Q", date(2024, 10, 9))]) == 1.5


def test_supplement_never_overrides_a_zero(spark):
    got = _fill_case(spark, True)
    assert [float(got[("Z", d)]) for d in (date(2024, 10, 1), date(2024, 10, 9), date(2024, 10, 12))] == [0, 7, 0]


def test_growth_rules(spark):
    df = spark.createDataFrame([(10.0, 0.0), (0.0, 5.0), (0.0, 0.0), (None, 1.0)], "base DOUBLE, cur DOUBLE")
    got = [r[0] for r in df.select(growth("cur", "base")).collect()]
    assert got == [-1.0, None, None, None]


def _compare(spark, tiers, project_rows):
    cfg = [(c, "new_residential", "project", False) for c in ("A", "B")]
    src = make_sources(spark, cfg_new=cfg, cfg_tier=tiers, project_deals=project_rows)
    return {(r["tier"], r["city"]): r for r in weekly.compare(src, "new", date(2024, 12, 22)).collect()}


def test_subtotal_growth_comes_from_sums(spark):
    rows = [project("A", date(2024, 12, 10), 10), project("A", date(2024, 12, 16), 20),
            project("B", date(2024, 12, 9), 90), project("B", date(2024, 12, 17), 90)]
    got = _compare(spark, [("A", "T1", 1), ("B", "T1", 2)], rows)
    assert set(got) == {("T1", "A"), ("T1", "B"), ("T1", "TOTAL"), ("ALL", "TOTAL")}
    assert got[("T1", "TOTAL")]["pop"] == pytest.approx(0.1)
    assert got[("T1", "A")]["pop"] == pytest.approx(1.0)


def test_city_without_tier_is_unmapped_and_counted(spark):
    rows = [project("A", date(2024, 12, 16), 10), project("B", date(2024, 12, 17), 5)]
    got = _compare(spark, [("A", "T1", 1), ("A", "T2", 0)], rows)
    assert ("UNMAPPED", "B") in got
    assert got[("ALL", "TOTAL")]["p0"] == 15
    assert got[("T1", "A")]["p0"] == 10


def test_all_null_period_sums_to_zero(spark):
    rows = [project("A", date(2024, 12, 10), 10)]
    got = _compare(spark, [("A", "T1", 1)], rows)
    assert got[("T1", "A")]["p0"] == 0
    assert got[("T1", "A")]["pop"] == -1.0
    assert got[("UNMAPPED", "B")]["p0"] == 0 and got[("UNMAPPED", "B")]["pop"] is None


def test_zero_day_threshold_is_strictly_more_than_a_third(spark):
    cfg = [(c, "new_residential", "project", False) for c in ("X", "Y", "Z")]
    june = [date(2024, 6, 1) + timedelta(days=i) for i in range(30)]
    rows = [project("X", d, 0 if i < 10 else 1) for i, d in enumerate(june)]
    rows += [project("Y", d, 0 if i < 11 else 1) for i, d in enumerate(june)]
    src = make_sources(spark, cfg_new=cfg, project_deals=rows)
    got = [(r["market"], r["period"], r["city"], r["zero_days"], r["days"])
           for r in monthly.zero_day_failures(src, date(2024, 6, 30)).collect()]
    assert got == [("new", "month", "Y", 11, 30)]


def test_ytd_like_for_like_drops_failing_city_from_both_years(spark):
    cfg = [(c, "new_residential", "project", False) for c in ("A", "B")]
    rows = [project("A", date(2023, 3, 1), 100), project("A", date(2024, 3, 1), 120),
            project("B", date(2023, 4, 1), 50), project("B", date(2024, 3, 1), 500)]
    rows += [project("B", date(2023, 1, 1) + timedelta(days=i), 0) for i in range(61)]
    src = make_sources(spark, cfg_new=cfg, project_deals=rows)
    got = {r["market"]: r for r in monthly.ytd_like_for_like(src, date(2024, 6, 30)).collect()}
    assert got["new"]["cur"] == 120 and got["new"]["ly"] == 100
    assert got["new"]["yoy"] == pytest.approx(0.2)
    assert got["new"]["excluded"] == 1
    assert got["resale"]["cur"] == 0 and got["resale"]["yoy"] is None and got["resale"]["excluded"] == 0


def test_result_does_not_depend_on_partitioning(spark, sf001):
    from periodix.sources.tables import Sources

    src = Sources(spark, sf001)
    base = sorted(tuple(r) for r in daily.daily_new_deals(src).collect())
    shuffled = src.with_tables(
        primary_deals=src.primary_deals.repartition(13, "loaded_at"),
        secondary_deals=src.secondary_deals.repartition(7),
    )
    assert sorted(tuple(r) for r in daily.daily_new_deals(shuffled).collect()) == base
