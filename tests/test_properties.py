"""Properties of the jobs: brute-force agreement, rollup consistency, fills that only fill gaps."""

import os
from collections import defaultdict
from datetime import date

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from periodix.operators.reconcile import first_by_priority
from periodix.plans import monthly, weekly
from periodix.plans.panels import market_panel
from periodix.sources.tables import Sources

# small key space so that keys collide across and within sources; values include NULL and repeats
ROWS = st.lists(
    st.tuples(st.sampled_from(["A", "B"]), st.integers(1, 3), st.one_of(st.none(), st.integers(-2, 3))),
    max_size=8,
)


def brute_force(sources):
    """First source (in order) with any row for the key wins; inside it the highest value, NULL last."""
    out = {}
    keys = {(c, d) for rows in sources for c, d, _ in rows}
    for key in keys:
        for rank, rows in enumerate(sources, start=1):
            vals = [v for c, d, v in rows if (c, d) == key]
            if vals:
                present = [v for v in vals if v is not None]
                out[key] = (max(present) if present else None, rank)
                break
    return out


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=ROWS, b=ROWS, c=ROWS)
def test_priority_reconciliation_matches_brute_force(spark, a, b, c):
    frames = [spark.createDataFrame(rows, "city STRING, day INT, v INT") for rows in (a, b, c)]
    got = {(r["city"], r["day"]): (r["v"], r["source_rank"]) for r in first_by_priority(frames, ["city", "day"], "v").collect()}
    assert got == brute_force([a, b, c])


@pytest.fixture(scope="module")
def sf_src(spark, data_root):
    return {f: Sources(spark, os.path.join(data_root, f)) for f in ("sf0.01", "odd")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", ["weekly_new", "weekly_resale", "monthly_new", "monthly_resale"])
def test_cities_sum_to_tiers_and_tiers_to_total(sf_src, folder, job):
    src = sf_src[folder]
    cadence, market = job.split("_")
    df = (weekly.compare(src, market, "2025-06-22") if cadence == "weekly" else monthly.compare(src, market, "2025-06-30"))
    rows = df.collect()
    cols = ["p3", "p2", "p1", "p0", "ly"]
    city_sums = defaultdict(lambda: [0.0] * 5)
    tier_totals, grand = {}, None
    for r in rows:
        vals = [r[c] for c in cols]
        if r["tier"] == "ALL":
            grand = vals
        elif r["city"] == "TOTAL":
            tier_totals[r["tier"]] = vals
        else:
            city_sums[r["tier"]] = [x + y for x, y in zip(city_sums[r["tier"]], vals)]
    assert grand is not None
    assert set(tier_totals) == set(city_sums)
    for tier, total in tier_totals.items():
        assert total == pytest.approx(city_sums[tier], abs=1e-6)
    assert grand == pytest.approx([sum(t[i] for t in tier_totals.values()) for i in range(5)], abs=1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("market", ["new", "resale"])
def test_fills_only_fill_gaps(sf_src, folder, market):
    src = sf_src[folder]
    value = "deal_area" if market == "new" else "deal_units"
    ranges = [(date(2025, 1, 1), date(2025, 6, 30))]
    raw = market_panel(src, market, ranges, zero_fill=False).select("city", "data_date", F.col(value).alias("raw"))
    filled = market_panel(src, market, ranges, supplement=True).select("city", "data_date", F.col(value).alias("filled"), "source")
    joined = raw.join(filled, ["city", "data_date"], "full")
    # same cells, reported values untouched, and every change is a fill of a gap
    assert joined.where(F.col("raw").isNull() & F.col("filled").isNull() & F.col("source").isNotNull()).count() == 0
    assert joined.where(F.col("raw").isNotNull() & ~F.col("raw").eqNullSafe(F.col("filled"))).count() == 0
    is_fill = F.coalesce(F.col("source").isin("zero_fill", "supplement"), F.lit(False))
    assert joined.where(F.col("raw").isNull() & F.col("filled").isNotNull() & ~is_fill).count() == 0
    assert raw.count() == filled.count() == joined.count()


DAY0 = date(2025, 1, 1)
PANEL_ROWS = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(0, 9), st.one_of(st.none(), st.integers(0, 5))),
    max_size=15,
    unique_by=lambda r: (r[0], r[1]),
)
SLOTS = st.lists(
    st.tuples(st.sampled_from([date(2025, 2, 2), date(2025, 2, 9)]), st.sampled_from(["p0", "p1", "ly"]),
              st.integers(0, 9), st.integers(0, 4)),
    min_size=1,
    max_size=6,
    unique_by=lambda s: (s[0], s[1]),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=PANEL_ROWS, slots=SLOTS)
def test_range_sums_match_brute_force(spark, rows, slots):
    from datetime import timedelta

    from periodix.operators.slots import slot_sums
    from periodix.plans.calendar import Slot, slot_days

    panel = spark.createDataFrame(
        [(c, DAY0 + timedelta(days=d), v) for c, d, v in rows], "city STRING, data_date DATE, v BIGINT"
    )
    cal_slots = [Slot(r, name, DAY0 + timedelta(days=s), DAY0 + timedelta(days=s + n)) for r, name, s, n in slots]
    names = ["p0", "p1", "ly"]
    got = {
        (r["report_date"], r["city"]): tuple(r[n] for n in names)
        for r in slot_sums(panel, slot_days(spark, cal_slots, 1000), ["city"], "v", names).collect()
    }
    want = {}
    for s in cal_slots:
        for c, d, v in rows:
            if s.start <= DAY0 + timedelta(days=d) <= s.end:
                sums = want.setdefault((s.report_date, c), {n: 0 for n in names})
                sums[s.slot] += v or 0
    assert got == {k: tuple(v[n] for n in names) for k, v in want.items()}


RANGES = st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), max_size=8)


@settings(max_examples=200, deadline=None)
@given(ranges=RANGES)
def test_merged_ranges_cover_exactly_the_same_days(ranges):
    from datetime import timedelta

    from periodix.plans.calendar import merge_ranges

    as_dates = [(DAY0 + timedelta(days=s), DAY0 + timedelta(days=e)) for s, e in ranges]
    merged = merge_ranges(as_dates)
    days = {s + timedelta(days=i) for s, e in as_dates if s <= e for i in range((e - s).days + 1)}
    got = {s + timedelta(days=i) for s, e in merged for i in range((e - s).days + 1)}
    assert got == days
    # sorted, disjoint and not adjacent, so every scan bound is as tight as it can be
    for (s1, e1), (s2, e2) in zip(merged, merged[1:]):
        assert s1 <= e1 and e1 + timedelta(days=1) < s2
