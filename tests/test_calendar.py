"""The planning-time calendar and the Column expressions agree, and hand-worked dates hold."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from periodix.functions import dates as D
from periodix.plans import calendar as cal


def _days(start, end):
    d = start
    while d <= end:
        yield d
        d += timedelta(days=1)


@pytest.fixture(scope="module")
def sundays_frame(spark):
    rows = [(d,) for d in cal.sundays(date(1999, 1, 1), date(2030, 12, 31))]
    return spark.createDataFrame(rows, "r DATE")


@pytest.fixture(scope="module")
def month_end_frame(spark):
    rows = [(d,) for d in cal.month_ends(date(1999, 1, 1), date(2030, 12, 31))]
    return spark.createDataFrame(rows, "e DATE")


def test_mtd_ranges_agree(sundays_frame):
    cols = D.mtd_ranges("r")
    got = {r["r"]: r for r in sundays_frame.select("r", *[c.alias(k) for k, c in cols.items()]).collect()}
    for r, row in got.items():
        cur, prev, ly = cal.mtd_slots(r)
        assert (row["cur_start"], row["cur_end"]) == (cur.start, cur.end)
        assert (row["prev_start"], row["prev_end"]) == (prev.start, prev.end)
        assert (row["ly_start"], row["ly_end"]) == (ly.start, ly.end)


def test_scan_envelope_agrees(sundays_frame):
    cols = D.scan_envelope("r")
    for row in sundays_frame.select("r", *[c.alias(k) for k, c in cols.items()]).collect():
        cur, ly = cal.weekly_spans(row["r"])
        assert (row["cur_start"], row["cur_end"], row["ly_start"], row["ly_end"]) == (cur.start, cur.end, ly.start, ly.end)


def test_month_ranges_agree(month_end_frame):
    cols = D.month_ranges("e")
    for row in month_end_frame.select("e", *[c.alias(k) for k, c in cols.items()]).collect():
        slots = {s.slot: s for s in cal.monthly_compare_slots(row["e"])}
        assert (row["month_start"]) == slots["p0"].start
        assert (row["prev_start"], row["prev_end"]) == (slots["p1"].start, slots["p1"].end)
        assert (row["ly_start"], row["ly_end"]) == (slots["ly"].start, slots["ly"].end)
        z = {s.slot: s for s in cal.zero_day_slots(row["e"])}
        assert row["ytd_start"] == z["ytd"].start
        assert row["ly_ytd_start"] == z["ly_ytd"].start
        assert row["six_start"] == cal.monthly_trend_slots(row["e"])[-1].start


def test_week_start_and_number_agree(spark):
    rows = [(d,) for d in _days(date(2019, 12, 1), date(2026, 1, 31))]
    df = spark.createDataFrame(rows, "d DATE").select("d", D.week_start("d").alias("ws"), D.report_week_no("d").alias("wn"))
    for r in df.collect():
        ws = cal.week_start(r["d"])
        assert r["ws"] == ws
        assert r["wn"] == (ws + timedelta(days=1)).isocalendar()[1]


# Hand-worked weekly cases.


def test_week_51_ranges():
    slots = {s.slot: s for s in cal.weekly_compare_slots(date(2024, 12, 22))}
    assert (slots["p0"].start, slots["p0"].end) == (date(2024, 12, 15), date(2024, 12, 21))
    assert (slots["ly"].start, slots["ly"].end) == (date(2023, 12, 17), date(2023, 12, 23))
    assert (cal.week_start(date(2024, 12, 21)) + timedelta(days=1)).isocalendar()[1] == 51
    mtd = {s.slot: s for s in cal.mtd_slots(date(2024, 12, 22))}
    assert (mtd["cur"].start, mtd["cur"].end) == (date(2024, 12, 1), date(2024, 12, 21))
    assert (mtd["prev"].start, mtd["prev"].end) == (date(2024, 11, 1), date(2024, 11, 21))
    assert (mtd["ly"].start, mtd["ly"].end) == (date(2023, 12, 1), date(2023, 12, 21))
    assert cal.weekly_inventory_dates(date(2024, 12, 22)) == {"current": date(2024, 12, 21), "previous": date(2024, 12, 14)}


def test_eight_weeks_exactly():
    weeks = cal.weekly_trend_slots(date(2024, 12, 29))
    assert len(weeks) == 8
    assert min(w.start for w in weeks) == date(2024, 11, 3)


def test_last_year_mtd_follows_the_same_month():
    ly = {s.slot: s for s in cal.mtd_slots(date(2024, 12, 1))}["ly"]
    assert (ly.start, ly.end) == (date(2023, 11, 1), date(2023, 11, 30))
    ly = {s.slot: s for s in cal.mtd_slots(date(2024, 9, 1))}["ly"]
    assert (ly.start, ly.end) == (date(2023, 8, 1), date(2023, 8, 31))
    m = {s.slot: s for s in cal.mtd_slots(date(2025, 3, 30))}
    assert m["prev"].end == date(2025, 2, 28)
    assert m["ly"].end == date(2024, 3, 29)


def test_week_after_53_week_year_and_leap_day():
    ly = cal.weekly_ly_slot(date(2021, 1, 10))
    assert (ly.start, ly.end) == (date(2020, 1, 5), date(2020, 1, 11))
    ly = cal.weekly_ly_slot(date(2004, 2, 29))
    assert (ly.start, ly.end) == (date(2003, 2, 23), date(2003, 3, 1))


def test_report_dates_are_validated():
    with pytest.raises(ValueError):
        cal.check_weekly(date(2024, 12, 18))
    with pytest.raises(ValueError):
        cal.check_monthly(date(2024, 3, 30))


def test_monthly_leap_years():
    ly = {s.slot: s for s in cal.monthly_compare_slots(date(2024, 2, 29))}["ly"]
    assert ly.end == date(2023, 2, 28)
    ly = {s.slot: s for s in cal.monthly_compare_slots(date(2025, 2, 28))}["ly"]
    assert ly.end == date(2024, 2, 29)
    trend = cal.monthly_trend_slots(date(2025, 1, 31))
    assert [t.start for t in reversed(trend)] == [date(2024, m, 1) for m in range(8, 13)] + [date(2025, 1, 1)]
    ytd = {s.slot: s for s in cal.zero_day_slots(date(2025, 1, 31))}["ytd"]
    assert (ytd.start, ytd.end) == (date(2025, 1, 1), date(2025, 1, 31))


def test_short_month_label(spark):
    df = spark.createDataFrame([(date(2024, 3, 1),), (date(2025, 1, 1),), (date(2024, 12, 1),)], "d DATE")
    got = sorted(r[0] for r in df.select(D.short_month_label("d")).collect())
    assert got == ["24-12", "24-3", "25-1"]
    assert sorted(r[0] for r in df.select(D.month_label("d")).collect()) == ["2024-12", "2024-3", "2025-1"]


def test_merge_ranges():
    r = cal.merge_ranges([(date(2024, 1, 5), date(2024, 1, 9)), (date(2024, 1, 1), date(2024, 1, 4)), (date(2024, 2, 1), date(2024, 2, 2))])
    assert r == [(date(2024, 1, 1), date(2024, 1, 9)), (date(2024, 2, 1), date(2024, 2, 2))]
