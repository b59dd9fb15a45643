"""Report calendar at planning time.

A report run is fixed by its report date: a Sunday for the weekly report, a
month-end for the monthly one. From it follow named, inclusive date ranges
("slots"). They are computed here in plain Python because they are parameters
of the plan, not data: their bounds become literal filters that reach the
Parquet scans, and the slot table built from them has a size known before any
job runs (report dates x slots), so it can be broadcast safely.

``periodix.functions.dates`` holds the same rules as Column expressions for use
over data; the tests check that the two agree day by day.
"""

from __future__ import annotations

import calendar as _cal
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodix.sources.literal import literal_table

SLOT_SCHEMA = "report_date DATE, slot STRING, start_date DATE, end_date DATE"


@dataclass(frozen=True)
class Slot:
    report_date: date
    slot: str
    start: date
    end: date

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1


def month_len(y: int, m: int) -> int:
    return _cal.monthrange(y, m)[1]


def add_months(d: date, n: int) -> date:
    """Shift by whole months, clamping the day to the target month's length."""
    idx = d.year * 12 + (d.month - 1) + n
    y, m = divmod(idx, 12)
    m += 1
    return date(y, m, min(d.day, month_len(y, m)))


def first_of_month(d: date) -> date:
    return d.replace(day=1)


def last_of_month(d: date) -> date:
    return d.replace(day=month_len(d.year, d.month))


def week_start(d: date) -> date:
    """Sunday on or before ``d`` (Python: Monday=0 .. Sunday=6)."""
    return d - timedelta(days=(d.weekday() + 1) % 7)


def as_date(d: date | str) -> date:
    return d if isinstance(d, date) else date.fromisoformat(d)


def check_weekly(report_date: date | str) -> date:
    r = as_date(report_date)
    if r.weekday() != 6:
        raise ValueError(f"weekly report date must be a Sunday, got {r.isoformat()} ({r.strftime('%A')})")
    return r


def check_monthly(report_date: date | str) -> date:
    e = as_date(report_date)
    if e != last_of_month(e):
        raise ValueError(f"monthly report date must be a month-end, got {e.isoformat()}")
    return e


def sundays(start: date | str, end: date | str) -> list[date]:
    """Every Sunday in the inclusive range."""
    s, e = as_date(start), as_date(end)
    first = s + timedelta(days=(6 - s.weekday()) % 7)
    out = []
    d = first
    while d <= e:
        out.append(d)
        d += timedelta(days=7)
    return out


def month_ends(start: date | str, end: date | str) -> list[date]:
    """Every month-end in the inclusive range."""
    s, e = as_date(start), as_date(end)
    out = []
    d = last_of_month(s)
    while d <= e:
        out.append(d)
        d = last_of_month(first_of_month(d) + timedelta(days=32))
    return out


# --- weekly report -----------------------------------------------------------------------------


def weekly_week_slots(r: date, n_weeks: int = 4) -> list[Slot]:
    """The last ``n_weeks`` Sunday-to-Saturday weeks ending the day before ``r``: p0 newest."""
    s = r - timedelta(days=1)
    return [
        Slot(r, f"p{k}", s - timedelta(days=6 + 7 * k), s - timedelta(days=7 * k)) for k in range(n_weeks)
    ]


def weekly_ly_slot(r: date) -> Slot:
    s = r - timedelta(days=1)
    return Slot(r, "ly", s - timedelta(days=370), s - timedelta(days=364))


def weekly_compare_slots(r: date) -> list[Slot]:
    return weekly_week_slots(r, 4) + [weekly_ly_slot(r)]


def weekly_trend_slots(r: date) -> list[Slot]:
    """Exactly eight report weeks, w0 newest."""
    return [Slot(x.report_date, "w" + x.slot[1:], x.start, x.end) for x in weekly_week_slots(r, 8)]


def mtd_slots(r: date) -> list[Slot]:
    s = r - timedelta(days=1)
    prev_start = add_months(first_of_month(s), -1)
    k = min(s.day, month_len(prev_start.year, prev_start.month))
    ly_end = add_months(s, -12)
    return [
        Slot(r, "cur", first_of_month(s), s),
        Slot(r, "prev", prev_start, prev_start.replace(day=k)),
        Slot(r, "ly", first_of_month(ly_end), ly_end),
    ]


def weekly_spans(r: date) -> list[Slot]:
    """Current and last-year panel spans of a weekly report."""
    s = r - timedelta(days=1)
    cur_start = min(s - timedelta(days=55), add_months(first_of_month(s), -1))
    ly_anchor = add_months(s, -12)
    ly_start = min(s - timedelta(days=370), first_of_month(ly_anchor))
    ly_end = max(s - timedelta(days=364), ly_anchor)
    return [Slot(r, "current", cur_start, s), Slot(r, "ly", ly_start, ly_end)]


def weekly_inventory_dates(r: date) -> dict[str, date]:
    s = r - timedelta(days=1)
    return {"current": s, "previous": s - timedelta(days=7)}


# --- monthly report ----------------------------------------------------------------------------


def monthly_compare_slots(e: date) -> list[Slot]:
    out = []
    m0 = first_of_month(e)
    for k in range(4):
        start = add_months(m0, -k)
        out.append(Slot(e, f"p{k}", start, last_of_month(start)))
    ly_end = last_of_month(add_months(e, -12))
    out.append(Slot(e, "ly", first_of_month(ly_end), ly_end))
    return out


def monthly_trend_slots(e: date) -> list[Slot]:
    m0 = first_of_month(e)
    out = []
    for k in range(6):
        start = add_months(m0, -k)
        out.append(Slot(e, f"m{k}", start, last_of_month(start)))
    return out


def zero_day_slots(e: date) -> list[Slot]:
    """Periods checked for too many zero days in a monthly report."""
    m0 = first_of_month(e)
    prev = add_months(m0, -1)
    ly_end = last_of_month(add_months(e, -12))
    return [
        Slot(e, "month", m0, e),
        Slot(e, "prev_month", prev, last_of_month(prev)),
        Slot(e, "ly_month", first_of_month(ly_end), ly_end),
        Slot(e, "ytd", date(e.year, 1, 1), e),
        Slot(e, "ly_ytd", date(e.year - 1, 1, 1), ly_end),
    ]


def monthly_spans(e: date) -> list[Slot]:
    """Current and last-year panel spans of a monthly report."""
    if e.month < 6:
        cur_start = add_months(first_of_month(e), -5)
    else:
        cur_start = date(e.year, 1, 1)
    ly_end = last_of_month(add_months(e, -12))
    return [Slot(e, "current", cur_start, e), Slot(e, "ly", date(e.year - 1, 1, 1), ly_end)]


def monthly_inventory_dates(e: date) -> dict[str, date]:
    return {"current": e, "previous": first_of_month(e) - timedelta(days=1)}


# --- day sets and slot tables ------------------------------------------------------------------


def merge_ranges(ranges: list[tuple[date, date]]) -> list[tuple[date, date]]:
    """Union of inclusive ranges as sorted, disjoint, non-adjacent ranges."""
    out: list[tuple[date, date]] = []
    for s, e in sorted(r for r in ranges if r[0] <= r[1]):
        if out and s <= out[-1][1] + timedelta(days=1):
            if e > out[-1][1]:
                out[-1] = (out[-1][0], e)
        else:
            out.append((s, e))
    return out


def day_set(slots: list[Slot]) -> list[tuple[date, date]]:
    return merge_ranges([(x.start, x.end) for x in slots])


def slot_frame(spark: SparkSession, slots: list[Slot]) -> DataFrame:
    """The slots as a small table (report_date, slot, start_date, end_date)."""
    rows = [(x.report_date, x.slot, x.start, x.end) for x in slots]
    return literal_table(spark, rows, SLOT_SCHEMA)


def slot_days(spark: SparkSession, slots: list[Slot], limit: int) -> DataFrame:
    """One row per (report_date, slot, data_date) of every slot, marked for broadcast.

    Its row count is the summed length of the slots -- known here, before any
    job -- and it is only broadcast below ``limit`` rows; past that the join
    falls back to a shuffle.
    """
    n = sum(x.days for x in slots)
    frame = slot_frame(spark, slots).select(
        "report_date",
        "slot",
        F.explode(F.sequence("start_date", "end_date")).alias("data_date"),
        (F.datediff("end_date", "start_date") + 1).cast("int").alias("slot_days"),
    )
    return F.broadcast(frame) if n <= limit else frame
