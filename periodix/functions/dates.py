"""Report calendar as Spark Column expressions.

These work on any date column, so a table of report dates can be expanded into
its comparison ranges on the executors. Weeks run Sunday to Saturday and are
numbered by the ISO week of their Monday; "last year" for a week is 364 days
back, so weekdays line up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(d: Column | str) -> Column:
    return F.col(d) if isinstance(d, str) else d


def week_start(d: Column | str) -> Column:
    """The Sunday on or before ``d``."""
    d = _c(d)
    return F.date_sub(d, F.dayofweek(d) - 1)


def report_week_no(d: Column | str) -> Column:
    """ISO week number of the Monday after the report week's Sunday."""
    return F.weekofyear(F.date_add(week_start(d), 1))


def report_week_label(d: Column | str) -> Column:
    """Display label of the report week, such as 第51周; it carries no year."""
    return F.concat(F.lit("第"), F.lpad(report_week_no(d).cast("string"), 2, "0"), F.lit("周"))


def same_weekday_ly(d: Column | str) -> Column:
    """The same weekday one year earlier: 364 days back, also for 29 February."""
    return F.date_sub(_c(d), 364)


def trailing_interval(d: Column | str, n: int) -> tuple[Column, Column]:
    """Inclusive range of ``n + 1`` days ending the day before ``d``."""
    d = _c(d)
    return F.date_sub(d, n + 1), F.date_sub(d, 1)


def month_start(d: Column | str) -> Column:
    return F.trunc(_c(d), "MM")


def prev_month_start(d: Column | str) -> Column:
    return F.add_months(month_start(d), -1)


def mtd_ranges(report_date: Column | str) -> dict[str, Column]:
    """Month-to-date and its matching ranges last month and last year.

    S is the Saturday before the Sunday report date. The previous range covers
    days 1 .. min(day(S), length of that month); the last-year range ends on
    ``add_months(S, -12)``, whose day is clamped to the month's length.
    """
    s = F.date_sub(_c(report_date), 1)
    prev_start = prev_month_start(s)
    k = F.least(F.dayofmonth(s), F.dayofmonth(F.last_day(prev_start)))
    ly_end = F.add_months(s, -12)
    return {
        "cur_start": month_start(s),
        "cur_end": s,
        "prev_start": prev_start,
        "prev_end": F.date_add(prev_start, k - 1),
        "ly_start": month_start(ly_end),
        "ly_end": ly_end,
    }


def month_ranges(report_date: Column | str) -> dict[str, Column]:
    """The comparison ranges of a monthly report for month-end ``report_date``."""
    e = _c(report_date)
    ly_end = F.last_day(F.add_months(e, -12))
    return {
        "month_start": month_start(e),
        "prev_start": prev_month_start(e),
        "prev_end": F.date_sub(month_start(e), 1),
        "ly_start": month_start(ly_end),
        "ly_end": ly_end,
        "six_start": F.add_months(month_start(e), -5),
        "ytd_start": F.trunc(e, "YEAR"),
        "ly_ytd_start": F.add_months(F.trunc(e, "YEAR"), -12),
    }


def scan_envelope(report_date: Column | str) -> dict[str, Column]:
    """Smallest ranges covering every current and last-year range of a weekly report."""
    s = F.date_sub(_c(report_date), 1)
    ly_anchor = F.add_months(s, -12)
    return {
        "cur_start": F.least(F.date_sub(s, 55), prev_month_start(s)),
        "cur_end": s,
        "ly_start": F.least(F.date_sub(s, 370), month_start(ly_anchor)),
        "ly_end": F.greatest(F.date_sub(s, 364), ly_anchor),
    }


def month_label(d: Column | str) -> Column:
    """Unpadded month label such as 2024-3."""
    return F.date_format(_c(d), "yyyy-M")


def short_month_label(d: Column | str) -> Column:
    """Unpadded short month label such as 24-3."""
    return F.date_format(_c(d), "yy-M")


def is_sunday(d: Column | str) -> Column:
    return F.dayofweek(_c(d)) == 1


def is_month_end(d: Column | str) -> Column:
    d = _c(d)
    return d == F.last_day(d)


def is_weekend(d: Column | str) -> Column:
    return F.dayofweek(_c(d)).isin(1, 7)


def default_weekly_anchor(today: Column | str) -> Column:
    """Latest Sunday on or before ``today``."""
    return week_start(today)


def default_monthly_anchor(today: Column | str) -> Column:
    """Last day of the month before ``today``."""
    return F.date_sub(month_start(today), 1)
