"""Numeric and text helpers of the report, as native Column expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def growth(current: Column | str, base: Column | str) -> Column:
    """(current - base) / base as a double; NULL when the base is 0 or NULL."""
    cur = _c(current).cast("double")
    b = _c(base).cast("double")
    return F.when(b != 0, (cur - b) / b)


def rescale(value: Column | str, factor: Decimal) -> Column:
    """Exact decimal rescaling, keeping NULL."""
    return _c(value) * F.lit(factor)


def round_half_up(value: Column | str, digits: int = 2) -> Column:
    """Decimal rounding, half away from zero (Spark ``round`` on decimals)."""
    return F.round(_c(value), digits)



def parse_area_text(text: Column | str) -> Column:
    """Area written as text: blanks trimmed; empty, 'N/A', unparseable or NULL text is NULL."""
    return F.trim(_c(text)).try_cast("decimal(30,6)")


def parse_percent(text: Column | str) -> Column:
    """Signed percentage text such as '-13.71%' as a fraction (-0.1371); NULL if it does not parse."""
    t = F.trim(_c(text))
    body = F.regexp_replace(t, "%$", "")
    return F.when(t.endswith("%"), body.try_cast("double") / F.lit(100.0))


def percent_sign_class(value: Column | str) -> Column:
    """Colouring rule of the report: negative growth is flagged, everything else is not."""
    v = _c(value)
    return F.when(v < 0, F.lit("negative")).when(v.isNotNull(), F.lit("non_negative"))
