"""Small input tables built in the tests, with every column of the declared schemas."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from periodix.sources.tables import SCHEMAS, Sources

LOADED = datetime(2025, 1, 1, 6, 0)


def dec(x):
    return None if x is None else Decimal(str(x))


def primary(city, d, area=None, units=None, ptype="new_residential", segment="overall", date_type="day",
            dim="city", district=None, inv_units=None, inv_area=None, loaded=LOADED):
    return (city, d, ptype, segment, date_type, dim, district, dec(area), units, inv_units, dec(inv_area), loaded)


def secondary(city, d, area=None, units=None, ptype="new_residential", segment="overall", loaded=LOADED):
    return (city, d, ptype, segment, "day", "city", dec(area), units, loaded)


def project(city, d, area):
    return (city, d, "new_residential", "day", "city", dec(area))


def feed(data_time, area, create_time, district="citywide", kind="new_home"):
    return (district, kind, data_time, area, create_time)


def supplement(market, city, d, value, row_no, remark=None):
    return (market, city, d, dec(value), row_no, remark)


def make_sources(spark, **rows) -> Sources:
    frames = {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()}
    return Sources(spark, "unused", frames)
