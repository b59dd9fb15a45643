"""Row order of published reports and of the tables saved for review."""

import os
from itertools import groupby

import pytest

from periodix import catalog

TIERS = ["T1", "T2", "T34", "UNMAPPED", "ALL"]


def numbered_tables(df, name):
    rows = sorted(df.collect(), key=lambda r: (r[name], r.sort_key))
    tables = {table: list(group) for table, group in groupby(rows, key=lambda r: r[name])}
    for group in tables.values():
        assert [r.sort_key for r in group] == list(range(1, len(group) + 1))
    return tables


def place(table, r):
    if "trend" in table:
        return r.week_start
    if "inventory" in table:
        return TIERS.index(r.tier), r["pop"] is None, round(r["pop"] or 0, 9), r.city
    return TIERS.index(r.tier), r.city == "TOTAL", r.city or ""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weekly_tables_are_read_back_in_report_order(spark, data_root, folder):
    tables = numbered_tables(catalog.weekly_report_sorted(spark, os.path.join(data_root, folder)), "report_table")
    assert len(tables) == 7
    for name, rows in tables.items():
        assert rows == sorted(rows, key=lambda r: place(name, r)), name


def test_saved_tables_are_read_back_by_city_and_day(spark, data_root):
    root = os.path.join(data_root, "odd")
    tables = numbered_tables(catalog.sort_city_date(spark, root), "saved_table")
    assert {(name, len(rows)) for name, rows in tables.items()} == {tuple(r) for r in catalog.sink_review_snapshot(spark, root).collect()}
    for rows in tables.values():
        assert rows == sorted(rows, key=lambda r: (r.city, r.data_date))
    assert any(r.deal_area is None for r in tables["new_current"])
