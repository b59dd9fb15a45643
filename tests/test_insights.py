"""Views that help people judge the figures."""

from datetime import date, timedelta

from periodix.plans.insights import suspicious_figures
from tests.builders import make_sources, primary


def test_each_figure_is_judged_by_two_sorts(spark):
    """Results of a sort are used several times; sorting anew for each use, and for each value, takes hours on many cities."""
    # Figures made up for the test: 1 to 5 units by turns, then one of 500.
    start = date(2025, 3, 3)
    rows = [primary("甲", start + timedelta(d), units=d % 5 + 1, ptype="resale_residential") for d in range(28)]
    rows.append(primary("甲", start + timedelta(28), units=500, ptype="resale_residential"))
    found = suspicious_figures(make_sources(spark, primary_deals=rows, cfg_resale=[("甲", "resale_residential")]))
    assert [(r.data_date, r.value, r.expected, r.spread, r.direction) for r in found.collect()] == [
        (date(2025, 3, 31), 500.0, 3.0, 1.0, "high")
    ]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sort_array(") + plan.count("array_sort(") == 2
