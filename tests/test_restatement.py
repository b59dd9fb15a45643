"""Published against restated weekly figures, on hand-worked late and revised rows."""

from datetime import date, datetime

from periodix.plans.restatement import weekly_restatement
from tests.builders import feed, make_sources, primary, project, secondary

SUNDAY = date(2025, 3, 9)
MONDAY, TUESDAY, SATURDAY = date(2025, 3, 3), date(2025, 3, 4), date(2025, 3, 8)
IN_TIME, LATE = datetime(2025, 3, 9, 8, 0), datetime(2025, 3, 9, 8, 1)


def restated(src, dates):
    return {(r.report_date, r.market): tuple(r)[2:] for r in weekly_restatement(src, dates).collect()}


def test_late_primary_replaces_the_early_secondary_figure(spark):
    src = make_sources(
        spark,
        cfg_new=[("A", "new_residential", "official", True), ("P", "new_residential", "project", False), ("澜城", "new_all", "official", False)],
        cfg_resale=[("A", "resale_all")],
        primary_deals=[
            primary("A", MONDAY, 30000, loaded=LATE),
            primary("A", TUESDAY, 10000, loaded=IN_TIME),
            primary("A", TUESDAY, 20000, loaded=LATE),
            # Known as missing on the report morning, so the secondary figure of that day did not count then either.
            primary("A", SATURDAY, None, loaded=IN_TIME),
            primary("A", SATURDAY, 50000, loaded=LATE),
            primary("A", TUESDAY, None, units=7, ptype="resale_all", loaded=LATE),
        ],
        secondary_deals=[secondary("A", MONDAY, 20000, loaded=IN_TIME), secondary("A", SATURDAY, 90000, loaded=IN_TIME)],
        project_deals=[project("P", MONDAY, 1)],
        revision_feed=[
            feed(datetime(2025, 3, 3, 9), "40000", datetime(2025, 3, 3, 10)),
            feed(datetime(2025, 3, 3, 9), "60000", datetime(2025, 3, 20, 10)),
        ],
    )
    found = restated(src, [SUNDAY, date(2025, 3, 16)])
    # published: 2 (secondary) + 1 + 0 (Saturday's gap means zero) + 1 (project) + 4 (feed)
    assert found[SUNDAY, "new"] == (8.0, 17.0, 1.125, 4)
    # nothing was known, so there is no rate
    assert found[SUNDAY, "resale"] == (0.0, 7.0, None, 1)
    assert found[date(2025, 3, 16), "new"] == (0.0, 0.0, None, 0)


def test_without_cities_every_report_has_zeros(spark):
    assert restated(make_sources(spark), [SUNDAY]) == {(SUNDAY, m): (0.0, 0.0, None, 0) for m in ("new", "resale")}
