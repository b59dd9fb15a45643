"""The feed stream equals the batch scan, through late versions, restarts and unreadable figures."""

import os
from datetime import datetime

from periodix.session import run_folder
from periodix.sources.deals import feed_daily_area
from periodix.streaming.feed_stream import read_feed_result, start_feed_stream
from tests.builders import feed, make_sources


def at(day, hour):
    return datetime(2025, 3, day, hour)


ARRIVALS = [
    [feed(at(1, 9), "10000", at(1, 10)), feed(at(1, 9), "10000", at(1, 10)), feed(at(1, 12), " 25000.5 ", at(1, 13)), feed(at(2, 9), "N/A", at(2, 10))],
    # an older version of a known observation, a tie that the higher area wins, another district
    [feed(at(1, 9), "90000", at(1, 9)), feed(at(1, 12), "30000", at(1, 13)), feed(at(1, 9), "70000", at(1, 11), district="d1")],
    # after the restart: late versions of both days, one of which takes a figure back
    [feed(at(2, 9), "50000", at(9, 9)), feed(at(1, 12), None, at(9, 9)), feed(at(3, 9), "1", at(9, 9))],
]


def test_stream_keeps_daily_totals_through_a_restart(spark):
    base = run_folder(spark, "feed-test")
    source, result, state = (os.path.join(base, name) for name in ("source", "result", "state"))
    arrived = []
    for rows in ARRIVALS:
        arrived += rows
        make_sources(spark, revision_feed=rows).revision_feed.coalesce(1).write.mode("append").parquet(source)
        start_feed_stream(spark, source, result, state).awaitTermination()
        found = {tuple(r) for r in read_feed_result(spark, result).collect()}
        batch = feed_daily_area(make_sources(spark, revision_feed=arrived))
        assert found == {(r.city, r.data_date, None if r.deal_area is None else float(r.deal_area)) for r in batch.collect()}
    assert {(d.day, area) for _, d, area in found} == {(1, 1.0), (2, 5.0), (3, 0.0)}
