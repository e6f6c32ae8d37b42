"""Late-ping share on small built rows, including odd ones.

Every value below is made up for the test.
"""

from __future__ import annotations

import datetime as dt

from busway.operators import cleaning

SCHEMA = "vehicle_id string, ts timestamp_ntz, captured_ts timestamp_ntz, service string"


def ts(h, m=0, s=0, micro=0):
    return dt.datetime(2025, 9, 8, h, m, s, micro)


def test_late_ping_share_counts_delays_over_the_threshold(spark):
    rows = [
        ("V1", ts(6, 0, 0), ts(6, 0, 30), "100"),            # on time
        ("V1", ts(6, 1, 0), ts(6, 2, 30), "100"),            # exactly 90 s: not late
        ("V1", ts(6, 2, 0), ts(6, 3, 31), "100"),            # 91 s: late
        ("V1", ts(6, 3, 0, 900_000), ts(6, 4, 31), "100"),   # 91 whole seconds apart on the clock: late
        ("V2", ts(6, 5, 0), ts(6, 4, 0), "100"),             # captured before its GPS time
        ("V2", ts(7, 0, 0), ts(9, 0, 0), "100"),             # another hour
        ("V3", ts(6, 0, 0), ts(6, 10, 0), None),             # no service
        ("V3", ts(6, 1, 0), ts(6, 1, 5), None),
    ]
    got = {(r.service, r.hour): (r.pings, r.late_pings, r.late_share, r.max_delay_s)
           for r in cleaning.late_ping_share(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        ("100", 6): (5, 2, 40.0, 91),
        ("100", 7): (1, 1, 100.0, 7200),
        (None, 6): (2, 1, 50.0, 600),
    }


def test_late_ping_share_threshold_is_a_parameter(spark):
    rows = [("V1", ts(6, 0, 0), ts(6, 0, 30), "100"), ("V1", ts(6, 1, 0), ts(6, 1, 10), "100")]
    got = cleaning.late_ping_share(spark.createDataFrame(rows, SCHEMA), threshold_s=20).collect()
    assert [(r.pings, r.late_pings, r.late_share) for r in got] == [(2, 1, 50.0)]
