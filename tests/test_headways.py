"""Gaps between consecutive passages, headway regularity and dwell at stops, against brute force.

Every value below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import statistics
from collections import defaultdict

from busway.operators import passages

PASSAGE_SCHEMA = "journey_id string, stop_id string, service string, direction_id int, ts timestamp_ntz, hour int"
ARRIVAL_SCHEMA = "mode string, stop_id string, service string, direction_id int, hour int"


def ts(h, m=0, s=0, day=8):
    return dt.datetime(2025, 9, day, h, m, s)


def passage(journey, stop, service, direction, t):
    return (journey, stop, service, direction, t, t.hour)


# Odd rows: a tie in time (zero gap, ordered by journey), hours without passages between two
# passages, a passage after midnight (first of its day, no gap), a lone passage of another
# direction, two lines at one stop, and a planned line with no observed passage.
PASSAGES = [
    passage("J1", "S1", "100", 0, ts(6, 0)),
    passage("J2", "S1", "100", 0, ts(6, 10)),
    passage("J3", "S1", "100", 0, ts(6, 10)),
    passage("J4", "S1", "100", 0, ts(6, 45, 30)),
    passage("J5", "S1", "100", 0, ts(7, 5)),
    passage("J6", "S1", "100", 0, ts(9, 30)),
    passage("J7", "S1", "100", 0, ts(23, 50)),
    passage("J8", "S1", "100", 0, ts(0, 20, day=9)),
    passage("J9", "S1", "100", 0, ts(0, 40, day=9)),
    passage("K1", "S1", "100", 1, ts(6, 30)),
    passage("L1", "S1", "200", 0, ts(6, 5)),
    passage("L2", "S1", "200", 0, ts(6, 35)),
    passage("M1", "S2", "100", 0, ts(6, 2)),
    passage("M2", "S2", "100", 0, ts(7, 2)),
]

ARRIVALS = (
    [("municipal", "S1", "100", 0, 6)] * 4
    + [("municipal", "S1", "100", 0, 7)] * 2
    + [("municipal", "S1", "300", 0, 6)] * 3
    + [("intercity", "S1", "200", 0, 6)] * 5
)


def brute_gaps():
    """Gap of each passage to the previous one of its stop, line, direction and day, by sorting."""
    by_key = defaultdict(list)
    for j, stop, svc, d, t, h in PASSAGES:
        by_key[(stop, svc, d, t.date())].append((t, j, h))
    out = {}
    for (stop, svc, d, _), items in by_key.items():
        items.sort()
        for (t0, _, _), (t1, j, h) in zip(items, items[1:]):
            out[(stop, j)] = (svc, d, h, int((t1 - t0).total_seconds()))
    return out


def test_passage_gaps_equal_sorted_differences_within_each_day(spark):
    df = spark.createDataFrame(PASSAGES, PASSAGE_SCHEMA)
    got = {(r.stop_id, r.journey_id): (r.service, r.direction_id, r.hour, r.gap_s)
           for r in passages.passage_gaps(df).collect()}
    want = brute_gaps()
    assert got == want
    assert want[("S1", "J3")][3] == 0
    assert want[("S1", "J6")] == ("100", 0, 9, 8700)
    assert ("S1", "J8") not in want and ("S1", "K1") not in want


def test_headway_regularity_matches_brute_force(spark):
    gaps = passages.passage_gaps(spark.createDataFrame(PASSAGES, PASSAGE_SCHEMA))
    arrivals = spark.createDataFrame(ARRIVALS, ARRIVAL_SCHEMA)
    got = {(r.stop_id, r.service, r.direction_id, r.hour): r
           for r in passages.headway_regularity(gaps, arrivals).collect()}

    per_hour = defaultdict(list)
    for stop, svc, d, h, g in ((k[0], *v) for k, v in brute_gaps().items()):
        per_hour[(stop, svc, d, h)].append(g)
    planned = defaultdict(int)
    for mode, stop, svc, d, h in ARRIVALS:
        if mode == "municipal":
            planned[(stop, svc, d, h)] += 1

    assert set(got) == set(per_hour)
    for key, gs in per_hour.items():
        r = got[key]
        mean = sum(gs) / len(gs) / 60.0
        sd = statistics.stdev(gs) / 60.0 if len(gs) > 1 else None
        assert r.gaps == len(gs)
        assert abs(r.mean_gap_min - mean) < 1e-9
        if sd is None:
            assert r.sd_gap_min is None and r.cv is None
        else:
            assert abs(r.sd_gap_min - sd) < 1e-9
            assert (r.cv is None) if mean == 0 else abs(r.cv - sd / mean) < 1e-9
        n = planned.get(key)
        assert r.planned_per_hour == n
        assert r.planned_headway_min == (60.0 / n if n else None)
    assert got[("S1", "100", 0, 6)].planned_headway_min == 15.0
    assert got[("S1", "200", 0, 6)].planned_per_hour is None


# Dwell at stops: a trip's pings within 30 m of a stop its line calls at.  Planar metres,
# made up for the test.  Odd rows: a ping exactly 30 m away (kept), one just beyond, a trip
# with no direction, a line not eligible at a stop, and two stops close enough to share pings.
MATCHED = [
    ("J1", "100", 0, ts(6, 0, 0), 1000.0, 1000.0),
    ("J1", "100", 0, ts(6, 0, 20), 1010.0, 1000.0),
    ("J1", "100", 0, ts(6, 0, 45), 1030.0, 1000.0),
    ("J1", "100", 0, ts(6, 1, 30), 1030.5, 1000.0),
    ("J1", "100", 0, ts(6, 3, 0), 1045.0, 1000.0),
    ("J2", "100", None, ts(6, 5, 0), 1000.0, 1000.0),
    ("J3", "200", 1, ts(7, 0, 0), 1000.0, 1000.0),
    ("J3", "200", 1, ts(7, 0, 30), 1060.0, 1000.0),
    ("J4", "100", 1, ts(8, 59, 50), 1050.0, 1000.0),
    ("J4", "100", 1, ts(9, 0, 40), 1051.0, 1001.0),
]
TARGETS = [("S1", 1000.0, 1000.0), ("S2", 1050.0, 1000.0)]
ELIGIBLE = [("S1", "100", 0), ("S2", "100", 0), ("S1", "100", 1), ("S2", "100", 1), ("S2", "200", 1),
            ("S1", "100", None)]


def brute_dwell():
    lines = set(ELIGIBLE)
    near = defaultdict(list)
    for j, svc, d, t, x, y in MATCHED:
        for stop, sx, sy in TARGETS:
            if d is not None and (stop, svc, d) in lines and ((x - sx) ** 2 + (y - sy) ** 2) ** 0.5 <= 30.0:
                near[(j, stop, svc, d)].append(t)
    return {k: (min(v), max(v), min(v).hour, len(v), int((max(v) - min(v)).total_seconds()))
            for k, v in near.items()}


def test_stop_dwell_matches_brute_force(spark):
    matched = spark.createDataFrame(
        MATCHED, "journey_id string, service string, direction_id int, ts timestamp_ntz, x_m double, y_m double")
    targets = spark.createDataFrame(TARGETS, "stop_id string, x_m double, y_m double")
    eligible = spark.createDataFrame(ELIGIBLE, "stop_id string, service string, direction_id int")
    got = {(r.journey_id, r.stop_id, r.service, r.direction_id): (r.first_ts, r.last_ts, r.hour, r.pings, r.dwell_s)
           for r in passages.stop_dwell(matched, targets, eligible).collect()}
    want = brute_dwell()
    assert got == want
    assert want[("J1", "S1", "100", 0)] == (ts(6, 0, 0), ts(6, 0, 45), 6, 3, 45)
    assert ("J3", "S1", "200", 1) not in want and ("J3", "S2", "200", 1) in want
    assert want[("J4", "S2", "100", 1)][2:] == (8, 2, 50)


def test_bunching_share_matches_brute_force(spark):
    gaps = passages.passage_gaps(spark.createDataFrame(PASSAGES, PASSAGE_SCHEMA))
    arrivals = spark.createDataFrame(ARRIVALS, ARRIVAL_SCHEMA)
    got = {(r.stop_id, r.service, r.direction_id, r.hour): (r.gaps, r.bunched, r.bunched_share, r.planned_headway_min)
           for r in passages.bunching_share(gaps, arrivals).collect()}

    planned = defaultdict(int)
    for mode, stop, svc, d, h in ARRIVALS:
        if mode == "municipal":
            planned[(stop, svc, d, h)] += 1
    per_hour = defaultdict(list)
    for (stop, _), (svc, d, h, g) in brute_gaps().items():
        if (stop, svc, d, h) in planned:
            per_hour[(stop, svc, d, h)].append(g)
    want = {}
    for key, gs in per_hour.items():
        limit = 0.25 * 3600.0 / planned[key]
        bunched = sum(1 for g in gs if g < limit)
        want[key] = (len(gs), bunched, 100.0 * bunched / len(gs), 60.0 / planned[key])
    assert got == want
    # Hour 6 of line 100 at S1 is planned every 15 min: the 0 s tie and the 10 min gap are
    # compared with 3 min 45 s, so only the tie is bunched.
    assert got[("S1", "100", 0, 6)] == (3, 1, 100.0 / 3, 15.0)


def test_excess_wait_matches_brute_force(spark):
    gaps = passages.passage_gaps(spark.createDataFrame(PASSAGES, PASSAGE_SCHEMA))
    arrivals = spark.createDataFrame(ARRIVALS, ARRIVAL_SCHEMA)
    got = {(r.stop_id, r.service, r.direction_id, r.hour): r
           for r in passages.excess_wait(gaps, arrivals).collect()}

    planned = defaultdict(int)
    for mode, stop, svc, d, h in ARRIVALS:
        if mode == "municipal":
            planned[(stop, svc, d, h)] += 1
    per_hour = defaultdict(list)
    for (stop, _), (svc, d, h, g) in brute_gaps().items():
        if (stop, svc, d, h) in planned:
            per_hour[(stop, svc, d, h)].append(g)
    assert set(got) == set(per_hour)
    for key, gs in per_hour.items():
        r = got[key]
        expected = sum(g * g for g in gs) / (2.0 * sum(gs)) / 60.0 if sum(gs) > 0 else None
        assert r.gaps == len(gs)
        assert r.planned_wait_min == 30.0 / planned[key]
        if expected is None:
            assert r.expected_wait_min is None and r.excess_wait_min is None
        else:
            assert abs(r.expected_wait_min - expected) < 1e-9
            assert abs(r.excess_wait_min - (expected - 30.0 / planned[key])) < 1e-9
    # Gaps of 0, 600 and 2130 s at S1 on line 100 in hour 6, planned every 15 min.
    r = got[("S1", "100", 0, 6)]
    assert abs(r.expected_wait_min - (600 ** 2 + 2130 ** 2) / (2.0 * 2730) / 60.0) < 1e-9
