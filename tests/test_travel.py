"""Travel times, queues at stops, corridor proposals and unrecorded trips, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

from busway.functions.ranks import ranked_values
from busway.operators import candidates, fulfilment, queues, speed, travel

DAY = dt.datetime(2025, 9, 8)  # a Monday


def at(hour, minute=0, second=0, day=0):
    return DAY + dt.timedelta(days=day, hours=hour, minutes=minute, seconds=second)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ranked_values_equal_sorting(spark):
    rng = random.Random(3)
    data = [(rng.choice("ab"), rng.randrange(20), rng.randrange(1, 4)) for _ in range(150)] + [("c", 5, 1)]
    df = spark.createDataFrame(data, "k string, v int, w int")
    want = []
    for k in "abc":
        v = sorted(x for g, x, w in data if g == k for _ in range(w))
        want.append((k, len(v), v[math.ceil(len(v) / 2) - 1], v[math.ceil(9 * len(v) / 10) - 1]))
    assert rows(ranked_values(df, ["k"], "v", {"half": (1, 2), "most": (9, 10)}, weight="w")) == want


def test_corridor_travel_times_take_whole_runs_in_the_right_order(spark):
    seq = spark.createDataFrame([("c", "s9", 1), ("c", "s5", 2), ("c", "s1", 3), ("d", "s1", 1)],
                                "corridor_id string, stop_id string, stop_sequence int")
    runs = [(f"j{k}", secs) for k, secs in enumerate((1500, 600, 700, 660))]
    seen = [("c", "s9", j, at(7, 50)) for j, _ in runs] + [("c", "s1", j, at(7, 50) + dt.timedelta(seconds=s)) for j, s in runs]
    seen += [("c", "s9", "back", at(7, 50)), ("c", "s1", "back", at(7, 40)), ("c", "s9", "half", at(7)), ("c", "s5", "half", at(8)),
             ("c", "s9", "still", at(7)), ("c", "s1", "still", at(7)), ("d", "s1", "j0", at(7))]
    passages = spark.createDataFrame(seen, "corridor_id string, stop_id string, journey_id string, ts timestamp_ntz")
    assert rows(travel.corridor_travel_times(passages, seq)) == [("c", 7, 4, 660, 1500)]


def test_planned_run_times_weigh_the_days_a_trip_runs(spark):
    deps = spark.createDataFrame([("w", 90000, 1, "a", 90000), ("w", 90000, 2, "b", 90600), ("w", 90000, 3, "a", 91000), ("w", 90000, 4, "c", None),
                                  ("s", 3600, 2, "b", 4000), ("off", 3600, 2, "b", 3700)],
                                 "trip_id string, departure_secs int, stop_sequence int, stop_id string, arrival_secs int")
    trips = spark.createDataFrame([("w", "week", "10", 0), ("s", "sun", "10", 0), ("off", "week_DESAT", "10", 0)],
                                  "trip_id string, service_id string, service string, direction_id int")
    calendar = spark.createDataFrame([("week", 1, 1, 1, 1, 1, 0, 0), ("week_DESAT", 1, 1, 1, 1, 1, 1, 1), ("sun", 0, 0, 0, 0, 0, 0, 1)],
                                     "service_id string, monday int, tuesday int, wednesday int, thursday int, friday int, saturday int, sunday int")
    dates = spark.createDataFrame([(at(0, day=k).date(),) for k in (0, 1, 6, 7)], "date date")
    plan = travel.planned_runs(deps, trips, calendar, dates)
    assert rows(plan) == [("10", 0, "a", 1, 0, 3), ("10", 0, "b", 1, 400, 1), ("10", 0, "b", 1, 600, 3)]

    passages = spark.createDataFrame([("j", "10", 0, "b", at(1, 20)), ("j", "10", 0, "z", at(1, 30))],
                                     "journey_id string, service string, direction_id int, stop_id string, ts timestamp_ntz")
    recorded = spark.createDataFrame([("j", at(1, 5))], "journey_id string, departure_ts timestamp_ntz")
    assert rows(travel.timetable_run_times(passages, recorded, plan)) == [("10", 0, "b", 1, 1, 900, 600), ("10", 0, "z", 1, 1, 1500, None)]


def secs(t):
    return int((t - dt.datetime(1970, 1, 1)).total_seconds())


def test_two_stays_that_overlap_share_eleven_seconds(spark):
    stays = [("s", "v", secs(at(8)), secs(at(8, 0, 30))), ("s", "w", secs(at(8, 0, 20)), secs(at(8, 0, 50))), ("s", "x", secs(at(8, day=1)), secs(at(8, day=1)))]
    df = spark.createDataFrame(stays, "stop_id string, vehicle_id string, first_s long, last_s long")
    assert rows(queues.stop_queues(df)) == [("s", 8, 2, 11)]


def test_stop_queues_equal_counting_every_second(spark):
    rng = random.Random(5)
    stays = []
    for _ in range(300):
        a = secs(at(rng.choice([22, 23]), rng.randrange(60), rng.randrange(60), day=rng.randrange(3)))
        stays.append((rng.choice("st"), rng.choice("uvwxyz"), a, a + rng.choice([0, 5, 600, 5000])))
    here = defaultdict(set)
    for stop, bus, a, b in stays:
        for s in range(a, b + 1):
            here[stop, s].add(bus)
    want = defaultdict(lambda: [0, 0])
    for (stop, s), buses in here.items():
        w = want[stop, s // 3600 % 24]
        w[0], w[1] = max(w[0], len(buses)), w[1] + (len(buses) > 1)
    df = spark.createDataFrame(stays, "stop_id string, vehicle_id string, first_s long, last_s long")
    assert rows(queues.stop_queues(df)) == sorted((*k, *v) for k, v in want.items())


def test_a_ping_elsewhere_ends_a_stay(spark):
    places = [(0, 0.0), (10, 30.0), (20, 31.0), (30, 0.0), (40, 0.0)]
    pings = spark.createDataFrame([("j", "v", "10", 0, at(8, 0, s), x, 0.0) for s, x in places],
                                  "journey_id string, vehicle_id string, service string, direction_id int, ts timestamp_ntz, x_m double, y_m double")
    stops = spark.createDataFrame([("s", 0.0, 0.0)], "stop_id string, x_m double, y_m double")
    lines = spark.createDataFrame([("s", "10", 0)], "stop_id string, service string, direction_id int")
    t = secs(at(8))
    assert rows(queues.stop_stays(pings, stops, lines)) == [("s", "v", t, t), ("s", "v", t, t + 10), ("s", "v", t + 30, t + 30), ("s", "v", t + 30, t + 40)]


def test_stretch_with_most_buses_and_ties(spark):
    loads = {"long": [1, 5, 5, 1, 5, 5, 0], "short": [2, 3], "idle": [0, 0, 0, 0]}
    df = spark.createDataFrame([(s, k, v) for s, vs in loads.items() for k, v in enumerate(vs, 1)], "shape_id string, sample int, load long")
    assert rows(candidates.busiest_stretches(df, 3)) == [("idle", 1, 3, 0.0), ("long", 1, 3, 11 / 3), ("short", 1, 2, 2.5)]


def test_point_loads_count_each_shape_on_the_road_once(spark):
    points = spark.createDataFrame([("a", 1, 10.0, 0.0), ("a", 2, 500.0, 0.0)], "shape_id string, sample int, x_m double, y_m double")
    edges = spark.createDataFrame([("municipal", "a", 0.0, 0.0, 10.0, 0.0), ("municipal", "a", 10.0, 0.0, 20.0, 0.0), ("intercity", "a", 0.0, 4.0004, 20.0, 4.0004),
                                   ("municipal", "b", 0.0, 4.001, 20.0, 4.001)], "mode string, shape_id string, x1 double, y1 double, x2 double, y2 double")
    buses = spark.createDataFrame([("municipal", "a", 7), ("intercity", "a", 20), ("municipal", "b", 100)], "mode string, shape_id string, buses long")
    assert rows(candidates.point_loads(points, edges, buses)) == [("a", 1, 27), ("a", 2, 0)]


def test_lane_effect_weighs_services_that_ran_in_both_periods(spark):
    d = [at(0, day=k).date() for k in range(4)]
    trips = spark.createDataFrame([("a0", "10", d[0]), ("a1", "10", d[2]), ("b0", "20", d[1]), ("b1", "20", d[3]), ("new", "30", d[2]), ("late", "10", at(0, day=9).date())],
                                  "journey_id string, service string, date date")
    ran = [("a0", 100.0, 50.0), ("a1", 200.0, 40.0), ("b0", 100.0, 10.0), ("b1", 100.0, 10.0), ("new", 100.0, 1.0), ("late", 100.0, 1.0)]
    speeds = spark.createDataFrame([("c", 1, j, 7, m, s) for j, m, s in ran], "corridor_id string, segment_id int, journey_id string, hour int, dist_m double, time_s double")
    # At their paces before, the trips after would have taken 100 + 10 s instead of 50 s.
    assert rows(speed.lane_effect(speeds, trips, d[:2], d[2:])) == [("c", 1, 7, 2, 3.6 * 300 / 110, 3.6 * 300 / 50, 60 / 60 / 2)]


def test_unrecorded_trips_equal_comparing_all_pairs(spark):
    rng = random.Random(11)

    def spans(n, p):
        starts = [at(22) + dt.timedelta(seconds=rng.randrange(40000)) for _ in range(n)]
        return [(f"{p}{k}", rng.choice("vwxyz"), a, a + dt.timedelta(seconds=rng.choice([0, 1, 900, 5001]))) for k, a in enumerate(starts)]

    found, known = spans(80, "i"), spans(25, "r")
    ddl = "{} string, vehicle_id string, departure_ts timestamp_ntz, arrival_ts timestamp_ntz"
    out = fulfilment.unrecorded(spark.createDataFrame(found, ddl.format("trip_id")), spark.createDataFrame(known, ddl.format("journey_id")))

    def middle_in(a, b):
        return b[2] <= a[2] + (a[3] - a[2]) / 2 <= b[3]

    want = [i for i in found if not any(i[1] == r[1] and (middle_in(i, r) or middle_in(r, i)) for r in known)]
    assert 10 < len(want) < 75 and rows(out) == sorted(want)
