"""Speeds on the road network, running speeds and delays on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

from busway.operators import network, speed


def ts(h, m=0, s=0, day=8):
    return dt.datetime(2025, 9, day, h, m, s)


def to_line(x, y, x1, y1, x2, y2):
    length = (x2 - x1) ** 2 + (y2 - y1) ** 2
    t = 0 if length == 0 else min(1, max(0, ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / length))
    return math.hypot(x - x1 - t * (x2 - x1), y - y1 - t * (y2 - y1))


def test_nearest_way_equals_comparing_all_ways(spark):
    rng = random.Random(7)

    def place():
        return rng.choice([rng.uniform(-900, 900), float(rng.randrange(-800, 800, 200))])

    ways = [(k, place(), place()) for k in range(60)]
    edges = [(k, x, y, x + rng.uniform(-700, 700), y + rng.uniform(-700, 700)) for k, x, y in ways]
    edges += [(70, *edges[3][1:]), (1, *edges[5][1:]), (71, 10.0, 10.0, 10.0, 10.0)]  # shared stretches and a single point
    pings = [(k, place(), place()) for k in range(1500)] + [(k, e[1], e[2]) for k, e in enumerate(edges, 2000)]
    got = {r["id"]: r["way_id"] for r in network.nearest_way(
        spark.createDataFrame(pings, "id int, x_m double, y_m double"),
        spark.createDataFrame(edges, "way_id long, x1 double, y1 double, x2 double, y2 double")).collect()}
    want = {}
    for k, x, y in pings:
        mm, way = min((round(1000 * to_line(x, y, *e[1:])), e[0]) for e in edges)
        if mm <= 30000:
            want[k] = way
    assert len(want) > 200 and got == want


def test_network_speed_weighs_trips_alike(spark):
    lon, lat = -46.6, -23.5
    line = [(lon, lat), (lon + 0.002, lat)]
    roads = spark.createDataFrame([(5, "primary", None, line), (4, "footway", None, line), (6, "tertiary", None, [])],
                                  "way_id long, highway string, tunnel string, vertices array<struct<lon: double, lat: double>>")
    from busway.functions.geo import with_utm
    pings = [("a", ts(7, 0), 10.0), ("a", ts(7, 1), 20.0), ("a", ts(7, 2), None), ("b", ts(7, 5), 45.0), ("b", ts(8, 0), 1.0)]
    p = spark.createDataFrame([(v, t, lon + 0.001, lat, s) for v, t, s in pings],
                              "vehicle_id string, ts timestamp_ntz, lon double, lat double, speed_kmh double")
    trips = spark.createDataFrame([("j1", "a", ts(7), ts(7, 30)), ("j2", "b", ts(7), ts(7, 30)), ("j3", "a", ts(9), ts(9, 30))],
                                  "journey_id string, vehicle_id string, departure_ts timestamp_ntz, arrival_ts timestamp_ntz")
    got = network.network_speed(with_utm(p, "lon", "lat", "x_m", "y_m"), trips, roads).collect()
    assert [tuple(r) for r in got] == [(5, 7, "primary", 2, 30.0)]


def test_running_speed_leaves_out_steps_at_one_stop(spark):
    # Marker and stops of each ping: the bus stands at A for 60 s, moves on, and passes B without two pings there.
    pings = [(0, 10, None), (10, 110, ["A"]), (70, 120, ["A", "C"]), (80, 220, ["B"]), (90, 320, None)]
    rows = [("c", "j", ts(7, s // 60, s % 60), m, stops) for s, m, stops in pings]
    located = spark.createDataFrame(rows, "corridor_id string, journey_id string, ts timestamp_ntz, marker int, stops array<string>")
    steps = speed.ping_steps(located)
    assert [r["dwelling"] for r in steps.orderBy("ts").collect()] == [False, True, False, False]
    bounds = spark.createDataFrame([("c", 1, 1, 400)], "corridor_id string, segment_id int, lo int, hi int")
    r = speed.running_speed(speed.allocate_steps(steps, bounds)).first()
    # 310 m in 90 s altogether; 300 m in 30 s while running.
    assert (r["speed_kmh"], r["running_kmh"], r["dwell_s"], r["samples"]) == (12.4, 36.0, 60.0, 1)


def test_bus_delay_against_the_fastest_hour(spark):
    trips = spark.createDataFrame([("c", 1, "a", 7, 300.0, 60.0), ("c", 1, "b", 7, 300.0, 90.0), ("c", 1, "d", 7, 0.0, 0.0),
                                   ("c", 1, "e", 9, 300.0, 10.0), ("c", 2, "a", 7, 0.0, 30.0)],
                                  "corridor_id string, segment_id int, journey_id string, hour int, dist_m double, time_s double")
    speeds = spark.createDataFrame([("c", 1, 7, 14.4, 20), ("c", 1, 8, 36.0, 3), ("c", 1, 9, 108.0, 2), ("c", 2, 7, 0.0, 1)],
                                   "corridor_id string, segment_id int, hour int, speed_kmh double, samples long")
    got = sorted(tuple(r) for r in speed.bus_delay(trips, speeds, 1).collect())
    # Hour 9 has too few samples to set the free speed; segment 2 has none.
    assert got == [("c", 1, 7, 2, 36.0, 1.5), ("c", 1, 9, 1, 36.0, 0.0)]


def test_nearest_way_searches_once_per_ping(spark):
    pings = spark.createDataFrame([(1, 5.0, 5.0)], "id int, x_m double, y_m double")
    edges = spark.createDataFrame([(7, 0.0, 0.0, 90.0, 0.0)], "way_id long, x1 double, y1 double, x2 double, y2 double")
    found = network.nearest_way(pings, edges)
    assert found.columns == ["id", "x_m", "y_m", "way_id"] and [tuple(r) for r in found.collect()] == [(1, 5.0, 5.0, 7)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("array_min(") == 1
