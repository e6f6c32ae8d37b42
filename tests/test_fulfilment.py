"""Planned departures by date and matches of time spans, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from busway.operators import feed, fulfilment, planned

DAY = dt.date(2025, 9, 8)  # a Monday


def test_departures_after_midnight_fall_on_the_next_date(spark):
    deps = spark.createDataFrame([("t", 3600), ("t", 3600), ("t", 90000), ("u", 7200), ("u", None)], "trip_id string, departure_secs int")
    trips = spark.createDataFrame([("t", "sun", "10", 0), ("u", "mon", "10", 0)],
                                  "trip_id string, service_id string, service string, direction_id int")
    calendar = spark.createDataFrame([("sun", 0, 0, 0, 0, 0, 0, 1), ("mon", 1, 1, 0, 0, 0, 0, 0), ("mon", 1, 1, 0, 0, 0, 0, 0)],
                                     "service_id string, monday int, tuesday int, wednesday int, thursday int, friday int, "
                                     "saturday int, sunday int")
    dates = spark.createDataFrame([(DAY,), (DAY + dt.timedelta(2),)], "date date")
    plan = fulfilment.planned_by_date(deps, trips, calendar, dates)
    # Sunday's service day is not among the dates, but its late departure is on Monday.
    assert [tuple(r) for r in plan.select("date", "service", "direction_id", "planned").collect()] == [(DAY, "10", 0, 2)]
    recorded = spark.createDataFrame([(DAY, "10", 0), (DAY, "99", 0), (DAY, "10", None), (DAY + dt.timedelta(2), "10", 0)],
                                     "date date, service string, direction_id int")
    out = fulfilment.trip_fulfilment(plan, recorded, trips.select("service", "direction_id").distinct())
    assert sorted(tuple(r) for r in out.collect()) == [(DAY, "10", 0, 2, 1, 50.0), (DAY + dt.timedelta(2), "10", 0, 0, 1, None)]


def test_mutual_midpoints_equal_comparing_all_pairs(spark):
    rng = random.Random(8)
    start = dt.datetime(2025, 9, 8, 22)

    def spans(n, p):
        out = []
        for k in range(n):
            a = start + dt.timedelta(seconds=rng.randrange(0, 7000))
            out.append((f"{p}{k}", rng.choice("vw"), a, a + dt.timedelta(seconds=rng.choice([0, 1, 600, rng.randrange(9000)]))))
        return out

    a, b = spans(80, "a"), spans(80, "b")
    b += [("b80", *a[0][1:]), ("b81", "v", start, None), ("b82", "v", start, start - dt.timedelta(1))]
    ddl = "id string, vehicle_id string, departure_ts timestamp_ntz, arrival_ts timestamp_ntz"
    got = fulfilment.mutual_midpoints(spark.createDataFrame(a, ddl), spark.createDataFrame(b, ddl), ["vehicle_id"])
    want = sorted((x[0], y[0]) for x in a for y in b if y[3] and x[1] == y[1]
                  and y[2] <= x[2] + (x[3] - x[2]) / 2 <= y[3] and x[2] <= y[2] + (y[3] - y[2]) / 2 <= x[3])
    assert len(want) > 50 and sorted(tuple(r) for r in got.collect()) == want


def test_accuracy_counts_both_sides(spark):
    def at(h):
        return dt.datetime(2025, 9, 8, h)

    ddl = "id string, vehicle_id string, service string, direction_id int, departure_ts timestamp_ntz, arrival_ts timestamp_ntz"
    true = spark.createDataFrame([("r1", "v", "10", 0, at(7), at(8)), ("r2", "v", "10", 0, at(9), at(10)), ("r3", "v", "11", 0, at(7), at(8))], ddl)
    found = spark.createDataFrame([("i1", "v", "10", 0, at(7), at(8)), ("i2", "v", "10", 1, at(9), at(10))], ddl)
    services = spark.createDataFrame([("10",), ("12",)], "service string")
    got = sorted(tuple(r) for r in fulfilment.inference_accuracy(services, true, found).collect())
    assert got == [("10", 2, 2, 1, 1, 50.0), ("12", 0, 0, 0, 0, None)]


def test_filter_feed_by_trip_keeps_listed_trips_of_their_mode(spark):
    times = spark.createDataFrame([("a", "municipal", 1), ("a", "intercity", 1), ("b", "municipal", 1)], "trip_id string, mode string, stop_sequence int")
    listed = spark.createDataFrame([("a", "municipal"), ("a", "municipal")], "trip_id string, mode string")
    assert [tuple(r) for r in feed.filter_feed_by_trip(times, listed).select("trip_id", "mode").collect()] == [("a", "municipal")]


def test_planned_passing_by_service_splits_the_arrivals_at_each_proxy(spark):
    borrowed = spark.createDataFrame([("c", "s", "municipal", t, "p") for t in ("t1", "t2", "t2")],
                                     "corridor_id string, stop_id string, mode string, trip_id string, proxy_stop_id string")
    arrivals = spark.createDataFrame([("municipal", "t1", "p", 7, "10"), ("municipal", "t1", "p", 7, "10"), ("municipal", "t2", "p", 7, "20"),
                                      ("municipal", "t2", "q", 7, "20")], "mode string, trip_id string, stop_id string, hour int, service string")
    split = planned.planned_passing(borrowed, arrivals, ["service"]).collect()
    assert sorted((r["service"], r["planned"]) for r in split) == [("10", 2), ("20", 1)]
    assert planned.planned_passing(borrowed, arrivals).first()["planned"] == 3
