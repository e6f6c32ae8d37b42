"""Worked cases on small rows built here, including odd rows (NULLs, ties, repeats).

Every value below is made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from busway.operators import cleaning, coach, corridor, feed, reports, speed


def ts(h, m=0, s=0, day=8):
    return dt.datetime(2025, 9, day, h, m, s)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_window_departures_normalise_after_midnight_and_wrapped_windows(spark):
    f = spark.createDataFrame(
        [("T1", "municipal", "06:00:00", "08:00:00", 600), ("T2", "municipal", "23:00:00", "01:00:00", 1800),
         ("T3", "municipal", "24:30:00", "26:00:00", 900), ("T4", "municipal", "00:00:00", "24:00:00", 600),
         ("T5", "municipal", "07:00:00", "07:00:00", 300)],
        "trip_id string, mode string, start_time string, end_time string, headway_secs int")
    got = {r.trip_id: (r.start_secs, r.end_secs, r.departures) for r in feed.window_departures(f).collect()}
    assert got["T1"] == (21600, 28800, 12)
    assert got["T2"] == (82800, 90000, 4)
    assert got["T3"] == (88200, 93600, 6)
    assert got["T4"][2] == 0
    assert got["T5"][2] == 0


def test_expand_headways_is_end_exclusive_and_keeps_offsets(spark):
    st = spark.createDataFrame(
        [("H", "municipal", 1, "A", "06:00:00"), ("H", "municipal", 2, "B", "06:10:00"),
         ("H", "municipal", 3, "C", None),
         ("T", "municipal", 0, "A", "25:05:00"), ("T", "municipal", 1, "B", "25:15:00")],
        "trip_id string, mode string, stop_sequence int, stop_id string, arrival_time string")
    st = st.withColumn("departure_time", F.col("arrival_time"))
    fr = spark.createDataFrame([("H", "municipal", "06:00:00", "07:00:00", 1200)],
                               "trip_id string, mode string, start_time string, end_time string, headway_secs int")
    out = feed.expand_headways(st, fr)
    h = rows(out.where("trip_id = 'H'").select("departure_secs", "stop_id", "arrival_secs"), "departure_secs",
             "stop_id")
    assert [r[0] for r in h[::3]] == [21600, 22800, 24000]
    assert h[:3] == [(21600, "A", 21600), (21600, "B", 22200), (21600, "C", None)]
    t = rows(out.where("trip_id = 'T'").select("departure_secs", "stop_id", "arrival_secs"), "stop_id")
    assert t == [(90300, "A", 90300), (90300, "B", 90900)]


def test_zone_runs_and_trip_bounds_follow_the_run_rules(spark):
    zones = "S S M M E E M M S".split()
    name = {"S": "start", "M": "middle", "E": "end"}
    z = spark.createDataFrame([("C1", "V1", ts(6, i), name[k]) for i, k in enumerate(zones)],
                              "service string, vehicle_id string, ts timestamp_ntz, zone string")
    runs_p = coach.zone_runs(z)
    assert [r.run for r in runs_p.orderBy("ts").collect()] == [0, 0, 1, 1, 2, 2, 3, 3, 4]
    directed = coach.run_directions(coach.runs(runs_p))
    rep = spark.createDataFrame([("C1", 0, "SH0"), ("C1", 1, "SH1")],
                                "service string, direction_id int, shape_id string")
    b = rows(coach.trip_bounds(directed, rep).select("direction_id", "departure_ts", "arrival_ts", "shape_id",
                                                      "trip_id"), "direction_id")
    assert b[0][:4] == (0, ts(6, 2), ts(6, 4), "SH0")
    assert b[1][:4] == (1, ts(6, 5), ts(6, 8), "SH1")
    assert b[0][4] == "V1-C1-I-SH0-20250908060200"


def test_zone_runs_span_days_without_breaking(spark):
    z = spark.createDataFrame(
        [("C1", "V1", ts(23, 58), "start"), ("C1", "V1", ts(23, 59), "middle"), ("C1", "V1", ts(0, 1, day=9), "middle"),
         ("C1", "V1", ts(0, 2, day=9), "end")], "service string, vehicle_id string, ts timestamp_ntz, zone string")
    assert [r.run for r in coach.zone_runs(z).orderBy("ts").collect()] == [0, 1, 1, 2]


def test_segment_hourly_speed_is_distance_weighted(spark):
    t = spark.createDataFrame(
        [("C", 1, "J1", 7, 300.0, 30.0, 36.0), ("C", 1, "J2", 7, 100.0, 20.0, 18.0),
         ("C", 1, "J3", 7, 0.0, 5.0, 0.0), ("C", 2, "J1", 7, 0.0, 0.0, None)],
        "corridor_id string, segment_id int, journey_id string, hour int, dist_m double, time_s double, "
        "speed_kmh double")
    got = {r.segment_id: (r.speed_kmh, r.samples) for r in speed.segment_hourly_speed(t).collect()}
    assert got[1] == (31.5, 3)
    assert got[2] == (None, 1)


def test_ping_steps_pair_before_dropping_backward_steps(spark):
    p = spark.createDataFrame(
        [("C", "J", ts(7, 0, 0), 10), ("C", "J", ts(7, 0, 10), 20), ("C", "J", ts(7, 0, 20), 14),
         ("C", "J", ts(7, 0, 30), 13), ("C", "J", ts(7, 0, 30, ), 13)],
        "corridor_id string, journey_id string, ts timestamp_ntz, marker int").dropDuplicates()
    s = rows(speed.ping_steps(p).select("prev_marker", "marker", "d_marker", "dt_s", "speed_ms"), "prev_marker")
    assert s == [(10, 20, 10, 10, 1.0), (14, 13, 0, 10, 0.0)]


def test_allocate_steps_shares_distance_and_time(spark):
    steps = spark.createDataFrame(
        [("C", "J", ts(7), 40, 60, 20, 10, 2.0), ("C", "J", ts(7, 1), 60, 60, 0, 5, 0.0)],
        "corridor_id string, journey_id string, ts timestamp_ntz, prev_marker int, marker int, d_marker int, "
        "dt_s bigint, speed_ms double")
    bounds = spark.createDataFrame([("C", 1, 3, 50), ("C", 2, 50, 98)],
                                   "corridor_id string, segment_id int, lo int, hi int")
    got = rows(speed.allocate_steps(steps, bounds).select("ts", "segment_id", "dist_m", "time_s"), "ts", "segment_id")
    assert got == [(ts(7), 1, 10.0, 5.0), (ts(7), 2, 10.0, 5.0), (ts(7, 1), 2, 0.0, 5.0)]


def test_corridor_hourly_speed_skips_null_segments_but_counts_their_samples(spark):
    seg = spark.createDataFrame([("C", 1, 7, 30.0, 2), ("C", 2, 7, None, 3), ("C", 3, 7, 60.0, 1)],
                                "corridor_id string, segment_id int, hour int, speed_kmh double, samples bigint")
    segments = spark.createDataFrame([("C", 1, 100), ("C", 2, 50), ("C", 3, 200)],
                                     "corridor_id string, segment_id int, length_int bigint")
    r = speed.corridor_hourly_speed(seg, segments).collect()[0]
    assert r.speed_kmh == 50.0 and r.samples == 6


def test_worst_hour_needs_enough_samples_and_breaks_ties_by_hour(spark):
    c = spark.createDataFrame([("C", 6, 10.0, 5), ("C", 7, 12.0, 100), ("C", 8, 12.0, 50), ("C", 9, 20.0, 11)],
                              "corridor_id string, hour int, speed_kmh double, samples bigint")
    r = speed.worst_hour(c).collect()[0]
    assert (r.hour, r.speed_kmh) == (7, 12.0)


def test_covering_lines_rank_by_stop_count_then_code(spark):
    refined = spark.createDataFrame([("C", "A"), ("C", "B"), ("C", "D")], "corridor_id string, stop_id string")
    lines = spark.createDataFrame(
        [("A", "100", 0), ("B", "100", 0), ("A", "833", 1), ("B", "833", 1), ("D", "33", 1), ("D", "7", 0),
         ("E", "33", 1)], "stop_id string, service string, direction_id int")
    got = rows(corridor.covering_lines(refined, lines).select("service", "direction_id", "n_stops"), "service")
    assert got == [("100", 0, 2), ("33", 1, 1)]


def test_clean_pings_keep_earliest_capture_and_map_aliases_exactly(spark):
    p = spark.createDataFrame(
        [("V1", ts(7), ts(7, 1), dt.date(2025, 9, 8), "VX1", -22.9, -43.2, 10.0, None),
         ("V1", ts(7), ts(7, 0, 30), dt.date(2025, 9, 8), "vx1", -22.91, -43.21, 11.0, None),
         ("V1", ts(7, 1), ts(7, 2), dt.date(2025, 9, 8), None, 0.0, 0.0, None, None),
         ("V1", ts(7, 2), ts(7, 3), dt.date(2025, 9, 8), "VX1", -22.9, -43.2, None, "garagem"),
         ("V1", ts(7, 2), ts(7, 3), dt.date(2025, 9, 8), "VX1", -22.9, -43.2, None, "garagem")],
        "vehicle_id string, ts timestamp_ntz, captured_ts timestamp_ntz, date date, service string, lat double, "
        "lon double, speed_kmh double, place_type string")
    aliases = spark.createDataFrame([("VX1", "101"), ("VX1", "101")], "alias string, service string").dropDuplicates()
    c = rows(cleaning.clean_pings(p, aliases).select("ts", "service", "lat"), "ts")
    assert c == [(ts(7), "vx1", -22.91), (ts(7, 2), "101", -22.9)]
    q = cleaning.quarantined_pings(p).collect()
    assert len(q) == 1 and q[0].reason == "zero position"


def test_recorded_trip_direction_codes_and_dedupe(spark):
    t = spark.createDataFrame(
        [("J1", "V", ts(6), ts(7)), ("J1", "V", ts(6), ts(8)), ("J2", "I", ts(6), ts(7)), ("J3", "X", ts(6), ts(7)),
         ("J4", None, ts(6), ts(7))], "journey_id string, direction string, departure_ts timestamp_ntz, "
                                      "arrival_ts timestamp_ntz")
    t = (t.withColumn("vehicle_id", F.lit("B")).withColumn("date", F.lit(dt.date(2025, 9, 8)))
          .withColumn("declared_service", F.lit("1")).withColumn("service", F.lit("1"))
          .withColumn("shape_id", F.lit("S")))
    aliases = spark.createDataFrame([], "alias string, service string")
    got = rows(cleaning.clean_recorded_trips(t, aliases).select("journey_id", "direction_id", "arrival_ts"),
               "journey_id")
    assert got == [("J1", 1, ts(7)), ("J2", 0, ts(7)), ("J3", 0, ts(7)), ("J4", None, ts(7))]


def test_peak_hour_and_busiest_stop_break_ties_early(spark):
    obs = spark.createDataFrame(
        [("C", "A", 7, 4), ("C", "B", 7, 2), ("C", "A", 8, 3), ("C", "B", 8, 3), ("C", "A", 9, 1)],
        "corridor_id string, stop_id string, hour int, observed bigint")
    peak = reports.peak_hour(obs)
    assert [(r.hour, r.mean_observed) for r in peak.collect()] == [(7, 3.0)]
    seq = spark.createDataFrame([("C", "A", 2), ("C", "B", 1), ("C", "Z", 3)],
                                "corridor_id string, stop_id string, stop_sequence int")
    obs2 = spark.createDataFrame([("C", "A", 7, 2), ("C", "B", 7, 2)],
                                 "corridor_id string, stop_id string, hour int, observed bigint")
    b = reports.busiest_stop(seq, peak, obs2).collect()[0]
    assert (b.stop_id, b.observed) == ("B", 2)


def test_corridor_hourly_mean_counts_gaps_as_zero(spark):
    obs = spark.createDataFrame([("C", "A", 7, 3), ("C", "B", 8, 2), ("C", "C", 8, 3)],
                                "corridor_id string, stop_id string, hour int, observed bigint")
    got = {r.hour: r.mean_observed for r in reports.corridor_hourly_mean(obs).collect()}
    assert len(got) == 24 and got[7] == 1 and got[8] == 2 and got[0] == 0
