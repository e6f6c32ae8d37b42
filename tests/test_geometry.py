"""Geometry properties: projection, grid join against brute force, cutting and sampling lines.

Coordinates below are made up for the test.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from busway.functions.geo import with_lonlat, with_utm
from busway.functions.joins import grid_join
from busway.operators import geometry, speed


def test_utm_origin_and_round_trip(spark):
    pts = [(-45.0, 0.0)] + [(float(x), float(y)) for x, y in
                            zip(np.linspace(-47.9, -42.1, 25), np.linspace(-25.0, -20.0, 25))]
    df = spark.createDataFrame(pts, "lon double, lat double")
    out = with_lonlat(with_utm(df, "lon", "lat", "x", "y"), "x", "y", "lon2", "lat2").collect()
    assert abs(out[0].x - 500000.0) < 1e-6 and abs(out[0].y - 10000000.0) < 1e-6
    for r in out:
        assert abs(r.lon2 - r.lon) < 1e-9 and abs(r.lat2 - r.lat) < 1e-9


def test_projection_is_not_repeated_in_null_checks(spark):
    pings = spark.range(3).selectExpr("id", "-43.2 - id / 100 AS lon", "IF(id = 2, NULL, -22.9) AS lat")
    at = with_utm(pings, "lon", "lat", "x_m", "y_m")
    rows = {r.id: r for r in at.collect()}
    assert at.columns == ["id", "lon", "lat", "x_m", "y_m"] and rows[2].x_m is None and rows[2].y_m is None
    stops = at.select(F.col("id").alias("stop_id"), *[F.col(a).alias(b) for b, a in zip(("x1", "y1", "x2", "y2"), ("x_m", "y_m") * 2)])
    pairs = grid_join(at.select("id", "x_m", "y_m"), stops, 500.0, 500.0, broadcast_segments=False)
    assert sorted((r.id, r.stop_id) for r in pairs.collect()) == [(0, 0), (1, 1)]
    # Each side projects its points once: one arc tangent each.
    assert pairs._jdf.queryExecution().optimizedPlan().toString().upper().count("ATAN2(") == 2


def test_grid_join_works_out_each_position_once(spark):
    points = spark.createDataFrame([(1, 30.0, 40.0), (2, 30.0, 400.0)], "pid int, x_m double, y_m double")
    edges = spark.createDataFrame([(7, 0.0, 0.0, 100.0, 0.0)], "sid int, x1 double, y1 double, x2 double, y2 double")
    pairs = grid_join(points, edges, 50.0, cell=100.0, broadcast_segments=False)
    assert [(r.pid, r.sid, r.t, r.foot_x, r.foot_y, r.dist_m) for r in pairs.collect()] == [(1, 7, 0.3, 30.0, 0.0, 40.0)]
    # Only the position along the edge is clamped to 1.
    assert pairs._jdf.queryExecution().optimizedPlan().toString().lower().count("least(1.0") == 1


def test_grid_join_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    p = rng.uniform(0, 2000, size=(300, 2))
    s = rng.uniform(0, 2000, size=(60, 4))
    s[:5, 2:] = s[:5, :2]  # point-like segments
    pts = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(p)],
                                "pid int, x_m double, y_m double")
    segs = spark.createDataFrame([(j, *map(float, r)) for j, r in enumerate(s)],
                                 "sid int, x1 double, y1 double, x2 double, y2 double")
    got = {(r.pid, r.sid) for r in grid_join(pts, segs, 150.0, cell=100.0).select("pid", "sid").collect()}
    want = set()
    for i, (px, py) in enumerate(p):
        for j, (x1, y1, x2, y2) in enumerate(s):
            dx, dy = x2 - x1, y2 - y1
            l2 = dx * dx + dy * dy
            t = 0.0 if l2 == 0 else min(1.0, max(0.0, ((px - x1) * dx + (py - y1) * dy) / l2))
            if np.hypot(px - (x1 + t * dx), py - (y1 + t * dy)) <= 150.0:
                want.add((i, j))
    assert got == want


def test_sample_lines_and_lengths_on_a_straight_shape(spark):
    pts = spark.createDataFrame([("S", "municipal", i, float(x), 0.0) for i, x in enumerate([0, 300, 1000])],
                                "shape_id string, mode string, seq int, x_m double, y_m double")
    edges = geometry.edges_from_points(pts, ["shape_id", "mode"], "seq")
    assert abs(edges.agg(F.sum("length_m")).first()[0] - 1000.0) < 1e-9
    s = geometry.sample_lines(edges, ["shape_id", "mode"]).orderBy("sample").collect()
    assert len(s) == 20
    assert [round(r.along_m, 6) for r in s[:3]] == [25.0, 75.0, 125.0]
    assert all(abs(r.x_m - r.along_m) < 1e-9 for r in s)


def test_densify_splits_long_edges(spark):
    e = spark.createDataFrame([("C", 1, 0.0, 0.0, 25.0, 0.0, 0.0, 25.0, 25.0),
                               ("C", 2, 25.0, 0.0, 30.0, 0.0, 25.0, 5.0, 30.0)],
                              "corridor_id string, seq int, x1 double, y1 double, x2 double, y2 double, "
                              "start_m double, length_m double, end_m double")
    v = geometry.densify_lines(e).orderBy("vertex").collect()
    xs = [round(r.x_m, 9) for r in v]
    assert xs == [0.0, 25 / 3, 50 / 3, 25.0, 30.0] or np.allclose(xs, [0.0, 25 / 3, 50 / 3, 25.0, 30.0])
    assert [r.vertex for r in v] == [1, 2, 3, 4, 5]


def test_split_at_stops_segments_cover_the_axis(spark):
    axes = spark.createDataFrame([("C", 1000.0)], "corridor_id string, length_m double")
    feet = spark.createDataFrame([("C", "a", 100.0), ("C", "b", 250.0), ("C", "c", 250.0), ("C", "d", 0.0),
                                  ("C", "e", 1000.0)], "corridor_id string, stop_id string, along_m double")
    seg = speed.split_at_stops(axes, feet).orderBy("segment_id").collect()
    assert [(r.segment_id, r.start_m, r.end_m) for r in seg] == [(1, 0.0, 100.0), (2, 100.0, 250.0),
                                                                  (3, 250.0, 1000.0)]
    assert sum(r.end_m - r.start_m for r in seg) == 1000.0
    b = speed.segment_bounds(speed.split_at_stops(axes, feet), axes).orderBy("segment_id").collect()
    assert b[0].lo == 3 and b[-1].hi == 998


def test_segment_bounds_equal_marker_enumeration(spark):
    rng = np.random.default_rng(11)
    length = 1234.567
    cuts = np.sort(rng.uniform(5, length - 5, size=12))
    axes = spark.createDataFrame([("C", length)], "corridor_id string, length_m double")
    feet = spark.createDataFrame([("C", f"s{i}", float(c)) for i, c in enumerate(cuts)],
                                 "corridor_id string, stop_id string, along_m double")
    segs = speed.split_at_stops(axes, feet)
    got = {r.segment_id: (r.lo, r.hi) for r in speed.segment_bounds(segs, axes).collect()}
    n = int(np.floor(length))
    pos = (np.arange(1, n + 1) - 0.5) * length / n
    for r in segs.collect():
        inside = np.nonzero((pos >= r.start_m - 2) & (pos <= r.end_m + 2))[0] + 1
        assert got[r.segment_id] == (inside.min() + 2, inside.max() - 2)


def test_locate_pings_markers_and_radius(spark):
    length = 1000.5
    edges = spark.createDataFrame([("C", 1, 0.0, 0.0, 600.0, 0.0, 0.0, 600.0, 600.0),
                                   ("C", 2, 600.0, 0.0, 600.0, 400.5, 600.0, 400.5, 1000.5)],
                                  "corridor_id string, seq int, x1 double, y1 double, x2 double, y2 double, "
                                  "start_m double, length_m double, end_m double")
    axes = spark.createDataFrame([("C", length)], "corridor_id string, length_m double")
    pts = [("V", i, float(x), float(y)) for i, (x, y) in
           enumerate([(0.0, 10.0), (300.2, -29.9), (599.0, 5.0), (620.0, 200.0), (100.0, 31.0), (1000.0, 0.0),
                      (600.0, 400.5)])]
    pings = spark.createDataFrame(pts, "vehicle_id string, ts int, x_m double, y_m double")
    got = {r.ts: (r.marker, round(r.s_m, 6)) for r in speed.locate_pings(pings, edges, axes).collect()}
    n = int(np.floor(length))

    def marker(s):
        return min(n, int(np.floor(s * n / length)) + 1)
    assert 4 not in got and 5 not in got
    assert got[0] == (marker(0.0), 0.0)
    assert got[1] == (marker(300.2), 300.2)
    assert got[3] == (marker(800.0), 800.0)
    assert got[6] == (n, 1000.5)
