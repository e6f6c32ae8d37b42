"""Bus speeds between corridor stops, per trip, segment, hour and corridor.

Pings of recorded trips are located on metre markers along the axis, consecutive
pings form steps, and each step's distance and time are shared among the
segments between stops it overlaps.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from busway.functions.clock import round_half_even, secs_between
from busway.functions.geo import with_lonlat
from busway.functions.joins import grid_join, range_join_1d
from busway.operators.geometry import point_at, way_edges

PING_TO_AXIS_M = 30.0
BACKWARD_TOLERANCE_M = -5
SEGMENT_MARGIN_M = 2.0
AT_STOP_M = 30.0
TUNNEL_DISTANCE_M = 10.0
WORST_HOUR_SAMPLE_SHARE = 0.1
# Ways that do not count as road tunnels for cutting segments.
NON_ROAD_WAYS = ("footway", "pedestrian")


def locate_pings(pings: DataFrame, axis_edges: DataFrame, axes: DataFrame, keys=("vehicle_id", "ts"),
                 radius: float = PING_TO_AXIS_M) -> DataFrame:
    """Pings within ``radius`` of an axis with position s_m and metre marker along it.

    marker = least(N, floor(s * N / L) + 1) with N = floor(L); on ties the lowest edge wins.
    """
    keys = list(keys)
    pairs = grid_join(pings.select(*dict.fromkeys([*keys, "x_m", "y_m"])), axis_edges, radius, cell=100.0)
    pairs = pairs.withColumn("s", F.col("start_m") + F.col("t") * F.col("length_m"))
    best = (pairs.groupBy("corridor_id", *keys)
                 .agg(F.min(F.struct("dist_m", "seq", "s")).alias("b"))
                 .select("corridor_id", *keys, F.col("b.s").alias("s_m"), F.col("b.dist_m").alias("distance_m")))
    L = axes.select("corridor_id", F.col("length_m").alias("L"))
    n = F.floor(F.col("L"))
    best = best.join(L, "corridor_id").withColumn(
        "marker", F.least(n, F.floor(F.col("s_m") * n / F.col("L")) + 1).cast("int"))
    return best.select("corridor_id", *keys, "s_m", "marker", "distance_m")


def at_stops(located_trip_pings: DataFrame, stops: DataFrame, lines: DataFrame,
             radius: float = AT_STOP_M) -> DataFrame:
    """Add ``stops``: the stops within ``radius`` of a trip's ping at which the trip's line calls (or NULL).

    ``stops``: (stop_id, x_m, y_m); ``lines``: (stop_id, service, direction_id).
    """
    at = stops.select("stop_id", F.col("x_m").alias("x1"), F.col("y_m").alias("y1"), F.col("x_m").alias("x2"),
                      F.col("y_m").alias("y2")).join(lines.select("stop_id", "service", "direction_id"), "stop_id")
    keys = ["corridor_id", "journey_id", "ts"]
    near = grid_join(located_trip_pings.select(*keys, "service", "direction_id", "x_m", "y_m"), at, radius, cell=100.0,
                     keys=["service", "direction_id"])
    return located_trip_pings.join(near.groupBy(*keys).agg(F.collect_set("stop_id").alias("stops")), keys, "left")


def ping_steps(located_trip_pings: DataFrame) -> DataFrame:
    """Differences between consecutive located pings of a trip along a corridor.

    Input: (corridor_id, journey_id, ts, marker).  Steps going back 5 m or more are
    dropped after pairing; smaller reversals count as 0 m.  If the pings tell the ``stops``
    they lie at (see ``at_stops``), a step between two pings at one stop is ``dwelling``.
    """
    w = Window.partitionBy("corridor_id", "journey_id").orderBy("ts")
    s = (located_trip_pings.withColumn("prev_marker", F.lag("marker").over(w))
                           .withColumn("prev_ts", F.lag("ts").over(w)))
    dwelling = []
    if "stops" in s.columns:
        s = s.withColumn("dwelling", F.coalesce(F.arrays_overlap("stops", F.lag("stops").over(w)), F.lit(False)))
        dwelling = ["dwelling"]
    s = s.where(F.col("prev_marker").isNotNull())
    raw = F.col("marker") - F.col("prev_marker")
    s = s.where(raw > BACKWARD_TOLERANCE_M).withColumn("d_marker", F.greatest(raw, F.lit(0)).cast("int"))
    s = s.withColumn("dt_s", secs_between(F.col("prev_ts"), F.col("ts")).cast("long"))
    s = s.withColumn("speed_ms", F.when(F.col("dt_s") != 0, F.col("d_marker") / F.col("dt_s")))
    return s.select("corridor_id", "journey_id", "ts", F.col("prev_marker").cast("int"), "marker", "d_marker",
                    "dt_s", "speed_ms", *dwelling)


def tunnel_edges(roads: DataFrame) -> DataFrame:
    r = roads.where(F.col("tunnel").isNotNull() & (F.col("tunnel") != "no")
                    & F.col("highway").isNotNull() & ~F.col("highway").isin(*NON_ROAD_WAYS))
    return way_edges(r)


def drop_tunnel_stops(stops: DataFrame, roads: DataFrame, radius: float = TUNNEL_DISTANCE_M) -> DataFrame:
    """Stops (stop_id, x_m, y_m) farther than ``radius`` from every road tunnel."""
    near = grid_join(stops.select("stop_id", "x_m", "y_m"), tunnel_edges(roads), radius, cell=100.0)
    return stops.join(near.select("stop_id").distinct(), "stop_id", "left_anti")


def split_at_stops(axes: DataFrame, feet: DataFrame) -> DataFrame:
    """Segments between consecutive cut points (distinct interior feet plus both ends)."""
    L = axes.select("corridor_id", F.col("length_m").alias("L"))
    interior = (feet.join(L, "corridor_id").where((F.col("along_m") > 0) & (F.col("along_m") < F.col("L")))
                    .select("corridor_id", F.col("along_m").alias("cut")))
    cuts = (interior.unionByName(L.select("corridor_id", F.lit(0.0).alias("cut")))
                    .unionByName(L.select("corridor_id", F.col("L").alias("cut"))).distinct())
    w = Window.partitionBy("corridor_id").orderBy("cut")
    seg = (cuts.withColumn("end_m", F.lead("cut").over(w)).withColumn("segment_id", F.row_number().over(w))
               .where(F.col("end_m").isNotNull()))
    return seg.select("corridor_id", F.col("segment_id").cast("int"), F.col("cut").alias("start_m"), "end_m",
                      F.floor(F.col("end_m") - F.col("cut")).cast("long").alias("length_int"))


def segment_bounds(segments: DataFrame, axes: DataFrame, margin: float = SEGMENT_MARGIN_M) -> DataFrame:
    """lo = first marker within ``margin`` of the segment + 2, hi = last such marker - 2.

    Marker i of N = floor(L) lies at (i - 0.5) * L / N.
    """
    s = segments.join(axes.select("corridor_id", F.col("length_m").alias("L")), "corridor_id")
    n = F.floor(F.col("L"))

    def pos(i):
        return (i - F.lit(0.5)) * F.col("L") / n

    a = F.col("start_m") - margin
    b = F.col("end_m") + margin
    c_lo = F.ceil(a * n / F.col("L") + 0.5)
    c_hi = F.floor(b * n / F.col("L") + 0.5)
    s = s.withColumn("c_lo", c_lo).withColumn("c_hi", c_hi)
    lo = (F.when(pos(F.col("c_lo") - 1) >= a, F.col("c_lo") - 1)
           .when(pos(F.col("c_lo")) < a, F.col("c_lo") + 1).otherwise(F.col("c_lo")))
    hi = (F.when(pos(F.col("c_hi") + 1) <= b, F.col("c_hi") + 1)
           .when(pos(F.col("c_hi")) > b, F.col("c_hi") - 1).otherwise(F.col("c_hi")))
    s = s.withColumn("lo_m", F.greatest(lo, F.lit(1))).withColumn("hi_m", F.least(hi, n))
    return s.select("corridor_id", "segment_id", (F.col("lo_m") + 2).cast("int").alias("lo"),
                    (F.col("hi_m") - 2).cast("int").alias("hi"))


def allocate_steps(steps: DataFrame, bounds: DataFrame) -> DataFrame:
    """Share of each step's distance and time in every segment it overlaps.

    Pairs need marker > lo and prev_marker < hi; dist = max(0, min(marker, hi) -
    max(prev_marker, lo)); time = dist / speed, or the whole dt when dist is 0.
    """
    st = (steps.withColumn("__p1", F.least("prev_marker", "marker"))
               .withColumn("__p2", F.greatest("prev_marker", "marker")))
    bd = (bounds.withColumn("__b1", F.least("lo", "hi")).withColumn("__b2", F.greatest("lo", "hi")))
    j = range_join_1d(st, bd, ["corridor_id"], "__p1", "__p2", "__b1", "__b2", bucket=256)
    j = j.where((F.col("marker") > F.col("lo")) & (F.col("prev_marker") < F.col("hi")))
    d = F.greatest(F.lit(0), F.least(F.col("marker"), F.col("hi")) - F.greatest(F.col("prev_marker"), F.col("lo")))
    j = j.withColumn("dist_m", d.cast("double"))
    j = j.withColumn("time_s", F.when(F.col("dist_m") == 0, F.col("dt_s").cast("double"))
                     .otherwise(F.col("dist_m") / F.col("speed_ms")))
    return j.select("corridor_id", "journey_id", "ts", "segment_id", "dist_m", "time_s",
                    *[c for c in ("dwelling",) if c in steps.columns])


def trip_segment_speed(pieces: DataFrame) -> DataFrame:
    g = pieces.groupBy("corridor_id", "segment_id", "journey_id").agg(
        F.sum("dist_m").alias("dist_m"), F.sum("time_s").alias("time_s"), F.min("ts").alias("first_ts"))
    speed = F.when(F.col("time_s") != 0, F.col("dist_m") / F.col("time_s") * 3.6)
    return g.select("corridor_id", "segment_id", "journey_id", F.hour("first_ts").alias("hour"), "dist_m",
                    "time_s", speed.alias("speed_kmh"))


def segment_hourly_speed(trip_speeds: DataFrame) -> DataFrame:
    ok = F.col("speed_kmh").isNotNull()
    g = trip_speeds.groupBy("corridor_id", "segment_id", "hour").agg(
        F.sum(F.when(ok, F.col("speed_kmh") * F.col("dist_m"))).alias("vd"),
        F.sum(F.when(ok, F.col("dist_m"))).alias("d"),
        F.count(F.lit(1)).alias("samples"))
    speed = F.when(F.col("d") != 0, round_half_even(F.col("vd") / F.col("d"), 2))
    return g.select("corridor_id", "segment_id", "hour", speed.alias("speed_kmh"), "samples")


def running_speed(pieces: DataFrame) -> DataFrame:
    """Hourly segment speeds with and without the time at stops, and that time.

    ``pieces`` are those of steps that tell whether they are ``dwelling``.  Both speeds are
    means over the same trips, weighted by distance, as in ``segment_hourly_speed``; the
    running one leaves out distance and time of dwelling steps.
    """
    stands = F.col("dwelling")
    trips = pieces.groupBy("corridor_id", "segment_id", "journey_id").agg(
        F.hour(F.min("ts")).alias("hour"), F.sum("dist_m").alias("all_m"), F.sum("time_s").alias("all_s"),
        F.sum(F.when(~stands, F.col("dist_m"))).alias("run_m"), F.sum(F.when(~stands, F.col("time_s"))).alias("run_s"),
        F.sum(F.when(stands, F.col("time_s"))).alias("stand_s"))

    def mean(d: str, t: str):
        speed = F.when(F.col(t) != 0, F.col(d) / F.col(t) * 3.6)
        total = F.sum(F.when(speed.isNotNull(), F.col(d)))
        return F.when(total != 0, round_half_even(F.sum(speed * F.col(d)) / total, 2))

    return trips.groupBy("corridor_id", "segment_id", "hour").agg(
        mean("all_m", "all_s").alias("speed_kmh"), mean("run_m", "run_s").alias("running_kmh"),
        F.coalesce(F.sum("stand_s"), F.lit(0.0)).alias("dwell_s"), F.count(F.lit(1)).alias("samples"))


def bus_delay(trip_speeds: DataFrame, seg_speeds: DataFrame, n_days: int) -> DataFrame:
    """Bus minutes lost a day per segment and hour, against the segment's speed in its fastest hour.

    Hours with a tenth of the segment's largest sample or less do not set the free speed.
    A trip that stands still loses its whole time.
    """
    keys = ["corridor_id", "segment_id"]
    most = seg_speeds.groupBy(*keys).agg(F.max("samples").alias("most"))
    free = (seg_speeds.join(most, keys).where(F.col("samples") > WORST_HOUR_SAMPLE_SHARE * F.col("most"))
            .groupBy(*keys).agg(F.max("speed_kmh").alias("free_kmh")).where(F.col("free_kmh") > 0))
    g = trip_speeds.where(F.col("time_s") > 0).groupBy(*keys, "hour").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("time_s").alias("t"), F.sum("dist_m").alias("d"))
    lost = F.greatest(F.lit(0.0), F.col("t") - 3.6 * F.col("d") / F.col("free_kmh")) / 60 / F.lit(n_days)
    return g.join(free, keys).select(*keys, "hour", "trips", "free_kmh", lost.alias("lost_min"))


def lane_effect(trip_speeds: DataFrame, trips: DataFrame, before: Sequence[datetime.date],
                after: Sequence[datetime.date]) -> DataFrame:
    """Speeds per segment and hour before and after a change of the road, and the bus minutes it saves a day.

    Each service's time after is compared with what it would take at its own pace before.  Services that
    did not run in both periods are left out, so that another mix of lines does not pass for another speed.
    ``trips``: (journey_id, service, date).
    """
    keys = ["corridor_id", "segment_id", "hour"]
    dated = trips.where(F.col("date").isin(*before, *after)).select("journey_id", "service", "date")
    ran = trip_speeds.where(F.col("time_s") > 0).join(dated, "journey_id")

    def total(column: str, days: Sequence[datetime.date]):
        return F.sum(F.when(F.col("date").isin(*days), F.col(column)))

    lines = ran.groupBy(*keys, "service").agg(
        total("dist_m", before).alias("d0"), total("time_s", before).alias("t0"),
        total("dist_m", after).alias("d1"), total("time_s", after).alias("t1")).where("d0 > 0 AND d1 > 0")
    g = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("services"), F.sum("d1").alias("d"), F.sum("t1").alias("t"),
                                 F.sum(F.col("t0") / F.col("d0") * F.col("d1")).alias("e"))
    return g.select(*keys, "services", (3.6 * F.col("d") / F.col("e")).alias("before_kmh"),
                    (3.6 * F.col("d") / F.col("t")).alias("after_kmh"),
                    ((F.col("e") - F.col("t")) / 60 / len(after)).alias("saved_min"))


def corridor_hourly_speed(seg_speeds: DataFrame, segments: DataFrame) -> DataFrame:
    j = seg_speeds.join(segments.select("corridor_id", "segment_id", "length_int"), ["corridor_id", "segment_id"])
    ok = F.col("speed_kmh").isNotNull()
    g = j.groupBy("corridor_id", "hour").agg(
        F.sum(F.when(ok, F.col("speed_kmh") * F.col("length_int"))).alias("vl"),
        F.sum(F.when(ok, F.col("length_int"))).alias("l"),
        F.sum("samples").alias("samples"))
    speed = F.when(F.col("l").isNotNull() & (F.col("l") != 0), F.col("vl") / F.col("l"))
    return g.select("corridor_id", "hour", speed.alias("speed_kmh"), F.col("samples").cast("long"))


def worst_hour(corr_speeds: DataFrame) -> DataFrame:
    r = corr_speeds.where(F.col("speed_kmh").isNotNull())
    mx = r.groupBy("corridor_id").agg(F.max("samples").alias("mx"))
    e = r.join(mx, "corridor_id").where(F.col("samples") > WORST_HOUR_SAMPLE_SHARE * F.col("mx"))
    best = e.groupBy("corridor_id").agg(F.min(F.struct("speed_kmh", "hour", "samples")).alias("b"))
    return best.select("corridor_id", "b.hour", "b.speed_kmh", "b.samples")


def worst_hour_segments(seg_speeds: DataFrame, worst: DataFrame) -> DataFrame:
    return (seg_speeds.join(worst.select("corridor_id", "hour"), ["corridor_id", "hour"], "left_semi")
                      .select("corridor_id", "segment_id", "hour", "speed_kmh", "samples"))


def speed_layer(segments: DataFrame, axis_edges: DataFrame, worst: DataFrame, worst_segs: DataFrame,
                first_date, last_date) -> DataFrame:
    """Every segment's vertices (lon/lat), its worst-hour speed and the hour and date labels."""
    verts = axis_edges.select("corridor_id", F.col("start_m").alias("pos"), F.col("x1").alias("x_m"),
                              F.col("y1").alias("y_m")).unionByName(
        axis_edges.groupBy("corridor_id").agg(F.max(F.struct("seq", "end_m", "x2", "y2")).alias("l")).select(
            "corridor_id", F.col("l.end_m").alias("pos"), F.col("l.x2").alias("x_m"), F.col("l.y2").alias("y_m")))
    seg = segments.select("corridor_id", "segment_id", "start_m", "end_m")
    inner = (seg.join(verts, "corridor_id").where((F.col("pos") > F.col("start_m")) & (F.col("pos") < F.col("end_m")))
                .select("corridor_id", "segment_id", "pos", "x_m", "y_m"))
    ends = (seg.select("corridor_id", "segment_id", F.col("start_m").alias("pos"))
               .unionByName(seg.select("corridor_id", "segment_id", F.col("end_m").alias("pos"))))
    ends = point_at(axis_edges, ends, ["corridor_id"], "pos").select("corridor_id", "segment_id", "pos", "x_m", "y_m")
    pts = with_lonlat(inner.unionByName(ends), "x_m", "y_m", "lon", "lat")
    lines = (pts.groupBy("corridor_id", "segment_id")
                .agg(F.array_sort(F.collect_list(F.struct("pos", "lon", "lat"))).alias("v"))
                .select("corridor_id", "segment_id",
                        F.transform("v", lambda s: F.struct(s["lon"].alias("lon"), s["lat"].alias("lat"))).alias(
                            "vertices")))
    label = F.format_string("%s - %s", F.date_format(F.lit(first_date), "dd/MM/yyyy"),
                            F.date_format(F.lit(last_date), "dd/MM/yyyy")) if first_date else F.lit(None)
    out = (lines.join(worst_segs.select("corridor_id", "segment_id", "speed_kmh"), ["corridor_id", "segment_id"],
                      "left")
                .join(worst.select("corridor_id", F.format_string("%02d:00", F.col("hour")).alias("hour_label")),
                      "corridor_id", "left"))
    return out.select("corridor_id", "segment_id", "vertices", "speed_kmh", "hour_label",
                      label.cast("string").alias("date_label"))
