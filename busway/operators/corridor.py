"""Corridor definition: which stops and lines belong to each studied stretch of road."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from busway.functions.joins import bounded_broadcast, grid_join
from busway.operators.feed import MUNICIPAL, TERMINUS_MARK, line_code

STOP_TO_AXIS_M = 30.0
SHAPE_TO_PROBE_M = 4.0
NEAREST_VERTEX_SEARCH_M = 50.0


def stops_near_axis(stops: DataFrame, axis_edges: DataFrame, radius: float = STOP_TO_AXIS_M) -> DataFrame:
    """Boarding stops within ``radius`` of an axis, with the closest point (foot) of the axis.

    ``stops`` has (stop_id, x_m, y_m).  Returns one row per (corridor_id, stop_id)
    with distance_m, foot_x_m, foot_y_m and along_m; on ties the lowest edge wins.
    """
    pairs = grid_join(stops.select("stop_id", "x_m", "y_m"), axis_edges, radius, cell=max(100.0, radius))
    pairs = pairs.withColumn("along", F.col("start_m") + F.col("t") * F.col("length_m"))
    best = (pairs.groupBy("corridor_id", "stop_id")
                 .agg(F.min(F.struct("dist_m", "seq", "foot_x", "foot_y", "along", "x_m", "y_m")).alias("b")))
    on_axis = F.col("b.dist_m") == 0
    return best.select(
        "corridor_id", "stop_id", F.col("b.dist_m").alias("distance_m"),
        F.when(on_axis, F.col("b.x_m")).otherwise(F.col("b.foot_x")).alias("foot_x_m"),
        F.when(on_axis, F.col("b.y_m")).otherwise(F.col("b.foot_y")).alias("foot_y_m"),
        F.col("b.along").alias("along_m"))


def first_trip(trips_with_service: DataFrame, mode: str = MUNICIPAL) -> DataFrame:
    """Lowest trip_id per (service, direction_id) of one feed."""
    return (trips_with_service.where(F.col("mode") == mode)
            .groupBy("service", "direction_id").agg(F.min("trip_id").alias("trip_id")))


def refine_stops(near: DataFrame, corridors: DataFrame, trips_with_service: DataFrame,
                 stop_times: DataFrame) -> DataFrame:
    """Stops of the base trip (unless the corridor is selective), minus excluded stops."""
    c = corridors.select("corridor_id", "base_service", "base_direction", "selective", "excluded_stops")
    ft = first_trip(trips_with_service)
    base_trip = c.join(ft, (c.base_service == ft.service) & (c.base_direction == ft.direction_id)).select(
        "corridor_id", "trip_id")
    base_stops = (stop_times.where(F.col("mode") == MUNICIPAL).select("trip_id", "stop_id")
                  .join(base_trip, "trip_id").select("corridor_id", "stop_id").distinct())
    r = near.select("corridor_id", "stop_id").join(c.select("corridor_id", "selective", "excluded_stops"),
                                                   "corridor_id")
    in_base = r.join(base_stops, ["corridor_id", "stop_id"], "left_semi")
    r = r.where(F.coalesce(F.col("selective"), F.lit(False))).unionByName(
        in_base.where(~F.coalesce(F.col("selective"), F.lit(False))))
    excluded = F.coalesce(F.array_contains(F.col("excluded_stops"), F.col("stop_id")), F.lit(False))
    return r.where(~excluded).select("corridor_id", "stop_id")


def covering_lines(refined: DataFrame, stop_lines_mun: DataFrame) -> DataFrame:
    """Lines ranked first at some candidate stop, lines ordered by how many candidate stops they serve."""
    at = refined.join(stop_lines_mun.select("stop_id", "service", "direction_id"), "stop_id")
    counts = at.groupBy("corridor_id", "service", "direction_id").agg(F.countDistinct("stop_id").alias("n_stops"))
    ranked = at.join(counts, ["corridor_id", "service", "direction_id"]).withColumn("code", line_code())
    top = (ranked.groupBy("corridor_id", "stop_id")
                 .agg(F.min(F.struct((-F.col("n_stops")).alias("neg"), "code", "service", "direction_id",
                                     "n_stops")).alias("b")))
    return top.select("corridor_id", "b.service", "b.direction_id", "b.n_stops").distinct()


def covered_stops(refined: DataFrame, cover: DataFrame, trips_with_service: DataFrame,
                  stop_times: DataFrame, mun_stops: DataFrame) -> DataFrame:
    """Candidate stops where a first trip of a covering line calls, termini removed."""
    ft = first_trip(trips_with_service)
    trips = cover.join(ft, ["service", "direction_id"]).select("corridor_id", "trip_id")
    calls = (stop_times.where(F.col("mode") == MUNICIPAL).select("trip_id", "stop_id")
             .join(trips, "trip_id").select("corridor_id", "stop_id").distinct())
    kept = refined.join(calls, ["corridor_id", "stop_id"], "left_semi")
    names = mun_stops.select("stop_id", "stop_name")
    return (kept.join(names, "stop_id", "left")
                .where(~F.coalesce(F.col("stop_name").contains(TERMINUS_MARK), F.lit(False)))
                .select("corridor_id", "stop_id"))


def sequence_stops(covered: DataFrame, vertices: DataFrame, mun_stops: DataFrame,
                   search_m: float = NEAREST_VERTEX_SEARCH_M) -> DataFrame:
    """Number each corridor's stops from 1 by their nearest densified vertex, then stop_id.

    Stops lie within 30 m of the axis and vertices are at most 10 m apart, so the
    nearest vertex always lies inside the search radius.
    """
    s = covered.join(mun_stops.select("stop_id", "stop_name", "x_m", "y_m"), "stop_id")
    v = vertices.select("corridor_id", "vertex", F.col("x_m").alias("x1"), F.col("y_m").alias("y1"),
                        F.col("x_m").alias("x2"), F.col("y_m").alias("y2"))
    pairs = grid_join(s, v, search_m, cell=100.0, keys=["corridor_id"])
    best = (pairs.groupBy("corridor_id", "stop_id")
                 .agg(F.min(F.struct("dist_m", "vertex", "stop_name", "x_m", "y_m")).alias("b"))
                 .select("corridor_id", "stop_id", "b.stop_name", "b.vertex", "b.x_m", "b.y_m"))
    w = Window.partitionBy("corridor_id").orderBy("vertex", "stop_id")
    return best.withColumn("stop_sequence", F.row_number().over(w).cast("int")).select(
        "corridor_id", "stop_id", "stop_name", "vertex", "stop_sequence", "x_m", "y_m")


def shapes_near_points(points: DataFrame, shape_edges: DataFrame, radius: float = SHAPE_TO_PROBE_M,
                       px: str = "x_m", py: str = "y_m") -> DataFrame:
    """(point columns..., shape_id, mode) for every shape whose polyline lies within ``radius``.

    The probe side is small (corridor stops) and is broadcast after a size check;
    the network's shape edges stream through the join.
    """
    cell = F.lit(100.0)
    r = F.lit(float(radius))
    edges = (shape_edges
             .withColumn("__cx", F.explode(F.sequence(F.floor((F.least("x1", "x2") - r) / cell),
                                                       F.floor((F.greatest("x1", "x2") + r) / cell))))
             .withColumn("__cy", F.explode(F.sequence(F.floor((F.least("y1", "y2") - r) / cell),
                                                       F.floor((F.greatest("y1", "y2") + r) / cell)))))
    pts = bounded_broadcast(points.withColumn("__cx", F.floor(F.col(px) / cell))
                                  .withColumn("__cy", F.floor(F.col(py) / cell)))
    j = edges.join(pts, ["__cx", "__cy"])
    dx = F.col("x2") - F.col("x1")
    dy = F.col("y2") - F.col("y1")
    l2 = dx * dx + dy * dy
    t = F.when(l2 > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0),
               ((F.col(px) - F.col("x1")) * dx + (F.col(py) - F.col("y1")) * dy) / l2))).otherwise(F.lit(0.0))
    fx = F.col("x1") + t * dx
    fy = F.col("y1") + t * dy
    d = F.sqrt((F.col(px) - fx) * (F.col(px) - fx) + (F.col(py) - fy) * (F.col(py) - fy))
    keep = [c for c in points.columns] + ["shape_id", "mode"]
    return j.where(d <= r).select(*keep).distinct()


def passing_lines(seq_stops: DataFrame, feet: DataFrame, corridors: DataFrame, labelled_edges: DataFrame,
                  stop_lines_mun: DataFrame) -> DataFrame:
    """Per corridor stop, municipal lines whose labelled shape passes within 4 m of its foot.

    For two-way corridors the stop's own stopping lines are used instead.
    """
    f = (feet.join(seq_stops.select("corridor_id", "stop_id"), ["corridor_id", "stop_id"], "left_semi")
             .select("corridor_id", "stop_id", "foot_x_m", "foot_y_m"))
    labels = labelled_edges.select("shape_id", "mode", "service", "direction_id").distinct()
    edges = labelled_edges.where(F.col("mode") == MUNICIPAL).select("shape_id", "mode", "x1", "y1", "x2", "y2")
    near = shapes_near_points(f, edges, px="foot_x_m", py="foot_y_m")
    one_way = (near.join(labels, ["shape_id", "mode"])
                   .select("corridor_id", "stop_id", "service", "direction_id"))
    two = corridors.select("corridor_id", F.coalesce("two_way", F.lit(False)).alias("two_way"))
    one_way = one_way.join(two.where(~F.col("two_way")), "corridor_id", "left_semi")
    two_way = (seq_stops.select("corridor_id", "stop_id").join(two.where(F.col("two_way")), "corridor_id", "left_semi")
               .join(stop_lines_mun.select("stop_id", "service", "direction_id"), "stop_id"))
    return one_way.unionByName(two_way.select("corridor_id", "stop_id", "service", "direction_id")).distinct()


def corridor_passing_lines(seq_stops: DataFrame, feet: DataFrame, labelled_edges: DataFrame) -> DataFrame:
    """Services whose labelled municipal shape comes within 4 m of any corridor stop or its foot."""
    probes = (seq_stops.select("corridor_id", F.col("x_m").alias("px"), F.col("y_m").alias("py"))
              .unionByName(feet.join(seq_stops.select("corridor_id", "stop_id"), ["corridor_id", "stop_id"],
                                     "left_semi")
                           .select("corridor_id", F.col("foot_x_m").alias("px"), F.col("foot_y_m").alias("py")))
              .distinct())
    labels = labelled_edges.select("shape_id", "mode", "service", "direction_id").distinct()
    edges = labelled_edges.where(F.col("mode") == MUNICIPAL).select("shape_id", "mode", "x1", "y1", "x2", "y2")
    near = shapes_near_points(probes, edges, px="px", py="py")
    return near.join(labels, ["shape_id", "mode"]).select("corridor_id", "service", "direction_id").distinct()
