"""Speeds on the whole road network: each ping goes to the road whose line is nearest.

Roads of a whole country are too many to send to every task.  Their edges are gathered by grid
cell instead, and pings meet the edges of their own cell in a shuffled join that gives one row per
ping, whatever the number of roads around it; the nearest is picked within that row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busway.functions.geo import dist, lerp, seg_param
from busway.functions.joins import interval_join
from busway.operators.geometry import MAJOR_ROAD_CLASSES, way_edges

PING_TO_WAY_M = 30.0
CELL_M = 200.0


def _to_edge(x, y, e):
    """Planar distance from a point to an edge."""
    t = seg_param(x, y, e["x1"], e["y1"], e["x2"], e["y2"])
    return dist(x, y, lerp(e["x1"], e["x2"], t), lerp(e["y1"], e["y2"], t))


def edges_by_cell(edges: DataFrame, reach: float, cell: float = CELL_M) -> DataFrame:
    """One row per grid cell with the ``edges`` that come within ``reach`` of it."""
    side = F.lit(float(cell))

    def cells(a: str, b: str):
        return F.explode(F.sequence(F.floor((F.least(a, b) - reach) / side), F.floor((F.greatest(a, b) + reach) / side)))

    e = edges.select(F.struct("way_id", "x1", "y1", "x2", "y2").alias("e"), "y1", "y2", cells("x1", "x2").alias("cell_x"))
    e = e.select("e", "cell_x", cells("y1", "y2").alias("cell_y"))
    # The box around a long slanting edge has far more cells than the edge comes near.
    middle = [(F.col(c) + 0.5) * side for c in ("cell_x", "cell_y")]
    e = e.where(_to_edge(*middle, F.col("e")) <= reach + cell * 0.7072)
    return e.groupBy("cell_x", "cell_y").agg(F.collect_list("e").alias("edges"))


def nearest_way(pings: DataFrame, edges: DataFrame, radius: float = PING_TO_WAY_M, cell: float = CELL_M) -> DataFrame:
    """Pings with the ``way_id`` of the nearest line, if at most ``radius`` away.

    Distances count in whole millimetres, so that ways sharing a stretch tie; the lowest way_id then wins.
    """
    at = edges_by_cell(edges, radius + 0.001, cell)
    cell_of = [F.floor(F.col(c) / F.lit(float(cell))).alias(n) for c, n in (("x_m", "cell_x"), ("y_m", "cell_y"))]
    near = F.array_min(F.transform("edges", lambda e: F.struct(
        F.round(1000 * _to_edge(F.col("x_m"), F.col("y_m"), e)).cast("long").alias("mm"), e["way_id"].alias("way_id"))))
    # Out of inline, the search runs once per ping; as a plain column it would run again for each use.
    found = pings.select("*", *cell_of).join(at, ["cell_x", "cell_y"]).select(*pings.columns, F.inline(F.array(near)))
    return found.where(F.col("mm") <= 1000 * radius).drop("mm")


def network_speed(pings: DataFrame, trips: DataFrame, roads: DataFrame) -> DataFrame:
    """Mean speed of buses on every major way per hour of day.

    ``pings``: cleaned pings with speed_kmh.  Each trip counts once per way and hour, with the
    mean of its reported speeds there, so buses that report often weigh no more than others.
    """
    major = roads.where(F.col("highway").isin(*MAJOR_ROAD_CLASSES))
    told = pings.where(F.col("speed_kmh").isNotNull()).select("vehicle_id", "ts", "x_m", "y_m", "speed_kmh")
    on_way = nearest_way(told, way_edges(major)).select("vehicle_id", "ts", "way_id", "speed_kmh")
    ridden = interval_join(on_way, trips.select("journey_id", "vehicle_id", "departure_ts", "arrival_ts"), ["vehicle_id"])
    per_trip = ridden.groupBy("way_id", F.hour("ts").alias("hour"), "journey_id").agg(F.avg("speed_kmh").alias("v"))
    speeds = per_trip.groupBy("way_id", "hour").agg(F.count(F.lit(1)).alias("trips"), F.avg("v").alias("speed_kmh"))
    return speeds.join(major.select("way_id", "highway"), "way_id").select("way_id", "hour", "highway", "trips", "speed_kmh")
