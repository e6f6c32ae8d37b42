"""Where to look for the next corridor: the stretch of each line that most planned buses share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busway.functions.joins import grid_join
from busway.operators import feed

SAME_ROAD_MM = 4000
STRETCH_POINTS = 140


def shape_departures(trips: DataFrame, stop_times: DataFrame, frequencies: DataFrame, calendar: DataFrame) -> DataFrame:
    """Planned departures a day on each (mode, shape_id).  Only a trip's first call is needed for them."""
    planned = feed.planned_trips(trips, calendar).select("trip_id", "mode", "shape_id").distinct()
    calls = F.min(F.struct("stop_sequence", "arrival_time", "departure_time", "stop_id")).alias("c")
    first = feed.filter_feed_by_trip(stop_times, planned).groupBy("trip_id", "mode").agg(calls).select("trip_id", "mode", "c.*")
    departures = (feed.expand_headways(first, feed.filter_feed_by_trip(frequencies, planned))
                      .where(F.col("departure_secs").isNotNull()).select("trip_id", "mode", "departure_secs").distinct())
    return departures.join(planned, ["trip_id", "mode"]).groupBy("mode", "shape_id").agg(F.count(F.lit(1)).alias("buses"))


def point_loads(points: DataFrame, edges: DataFrame, departures: DataFrame) -> DataFrame:
    """Buses a day at each (shape_id, sample): those of all shapes within 4 m of the point, stopping or not."""
    used = edges.join(departures, ["mode", "shape_id"]).select(
        F.struct("mode", "shape_id").alias("other"), "buses", "x1", "y1", "x2", "y2")
    near = grid_join(points.select("shape_id", "sample", "x_m", "y_m"), used, SAME_ROAD_MM / 1000 + 0.001, cell=100.0)
    shapes = (near.where(F.round(F.col("dist_m") * 1000) <= SAME_ROAD_MM)
                  .groupBy("shape_id", "sample", "other").agg(F.max("buses").alias("buses")))
    loads = shapes.groupBy("shape_id", "sample").agg(F.sum("buses").alias("load"))
    return points.select("shape_id", "sample").join(loads, ["shape_id", "sample"], "left").na.fill(0, ["load"])


def busiest_stretches(loads: DataFrame, length: int = STRETCH_POINTS) -> DataFrame:
    """Per shape the ``length`` consecutive points with the highest total load, the first of equals.

    A shorter shape is one stretch.
    """
    shape = Window.partitionBy("shape_id")
    ahead = shape.orderBy("sample").rowsBetween(0, length - 1)
    s = (loads.withColumn("total", F.sum("load").over(ahead)).withColumn("points", F.count(F.lit(1)).over(ahead))
              .withColumn("end_sample", F.max("sample").over(ahead)).withColumn("n", F.count(F.lit(1)).over(shape))
              .where(F.col("points") == F.least("n", F.lit(length))))
    best = s.groupBy("shape_id").agg(F.min(F.struct((-F.col("total")).alias("t"), "sample", "end_sample", "points")).alias("b"))
    return best.select("shape_id", F.col("b.sample").alias("start_sample"), "b.end_sample",
                       (-F.col("b.t") / F.col("b.points")).alias("buses"))


def line_shapes(trips: DataFrame) -> DataFrame:
    """The lowest shape_id of each municipal line and direction; ``trips`` carries the alias-mapped service."""
    return (trips.where(F.col("mode") == feed.MUNICIPAL)
                 .groupBy(F.col("service").alias("base_service"), F.col("direction_id").alias("base_direction"))
                 .agg(F.min("shape_id").alias("shape_id")))
