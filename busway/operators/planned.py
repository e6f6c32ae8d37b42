"""Planned buses passing corridor stops, calling or not.

A line that passes a stop without calling there has no times at it; its times
are borrowed from the nearest corridor stop where the line does call.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busway.functions.geo import dist
from busway.operators.corridor import shapes_near_points


def borrow_schedule(seq_stops: DataFrame, feet: DataFrame, shape_edges: DataFrame, trips: DataFrame,
                    stop_times: DataFrame) -> DataFrame:
    """Stop times of each planned passing line at each corridor stop, copied from its proxy stop.

    ``trips`` carries the alias-mapped ``service``.  Passing lines of a stop are the
    (service, direction_id) of trips that call somewhere on the corridor and whose
    shape lies within 4 m of the stop's foot.  A stop where the line calls is its own
    proxy; otherwise it is the corridor stop where the line calls with the least
    truncated distance to the stop, ties by stop_id.
    """
    stops = seq_stops.select("corridor_id", "stop_id", "x_m", "y_m")
    f = (feet.join(stops.select("corridor_id", "stop_id"), ["corridor_id", "stop_id"], "left_semi")
             .select("corridor_id", "stop_id", "foot_x_m", "foot_y_m"))
    near_shapes = shapes_near_points(f, shape_edges.select("shape_id", "mode", "x1", "y1", "x2", "y2"),
                                     px="foot_x_m", py="foot_y_m").select("corridor_id", "stop_id", "shape_id", "mode")
    t = trips.select("trip_id", "mode", "shape_id", "service", "direction_id")
    st = stop_times.select("trip_id", "mode", "stop_id", "arrival_time")
    calls = (st.join(stops.select("corridor_id", "stop_id"), "stop_id")
               .select("corridor_id", "trip_id", "mode", F.col("stop_id").alias("call_stop")).distinct())
    corridor_trips = calls.select("corridor_id", "trip_id", "mode").distinct()
    lines = (near_shapes.join(t, ["shape_id", "mode"])
                        .join(corridor_trips, ["corridor_id", "trip_id", "mode"], "left_semi")
                        .select("corridor_id", "stop_id", "mode", "service", "direction_id").distinct())
    line_calls = (calls.join(t, ["trip_id", "mode"])
                       .select("corridor_id", "mode", "service", "direction_id", "call_stop").distinct())
    cand = (lines.join(stops, ["corridor_id", "stop_id"])
                 .join(line_calls, ["corridor_id", "mode", "service", "direction_id"])
                 .join(stops.select("corridor_id", F.col("stop_id").alias("call_stop"),
                                    F.col("x_m").alias("cx"), F.col("y_m").alias("cy")),
                       ["corridor_id", "call_stop"]))
    cand = cand.withColumn("d", F.floor(dist(F.col("x_m"), F.col("y_m"), F.col("cx"), F.col("cy"))))
    proxy = (cand.groupBy("corridor_id", "stop_id", "mode", "service", "direction_id")
                 .agg(F.min(F.struct((F.col("call_stop") != F.col("stop_id")).alias("other"), "d", "call_stop")).alias("p"))
                 .select("corridor_id", "stop_id", "mode", "service", "direction_id",
                         F.col("p.call_stop").alias("proxy_stop_id")))
    rows = (proxy.join(t.drop("shape_id"), ["mode", "service", "direction_id"])
                 .join(st.withColumnRenamed("stop_id", "proxy_stop_id"), ["trip_id", "mode", "proxy_stop_id"]))
    return rows.select("corridor_id", "stop_id", "mode", "trip_id", "proxy_stop_id", "arrival_time")


def planned_passing(borrowed: DataFrame, arrivals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Planned buses per (corridor, mode, stop, hour) passing each corridor stop, split by columns of ``arrivals``.

    ``arrivals`` are planned arrivals (calendar-filtered, headways expanded); each
    borrowed (trip, proxy) takes every arrival of that trip at the proxy.
    """
    b = borrowed.select("corridor_id", "stop_id", "mode", "trip_id", "proxy_stop_id").distinct()
    a = arrivals.select("mode", "trip_id", F.col("stop_id").alias("proxy_stop_id"), "hour", *by)
    return (b.join(a, ["mode", "trip_id", "proxy_stop_id"])
             .groupBy("corridor_id", "mode", "stop_id", "hour", *by).agg(F.count(F.lit(1)).alias("planned")))
