"""How many buses stand at a stop at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busway.functions.clock import epoch_secs
from busway.functions.joins import grid_join
from busway.operators.passages import DWELL_RADIUS_M

HOUR_S = 3600


def stop_stays(matched: DataFrame, targets: DataFrame, eligible: DataFrame, radius: float = DWELL_RADIUS_M) -> DataFrame:
    """Spans of whole seconds (stop_id, vehicle_id, first_s, last_s) in which a trip's bus is at a stop of its line.

    A bus is there at every ping within ``radius`` and between two consecutive pings of the trip that
    both lie there; a ping elsewhere ends the stay.  Inputs are as for ``closest_passages``.  Spans
    of one stay share their ends.
    """
    lines = eligible.select("stop_id", "service", "direction_id").distinct()
    at = targets.select("stop_id", F.col("x_m").alias("x1"), F.col("y_m").alias("y1"), F.col("x_m").alias("x2"),
                        F.col("y_m").alias("y2")).join(lines, "stop_id")
    pings = (matched.where(F.col("direction_id").isNotNull())
                    .select("journey_id", "vehicle_id", "service", "direction_id", "ts", "x_m", "y_m")
                    .withColumn("before", F.lag("ts").over(Window.partitionBy("journey_id").orderBy("ts"))))
    near = grid_join(pings, at, radius, cell=100.0, keys=["service", "direction_id"])
    here_before = F.lag("ts").over(Window.partitionBy("journey_id", "stop_id").orderBy("ts"))
    near = near.withColumn("since", F.when(here_before == F.col("before"), F.col("before")).otherwise(F.col("ts")))
    return near.select("stop_id", "vehicle_id", epoch_secs("since").alias("first_s"), epoch_secs("ts").alias("last_s"))


def stop_queues(stays: DataFrame) -> DataFrame:
    """Per (stop_id, hour of day): most buses in one second, and seconds with two or more, over all days.

    Stays are cut at full hours, and only the seconds at which a number changes are kept, first per vehicle,
    so that its overlapping stays count once, then per stop.  One hour at a stop has at most 3601 of them,
    however many buses and days there are.
    """
    start, end = F.col("hour_no") * HOUR_S, (F.col("hour_no") + 1) * HOUR_S
    cut = stays.withColumn("hour_no", F.explode(F.sequence(F.floor(F.col("first_s") / HOUR_S), F.floor(F.col("last_s") / HOUR_S))))
    ends = F.array(F.struct(F.greatest("first_s", start).alias("s"), F.lit(1).alias("step")),
                   F.struct(F.least(F.col("last_s") + 1, end).alias("s"), F.lit(-1).alias("step")))

    def level(changes: DataFrame, keys: list[str]) -> DataFrame:
        """Running total of ``step`` over the seconds of each group."""
        summed = changes.groupBy(*keys, "s").agg(F.sum("step").alias("step"))
        return summed.withColumn("level", F.sum("step").over(Window.partitionBy(*keys).orderBy("s")))

    stop, bus = ["stop_id", "hour_no"], ["stop_id", "hour_no", "vehicle_id"]
    there = level(cut.select(*bus, F.inline(ends)), bus).withColumn("there", (F.col("level") > 0).cast("int"))
    was_there = F.coalesce(F.lag("there").over(Window.partitionBy(*bus).orderBy("s")), F.lit(0))
    buses = level(there.select(*stop, "s", (F.col("there") - was_there).alias("step")), stop)
    buses = buses.withColumn("secs", F.lead("s").over(Window.partitionBy(*stop).orderBy("s")) - F.col("s"))
    return buses.groupBy("stop_id", (F.col("hour_no") % 24).cast("int").alias("hour")).agg(
        F.max("level").alias("most_at_once"),
        F.coalesce(F.sum(F.when(F.col("level") >= 2, F.col("secs"))), F.lit(0)).cast("long").alias("shared_s"))
