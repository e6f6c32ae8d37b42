"""Travel times of recorded trips: along a corridor, and from departure to every stop against the timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busway.functions.clock import hour_of_secs, secs_between
from busway.functions.ranks import ranked_values
from busway.operators.feed import INACTIVE_PATTERN
from busway.operators.fulfilment import services_by_weekday

MEDIAN = (1, 2)
BAD_TRIP = (9, 10)


def corridor_travel_times(passages: DataFrame, seq_stops: DataFrame) -> DataFrame:
    """Trips per (corridor_id, hour) that ran a corridor from end to end, with their median and 90 % travel time.

    ``passages``: (corridor_id, stop_id, journey_id, ts).  A trip counts when it passes the last stop
    after the first; its hour is that of the first stop.
    """
    place = F.struct("stop_sequence", "stop_id")
    ends = (seq_stops.groupBy("corridor_id").agg(F.min(place).alias("a"), F.max(place).alias("b"))
                     .select("corridor_id", F.col("a.stop_id").alias("first"), F.col("b.stop_id").alias("last")))

    def passed(end: str):
        return F.min(F.when(F.col("stop_id") == F.col(end), F.col("ts")))

    runs = (passages.join(ends.where("first <> last"), "corridor_id").where("stop_id IN (first, last)")
                    .groupBy("corridor_id", "journey_id").agg(passed("first").alias("t1"), passed("last").alias("t2"))
                    .where("t1 < t2")
                    .select("corridor_id", F.hour("t1").alias("hour"), secs_between(F.col("t1"), F.col("t2")).alias("run_s")))
    times = ranked_values(runs, ["corridor_id", "hour"], "run_s", {"median_s": MEDIAN, "p90_s": BAD_TRIP})
    return times.select("corridor_id", "hour", F.col("n").alias("trips"), "median_s", "p90_s")


def planned_runs(departures: DataFrame, trips: DataFrame, calendar: DataFrame, dates: DataFrame) -> DataFrame:
    """Planned seconds from departure to each stop, with the number of ``dates`` on which the trip runs.

    ``departures``: (trip_id, departure_secs, stop_sequence, stop_id, arrival_secs), of which the first call at a stop
    counts; ``trips``: (trip_id, service_id, service, direction_id).  Suspended services are left out.
    """
    weekdays = dates.groupBy(F.weekday("date").alias("weekday")).agg(F.count(F.lit(1)).alias("d"))
    days = services_by_weekday(calendar).join(weekdays, "weekday").groupBy("service_id").agg(F.sum("d").alias("days"))
    running = trips.where(~F.col("service_id").contains(INACTIVE_PATTERN)).join(days, "service_id")
    calls = (departures.where("departure_secs IS NOT NULL AND arrival_secs IS NOT NULL")
                       .groupBy("trip_id", "departure_secs", "stop_id")
                       .agg(F.min(F.struct("stop_sequence", "arrival_secs")).alias("c")))
    return calls.join(running, "trip_id").select(
        "service", "direction_id", "stop_id", hour_of_secs(F.col("departure_secs")).alias("hour"),
        (F.col("c.arrival_secs") - F.col("departure_secs")).cast("long").alias("run_s"), "days")


def timetable_run_times(passages: DataFrame, recorded: DataFrame, planned: DataFrame) -> DataFrame:
    """Median observed and planned seconds from departure to each stop, per line and hour of departure.

    ``planned`` comes from ``planned_runs``; hours without a planned run have no planned time.
    """
    keys = ["service", "direction_id", "stop_id", "hour"]
    runs = (passages.select("journey_id", "service", "direction_id", "stop_id", "ts")
                    .join(recorded.select("journey_id", "departure_ts"), "journey_id")
                    .select(*keys[:3], F.hour("departure_ts").alias("hour"),
                            secs_between(F.col("departure_ts"), F.col("ts")).alias("run_s")))
    observed = ranked_values(runs, keys, "run_s", {"observed_s": MEDIAN}).withColumnRenamed("n", "trips")
    plan = ranked_values(planned, keys, "run_s", {"planned_s": MEDIAN}, weight="days").drop("n")
    return observed.join(plan, keys, "left").select(*keys, "trips", "observed_s", "planned_s")
