"""Plan against service: which planned departures were run, and which recorded trips inference finds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busway.functions.clock import epoch_secs
from busway.operators import feed
from busway.sources.tables import WEEKDAYS

DAY_S = 86400


def services_by_weekday(calendar: DataFrame) -> DataFrame:
    """Distinct (service_id, weekday) on which a calendar runs; Monday is 0."""
    days = F.array(*[F.struct(F.lit(k).alias("weekday"), F.col(d).alias("runs")) for k, d in enumerate(WEEKDAYS)])
    return (calendar.select("service_id", F.explode(days).alias("d")).where("d.runs = 1")
                    .select("service_id", "d.weekday").distinct())


def planned_by_date(departures: DataFrame, trips: DataFrame, calendar: DataFrame, dates: DataFrame) -> DataFrame:
    """Planned departures per (date, service, direction_id) on the ``dates``.

    ``departures``: (trip_id, departure_secs), from the start of the service day; ``trips``: (trip_id,
    service_id, service, direction_id).  A departure after midnight falls on the date after its
    service day.  Departures are counted by weekday before they meet the dates, so a long period
    costs no more than a week.
    """
    d = departures.where(F.col("departure_secs").isNotNull()).select("trip_id", "departure_secs").distinct()
    late = (F.col("departure_secs") >= DAY_S).cast("int")
    weekly = (d.join(trips, "trip_id").join(services_by_weekday(calendar), "service_id")
               .groupBy("service", "direction_id", ((F.col("weekday") + late) % 7).alias("weekday"))
               .agg(F.count(F.lit(1)).alias("planned")))
    return dates.select("date", F.weekday("date").alias("weekday")).join(weekly, "weekday").drop("weekday")


def trip_fulfilment(planned: DataFrame, recorded: DataFrame, lines: DataFrame) -> DataFrame:
    """Planned departures and recorded trips of each of the ``lines`` per date."""
    keys = ["date", "service", "direction_id"]
    ran = recorded.join(lines, ["service", "direction_id"], "left_semi").groupBy(*keys).agg(F.count(F.lit(1)).alias("recorded"))
    both = planned.join(ran, keys, "full")
    n, r = (F.coalesce(c, F.lit(0)).cast("long") for c in ("planned", "recorded"))
    return both.select(*keys, n.alias("planned"), r.alias("recorded"), F.when(n > 0, 100.0 * r / n).alias("recorded_pct"))


def bus_lines(trips: DataFrame, routes: DataFrame, route_type: int = feed.BUS_ROUTE_TYPE) -> DataFrame:
    """Municipal trips of routes of one type; ``trips`` carries the alias-mapped service."""
    kept = routes.where((F.col("mode") == feed.MUNICIPAL) & (F.col("route_type") == route_type)).select("route_id")
    return (trips.where(F.col("mode") == feed.MUNICIPAL).join(kept.distinct(), "route_id", "left_semi")
                 .select("trip_id", "service_id", "service", "direction_id").distinct())


def midpoints_inside(a: DataFrame, b: DataFrame, keys: list[str], bucket_secs: int = 3600) -> DataFrame:
    """Pairs (a_id, a1, a2, b_id, b1, b2) of time spans with equal keys of which ``b`` contains the midpoint of ``a``.

    Both inputs have (id, keys..., departure_ts, arrival_ts).  The spans of ``b`` are spread over the hours
    they touch and each span of ``a`` meets only those in the hour of its midpoint, not all of its vehicle.
    Twice the midpoint is a whole number of seconds, so bounds are exact.
    """
    def spans(df: DataFrame, p: str) -> DataFrame:
        return df.select(*keys, F.col("id").alias(f"{p}_id"), epoch_secs("departure_ts").alias(f"{p}1"),
                         epoch_secs("arrival_ts").alias(f"{p}2"))

    hour = 2 * bucket_secs
    left = spans(a, "a").withColumn("bucket", F.floor((F.col("a1") + F.col("a2")) / hour))
    right = spans(b, "b").where("b1 <= b2").withColumn("bucket", F.explode(F.sequence(
        F.floor(2 * F.col("b1") / hour), F.floor(2 * F.col("b2") / hour))))
    return left.join(right, [*keys, "bucket"]).where(
        (F.col("a1") + F.col("a2")).between(2 * F.col("b1"), 2 * F.col("b2")))


def mutual_midpoints(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Pairs (a_id, b_id) of time spans with equal keys of which each contains the other's midpoint."""
    return midpoints_inside(a, b, keys).where(
        (F.col("b1") + F.col("b2")).between(2 * F.col("a1"), 2 * F.col("a2"))).select("a_id", "b_id")


def unrecorded(inferred: DataFrame, recorded: DataFrame) -> DataFrame:
    """Inferred trips that no record of the same vehicle accounts for, whatever its line.

    A record accounts for a trip when one of the two contains the other's midpoint.
    """
    span = ["vehicle_id", "departure_ts", "arrival_ts"]
    found, known = inferred.select(F.col("trip_id").alias("id"), *span), recorded.select(F.col("journey_id").alias("id"), *span)
    seen = midpoints_inside(found, known, ["vehicle_id"]).select(F.col("a_id").alias("trip_id")).unionByName(
        midpoints_inside(known, found, ["vehicle_id"]).select(F.col("b_id").alias("trip_id")))
    return inferred.join(seen, "trip_id", "left_anti")


def inference_accuracy(services: DataFrame, recorded: DataFrame, inferred: DataFrame) -> DataFrame:
    """Per service: recorded and inferred trips, and how many of each have a match among the other.

    Both have (id, vehicle_id, service, direction_id, departure_ts, arrival_ts).
    """
    pairs = mutual_midpoints(recorded, inferred, ["vehicle_id", "service", "direction_id"])

    def counted(trips: DataFrame, pair_id: str, total: str, matched: str) -> DataFrame:
        hit = pairs.select(F.col(pair_id).alias("id"), F.lit(1).alias("hit")).distinct()
        return trips.join(hit, "id", "left").groupBy("service").agg(
            F.count(F.lit(1)).alias(total), F.count("hit").alias(matched))

    out = (services.select("service").distinct().join(counted(recorded, "a_id", "recorded", "found"), "service", "left")
                   .join(counted(inferred, "b_id", "inferred", "confirmed"), "service", "left").na.fill(0))
    return out.select("service", "recorded", "inferred", "found", "confirmed",
                      F.when(F.col("recorded") > 0, 100.0 * F.col("found") / F.col("recorded")).alias("found_pct"))
