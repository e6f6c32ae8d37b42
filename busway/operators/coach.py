"""Inference of coach trips from raw GPS.

Coach services have no trip records, so trips are read from the pings: each ping
is labelled by its zone (near the first terminal, near the last, or between),
runs of equal zone are numbered per vehicle, and a middle run between the two
terminals becomes a trip that is then checked for signal coverage, distance,
garage share and route conformity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from busway.functions.clock import round_half_even, secs_between
from busway.functions.geo import dist
from busway.functions.joins import bounded_broadcast, grid_join, interval_join
from busway.operators.feed import COACH_ROUTE_TYPE, MUNICIPAL

TERMINAL_ZONE_M = 150.0
ON_ROUTE_M = 50.0
MIN_TRIP_PINGS = 10
MIN_COVERAGE_PCT = 50.0
MIN_DISTANCE_PCT = 30.0
MAX_GARAGE_PCT = 10.0
MIN_ON_ROUTE_PCT = 80.0
GARAGE = "garagem"
START, MIDDLE, END = "start", "middle", "end"


def coach_service_names(routes: DataFrame, route_type: int = COACH_ROUTE_TYPE) -> DataFrame:
    return (routes.where((F.col("mode") == MUNICIPAL) & (F.col("route_type") == route_type))
                  .select(F.col("route_short_name").alias("service")).distinct())


def scan_service_pings(clean_pings: DataFrame, services: DataFrame) -> DataFrame:
    """Cleaned pings whose (alias-mapped) service is listed; no spatial filter."""
    s = bounded_broadcast(services.select("service").distinct())
    return clean_pings.join(s, "service", "left_semi").select(
        "vehicle_id", "ts", "date", "service", "lat", "lon", "x_m", "y_m", "place_type")


def service_vehicles(pings: DataFrame, codes: DataFrame) -> DataFrame:
    """Raw pings of the vehicles that report one of the ``code`` values at least once.

    Cleaning needs all reports of such a vehicle, since the one kept of several at the same
    second decides the service; other vehicles need not be cleaned at all.
    """
    listed = bounded_broadcast(codes.select(F.col("code").alias("service")).distinct())
    vehicles = pings.join(listed, "service", "left_semi").select("vehicle_id").distinct()
    return pings.join(bounded_broadcast(vehicles), "vehicle_id", "left_semi")


def classify_zones(pings: DataFrame, terminals: DataFrame, radius: float = TERMINAL_ZONE_M) -> DataFrame:
    """Zone of each ping: start near the first terminal, else end near the last, else middle."""
    t = bounded_broadcast(terminals.select("service", "first_x_m", "first_y_m", "last_x_m", "last_y_m"))
    j = pings.join(t, "service")
    d1 = dist(F.col("x_m"), F.col("y_m"), F.col("first_x_m"), F.col("first_y_m"))
    d2 = dist(F.col("x_m"), F.col("y_m"), F.col("last_x_m"), F.col("last_y_m"))
    zone = (F.when(F.coalesce(d1 <= radius, F.lit(False)), F.lit(START))
             .when(F.coalesce(d2 <= radius, F.lit(False)), F.lit(END)).otherwise(F.lit(MIDDLE)))
    return j.withColumn("zone", zone).drop("first_x_m", "first_y_m", "last_x_m", "last_y_m")


def zone_runs(zoned: DataFrame) -> DataFrame:
    """Run number per (service, vehicle_id), from 0, rising at every change of zone.

    Computed as a distributed prefix count: runs are numbered within each
    vehicle-day first, then offset by the changes of the vehicle's earlier days,
    so no task sorts a vehicle's whole history.
    """
    day = F.to_date("ts")
    z = zoned.withColumn("__day", day)
    w = Window.partitionBy("service", "vehicle_id", "__day").orderBy("ts")
    z = z.withColumn("__prev", F.lag("zone").over(w))
    z = z.withColumn("__chg", F.when(F.col("__prev").isNotNull() & (F.col("__prev") != F.col("zone")), 1).otherwise(0))
    z = z.withColumn("__local", F.sum("__chg").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    chunks = (z.groupBy("service", "vehicle_id", "__day")
               .agg(F.min(F.struct("ts", "zone")).alias("f"), F.max(F.struct("ts", "zone")).alias("l"),
                    F.sum("__chg").alias("__n")))
    wc = Window.partitionBy("service", "vehicle_id").orderBy("__day")
    chunks = chunks.withColumn("__prev_last", F.lag("l.zone").over(wc))
    chunks = chunks.withColumn("__bnd", F.when(F.col("__prev_last").isNotNull()
                                               & (F.col("__prev_last") != F.col("f.zone")), 1).otherwise(0))
    chunks = chunks.withColumn("__off", F.coalesce(F.sum(F.col("__n") + F.col("__bnd")).over(
        wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + F.col("__bnd"))
    out = z.join(chunks.select("service", "vehicle_id", "__day", "__off"), ["service", "vehicle_id", "__day"])
    return out.withColumn("run", (F.col("__off") + F.col("__local")).cast("int")).drop(
        "__day", "__prev", "__chg", "__local", "__off")


def runs(runs_pings: DataFrame) -> DataFrame:
    """One row per run: zone, first and last ts, ping count."""
    return runs_pings.groupBy("service", "vehicle_id", "run").agg(
        F.first("zone").alias("zone"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_pings"))


def run_directions(run_table: DataFrame) -> DataFrame:
    """Middle runs between the two terminals, with direction 0 (start to end) or 1 (end to start).

    Neighbouring runs are found by equi-joins on run +/- 1, not by a window over
    the vehicle's whole history.
    """
    k = ["service", "vehicle_id"]
    prev = run_table.select(*k, (F.col("run") + 1).alias("run"), F.col("zone").alias("prev_zone"),
                            F.col("last_ts").alias("prev_last_ts"))
    nxt = run_table.select(*k, (F.col("run") - 1).alias("run"), F.col("zone").alias("next_zone"),
                           F.col("first_ts").alias("next_first_ts"))
    j = run_table.where(F.col("zone") == MIDDLE).join(prev, k + ["run"]).join(nxt, k + ["run"])
    d = (F.when((F.col("prev_zone") == START) & (F.col("next_zone") == END), F.lit(0))
          .when((F.col("prev_zone") == END) & (F.col("next_zone") == START), F.lit(1)))
    return j.withColumn("direction_id", d.cast("int")).where(F.col("direction_id").isNotNull())


def trip_bounds(directed_runs: DataFrame, representative: DataFrame) -> DataFrame:
    """Departure (previous run's last ping; run 1 its own first), arrival (next run's first ping), id."""
    rep = representative.select("service", "direction_id", "shape_id")
    j = directed_runs.join(rep, ["service", "direction_id"], "left")
    dep = F.when(F.col("run") == 1, F.col("first_ts")).otherwise(F.col("prev_last_ts"))
    code = F.when(F.col("direction_id") == 0, F.lit("I")).otherwise(F.lit("V"))
    tid = F.concat_ws("-", F.col("vehicle_id"), F.col("service"), code, F.coalesce(F.col("shape_id"), F.lit("NA")),
                      F.date_format("first_ts", "yyyyMMddHHmmss"))
    return j.select(tid.alias("trip_id"), "service", "vehicle_id", "direction_id", "shape_id",
                    dep.alias("departure_ts"), F.col("next_first_ts").alias("arrival_ts"))


def trip_pings(trips: DataFrame, zoned_pings: DataFrame) -> DataFrame:
    """Pings of the same service and vehicle inside each trip's bounds (inclusive)."""
    p = zoned_pings.select("service", "vehicle_id", "ts", "x_m", "y_m", "place_type", "zone")
    t = trips.where(F.col("shape_id").isNotNull()).select("trip_id", "service", "vehicle_id", "shape_id",
                                                           "departure_ts", "arrival_ts")
    return interval_join(p, t, ["service", "vehicle_id"])


def trip_metrics(tp: DataFrame, lengths: DataFrame) -> DataFrame:
    """Minutes, ping count and mean planned speed of trips with more than 10 pings."""
    g = tp.groupBy("trip_id", "shape_id", "departure_ts", "arrival_ts").agg(F.count(F.lit(1)).alias("n_pings"))
    g = g.withColumn("secs", secs_between(F.col("departure_ts"), F.col("arrival_ts")))
    g = g.where(F.col("n_pings") > MIN_TRIP_PINGS)
    L = lengths.where(F.col("mode") == MUNICIPAL).select("shape_id", "length_m")
    g = g.join(L, "shape_id", "left")
    speed = F.when(F.col("secs") != 0, round_half_even(F.floor(F.col("length_m")) / F.col("secs") * 3.6, 2))
    return g.select("trip_id", F.floor(F.col("secs") / 60).cast("long").alias("minutes"), "n_pings",
                    speed.alias("speed_kmh"), "length_m")


def garage_share(tp: DataFrame) -> DataFrame:
    g = tp.groupBy("trip_id").agg(F.count(F.lit(1)).alias("n"),
                                  F.count(F.when(F.col("place_type") == GARAGE, 1)).alias("g"))
    return g.select("trip_id", round_half_even(F.lit(100.0) * F.col("g") / F.col("n"), 2).alias("garage_pct"))


def distance_conformity(tp: DataFrame, lengths: DataFrame) -> DataFrame:
    m = tp.where(F.col("zone") == MIDDLE)
    w = Window.partitionBy("trip_id").orderBy("ts")
    m = (m.withColumn("px", F.lag("x_m").over(w)).withColumn("py", F.lag("y_m").over(w))
          .withColumn("step", F.when(F.col("px").isNotNull(), dist(F.col("x_m"), F.col("y_m"), F.col("px"),
                                                                     F.col("py"))).otherwise(F.lit(0.0))))
    path = m.groupBy("trip_id", "shape_id").agg(F.floor(F.sum("step")).cast("long").alias("path_m"))
    trips = tp.select("trip_id", "shape_id").distinct()
    path = trips.join(path, ["trip_id", "shape_id"], "left").withColumn(
        "path_m", F.coalesce("path_m", F.lit(0)).cast("long"))
    L = lengths.where(F.col("mode") == MUNICIPAL).select("shape_id", "length_m")
    j = path.join(L, "shape_id", "left")
    pct = F.when(F.col("length_m") > 0, round_half_even(F.lit(100.0) * F.col("path_m") / F.col("length_m"), 2))
    return j.select("trip_id", "path_m", pct.alias("distance_pct"))


def signal_coverage(tp: DataFrame, metrics: DataFrame) -> DataFrame:
    g = tp.groupBy("trip_id").agg(F.countDistinct(F.date_format("ts", "HH:mm")).alias("mins"))
    j = metrics.select("trip_id", "minutes").join(g, "trip_id")
    pct = F.when(F.col("minutes") == 0, F.lit(100.0)).otherwise(
        F.least(F.lit(100.0), round_half_even(F.lit(100.0) * F.col("mins") / F.col("minutes"), 2)))
    return j.select("trip_id", pct.alias("coverage_pct"))


def route_conformity(tp: DataFrame, shape_edges: DataFrame, radius: float = ON_ROUTE_M) -> DataFrame:
    e = shape_edges.where(F.col("mode") == MUNICIPAL).join(
        tp.select("shape_id").distinct(), "shape_id", "left_semi").select("shape_id", "x1", "y1", "x2", "y2")
    near = grid_join(tp.select("trip_id", "shape_id", "ts", "x_m", "y_m"), e, radius, cell=100.0,
                     keys=["shape_id"]).select("trip_id", "ts").distinct()
    hits = near.groupBy("trip_id").agg(F.count(F.lit(1)).alias("h"))
    n = tp.groupBy("trip_id").agg(F.count(F.lit(1)).alias("n"))
    j = n.join(hits, "trip_id", "left").withColumn("h", F.coalesce("h", F.lit(0)))
    return j.select("trip_id", round_half_even(F.lit(100.0) * F.col("h") / F.col("n"), 2).alias("on_route_pct"))


def validate_trips(bounds: DataFrame, metrics: DataFrame, coverage: DataFrame, distance: DataFrame,
                   garage: DataFrame, on_route: DataFrame) -> DataFrame:
    j = (bounds.join(metrics.select("trip_id"), "trip_id", "left_semi")
               .join(coverage, "trip_id", "left").join(distance.select("trip_id", "distance_pct"), "trip_id", "left")
               .join(garage, "trip_id", "left").join(on_route, "trip_id", "left"))
    ok = ((F.col("coverage_pct") >= MIN_COVERAGE_PCT) & (F.col("distance_pct") >= MIN_DISTANCE_PCT)
          & (F.col("garage_pct") <= MAX_GARAGE_PCT) & (F.col("on_route_pct") >= MIN_ON_ROUTE_PCT))
    return j.withColumn("valid", F.coalesce(ok, F.lit(False))).withColumn("date", F.to_date("departure_ts"))


def union_trips(recorded: DataFrame, validated: DataFrame) -> DataFrame:
    cols = ["journey_id", "vehicle_id", "date", "service", "declared_service", "shape_id", "direction_id",
            "departure_ts", "arrival_ts", "source"]
    inferred = validated.where(F.col("valid")).select(
        F.col("trip_id").alias("journey_id"), "vehicle_id", "date", "service",
        F.col("service").alias("declared_service"), "shape_id", "direction_id", "departure_ts", "arrival_ts",
        F.lit("inferred").alias("source"))
    return recorded.withColumn("source", F.lit("recorded")).select(*cols).unionByName(inferred.select(*cols))
