"""Observed passages: which GPS ping marks each trip's passage at each stop.

Pings join trips through time buckets (``interval_join``), then stops through
grid cells (``grid_join``); the closest ping per (trip, stop) is picked by a
min-over-struct aggregate, which combines partially on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from busway.functions.clock import epoch_secs, round_half_even, secs_between
from busway.functions.joins import TIME_BUCKET, bounded_broadcast, grid_join, interval_join

PING_TO_STOP_M = 500.0
DWELL_RADIUS_M = 30.0
HOT_PATH_BROADCAST_ROWS = 2_000_000


def match_pings_to_trips(pings: DataFrame, trips: DataFrame) -> DataFrame:
    """Every (trip, ping) of the same vehicle with departure_ts <= ts <= arrival_ts.

    Service is not compared; a ping inside two overlapping trips appears twice.
    Keeps the ping's own service as ``ping_service``.
    """
    extra = [TIME_BUCKET] if TIME_BUCKET in pings.columns else []
    p = pings.select("vehicle_id", "ts", "date", F.col("service").alias("ping_service"), "lat", "lon", "x_m", "y_m",
                     *extra)
    t = trips.select("journey_id", "vehicle_id", "service", "direction_id", "departure_ts", "arrival_ts",
                     F.col("date").alias("trip_date"))
    return interval_join(p, t, ["vehicle_id"])


def pings_near_stops(pings: DataFrame, stops: DataFrame, radius: float = PING_TO_STOP_M) -> DataFrame:
    """Every (ping, stop) pair within ``radius`` planar metres, with the distance."""
    s = stops.select("stop_id", F.col("x_m").alias("x1"), F.col("y_m").alias("y1"),
                     F.col("x_m").alias("x2"), F.col("y_m").alias("y2"))
    j = grid_join(pings.select("vehicle_id", "ts", "x_m", "y_m"), s, radius, cell=radius,
                  max_broadcast_rows=HOT_PATH_BROADCAST_ROWS)
    return j.select("vehicle_id", "ts", "stop_id", F.col("dist_m").alias("distance_m"))


def closest_passages(matched: DataFrame, targets: DataFrame, eligible: DataFrame,
                     keys: Sequence[str] = (), radius: float = PING_TO_STOP_M) -> DataFrame:
    """The matched ping closest to each target stop per eligible (trip, stop); ties by earliest ts.

    ``targets``: (keys..., stop_id, x_m, y_m).  ``eligible``: (keys..., stop_id,
    service, direction_id) - a trip is eligible at a stop when its (service,
    direction_id) is listed there.  Returns (keys..., journey_id, stop_id,
    service, direction_id, vehicle_id, ts, date, hour, distance_m, ping_service).
    """
    keys = list(keys)
    lines = eligible.select(*keys, "stop_id", "service", "direction_id").distinct()
    tg = (targets.select(*keys, "stop_id", F.col("x_m").alias("x1"), F.col("y_m").alias("y1"),
                         F.col("x_m").alias("x2"), F.col("y_m").alias("y2"))
          .join(lines, keys + ["stop_id"]))
    # Line and direction join with the grid cell, so a ping meets only stops of its own line nearby.
    cand = grid_join(matched.where(F.col("direction_id").isNotNull()), tg, radius, cell=radius,
                     keys=["service", "direction_id"], max_broadcast_rows=HOT_PATH_BROADCAST_ROWS)
    best = (cand.groupBy(*keys, "journey_id", "stop_id")
                .agg(F.min(F.struct(F.col("dist_m").alias("distance_m"), "ts", "service", "direction_id",
                                    "vehicle_id", "date", "ping_service", "trip_date")).alias("b")))
    return best.select(*keys, "journey_id", "stop_id", "b.service", "b.direction_id", "b.vehicle_id", "b.ts",
                       "b.date", F.hour("b.ts").alias("hour"), "b.distance_m", "b.ping_service", "b.trip_date")


BUNCHING_FRACTION = 0.25


def bunching_share(gaps: DataFrame, arrivals: DataFrame, fraction: float = BUNCHING_FRACTION,
                   mode: str = "municipal") -> DataFrame:
    """Per stop, line, direction and hour with planned service: the share of gaps that were bunched.

    A gap is bunched when it is shorter than ``fraction`` of the planned
    headway of the same line and direction at the stop in that hour; hours
    with no planned bus have no headway to compare and no row.  The planned
    side is one row per stop, line and hour, so the join stays network-sized
    on that side.  Columns: gaps, bunched, bunched_share (percent) and
    planned_headway_min.
    """
    keys = ["stop_id", "service", "direction_id", "hour"]
    g = gaps.withColumn("direction_id", F.col("direction_id").cast("int")).join(planned_per_hour(arrivals, mode), keys)
    limit_s = F.lit(fraction * 3600.0) / F.col("planned_per_hour")
    out = g.groupBy(*keys, "planned_per_hour").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.sum(F.when(F.col("gap_s") < limit_s, 1).otherwise(0)).cast("long").alias("bunched"))
    return out.select(*keys, "gaps", "bunched", (F.lit(100.0) * F.col("bunched") / F.col("gaps")).alias("bunched_share"),
                      (F.lit(60.0) / F.col("planned_per_hour")).alias("planned_headway_min"))


def excess_wait(gaps: DataFrame, arrivals: DataFrame, mode: str = "municipal") -> DataFrame:
    """Per stop, line, direction and hour with planned service: passenger wait caused by irregular gaps.

    Passengers arriving at random wait on average sum(g^2) / (2 sum(g)) over
    the observed gaps g, against half the planned headway when buses keep to
    it.  The gap sums combine map-side; hours whose gaps are all zero have no
    expected wait.  Columns: gaps, expected_wait_min, planned_wait_min and
    excess_wait_min (expected minus planned).
    """
    keys = ["stop_id", "service", "direction_id", "hour"]
    g = gaps.withColumn("direction_id", F.col("direction_id").cast("int")).join(planned_per_hour(arrivals, mode), keys)
    gs = F.col("gap_s").cast("double")
    out = g.groupBy(*keys, "planned_per_hour").agg(F.count(F.lit(1)).alias("gaps"), F.sum(gs * gs).alias("sum_g2"),
                                                   F.sum(gs).alias("sum_g"))
    expected = F.when(F.col("sum_g") > 0, F.col("sum_g2") / (F.lit(2.0) * F.col("sum_g")) / 60.0)
    planned = F.lit(30.0) / F.col("planned_per_hour")
    return out.select(*keys, "gaps", expected.alias("expected_wait_min"), planned.alias("planned_wait_min"),
                      (expected - planned).alias("excess_wait_min"))


def stop_dwell(matched: DataFrame, targets: DataFrame, eligible: DataFrame,
               radius: float = DWELL_RADIUS_M) -> DataFrame:
    """Per eligible (trip, stop): the trip's pings within ``radius`` of the stop and the time they span.

    ``matched``, ``targets`` and ``eligible`` are as for ``closest_passages``.
    The span from the first to the last such ping (whole seconds) is the time
    the bus spent at the stop, which separates dwell from running time.  Pairs
    with no ping that close have no row.  The first, last and count combine
    map-side.  Returns (journey_id, stop_id, service, direction_id, first_ts,
    last_ts, hour of first_ts, pings, dwell_s).
    """
    lines = eligible.select("stop_id", "service", "direction_id").distinct()
    tg = (targets.select("stop_id", F.col("x_m").alias("x1"), F.col("y_m").alias("y1"),
                         F.col("x_m").alias("x2"), F.col("y_m").alias("y2"))
          .join(lines, "stop_id"))
    cand = grid_join(matched.where(F.col("direction_id").isNotNull()), tg, radius, cell=radius,
                     keys=["service", "direction_id"], max_broadcast_rows=HOT_PATH_BROADCAST_ROWS)
    span = (cand.groupBy("journey_id", "stop_id", "service", "direction_id")
                .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("pings")))
    return span.select("journey_id", "stop_id", "service", "direction_id", "first_ts", "last_ts",
                       F.hour("first_ts").alias("hour"), "pings",
                       secs_between(F.col("first_ts"), F.col("last_ts")).alias("dwell_s"))


def study_days(clean_trips: DataFrame) -> int:
    """Number of distinct recorded-trip dates, the divisor of per-day averages."""
    return clean_trips.select("date").distinct().count()


def per_day(col: str, n_days: int):
    """round half to even of ``col / n_days`` as bigint (0 when there are no days)."""
    if n_days <= 0:
        return F.lit(None).cast("long")
    return round_half_even(F.col(col) / F.lit(float(n_days))).cast("long")


def observed_frequency(passages: DataFrame, n_days: int, keys: Sequence[str] = ()) -> DataFrame:
    """Passages per (keys..., stop_id, hour) and their per-day rounded average."""
    c = passages.groupBy(*keys, "stop_id", "hour").agg(F.count(F.lit(1)).alias("passages"))
    return c.withColumn("observed", per_day("passages", n_days))


def observed_by_service(passages: DataFrame, n_days: int, keys: Sequence[str] = ()) -> DataFrame:
    """Per (keys..., stop_id, hour, ping_service): passages and the rounded per-day average."""
    c = passages.groupBy(*keys, "stop_id", "hour", "ping_service").agg(F.count(F.lit(1)).alias("passages"))
    return c.withColumn("observed", per_day("passages", n_days))


def passage_gaps(passages: DataFrame) -> DataFrame:
    """Seconds since the previous passage of the same line and direction at the same stop and day.

    Each gap belongs to the later passage and its hour; the first passage of a
    calendar day has none.  Ties in time are ordered by journey and give a zero
    gap.  The ordering window is partitioned by (stop, line, direction, day,
    hour), so a task holds at most one hour of one line at one stop however
    busy it is; the first passage of each hour takes its gap from the last
    passage of the previous hour with passages, found from per-hour first and
    last times (at most 24 rows per stop, line and day, combined map-side).
    Returns (stop_id, service, direction_id, hour, journey_id, ts, gap_s).
    """
    keys = ["stop_id", "service", "direction_id", "day"]
    p = (passages.select("stop_id", "service", "direction_id", "hour", "journey_id", "ts")
                 .withColumn("day", F.to_date("ts")).withColumn("t", epoch_secs("ts")))
    inner = p.withColumn("prev_t", F.lag("t").over(Window.partitionBy(*keys, "hour").orderBy("t", "journey_id")))
    hours = p.groupBy(*keys, "hour").agg(F.min(F.struct("t", "journey_id")).alias("first"),
                                         F.max("t").alias("last_t"))
    edges = hours.select(*keys, "hour", F.col("first.journey_id").alias("journey_id"),
                         F.lag("last_t").over(Window.partitionBy(*keys).orderBy("hour")).alias("edge_t"))
    g = inner.join(edges, keys + ["hour", "journey_id"], "left")
    gap = F.col("t") - F.coalesce(F.col("prev_t"), F.col("edge_t"))
    return (g.withColumn("gap_s", gap).where(F.col("gap_s").isNotNull())
             .select("stop_id", "service", "direction_id", "hour", "journey_id", "ts", "gap_s"))


def planned_per_hour(arrivals: DataFrame, mode: str = "municipal") -> DataFrame:
    """Planned buses per (stop_id, service, direction_id, hour) of one feed."""
    return (arrivals.where(F.col("mode") == mode)
                    .select("stop_id", "service", F.col("direction_id").cast("int").alias("direction_id"), "hour")
                    .groupBy("stop_id", "service", "direction_id", "hour")
                    .agg(F.count(F.lit(1)).alias("planned_per_hour")))


def headway_regularity(gaps: DataFrame, arrivals: DataFrame, mode: str = "municipal") -> DataFrame:
    """Per stop, line, direction and hour: observed gaps between consecutive buses against the plan.

    ``gaps`` from ``passage_gaps``; ``arrivals`` are the planned arrivals of
    the timetable (one service day), of which those of ``mode`` give the
    planned buses per hour of the same line and direction at the stop.
    Columns: gaps, mean_gap_min, sd_gap_min (sample deviation, NULL for one
    gap), cv (sd / mean, NULL when the mean is 0), planned_per_hour and
    planned_headway_min (both NULL when the hour has no planned bus).
    """
    keys = ["stop_id", "service", "direction_id", "hour"]
    obs = gaps.groupBy(*keys).agg(F.count(F.lit(1)).alias("gaps"),
                                  (F.avg("gap_s") / 60.0).alias("mean_gap_min"),
                                  (F.stddev_samp("gap_s") / 60.0).alias("sd_gap_min"))
    plan = planned_per_hour(arrivals, mode)
    out = obs.withColumn("direction_id", F.col("direction_id").cast("int")).join(plan, keys, "left")
    cv = F.when(F.col("mean_gap_min") > 0, F.col("sd_gap_min") / F.col("mean_gap_min"))
    return out.select(*keys, "gaps", "mean_gap_min", "sd_gap_min", cv.alias("cv"), "planned_per_hour",
                      (F.lit(60.0) / F.col("planned_per_hour")).alias("planned_headway_min"))


def frequency_matrix(freq: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Hour-by-stop matrix in long form: every (hour with rows, stop with rows) of each key, NULL gaps.

    Built from a 24-hour spine per stop and a semi-join on the hours present,
    never from a cross join.
    """
    keys = list(keys)
    stops = freq.select(*keys, "stop_id").distinct()
    hours = freq.select(*keys, "hour").distinct()
    grid = stops.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))).join(hours, [*keys, "hour"], "left_semi")
    return grid.join(freq.select(*keys, "hour", "stop_id", "observed"), [*keys, "hour", "stop_id"], "left").select(
        *keys, "hour", "stop_id", "observed")


def matrix_lines(matrix: DataFrame, key: str) -> DataFrame:
    """The matrix of each ``key`` as lines of CSV: a header with a column per stop, then a line per hour.

    Returns (key, hour, line), the header having hour -1.  Every stop has a row in every hour of its
    matrix, so the columns of all lines agree.
    """
    def line(first, values):
        return F.concat_ws(",", F.array(first), values)

    def quoted(c):
        return F.when(c.rlike('[,"\\r\\n]'), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)

    hours = matrix.groupBy(key, "hour").agg(F.array_sort(F.collect_list(F.struct("stop_id", "observed"))).alias("v"))
    rows = hours.select(key, "hour", line(F.col("hour").cast("string"), F.transform(
        "v", lambda x: F.coalesce(x["observed"].cast("string"), F.lit("")))).alias("line"))
    stops = matrix.groupBy(key).agg(F.array_sort(F.collect_set("stop_id")).alias("v"))
    return stops.select(key, F.lit(-1).alias("hour"), line(F.lit("hour"), F.transform("v", quoted)).alias("line")).unionByName(rows)


def with_coach_passages(recorded: DataFrame, inferred: DataFrame, n_days: int) -> DataFrame:
    """Passages per (corridor_id, stop_id, kind, hour) of recorded and of inferred trips together.

    Both inputs have a row per passage.  ``coach_passages`` counts the inferred ones;
    ``observed`` is the rounded number of all passages a day.
    """
    keys = ["corridor_id", "stop_id", "kind", "hour"]
    both = recorded.select(*keys, F.lit(0).alias("coach")).unionByName(inferred.select(*keys, F.lit(1).alias("coach")))
    c = both.groupBy(*keys).agg(F.count(F.lit(1)).alias("passages"), F.sum("coach").alias("coach_passages"))
    return c.withColumn("observed", per_day("passages", n_days))
