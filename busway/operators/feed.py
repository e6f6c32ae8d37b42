"""Timetable (GTFS-like) operators over both feeds at once; ``mode`` is part of every key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from busway.functions.clock import clock_secs, hour_of_secs
from busway.operators.cleaning import remap_aliases
from busway.sources.tables import stops_xy

MUNICIPAL = "municipal"
INTERCITY = "intercity"
COACH_ROUTE_TYPE = 200
BUS_ROUTE_TYPE = 700
INACTIVE_PATTERN = "DESAT"
TERMINUS_MARK = "Ponto Final"
# Weekdays a planned count requires by default: the feeds are cut to Monday, and
# the study day is a Tuesday.
PLANNED_WEEKDAYS = ("monday", "tuesday")


def running_services(calendar: DataFrame, weekdays: Sequence[str]) -> DataFrame:
    """(service_id, mode) whose calendar row has 1 in every listed weekday column."""
    cond = F.lit(True)
    for d in weekdays:
        cond = cond & (F.col(d) == 1)
    return calendar.where(cond).select("service_id", "mode").distinct()


def filter_feed_by_weekday(trips: DataFrame, calendar: DataFrame, weekdays: Sequence[str]) -> DataFrame:
    """Trips whose calendar runs on every listed weekday; trips without calendar drop out."""
    return trips.join(running_services(calendar, weekdays), ["service_id", "mode"], "left_semi")


def drop_inactive_services(trips: DataFrame, pattern: str = INACTIVE_PATTERN,
                           mode: str = MUNICIPAL) -> DataFrame:
    """Remove trips of suspended services (service_id containing ``pattern``) of one feed."""
    return trips.where(~((F.col("mode") == mode) & F.col("service_id").contains(pattern)))


def trip_service(trips: DataFrame, aliases: DataFrame) -> DataFrame:
    """Trips with ``service`` = trip_short_name mapped through the aliases."""
    return remap_aliases(trips.withColumn("service", F.col("trip_short_name")), aliases, "service")


def boarding_stops(stops: DataFrame) -> DataFrame:
    """Boarding stops (location_type 0 or blank), one row per (stop_id, mode), with UTM metres."""
    s = stops.where(F.col("location_type").isNull() | (F.col("location_type") == 0))
    s = s.dropDuplicates(["stop_id", "mode"])
    return stops_xy(s).select("stop_id", "mode", "stop_name", "stop_lat", "stop_lon", "x_m", "y_m")


def municipal_stops(stops: DataFrame) -> DataFrame:
    """Municipal stops (any location type) with UTM metres, one row per stop_id."""
    s = stops.where(F.col("mode") == MUNICIPAL).dropDuplicates(["stop_id"])
    return stops_xy(s).select("stop_id", "stop_name", "stop_lat", "stop_lon", "x_m", "y_m")


def timed_stop_times(stop_times: DataFrame) -> DataFrame:
    """Stop times with arrival/departure as integer seconds of the service day."""
    return (stop_times.withColumn("arrival_secs", clock_secs("arrival_time"))
                      .withColumn("departure_secs", clock_secs("departure_time")))


def load_feed(stop_times: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Stop times enriched with their trip and route, clock times in seconds."""
    st = timed_stop_times(stop_times)
    t = trips.select("trip_id", "mode", "route_id", "service_id", "shape_id", "direction_id",
                     F.col("trip_short_name").alias("service"))
    r = routes.select("route_id", "mode", "route_type").dropDuplicates(["route_id", "mode"])
    out = (st.join(t.dropDuplicates(["trip_id", "mode"]), ["trip_id", "mode"], "left")
             .join(r, ["route_id", "mode"], "left"))
    return out.select("trip_id", "stop_id", "stop_sequence", "mode", "arrival_secs", "departure_secs",
                      "route_id", "service_id", "shape_id", "direction_id", "service", "route_type")


def unreadable_times(stop_times: DataFrame) -> DataFrame:
    """Stop-time rows whose non-blank time text is not HH:MM:SS."""
    st = timed_stop_times(stop_times)
    bad = ((F.col("arrival_time").isNotNull() & F.col("arrival_secs").isNull())
           | (F.col("departure_time").isNotNull() & F.col("departure_secs").isNull()))
    return st.where(bad).select("trip_id", "stop_sequence", "mode", "arrival_time", "departure_time")


def stopping_lines(trips: DataFrame, stop_times: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct (mode, stop_id, service, direction_id) scheduled to call, any calendar."""
    t = trip_service(trips, aliases).select("trip_id", "mode", "service", "direction_id")
    st = stop_times.select("trip_id", "mode", "stop_id")
    return st.join(t, ["trip_id", "mode"]).select("mode", "stop_id", "service", "direction_id").distinct()


def line_code(service: str = "service", direction: str = "direction_id"):
    return F.concat_ws("_", F.col(service), F.col(direction).cast("string"))


def lines_per_stop(lines: DataFrame) -> DataFrame:
    """Sorted distinct line-direction codes per (mode, stop_id)."""
    return (lines.groupBy("mode", "stop_id")
                 .agg(F.array_sort(F.collect_set(line_code())).alias("lines"))
                 .withColumn("n_lines", F.size("lines")))


def stops_per_line(lines: DataFrame) -> DataFrame:
    """Number of distinct stops per (mode, service, direction_id)."""
    return lines.groupBy("mode", "service", "direction_id").agg(F.countDistinct("stop_id").alias("n_stops"))


def filter_feed_by_route(routes: DataFrame, trips: DataFrame, stop_times: DataFrame,
                         services: DataFrame, aliases: DataFrame) -> DataFrame:
    """Stop times of trips of routes whose (alias-mapped) short name is listed."""
    r = remap_aliases(routes.withColumn("service", F.col("route_short_name")), aliases, "service")
    r = r.join(services.select("service").distinct(), "service", "left_semi").select("route_id", "mode", "service")
    t = trips.select("trip_id", "route_id", "mode").join(r, ["route_id", "mode"])
    return stop_times.select("trip_id", "stop_sequence", "mode", "stop_id").join(t, ["trip_id", "mode"]).select(
        "trip_id", "stop_sequence", "mode", "stop_id", "route_id", "service")


def filter_feed_by_trip(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Stop times of the listed (trip_id, mode) pairs."""
    return stop_times.join(trips.select("trip_id", "mode").distinct(), ["trip_id", "mode"], "left_semi")


def filter_feed_by_stop(stop_times: DataFrame, stop_ids: DataFrame) -> DataFrame:
    """All stop times of trips that call at any listed stop."""
    hit = (stop_times.join(stop_ids.select("stop_id").distinct(), "stop_id", "left_semi")
                     .select("trip_id", "mode").distinct())
    return stop_times.join(hit, ["trip_id", "mode"], "left_semi").select("trip_id", "stop_sequence", "mode", "stop_id")


def label_shapes(trips: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each used shape labelled by its lowest trip_id: service, headsign, direction."""
    first = (trips.groupBy("shape_id", "mode")
                  .agg(F.min(F.struct("trip_id", "trip_short_name", "trip_headsign", "direction_id")).alias("k"))
                  .select("shape_id", "mode", "k.trip_id", F.col("k.trip_short_name").alias("service"),
                          F.col("k.trip_headsign").alias("headsign"), "k.direction_id"))
    return remap_aliases(first, aliases, "service").select("shape_id", "mode", "trip_id", "service", "headsign",
                                                           "direction_id")


# ---------------------------------------------------------------- headways


def window_departures(frequencies: DataFrame) -> DataFrame:
    """Departures of each headway window with after-midnight and wrapped windows normalised."""
    s = clock_secs("start_time")
    e = clock_secs("end_time")
    s = F.when(s >= 86400, s - 86400).otherwise(s)
    e = F.when(e >= 86400, e - 86400).otherwise(e)
    df = frequencies.withColumn("start_secs", s).withColumn("end_secs", e)
    df = df.withColumn("start_secs", F.when(F.col("start_secs") < 7200, F.col("start_secs") + 86400)
                       .otherwise(F.col("start_secs")))
    df = df.withColumn("end_secs", F.when(F.col("end_secs") < F.col("start_secs"), F.col("end_secs") + 86400)
                       .otherwise(F.col("end_secs")))
    dur = F.col("end_secs") - F.col("start_secs")
    df = df.withColumn("departures", F.when((dur <= 0) | (dur >= 86400) | (F.col("headway_secs") <= 0), F.lit(0))
                       .otherwise(F.floor(dur / F.col("headway_secs"))).cast("int"))
    return df.select("trip_id", "mode", "start_time", "start_secs", "end_secs", "departures")


def template_departures(frequencies: DataFrame, include_end: bool = False) -> DataFrame:
    """One row per (trip_id, mode, departure_secs) of each headway window, end-exclusive by default."""
    s = clock_secs("start_time")
    e = clock_secs("end_time")
    last = e if include_end else e - 1
    f = frequencies.select("trip_id", "mode", s.alias("s"), last.alias("last"), "headway_secs")
    f = f.where((F.col("headway_secs") > 0) & (F.col("last") >= F.col("s")))
    return f.select("trip_id", "mode", F.explode(F.sequence("s", "last", "headway_secs")).alias("departure_secs"))


def expand_headways(stop_times: DataFrame, frequencies: DataFrame, include_end: bool = False) -> DataFrame:
    """Arrivals of every departure: templates repeated with their stop offsets, timed trips once.

    Returns (trip_id, mode, departure_secs, stop_sequence, stop_id, arrival_secs).
    The offset of a stop is its arrival minus the arrival at the template's lowest
    stop_sequence; a blank arrival stays NULL.
    """
    st = timed_stop_times(stop_times).select("trip_id", "mode", "stop_sequence", "stop_id", "arrival_secs")
    first = (st.groupBy("trip_id", "mode")
               .agg(F.min(F.struct("stop_sequence", "arrival_secs")).alias("f"))
               .select("trip_id", "mode", F.col("f.arrival_secs").alias("first_secs")))
    deps = template_departures(frequencies, include_end)
    templates = frequencies.select("trip_id", "mode").distinct()
    st = st.join(first, ["trip_id", "mode"])
    timed = (st.join(templates, ["trip_id", "mode"], "left_anti")
               .withColumn("departure_secs", F.col("first_secs")))
    tmpl = (st.join(deps, ["trip_id", "mode"])
              .withColumn("arrival_secs", F.col("departure_secs") + F.col("arrival_secs") - F.col("first_secs")))
    cols = ["trip_id", "mode", "departure_secs", "stop_sequence", "stop_id", "arrival_secs"]
    return timed.select(*cols).unionByName(tmpl.select(*cols))


def planned_trips(trips: DataFrame, calendar: DataFrame, weekdays: Sequence[str] = PLANNED_WEEKDAYS) -> DataFrame:
    """Trips counted by planned frequencies: running on the weekdays, municipal suspended services removed."""
    return drop_inactive_services(filter_feed_by_weekday(trips, calendar, weekdays))


def planned_arrivals(trips: DataFrame, stop_times: DataFrame, frequencies: DataFrame, calendar: DataFrame,
                     aliases: DataFrame, weekdays: Sequence[str] = PLANNED_WEEKDAYS,
                     include_end: bool = False) -> DataFrame:
    """Every planned arrival (mode, trip_id, stop_id, service, direction_id, arrival_secs, hour)."""
    t = trip_service(planned_trips(trips, calendar, weekdays), aliases).select(
        "trip_id", "mode", "service", "direction_id")
    st = filter_feed_by_trip(stop_times, t)
    fr = frequencies.join(t.select("trip_id", "mode"), ["trip_id", "mode"], "left_semi")
    arr = expand_headways(st, fr, include_end).where(F.col("arrival_secs").isNotNull())
    return arr.join(t, ["trip_id", "mode"]).withColumn("hour", hour_of_secs(F.col("arrival_secs")))


def planned_stop_frequency(arrivals: DataFrame) -> DataFrame:
    """Planned arrivals per (mode, stop_id, hour)."""
    return arrivals.groupBy("mode", "stop_id", "hour").agg(F.count(F.lit(1)).alias("planned"))


def planned_stop_frequency_by_service(arrivals: DataFrame) -> DataFrame:
    """Planned arrivals per (mode, stop_id, hour, service), directions merged."""
    return arrivals.groupBy("mode", "stop_id", "hour", "service").agg(F.count(F.lit(1)).alias("planned"))


# ---------------------------------------------------------------- coach templates


def normalised_name(col: str = "trip_short_name"):
    """First run of A-Z followed by the first run of 0-9 (each empty when absent)."""
    return F.concat(F.regexp_extract(F.col(col), "[A-Z]+", 0), F.regexp_extract(F.col(col), "[0-9]+", 0))


def dominant_shapes(routes: DataFrame, trips: DataFrame, frequencies: DataFrame, calendar: DataFrame,
                    route_type: int = COACH_ROUTE_TYPE, mode: str = MUNICIPAL) -> DataFrame:
    """Per coach route and direction the shapes with most planned departures (ties kept),
    and one trip (lowest id) per kept (shape_id, normalised name)."""
    r = routes.where((F.col("route_type") == route_type) & (F.col("mode") == mode)).select("route_id").distinct()
    t = (filter_feed_by_weekday(trips.where(F.col("mode") == mode), calendar, ["monday"])
         .join(r, "route_id", "left_semi"))
    wd = (window_departures(frequencies.where(F.col("mode") == mode))
          .groupBy("trip_id").agg(F.sum("departures").alias("deps")))
    t = t.join(wd, "trip_id", "left").withColumn("deps", F.coalesce(F.col("deps"), F.lit(1)).cast("long"))
    per_shape = t.groupBy("route_id", "shape_id", "direction_id").agg(F.sum("deps").alias("departures"))
    w = Window.partitionBy("route_id", "direction_id")
    best = (per_shape.withColumn("mx", F.max("departures").over(w))
                     .where(F.col("departures") == F.col("mx")).drop("mx"))
    kept = t.join(best, ["route_id", "shape_id", "direction_id"]).withColumn("norm_name", normalised_name())
    one = (kept.groupBy("shape_id", "norm_name")
               .agg(F.min(F.struct("trip_id", "route_id", "direction_id", "departures", "trip_short_name")).alias("k"))
               .select("k.route_id", "k.direction_id", "shape_id", "norm_name", "k.departures", "k.trip_id",
                       "k.trip_short_name"))
    return one


def representative_trips(dominant: DataFrame) -> DataFrame:
    """Lowest trip_id per (service, direction_id) among the dominant-shape trips."""
    return (dominant.groupBy(F.col("trip_short_name").alias("service"), "direction_id")
                    .agg(F.min(F.struct("trip_id", "shape_id")).alias("k"))
                    .select("service", "direction_id", "k.trip_id", "k.shape_id"))


def service_terminals(representative: DataFrame, stop_times: DataFrame, stops: DataFrame,
                      mode: str = MUNICIPAL) -> DataFrame:
    """First and last stop (by stop_sequence) of each service's direction-0 template, with metres."""
    rep0 = representative.where(F.col("direction_id") == 0).select("service", "trip_id")
    st = stop_times.where(F.col("mode") == mode).select("trip_id", "stop_sequence", "stop_id")
    ends = (st.join(rep0, "trip_id")
              .groupBy("service")
              .agg(F.min(F.struct("stop_sequence", "stop_id")).alias("a"),
                   F.max(F.struct("stop_sequence", "stop_id")).alias("b"))
              .select("service", F.col("a.stop_id").alias("first_stop"), F.col("b.stop_id").alias("last_stop")))
    s = municipal_stops(stops).select("stop_id", "x_m", "y_m")
    out = (ends.join(s.select(F.col("stop_id").alias("first_stop"), F.col("x_m").alias("first_x_m"),
                              F.col("y_m").alias("first_y_m")), "first_stop", "left")
               .join(s.select(F.col("stop_id").alias("last_stop"), F.col("x_m").alias("last_x_m"),
                              F.col("y_m").alias("last_y_m")), "last_stop", "left"))
    return out.select("service", "first_stop", "last_stop", "first_x_m", "first_y_m", "last_x_m", "last_y_m")
