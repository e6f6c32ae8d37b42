"""Jobs that store results: reports, per-stop extracts, corridor geometry, keyed
merges of trips, incremental passages and the whole corridor study.

Each job takes the input folder and an output folder (by default one under the
session's checkpoint folder, see :func:`busway.sources.store.output_root`),
writes its results partitioned by their grouping keys, and returns the stored
rows read back.  Results computed whole go into a new run folder each time;
with ``resume`` a run is read instead if it was made from the same input files.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from busway.functions.joins import bounded_broadcast
from busway.operators import cleaning, coach, feed, passages, reports
from busway.plans.study import Study, StudyWindow
from busway.sources import gtfs
from busway.sources.store import (input_state, is_complete, key_bucket, merge_keyed, newest_run, output_root,
                                  read_stored, write_partitioned, write_run)
from busway.sources.tables import Tables

# Tasks that share the rows of one output partition when writing, so one busy key is not one task's work.
WRITE_SPREAD = 4
PASSAGE_COLUMNS = ["journey_id", "stop_id", "service", "direction_id", "vehicle_id", "ts", "date", "hour",
                   "distance_m"]
TRIP_SCHEMA_DDL = (
    "journey_id string, vehicle_id string, date date, declared_service string, service string, shape_id string, "
    "direction_id int, departure_ts timestamp_ntz, arrival_ts timestamp_ntz")
PASSAGE_SCHEMA_DDL = (
    "journey_id string, stop_id string, service string, direction_id int, vehicle_id string, ts timestamp_ntz, "
    "date date, hour int, distance_m double")
PLANNED_SCHEMA_DDL = ("mode string, stop_id string, hour int, planned bigint")
STOP_SCHEMA_DDL = (
    "corridor_id string, stop_id string, stop_name string, vertex int, stop_sequence int, x_m double, y_m double")
AXIS_SCHEMA_DDL = ("corridor_id string, vertex int, x_m double, y_m double")


def schema(ddl: str) -> StructType:
    """Struct type of a DDL column list (parsed by the active session)."""
    return StructType.fromDDL(ddl)


def _out(spark: SparkSession, data_dir: str, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else output_root(spark, data_dir, name)


# ------------------------------------------------------------------ reports


def write_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write planned buses per stop and hour as header CSV partitioned by mode; read it back.

    Rows are ordered by stop_id and hour inside each file.  Every call writes a
    run folder of its own and reads only that one.
    """
    path = _out(spark, data_dir, out_dir, "planned_stop_frequency_csv")
    planned = Study(spark, data_dir).planned_stopping.select(*schema(PLANNED_SCHEMA_DDL).fieldNames())
    # A few tasks per mode, split by stop, so the larger feed is not written by one task.
    ordered = (planned.repartition("mode", key_bucket(["stop_id"], WRITE_SPREAD))
                      .sortWithinPartitions("mode", "stop_id", "hour"))
    run = write_run(ordered, path, ["mode"], fmt="csv", options={"header": "true"})
    back = read_stored(spark, run, schema(PLANNED_SCHEMA_DDL), fmt="csv", options={"header": "true"})
    return back.select(*schema(PLANNED_SCHEMA_DDL).fieldNames())


def write_by_stop(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write observed stop passages into one folder per stop and read them back.

    Rows are shuffled by stop (and a journey bucket) first, so each stop's
    folder gets a few files per write.  Every call writes a run folder of its
    own and reads only that one.
    """
    path = _out(spark, data_dir, out_dir, "passages_by_stop")
    p = Study(spark, data_dir).stop_passages.select(*PASSAGE_COLUMNS)
    # Rows of a stop go to a few tasks (split by journey), so a busy stop is not one task's work.
    run = write_run(p.repartition("stop_id", key_bucket(["journey_id"], WRITE_SPREAD)), path, ["stop_id"])
    return read_stored(spark, run, schema(PASSAGE_SCHEMA_DDL)).select(*PASSAGE_COLUMNS)


def store_corridor(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store each corridor's axis vertices and numbered stops keyed by corridor; read the stops back.

    See :func:`read_axes` for the axis read back as one ordered line per corridor.
    """
    root = _out(spark, data_dir, out_dir, "corridors")
    s = Study(spark, data_dir)
    axis = s.axes.select("corridor_id", F.posexplode("vertices").alias("pos", "v")).select(
        "corridor_id", (F.col("pos") + 1).cast("int").alias("vertex"), F.col("v.x_m").alias("x_m"),
        F.col("v.y_m").alias("y_m"))
    put(spark, root, "axis", axis, ["corridor_id"])
    return put(spark, root, "stops", s.seq_stops.select(*schema(STOP_SCHEMA_DDL).fieldNames()), ["corridor_id"])


def read_axes(spark: SparkSession, root: str) -> DataFrame:
    """Stored axes as one line per corridor: vertices ordered by their number."""
    a = read_stored(spark, newest_run(spark, f"{root.rstrip('/')}/axis"), schema(AXIS_SCHEMA_DDL))
    line = F.array_sort(F.collect_list(F.struct("vertex", "x_m", "y_m")))
    return (a.groupBy("corridor_id").agg(line.alias("v"))
             .select("corridor_id", F.transform("v", lambda p: F.struct(p["x_m"].alias("x_m"),
                                                                        p["y_m"].alias("y_m"))).alias("vertices")))


# ------------------------------------------------------------------ keyed trip table


def trip_table_schema() -> StructType:
    """Columns of the stored trip table: the cleaned trip columns and the journey bucket."""
    return StructType(schema(TRIP_SCHEMA_DDL).fields + schema("bucket int").fields)


def merge_recorded_trips(spark: SparkSession, batch: DataFrame, aliases: DataFrame, path: str,
                         buckets: int = 16) -> DataFrame:
    """Merge one batch of raw recorded-trip rows into the trip table at ``path``.

    The batch is cleaned row by row (aliases, integer direction) and merged by
    journey_id: per journey the earliest arrival_ts, then lowest departure_ts,
    wins.  Only the journey buckets the batch touches are rewritten.
    """
    d = batch.where(F.col("journey_id").isNotNull())
    d = cleaning.remap_aliases(d, aliases, "service")
    d = cleaning.remap_aliases(d, aliases, "declared_service")
    d = d.withColumn("direction_id", cleaning.direction_code()).select(*schema(TRIP_SCHEMA_DDL).fieldNames())
    d = d.withColumn("bucket", key_bucket(["journey_id"], buckets))
    order = cleaning.TRIP_ORDER + ["vehicle_id", "date", "declared_service", "service", "shape_id",
                                   "direction_id"]
    return merge_keyed(spark, d, path, ["journey_id"], order, ["bucket"], trip_table_schema())


def upsert_recorded_trips(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          buckets: int = 16) -> DataFrame:
    """Merge the recorded trips into a journey-keyed table, and read it back.

    All rows of a load are one merge, whatever dates they hold.  A reprocessed journey replaces
    its older version only when it wins the journey order, so the table equals the cleaned
    trips of all loads so far, and loading again changes nothing.
    """
    path = _out(spark, data_dir, out_dir, "recorded_trips")
    t = Tables(spark, data_dir)
    merge_recorded_trips(spark, t.recorded_trips, bounded_broadcast(t.alias_map), path, buckets)
    return read_stored(spark, path, trip_table_schema()).select(*schema(TRIP_SCHEMA_DDL).fieldNames())


# ------------------------------------------------------------------ incremental passages


def incremental_stop_passages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Extend a stored passage table with the trip dates it lacks, then read it back.

    The store is partitioned by the departure date of the trip (``trip_date``).
    Dates already stored are skipped; the missing ones are computed in one job
    and committed together, each date partition moved into place whole, so a
    stopped run leaves only complete dates and the next run finishes the rest.
    """
    path = _out(spark, data_dir, out_dir, "stop_passages")
    s = Study(spark, data_dir)
    stored_schema = StructType(schema(PASSAGE_SCHEMA_DDL).fields + schema("trip_date date").fields)
    trip_dates = s.recorded_directed.select(F.col("date").alias("trip_date")).distinct()
    if is_complete(spark, path):
        stored = read_stored(spark, path, stored_schema).select("trip_date").distinct()
        missing = trip_dates.join(stored, "trip_date", "left_anti")
    else:
        missing = trip_dates
    missing = bounded_broadcast(missing.checkpoint(eager=True))
    if missing.limit(1).count() > 0:
        todo = s.stop_passages_for(s.recorded_directed.join(missing.withColumnRenamed("trip_date", "date"),
                                                            "date", "left_semi"))
        write_partitioned(todo.select(*PASSAGE_COLUMNS, "trip_date").hint("rebalance", "trip_date"), path,
                          ["trip_date"])
    if not is_complete(spark, path):
        return spark.createDataFrame([], schema(PASSAGE_SCHEMA_DDL))
    return read_stored(spark, path, stored_schema).select(*PASSAGE_COLUMNS)


# ------------------------------------------------------------------ stage jobs that store their results


def put(spark: SparkSession, root: str, name: str, df: DataFrame, partition_cols=(), resume: str = "") -> DataFrame:
    """Write ``df`` as a new run under ``root/name``, partitioned by ``partition_cols``, and read it back.

    ``resume`` names the state of the input (see :func:`input_state`): a run
    already committed for that state is read instead of computed again.  Rows
    are dealt by partition key before the write, in tasks of even size, so the
    number of files follows the data and not the number of tasks.
    """
    path = f"{root.rstrip('/')}/{name}"
    run = newest_run(spark, path, resume) if resume else None
    if run is None:
        run = write_run(df.hint("rebalance", *partition_cols), path, partition_cols, resume)
    return read_stored(spark, run, df.schema).select(*df.columns)


def _state(spark: SparkSession, data_dir: str, resume: bool | str) -> str:
    """The input's state if runs made from it may be reused, else an empty name."""
    return input_state(spark, data_dir) if resume is True else resume or ""


def _study(spark: SparkSession, data_dir: str, root: str, resume: str, stages: str = "stages",
           coach_services: DataFrame | None = None) -> Study:
    return Study(spark, data_dir, f"{root}/{stages}/{resume}" if resume else None, coach_services)


def load_feed_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  resume: bool | str = False) -> DataFrame:
    """Write the seven feed tables typed and keyed by mode, report unreadable clock times,
    and return the stop times with seconds of the service day."""
    from busway.operators import feed
    root = _out(spark, data_dir, out_dir, "feed")
    resume = _state(spark, data_dir, resume)
    t = Tables(spark, data_dir)
    for name in ("routes", "trips", "shapes", "frequencies", "calendar"):
        put(spark, root, name, t.read(name), ["mode"], resume)
    stops = t.stops.withColumn("location_type", F.coalesce(F.col("location_type"), F.lit(0)))
    put(spark, root, "stops", stops, ["mode"], resume)
    put(spark, root, "stop_times", feed.timed_stop_times(t.stop_times), ["mode"], resume)
    put(spark, root, "unreadable_times", feed.unreadable_times(t.stop_times), ["mode"], resume)
    out = feed.load_feed(t.stop_times, t.trips, t.routes)
    return put(spark, root, "feed_stop_times", out, ["mode"], resume)


def clean_pings_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    resume: bool | str = False) -> DataFrame:
    """Write cleaned pings partitioned by date and rejected rows with their reason; return the cleaned rows."""
    root = _out(spark, data_dir, out_dir, "pings")
    resume = _state(spark, data_dir, resume)
    t = Tables(spark, data_dir)
    put(spark, root, "quarantine", cleaning.quarantined_pings(t.pings), ["date"], resume)
    return put(spark, root, "clean", cleaning.clean_pings(t.pings, bounded_broadcast(t.alias_map)), ["date"], resume)


def clean_recorded_trips_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             resume: bool | str = False, buckets: int = 16) -> DataFrame:
    """Write the deduplicated trips keyed by journey_id (in journey buckets); return them."""
    root = _out(spark, data_dir, out_dir, "trips")
    resume = _state(spark, data_dir, resume)
    t = Tables(spark, data_dir)
    trips = cleaning.clean_recorded_trips(t.recorded_trips, bounded_broadcast(t.alias_map))
    stored = put(spark, root, "recorded", trips.withColumn("bucket", key_bucket(["journey_id"], buckets)),
                 ["bucket"], resume)
    return stored.drop("bucket")


def define_corridor_stops_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              resume: bool | str = False) -> DataFrame:
    """Write each corridor's axis and numbered stops, and the lines at each of its stops for review."""
    from busway.operators import feed
    root = _out(spark, data_dir, out_dir, "corridors")
    resume = _state(spark, data_dir, resume)
    s = _study(spark, data_dir, root, resume)
    axis = s.axes.select("corridor_id", F.posexplode("vertices").alias("pos", "v")).select(
        "corridor_id", (F.col("pos") + 1).cast("int").alias("vertex"), F.col("v.x_m").alias("x_m"),
        F.col("v.y_m").alias("y_m"))
    put(spark, root, "axis", axis, ["corridor_id"], resume)
    stops = put(spark, root, "stops", s.seq_stops.select(*schema(STOP_SCHEMA_DDL).fieldNames()), ["corridor_id"],
                resume)
    lines = feed.lines_per_stop(s.stop_lines).join(s.seq_stops.select("corridor_id", "stop_id"), "stop_id")
    put(spark, root, "lines_per_stop", lines.select("corridor_id", "stop_id", "mode", "lines", "n_lines"),
        ["corridor_id"], resume)
    return stops


def observed_stop_passages_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               resume: bool | str = False) -> DataFrame:
    """Persist the closest-ping passages partitioned by date for the frequency jobs; return them."""
    root = _out(spark, data_dir, out_dir, "observed")
    resume = _state(spark, data_dir, resume)
    p = Study(spark, data_dir).stop_passages.select(*PASSAGE_COLUMNS)
    return put(spark, root, "stop_passages", p, ["date"], resume)


def observed_stop_frequency_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                resume: bool | str = False) -> DataFrame:
    """Write the hour-by-stop table of observed stopping frequency; return the per-stop rows."""
    root = _out(spark, data_dir, out_dir, "observed")
    resume = _state(spark, data_dir, resume)
    s = Study(spark, data_dir)
    freq = s.observed_stopping.select("stop_id", "hour", "passages", "observed")
    out = put(spark, root, "stop_frequency", freq, ["hour"], resume)
    put(spark, root, "stop_frequency_matrix", passages.frequency_matrix(out), ["hour"], resume)
    return out


def planned_stop_frequency_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               resume: bool | str = False) -> DataFrame:
    """Write planned buses per stop and hour partitioned by mode; return them."""
    root = _out(spark, data_dir, out_dir, "planned")
    resume = _state(spark, data_dir, resume)
    return put(spark, root, "stop_frequency", Study(spark, data_dir).planned_stopping, ["mode"], resume)


def frequency_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, resume: bool | str = False,
                         study: Study | None = None) -> DataFrame:
    """Write per corridor the stop summary, hourly profile, busiest-stop profile, afternoon extract
    and the summary row with its busiest stop; return the stop summary."""
    root = _out(spark, data_dir, out_dir, "frequency")
    resume = _state(spark, data_dir, resume)
    s = study or _study(spark, data_dir, root, resume)
    summary = put(spark, root, "stop_summary", s.summary, ["corridor_id"], resume)
    put(spark, root, "corridor_profile", s.profile, ["corridor_id"], resume)
    put(spark, root, "busiest_stop_profile", s.busiest_profile, ["corridor_id"], resume)
    band = reports.hour_band(s.passing_by_service.select("corridor_id", "stop_id", "hour", "ping_service",
                                                         "passages", "observed"))
    put(spark, root, "afternoon_by_service", band, ["corridor_id"], resume)
    put(spark, root, "corridor_summary", s.corridor_summary, ["corridor_id"], resume)
    return summary


def corridor_summary_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         resume: bool | str = False) -> DataFrame:
    """Write the one-row-per-corridor summary keyed by corridor; return it."""
    root = _out(spark, data_dir, out_dir, "frequency")
    resume = _state(spark, data_dir, resume)
    return put(spark, root, "corridor_summary", Study(spark, data_dir).corridor_summary, ["corridor_id"], resume)


def corridor_speed_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              resume: bool | str = False, study: Study | None = None) -> DataFrame:
    """Write segment speeds per hour, the worst hour and the speed map table per corridor;
    return the corridor speeds per hour."""
    root = _out(spark, data_dir, out_dir, "speed")
    resume = _state(spark, data_dir, resume)
    s = study or _study(spark, data_dir, root, resume)
    put(spark, root, "segment_hourly_speed", s.segment_speeds, ["corridor_id"], resume)
    put(spark, root, "worst_hour", s.worst, ["corridor_id"], resume)
    put(spark, root, "speed_layer", s.speed_layer, ["corridor_id"], resume)
    return put(spark, root, "corridor_hourly_speed", s.corridor_speeds, ["corridor_id"], resume)


def infer_coach_trips_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, resume: bool | str = False,
                          study: Study | None = None) -> DataFrame:
    """Write every inferred coach trip with its four percentages and validity, append the valid
    ones to the trip table tagged by source, and return the valid trips."""
    root = _out(spark, data_dir, out_dir, "coach")
    resume = _state(spark, data_dir, resume)
    s = study or _study(spark, data_dir, root, resume)
    checked = (s.validated.join(s.trip_metrics.select("trip_id", "minutes", "n_pings", "speed_kmh"), "trip_id",
                                "left")
               .select("trip_id", "service", "vehicle_id", "direction_id", "shape_id", "date", "departure_ts",
                       "arrival_ts", "minutes", "n_pings", "speed_kmh", "coverage_pct", "distance_pct",
                       "garage_pct", "on_route_pct", "valid"))
    stored = put(spark, root, "validated", checked, ["date"], resume)
    put(spark, root, "all_trips", s.all_trips, ["source"], resume)
    return stored.where(F.col("valid")).select("trip_id", "service", "vehicle_id", "direction_id", "shape_id", "date",
                                               "departure_ts", "arrival_ts")


def recovered_trips(spark: SparkSession, data_dir: str, out_dir: str | None = None, resume: bool | str = False) -> DataFrame:
    """Write the trip record completed with ordinary bus trips that only their pings show; return those trips.

    Trips are inferred as for coaches.  Every row of the completed record tells its source.
    """
    root = _out(spark, data_dir, out_dir, "recovered")
    resume = _state(spark, data_dir, resume)
    s = Study(spark, data_dir, f"{root}/stages/{resume}" if resume else None, inferred_type=feed.BUS_ROUTE_TYPE)
    put(spark, root, "all_trips", coach.union_trips(s.recorded, s.unrecorded), ["source"], resume)
    return s.unrecorded.select("trip_id", "service", "vehicle_id", "direction_id", "shape_id", "date", "departure_ts", "arrival_ts")


def corridor_study(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   resume: bool | str = True) -> DataFrame:
    """Run every stage for all corridors in one job and return the corridor summary.

    Results go under ``out_dir`` (by default a stable folder for this input
    under the checkpoint folder), each keyed by corridor where it has one.
    Network stages are stored under ``out_dir/stages``; every stage or result
    already committed there for the same input files is read instead of
    recomputed, so a run stopped part way resumes where it stopped and writes
    the same results as an uninterrupted run.  When any input file has changed,
    everything is computed anew.  Coach trips are inferred only for corridors that ask.
    Cleaned pings and trips are read back once stored, not cleaned again for every report.
    """
    root = _out(spark, data_dir, out_dir, "study")
    resume = _state(spark, data_dir, resume)
    load_feed_job(spark, data_dir, f"{root}/feed", resume)
    pings = clean_pings_job(spark, data_dir, f"{root}/pings", resume)
    trips = clean_recorded_trips_job(spark, data_dir, f"{root}/trips", resume)
    s = _study(spark, data_dir, root, resume).with_cleaned(pings, trips)
    stops = s.seq_stops.select("corridor_id", "stop_id")
    put(spark, f"{root}/corridors", "stops", s.seq_stops, ["corridor_id"], resume)
    wanted = s.corridors.where(F.coalesce(F.col("infer_coach_trips"), F.lit(False))).select("corridor_id")
    coach = s.coach_services.join(wanted, "corridor_id", "left_semi").select(
        "corridor_id", F.explode("coach_services").alias("service"))
    if coach.limit(1).count() > 0:
        wanted_coach = _study(spark, data_dir, root, resume, "coach_stages", coach).with_cleaned(pings, trips)
        put(spark, f"{root}/coach", "validated", wanted_coach.validated.join(coach, "service"), ["corridor_id"], resume)
    put(spark, f"{root}/observed", "stop_frequency", s.observed_stopping.join(stops, "stop_id"), ["corridor_id"], resume)
    put(spark, f"{root}/observed", "passing_frequency", s.observed_passing, ["corridor_id"], resume)
    put(spark, f"{root}/planned", "stop_frequency", s.planned_stopping.join(stops, "stop_id"), ["corridor_id"], resume)
    put(spark, f"{root}/planned", "passing_frequency", s.planned_pass, ["corridor_id"], resume)
    frequency_report_job(spark, data_dir, f"{root}/frequency", resume, study=s)
    corridor_speed_report_job(spark, data_dir, f"{root}/speed", resume, study=s)
    columns = s.corridor_summary.schema
    run = newest_run(spark, f"{root}/frequency/corridor_summary", resume or "*")
    return read_stored(spark, run, columns).select(*columns.names)


def study_window(spark: SparkSession, data_dir: str, first_date: str = "2025-09-09", days: int = 3,
                 out_dir: str | None = None, resume: bool | str = False) -> DataFrame:
    """Run the frequency and speed reports over a window of days; return each corridor's peak and slowest hour.

    The reports of every window have a folder of their own, keyed by corridor, so other
    windows' results stay as they are.
    """
    window = StudyWindow(datetime.date.fromisoformat(first_date), days)
    root = f"{_out(spark, data_dir, out_dir, 'windows')}/{window}"
    resume = _state(spark, data_dir, resume)
    s = Study(spark, data_dir, f"{root}/stages/{resume}" if resume else None, window=window)
    frequency_report_job(spark, data_dir, f"{root}/frequency", resume, study=s)
    corridor_speed_report_job(spark, data_dir, f"{root}/speed", resume, study=s)
    summary = reports.window_summary(s.corridors, s.peak, s.busiest, s.planned_pass, s.worst)
    return put(spark, root, "summary", summary, ["corridor_id"], resume)


def study_from_archives(spark: SparkSession, data_dir: str, feeds: Mapping[str, str],
                        out_dir: str | None = None) -> DataFrame:
    """Planned buses per hour stopping at and passing every corridor stop, straight from timetable archives.

    ``feeds`` names the archive (or folder) of each mode.  The timetable is stored typed and keyed
    by mode; corridors and aliases come from ``data_dir``.
    """
    feed_dir = f"{_out(spark, data_dir, out_dir, 'archives')}/feed-{uuid.uuid4().hex}"
    gtfs.write_feed(gtfs.read_feed(spark, feeds), feed_dir)
    s = Study(spark, data_dir, feed_dir=feed_dir)
    return reports.planned_at_stops(s.seq_stops, s.planned_stopping, s.planned_pass)


def observed_with_coaches(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          resume: bool | str = False) -> DataFrame:
    """Write observed buses at corridor stops, inferred coach trips included, keyed by corridor and kind; return them."""
    root = _out(spark, data_dir, out_dir, "observed")
    resume = _state(spark, data_dir, resume)
    s = _study(spark, data_dir, root, resume)
    columns = ["corridor_id", "stop_id", "kind", "hour", "passages", "coach_passages", "observed"]
    return put(spark, root, "with_coaches", s.frequency_with_coaches.select(*columns), ["corridor_id", "kind"], resume)


def passing_frequency_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one CSV table of observed passing frequency per corridor, hours by stops; return them in long form."""
    matrix = passages.frequency_matrix(Study(spark, data_dir).observed_passing, ["corridor_id"])
    lines = passages.matrix_lines(matrix, "corridor_id").repartition("corridor_id").sortWithinPartitions("corridor_id", "hour")
    write_run(lines.select("corridor_id", "line"), f"{_out(spark, data_dir, out_dir, 'passing_matrix')}", ["corridor_id"],
              fmt="text")
    return matrix
