"""A corridor study over one folder of input tables.

``Study`` builds each stage lazily as a DataFrame from the stages it needs, so a
query asks for one result and Spark plans only the work behind it.  Every stage
covers all corridors, stops and days at once.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busway.functions.joins import interval_join, keep_near
from busway.operators import (candidates, cleaning, coach, corridor, feed, fulfilment, geometry, network, passages, planned,
                              queues, reports, speed, travel)
from busway.session import ensure_checkpoint_dir
from busway.sources.store import store_once
from busway.sources.tables import WEEKDAYS, Tables


@dataclass(frozen=True)
class StudyWindow:
    """Consecutive days whose observations a study takes; its name keeps stored results of windows apart."""

    first_date: datetime.date
    days: int

    def __str__(self) -> str:
        return f"{self.first_date:%Y-%m-%d}_{self.days}"

    def holds(self, date: str = "date"):
        return F.col(date).between(F.lit(self.first_date), F.lit(self.first_date + datetime.timedelta(self.days - 1)))

    @property
    def weekdays(self) -> tuple[str, ...]:
        """Planned trips must run on Monday, for which feeds are cut, and on the first day's weekday."""
        return tuple(dict.fromkeys(("monday", WEEKDAYS[self.first_date.weekday()])))


class Study:
    """Stages of a corridor study over the tables of ``data_dir``.

    Network-level stages (timetable lines, shapes, corridor axes and stops) are
    small and feed many later joins, so each is written once as a Parquet table
    under ``stage_dir`` and read back.  Stored stages cut the lineage (so plans
    stay small), survive lost executors, give the planner exact sizes, and let a
    stopped study resume: stages already stored with a success marker are read,
    not recomputed.  ``stage_dir`` defaults to a fresh folder under the session's
    checkpoint folder.
    Observation-level stages stay lazy so each query plans only the work behind it,
    but for passages and trip speeds: many reports need them, and none should read all pings again.

    With a ``window`` only pings and recorded trips of those days count.  ``feed_dir`` names the folder of
    the timetable if it is another one.  ``inferred_type`` is the route type whose trips are inferred from pings.
    """

    def __init__(self, spark: SparkSession, data_dir: str, stage_dir: str | None = None,
                 coach_services: DataFrame | None = None, window: StudyWindow | None = None,
                 feed_dir: str | None = None, inferred_type: int = feed.COACH_ROUTE_TYPE):
        self.spark = spark
        self.data_dir = data_dir
        self._coach_services = coach_services
        self.window = window
        self.inferred_type = inferred_type
        self.t = Tables(spark, data_dir, feed_dir)
        root = ensure_checkpoint_dir(spark).rstrip("/")
        self.stage_dir = (stage_dir or f"{root}/busway-stages/{uuid.uuid4().hex}").rstrip("/")

    def _keep(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Store a small shared stage as Parquet under ``stage_dir`` and read it back."""
        return store_once(df, f"{self.stage_dir}/{name or uuid.uuid4().hex}")

    def with_cleaned(self, pings: DataFrame, trips: DataFrame) -> Study:
        """Take these cleaned pings and recorded trips, already stored, instead of cleaning the raw ones."""
        track = pings.drop("speed_kmh", "place_type")
        self.__dict__ |= {"pings": pings, "track_pings": track, "recorded": trips}
        return self

    # ------------------------------------------------------------ inputs
    @cached_property
    def aliases(self) -> DataFrame:
        return self._keep(self.t.alias_map, "aliases")

    @cached_property
    def trips(self) -> DataFrame:
        """Timetable trips with the alias-mapped service code."""
        return self._keep(feed.trip_service(self.t.trips, self.aliases), "trips")

    @cached_property
    def stop_times(self) -> DataFrame:
        return self.t.stop_times

    @cached_property
    def mun_stops(self) -> DataFrame:
        return self._keep(feed.municipal_stops(self.t.stops), "mun_stops")

    @cached_property
    def boarding(self) -> DataFrame:
        return self._keep(feed.boarding_stops(self.t.stops), "boarding")

    @cached_property
    def mun_boarding(self) -> DataFrame:
        return self.boarding.where(F.col("mode") == feed.MUNICIPAL)

    # ------------------------------------------------------------ cleaning
    @cached_property
    def raw_pings(self) -> DataFrame:
        """Pings as reported, of the study's window.  The date is that of the ping, so repeats are cut alike."""
        return self.t.pings.where(self.window.holds()) if self.window else self.t.pings

    @cached_property
    def pings(self) -> DataFrame:
        """Cleaned pings with every column."""
        return cleaning.clean_pings(self.raw_pings, self.aliases)

    @cached_property
    def track_pings(self) -> DataFrame:
        """Cleaned pings with only what passages and speeds use (date and service besides position).

        The deduplication pre-aggregates on the map side before its shuffle, so
        even a large group of repeated rows never reaches one task whole.
        """
        return cleaning.clean_pings(self.raw_pings, self.aliases, carried=("date", "service"))

    @cached_property
    def recorded(self) -> DataFrame:
        trips = cleaning.clean_recorded_trips(self.t.recorded_trips, self.aliases)
        return trips.where(self.window.holds()) if self.window else trips

    @cached_property
    def recorded_directed(self) -> DataFrame:
        return self.recorded.where(F.col("direction_id").isNotNull())

    @cached_property
    def n_days(self) -> int:
        return self.window.days if self.window else passages.study_days(self.recorded)

    # ------------------------------------------------------------ timetable
    @cached_property
    def stop_lines(self) -> DataFrame:
        return self._keep(feed.stopping_lines(self.t.trips, self.stop_times, self.aliases), "stop_lines")

    @cached_property
    def stop_lines_mun(self) -> DataFrame:
        return self.stop_lines.where(F.col("mode") == feed.MUNICIPAL)

    @cached_property
    def labels(self) -> DataFrame:
        return self._keep(feed.label_shapes(self.t.trips, self.aliases), "labels")

    # ------------------------------------------------------------ geometry
    @cached_property
    def shape_edges(self) -> DataFrame:
        return self._keep(geometry.shape_edges(self.t.shapes), "shape_edges")

    @cached_property
    def labelled_edges(self) -> DataFrame:
        return self.shape_edges.join(self.labels.select("shape_id", "mode", "service", "direction_id"),
                                     ["shape_id", "mode"])

    @cached_property
    def samples(self) -> DataFrame:
        return geometry.sample_lines(self.shape_edges, ["shape_id", "mode"])

    @cached_property
    def corridors(self) -> DataFrame:
        return self.t.corridors

    @cached_property
    def base(self) -> DataFrame:
        return geometry.base_shape(self.corridors, self.trips)

    @cached_property
    def _cut(self):
        base_edges = (self.shape_edges.where(F.col("mode") == feed.MUNICIPAL)
                      .join(self.base.select("shape_id").distinct(), "shape_id", "left_semi"))
        base_samples = geometry.sample_lines(base_edges, ["shape_id", "mode"])
        pts = self._keep(geometry.axis_points(self.corridors, self.base, base_edges, base_samples), "axis_points")
        axes, axis_edges = geometry.axes_from_points(pts)
        return self._keep(axes, "axes"), self._keep(axis_edges, "axis_edges")

    @property
    def axes(self) -> DataFrame:
        return self._cut[0]

    @property
    def axis_edges(self) -> DataFrame:
        return self._cut[1]

    @cached_property
    def dense(self) -> DataFrame:
        return geometry.densify_lines(self.axis_edges)

    @cached_property
    def extent(self) -> DataFrame:
        return geometry.corridor_extent(self.axis_edges)

    @cached_property
    def corridor_candidates(self) -> DataFrame:
        """The stretch of every municipal line that most planned buses share."""
        lines = self._keep(candidates.line_shapes(self.trips), "line_shapes")
        edges = self.shape_edges.where(F.col("mode") == feed.MUNICIPAL).join(lines, "shape_id", "left_semi")
        points = self._keep(geometry.sample_lines(edges, ["shape_id", "mode"]), "line_points")
        departures = candidates.shape_departures(self.t.trips, self.stop_times, self.t.frequencies, self.t.calendar)
        loads = candidates.point_loads(points, self.shape_edges, departures)
        return lines.join(candidates.busiest_stretches(loads), "shape_id")

    # ------------------------------------------------------------ corridor stops
    @cached_property
    def near(self) -> DataFrame:
        return self._keep(corridor.stops_near_axis(self.mun_boarding, self.axis_edges), "near")

    @cached_property
    def refined(self) -> DataFrame:
        return self._keep(corridor.refine_stops(self.near, self.corridors, self.trips, self.stop_times), "refined")

    @cached_property
    def cover(self) -> DataFrame:
        return self._keep(corridor.covering_lines(self.refined, self.stop_lines_mun), "cover")

    @cached_property
    def covered(self) -> DataFrame:
        return corridor.covered_stops(self.refined, self.cover, self.trips, self.stop_times, self.mun_stops)

    @cached_property
    def seq_stops(self) -> DataFrame:
        return self._keep(corridor.sequence_stops(self.covered, self.dense, self.mun_stops), "seq_stops")

    @cached_property
    def passing(self) -> DataFrame:
        passing = corridor.passing_lines(self.seq_stops, self.near, self.corridors, self.labelled_edges,
                                         self.stop_lines_mun)
        return self._keep(passing, "passing")

    @cached_property
    def corridor_lines(self) -> DataFrame:
        lines = corridor.corridor_passing_lines(self.seq_stops, self.near, self.labelled_edges)
        return self._keep(lines, "corridor_lines")

    # ------------------------------------------------------------ observed
    @cached_property
    def matched(self) -> DataFrame:
        return passages.match_pings_to_trips(self.track_pings, self.recorded)

    def stop_passages_for(self, trips: DataFrame) -> DataFrame:
        """Closest ping per (trip of ``trips``, stop its line calls at)."""
        targets = self.mun_stops.join(self.stop_lines_mun.select("stop_id").distinct(), "stop_id", "left_semi")
        matched = passages.match_pings_to_trips(self.track_pings, trips)
        return passages.closest_passages(matched, targets, self.stop_lines_mun)

    @cached_property
    def stop_passages(self) -> DataFrame:
        """Closest ping per (recorded trip, stop its line calls at), stored once per study."""
        return self._keep(self.stop_passages_for(self.recorded), "stop_passages")

    @cached_property
    def passing_passages(self) -> DataFrame:
        """Closest ping per (corridor, stop, recorded trip of a passing line)."""
        return self._keep(passages.closest_passages(self.matched_near_corridors(self.recorded), self.corridor_targets,
                                                    self.passing, keys=["corridor_id"]), "passing_passages")

    def find_passages(self) -> None:
        """Find both kinds of passages in one search of the pings, for results that need both."""
        if self.__dict__.keys() & {"stop_passages", "passing_passages"}:
            return
        calling = self.stop_lines_mun.select("stop_id", "service", "direction_id")
        stops = self.mun_stops.select("stop_id", "x_m", "y_m")
        kinds = [(F.lit("stopping"), F.lit("")), (F.lit("passing"), F.col("corridor_id"))]

        def stacked(*tables: DataFrame) -> DataFrame:
            apart = [t.select(kind.alias("kind"), of.alias("corridor_id"), *[c for c in t.columns if c != "corridor_id"])
                     for t, (kind, of) in zip(tables, kinds)]
            return apart[0].unionByName(apart[1])

        found = self._keep(passages.closest_passages(
            self.matched, stacked(stops, self.corridor_targets),
            stacked(calling, self.passing.select("corridor_id", *calling.columns)), keys=["kind", "corridor_id"]), "passages")
        self.__dict__ |= {"stop_passages": found.where("kind = 'stopping'").drop("kind", "corridor_id"),
                          "passing_passages": found.where("kind = 'passing'").drop("kind")}

    @property
    def corridor_targets(self) -> DataFrame:
        return self.seq_stops.select("corridor_id", "stop_id", "x_m", "y_m")

    def matched_near_corridors(self, trips: DataFrame) -> DataFrame:
        """Pings around corridor stops with their trips; those elsewhere are dropped before they meet any trip."""
        near = keep_near(self.track_pings, self.corridor_targets, passages.PING_TO_STOP_M)
        return passages.match_pings_to_trips(near, trips)

    @cached_property
    def observed_stopping(self) -> DataFrame:
        return self._keep(passages.observed_frequency(self.stop_passages, self.n_days), "observed_stopping")

    @cached_property
    def observed_passing(self) -> DataFrame:
        return self._keep(passages.observed_frequency(self.passing_passages, self.n_days, keys=["corridor_id"]),
                          "observed_passing")

    @cached_property
    def stopping_by_service(self) -> DataFrame:
        return passages.observed_by_service(self.stop_passages, self.n_days)

    @cached_property
    def passing_by_service(self) -> DataFrame:
        return passages.observed_by_service(self.passing_passages, self.n_days, keys=["corridor_id"])

    @cached_property
    def travel_times(self) -> DataFrame:
        return travel.corridor_travel_times(self.passing_passages, self.seq_stops)

    @cached_property
    def stop_queues(self) -> DataFrame:
        return queues.stop_queues(queues.stop_stays(self.matched, self.mun_stops, self.stop_lines_mun))

    # ------------------------------------------------------------ planned
    @cached_property
    def arrivals(self) -> DataFrame:
        arrivals = feed.planned_arrivals(self.t.trips, self.stop_times, self.t.frequencies, self.t.calendar,
                                         self.aliases, self.window.weekdays if self.window else feed.PLANNED_WEEKDAYS)
        return self._keep(arrivals, "arrivals")

    @cached_property
    def planned_stopping(self) -> DataFrame:
        return self._keep(feed.planned_stop_frequency(self.arrivals), "planned_stopping")

    @cached_property
    def borrowed(self) -> DataFrame:
        borrowed = planned.borrow_schedule(self.seq_stops, self.near, self.shape_edges, self.trips, self.stop_times)
        return self._keep(borrowed, "borrowed")

    @cached_property
    def planned_pass(self) -> DataFrame:
        return self._keep(planned.planned_passing(self.borrowed, self.arrivals), "planned_pass")

    @cached_property
    def planned_pass_by_service(self) -> DataFrame:
        return planned.planned_passing(self.borrowed, self.arrivals, ["service"])

    # ------------------------------------------------------------ reports
    @cached_property
    def counts(self) -> DataFrame:
        return reports.service_counts(self.seq_stops, self.stop_lines_mun, self.passing)

    @cached_property
    def peak(self) -> DataFrame:
        return reports.peak_hour(self.observed_passing)

    @cached_property
    def stacked(self) -> DataFrame:
        self.find_passages()
        return self._keep(reports.stacked_sources(self.seq_stops, self.observed_stopping, self.observed_passing,
                                                  self.planned_stopping, self.planned_pass), "stacked")

    @cached_property
    def peak_freq(self) -> DataFrame:
        stacked = self.stacked  # first, as it finds the passages for the peak hour too
        return reports.peak_frequencies(self.seq_stops, self.peak, stacked)

    @cached_property
    def summary(self) -> DataFrame:
        return reports.stop_summary(self.seq_stops, self.counts, self.peak_freq)

    @cached_property
    def profile(self) -> DataFrame:
        return reports.corridor_profile(self.stacked, self.corridors)

    @cached_property
    def busiest(self) -> DataFrame:
        return reports.busiest_stop(self.seq_stops, self.peak, self.observed_passing)

    @cached_property
    def busiest_profile(self) -> DataFrame:
        return reports.busiest_stop_profile(self.busiest, self.observed_passing, self.planned_pass)

    @cached_property
    def services(self) -> DataFrame:
        return reports.corridor_services(self.seq_stops, self.trips, self.stop_times)

    @cached_property
    def coach_services(self) -> DataFrame:
        return reports.coach_services(self.corridors, self.seq_stops, self.trips, self.stop_times, self.t.routes)

    @cached_property
    def corridor_summary(self) -> DataFrame:
        return reports.corridor_summary(self.corridors, self.cover, self.services, self.coach_services,
                                        self.busiest)

    # ------------------------------------------------------------ speeds
    @cached_property
    def trip_located(self) -> DataFrame:
        """Pings on each corridor axis with the recorded trips they belong to."""
        on_axis = speed.locate_pings(self.track_pings, self.axis_edges, self.axes, keys=("vehicle_id", "ts", "x_m", "y_m"))
        trips = self.recorded.select("journey_id", "vehicle_id", "service", "direction_id", "departure_ts", "arrival_ts")
        return interval_join(on_axis, trips, ["vehicle_id"])

    @cached_property
    def steps(self) -> DataFrame:
        return speed.ping_steps(self.trip_located.select("corridor_id", "journey_id", "ts", "marker"))

    @cached_property
    def speed_stops(self) -> DataFrame:
        """Corridor stops used to cut speed segments: those away from road tunnels."""
        kept = speed.drop_tunnel_stops(self.mun_boarding.select("stop_id", "x_m", "y_m"), self.t.roads)
        return self.seq_stops.join(kept.select("stop_id"), "stop_id", "left_semi")

    @cached_property
    def segments(self) -> DataFrame:
        feet = self.near.join(self.speed_stops.select("corridor_id", "stop_id"), ["corridor_id", "stop_id"],
                              "left_semi")
        return self._keep(speed.split_at_stops(self.axes, feet), "segments")

    @cached_property
    def bounds(self) -> DataFrame:
        return speed.segment_bounds(self.segments, self.axes)

    @cached_property
    def pieces(self) -> DataFrame:
        return speed.allocate_steps(self.steps, self.bounds)

    @cached_property
    def trip_speeds(self) -> DataFrame:
        """Speed of each trip over each segment, stored once per study: all speed reports start from it."""
        return self._keep(speed.trip_segment_speed(self.pieces), "trip_speeds")

    @cached_property
    def segment_speeds(self) -> DataFrame:
        return speed.segment_hourly_speed(self.trip_speeds)

    @cached_property
    def running_speeds(self) -> DataFrame:
        pings = speed.at_stops(self.trip_located, self.mun_stops, self.stop_lines_mun)
        return speed.running_speed(speed.allocate_steps(speed.ping_steps(pings), self.bounds))

    @cached_property
    def delay(self) -> DataFrame:
        return speed.bus_delay(self.trip_speeds, self.segment_speeds, self.n_days)

    def lane_effect(self, before: Sequence[datetime.date], after: Sequence[datetime.date]) -> DataFrame:
        return speed.lane_effect(self.trip_speeds, self.recorded, before, after)

    @cached_property
    def network_speed(self) -> DataFrame:
        pings = cleaning.clean_pings(self.raw_pings, self.aliases, carried=("date", "service", "speed_kmh"))
        return network.network_speed(pings, self.recorded, self.t.roads)

    @cached_property
    def corridor_speeds(self) -> DataFrame:
        return speed.corridor_hourly_speed(self.segment_speeds, self.segments)

    @cached_property
    def worst(self) -> DataFrame:
        return speed.worst_hour(self.corridor_speeds)

    @cached_property
    def worst_segments(self) -> DataFrame:
        return speed.worst_hour_segments(self.segment_speeds, self.worst)

    @cached_property
    def speed_layer(self) -> DataFrame:
        r = self.recorded.agg(F.min("date").alias("a"), F.max("date").alias("b")).first()
        return speed.speed_layer(self.segments, self.axis_edges, self.worst, self.worst_segments,
                                 r["a"], r["b"])

    # ------------------------------------------------------------ coach trips
    @cached_property
    def coach_names(self) -> DataFrame:
        """Coach services whose trips are inferred: all of them unless the study was given a list."""
        if self._coach_services is not None:
            return self._coach_services.select("service").distinct()
        return coach.coach_service_names(self.t.routes, self.inferred_type)

    @cached_property
    def coach_pings(self) -> DataFrame:
        if "pings" in self.__dict__:
            return coach.scan_service_pings(self.pings, self.coach_names)
        codes = cleaning.expand_aliases(self.coach_names, self.aliases)
        pings = cleaning.clean_pings(coach.service_vehicles(self.raw_pings, codes), self.aliases)
        return coach.scan_service_pings(pings, self.coach_names)

    @cached_property
    def dominant(self) -> DataFrame:
        dominant = feed.dominant_shapes(self.t.routes, self.t.trips, self.t.frequencies, self.t.calendar,
                                        self.inferred_type)
        return self._keep(dominant, "dominant")

    @cached_property
    def representative(self) -> DataFrame:
        return self._keep(feed.representative_trips(self.dominant), "representative")

    @cached_property
    def terminals(self) -> DataFrame:
        return self._keep(feed.service_terminals(self.representative, self.stop_times, self.t.stops), "terminals")

    @cached_property
    def zoned(self) -> DataFrame:
        return self._keep(coach.classify_zones(self.coach_pings, self.terminals), "zoned")

    @cached_property
    def zone_runs(self) -> DataFrame:
        return coach.zone_runs(self.zoned)

    @cached_property
    def run_table(self) -> DataFrame:
        return coach.runs(self.zone_runs)

    @cached_property
    def directed_runs(self) -> DataFrame:
        return coach.run_directions(self.run_table)

    @cached_property
    def inferred_bounds(self) -> DataFrame:
        return self._keep(coach.trip_bounds(self.directed_runs, self.representative), "inferred_bounds")

    @cached_property
    def lengths(self) -> DataFrame:
        return self._keep(geometry.line_lengths(self.t.shapes), "lengths")

    @cached_property
    def inferred_pings(self) -> DataFrame:
        return coach.trip_pings(self.inferred_bounds, self.zoned)

    @cached_property
    def trip_metrics(self) -> DataFrame:
        return self._keep(coach.trip_metrics(self.inferred_pings, self.lengths), "trip_metrics")

    @cached_property
    def kept_trip_pings(self) -> DataFrame:
        """Pings of trips with more than the minimum number of pings."""
        return self._keep(self.inferred_pings.join(self.trip_metrics.select("trip_id"), "trip_id", "left_semi"),
                          "kept_trip_pings")

    @cached_property
    def garage(self) -> DataFrame:
        return coach.garage_share(self.kept_trip_pings)

    @cached_property
    def distance(self) -> DataFrame:
        return coach.distance_conformity(self.kept_trip_pings, self.lengths)

    @cached_property
    def coverage(self) -> DataFrame:
        return coach.signal_coverage(self.kept_trip_pings, self.trip_metrics)

    @cached_property
    def on_route(self) -> DataFrame:
        return coach.route_conformity(self.kept_trip_pings, self.shape_edges)

    @cached_property
    def validated(self) -> DataFrame:
        return coach.validate_trips(self.inferred_bounds, self.trip_metrics, self.coverage, self.distance,
                                    self.garage, self.on_route)

    @cached_property
    def all_trips(self) -> DataFrame:
        return coach.union_trips(self.recorded, self.validated)

    @cached_property
    def frequency_with_coaches(self) -> DataFrame:
        """Observed buses at corridor stops, inferred trips included in the corridors that ask for them."""
        self.find_passages()
        stops = self.seq_stops.select("corridor_id", "stop_id")
        stopping = self.stop_passages.join(stops, "stop_id").withColumn("kind", F.lit("stopping"))
        passing = self.passing_passages.join(stops, ["corridor_id", "stop_id"], "left_semi").withColumn("kind", F.lit("passing"))
        columns = ["corridor_id", "stop_id", "kind", "hour"]
        recorded = stopping.select(*columns).unionByName(passing.select(*columns))

        asked = self.corridors.where(F.coalesce("infer_coach_trips", F.lit(False))).select("corridor_id")
        line = ["corridor_id", "stop_id", "service", "direction_id"]
        lines = (stops.join(self.stop_lines_mun, "stop_id").select(*line, F.lit("stopping").alias("kind"))
                      .unionByName(self.passing.select(*line, F.lit("passing").alias("kind")))
                      .join(asked, "corridor_id", "left_semi"))
        trips = self._keep(self.all_trips.where("source = 'inferred'"), "inferred_trips")
        kinds = F.explode(F.array(F.lit("stopping"), F.lit("passing")))
        inferred = passages.closest_passages(self.matched_near_corridors(trips), self.corridor_targets.withColumn("kind", kinds),
                                             lines, keys=["corridor_id", "kind"])
        return passages.with_coach_passages(recorded, inferred, self.n_days)

    @cached_property
    def inference_accuracy(self) -> DataFrame:
        trip = ["vehicle_id", "service", "direction_id", "departure_ts", "arrival_ts"]
        recorded = self._keep(self.recorded_directed.select(F.col("journey_id").alias("id"), *trip), "true_trips")
        inferred = self._keep(self.validated.where("valid").select(F.col("trip_id").alias("id"), *trip), "found_trips")
        return fulfilment.inference_accuracy(self.terminals, recorded, inferred)

    @cached_property
    def unrecorded(self) -> DataFrame:
        """Valid inferred trips that the trip record lacks."""
        valid = self._keep(self.validated.where("valid"), "valid_trips")
        return self._keep(fulfilment.unrecorded(valid, self.recorded), "unrecorded")

    # ------------------------------------------------------------ plan against service
    @cached_property
    def run_times(self) -> DataFrame:
        """Observed and planned times from departure to every stop of a line."""
        municipal = F.col("mode") == feed.MUNICIPAL
        departures = feed.expand_headways(self.stop_times.where(municipal), self.t.frequencies.where(municipal))
        trips = self.trips.where(municipal).select("trip_id", "service_id", "service", "direction_id").distinct()
        dates = self.recorded.select("date").distinct()
        plan = travel.planned_runs(departures, trips, self.t.calendar.where(municipal), dates)
        return travel.timetable_run_times(self.stop_passages, self.recorded, plan)

    @cached_property
    def fulfilment(self) -> DataFrame:
        """Planned departures and recorded trips per municipal bus line and date."""
        trips = self._keep(fulfilment.bus_lines(self.trips, self.t.routes), "bus_trips")
        mine = trips.select("trip_id", F.lit(feed.MUNICIPAL).alias("mode"))
        departures = feed.expand_headways(feed.filter_feed_by_trip(self.stop_times, mine),
                                          feed.filter_feed_by_trip(self.t.frequencies, mine))
        calendar = self.t.calendar.where(F.col("mode") == feed.MUNICIPAL)
        running = trips.where(~F.col("service_id").contains(feed.INACTIVE_PATTERN))
        dates = self.recorded.select("date").where(F.col("date").isNotNull()).distinct()
        return fulfilment.trip_fulfilment(fulfilment.planned_by_date(departures, running, calendar, dates), self.recorded,
                                          trips.select("service", "direction_id").distinct())
