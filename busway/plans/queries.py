"""Named queries of the corridor study.

Each query takes ``(spark, data_dir)``, reads the input tables of that folder
and returns one result DataFrame with fixed columns.  They share the stage
definitions of :class:`busway.plans.study.Study`.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busway.functions.geo import with_lonlat
from busway.functions.joins import grid_join
from busway.operators import cleaning, coach, feed, geometry, passages, reports, speed
from busway.plans.study import Study
from busway.sources.tables import stops_xy


def _study(spark: SparkSession, data_dir: str) -> Study:
    return Study(spark, data_dir)


# ------------------------------------------------------------------ feed


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop times of both feeds with trip and route attributes and times in seconds."""
    s = _study(spark, data_dir)
    return feed.load_feed(s.t.stop_times, s.t.trips, s.t.routes)


def filter_feed_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timetable trips running on Mondays and Tuesdays."""
    s = _study(spark, data_dir)
    return feed.filter_feed_by_weekday(s.t.trips, s.t.calendar, feed.PLANNED_WEEKDAYS).select(
        "trip_id", "route_id", "service_id", "shape_id", "trip_short_name", "direction_id", "mode")


def drop_inactive_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips left after removing suspended municipal services."""
    s = _study(spark, data_dir)
    return feed.drop_inactive_services(s.t.trips).select("trip_id", "service_id", "mode")


def filter_feed_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop times of the coach services (route type 200)."""
    s = _study(spark, data_dir)
    names = s.t.routes.where(F.col("route_type") == feed.COACH_ROUTE_TYPE).select(
        F.col("route_short_name").alias("service"))
    names = cleaning.remap_aliases(names, s.aliases, "service")
    return feed.filter_feed_by_route(s.t.routes, s.t.trips, s.t.stop_times, names, s.aliases)


def filter_feed_by_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole trips calling at any terminus stop."""
    s = _study(spark, data_dir)
    termini = s.t.stops.where((F.col("mode") == feed.MUNICIPAL)
                              & F.col("stop_name").contains("(" + feed.TERMINUS_MARK + ")")).select("stop_id")
    return feed.filter_feed_by_stop(s.t.stop_times, termini)


def boarding_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boarding stops of each feed with UTM metres."""
    return _study(spark, data_dir).boarding


def label_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service, headsign and direction of each shape's first trip."""
    return _study(spark, data_dir).labels


def expand_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals of every departure of every trip, headway templates expanded."""
    s = _study(spark, data_dir)
    return feed.expand_headways(s.t.stop_times, s.t.frequencies).dropDuplicates(
        ["trip_id", "mode", "departure_secs", "stop_sequence"])


def window_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per headway window, after-midnight windows normalised."""
    return feed.window_departures(_study(spark, data_dir).t.frequencies)


def remap_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ping rows per (reported service, mapped service)."""
    s = _study(spark, data_dir)
    p = s.t.pings.select(F.col("service").alias("service_in"))
    p = cleaning.remap_aliases(p, s.aliases, "service_in", "service_out")
    return p.groupBy("service_in", "service_out").agg(F.count(F.lit(1)).alias("rows"))


def expand_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipal service codes plus every alias of them."""
    s = _study(spark, data_dir)
    services = s.t.routes.where(F.col("mode") == feed.MUNICIPAL).select(F.col("route_short_name").alias("service"))
    return cleaning.expand_aliases(services, s.aliases)


def project_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTM metres of every stop and the inverse projection back to degrees."""
    s = _study(spark, data_dir)
    p = stops_xy(s.t.stops)
    p = with_lonlat(p, "x_m", "y_m", "lon_back", "lat_back")
    return p.select("stop_id", "mode", "x_m", "y_m", "lon_back", "lat_back")


def shape_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polyline edges of every shape with positions along it."""
    return _study(spark, data_dir).shape_edges.drop("end_m")


def line_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planar length of every shape."""
    return _study(spark, data_dir).lengths


def sample_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered points about every 50 m along every shape."""
    return _study(spark, data_dir).samples


def base_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of each corridor's base service and direction."""
    return _study(spark, data_dir).base


def cut_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Axis of each corridor cut from its base shape."""
    return _study(spark, data_dir).axes


def densify_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Axis vertices at most 10 m apart."""
    return _study(spark, data_dir).dense


def corridor_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box of each axis, plain and padded by 500 m."""
    return _study(spark, data_dir).extent


def major_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Major road ways inside each corridor's padded extent."""
    s = _study(spark, data_dir)
    return geometry.major_roads(s.t.roads, s.extent)


# ------------------------------------------------------------------ coach inference


def scan_service_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned pings of the coach services."""
    return _study(spark, data_dir).coach_pings


def dominant_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most-run shapes of each coach route and direction, one trip per shape and name."""
    return _study(spark, data_dir).dominant.drop("trip_short_name")


def representative_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Template trip of each coach service and direction."""
    return _study(spark, data_dir).representative


def service_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last stop of each coach service."""
    return _study(spark, data_dir).terminals


def classify_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminal zone of each coach ping."""
    return _study(spark, data_dir).zoned.select("vehicle_id", "ts", "service", "zone")


def zone_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run number of each coach ping within its service and vehicle."""
    return _study(spark, data_dir).zone_runs.select("service", "vehicle_id", "ts", "zone", "run")


def run_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Middle runs between the two terminals, with their direction."""
    return _study(spark, data_dir).directed_runs.select("service", "vehicle_id", "run", "direction_id", "first_ts",
                                                        "last_ts", "n_pings")


def trip_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred coach trips with departure, arrival, shape and id."""
    return _study(spark, data_dir).inferred_bounds


def trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes, ping count and speed of inferred trips with enough pings."""
    return _study(spark, data_dir).trip_metrics.drop("length_m")


def garage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of an inferred trip's pings in the garage."""
    return _study(spark, data_dir).garage


def distance_conformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Middle-ping path length of an inferred trip against its planned length."""
    return _study(spark, data_dir).distance


def signal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct minutes with a ping against the trip's minutes."""
    return _study(spark, data_dir).coverage


def route_conformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of an inferred trip's pings within 50 m of its shape."""
    return _study(spark, data_dir).on_route


VALIDATED_COLUMNS = ["trip_id", "service", "vehicle_id", "direction_id", "shape_id", "date", "departure_ts",
                     "arrival_ts"]


def validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred trips with their validity flag."""
    return _study(spark, data_dir).validated.select(*VALIDATED_COLUMNS, "valid")


def infer_coach_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid inferred coach trips."""
    return _study(spark, data_dir).validated.where(F.col("valid")).select(*VALIDATED_COLUMNS)


def union_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded trips plus valid inferred coach trips, tagged by source."""
    return _study(spark, data_dir).all_trips


# ------------------------------------------------------------------ cleaning and matching


def clean_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, deduplicated, alias-mapped pings with UTM metres."""
    return _study(spark, data_dir).pings


def late_ping_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cleaned pings captured more than 90 s after their GPS time, per service and hour."""
    return cleaning.late_ping_share(_study(spark, data_dir).track_pings)


def clean_recorded_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated, alias-mapped recorded trips with integer direction."""
    return _study(spark, data_dir).recorded


def scan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded trips on the study dates whose declared service is a municipal bus line."""
    s = _study(spark, data_dir)
    services = s.t.routes.where((F.col("mode") == feed.MUNICIPAL) & (F.col("route_type") == feed.BUS_ROUTE_TYPE)
                                ).select(F.col("route_short_name").alias("declared_service")).distinct()
    dates = s.t.recorded_trips.select("date").distinct()
    return (s.recorded.join(dates, "date", "left_semi").join(services, "declared_service", "left_semi")
            .select(*cleaning.TRIP_COLUMNS))


def match_pings_to_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned ping attached to every recorded trip of its vehicle spanning it."""
    return _study(spark, data_dir).matched.select("journey_id", "vehicle_id", "ts", "service", "direction_id",
                                                  "lat", "lon")


def pings_near_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned ping and municipal boarding stop pairs within 500 m."""
    s = _study(spark, data_dir)
    return passages.pings_near_stops(s.track_pings, s.mun_boarding)


def scan_pings_near(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned pings of municipal services within 500 m of a corridor axis."""
    s = _study(spark, data_dir)
    services = s.t.routes.where(F.col("mode") == feed.MUNICIPAL).select(F.col("route_short_name").alias("service"))
    p = (s.track_pings.join(services.distinct(), "service", "left_semi")
                      .select("vehicle_id", "ts", "service", "x_m", "y_m"))
    pairs = grid_join(p, s.axis_edges, 500.0, cell=500.0)
    best = pairs.groupBy("corridor_id", "vehicle_id", "ts", "service").agg(F.min("dist_m").alias("distance_m"))
    return best.select("corridor_id", "vehicle_id", "ts", "service", "distance_m")


# ------------------------------------------------------------------ timetable lines


def stopping_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines scheduled to call at each stop, per feed."""
    return _study(spark, data_dir).stop_lines


def union_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stopping lines of both feeds stacked with their mode."""
    s = _study(spark, data_dir)
    mun = s.stop_lines.where(F.col("mode") == feed.MUNICIPAL)
    inter = s.stop_lines.where(F.col("mode") == feed.INTERCITY)
    return mun.unionByName(inter).distinct()


def lines_per_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted line-direction codes per stop."""
    return feed.lines_per_stop(_study(spark, data_dir).stop_lines)


def stops_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stops per line and direction."""
    return feed.stops_per_line(_study(spark, data_dir).stop_lines)


def trips_by_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded trips eligible at each stop their line calls at."""
    s = _study(spark, data_dir)
    return (s.recorded_directed.select("journey_id", "service", "direction_id")
            .join(s.stop_lines_mun.select("stop_id", "service", "direction_id"), ["service", "direction_id"])
            .select("stop_id", "journey_id", "service", "direction_id"))


def planned_stop_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned buses per hour at every stop, per feed."""
    return _study(spark, data_dir).planned_stopping


def planned_stop_frequency_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned buses per hour at every stop, per service."""
    return feed.planned_stop_frequency_by_service(_study(spark, data_dir).arrivals)


# ------------------------------------------------------------------ corridor definition


def stops_near_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipal boarding stops within 30 m of each axis."""
    return _study(spark, data_dir).near.select("corridor_id", "stop_id", "distance_m")


def snap_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closest axis point of each stop near a corridor."""
    return _study(spark, data_dir).near.select("corridor_id", "stop_id", "foot_x_m", "foot_y_m", "along_m",
                                               "distance_m")


def refine_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate corridor stops after base-trip narrowing and exclusions."""
    return _study(spark, data_dir).refined


def covering_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines ranked first at some candidate stop."""
    return _study(spark, data_dir).cover


def covered_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final corridor stops before numbering."""
    return _study(spark, data_dir).covered


def sequence_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final corridor stops numbered along the axis."""
    return _study(spark, data_dir).seq_stops


def define_corridor_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Axis, stop choice and numbering for every corridor."""
    return _study(spark, data_dir).seq_stops


def corridor_passing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose shape passes within 4 m of any corridor stop or its foot."""
    return _study(spark, data_dir).corridor_lines


def passing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines passing each corridor stop, calling or not."""
    return _study(spark, data_dir).passing


def corridor_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded trips of lines that pass each corridor."""
    s = _study(spark, data_dir)
    return (s.recorded_directed.select("journey_id", "service", "direction_id")
            .join(s.corridor_lines, ["service", "direction_id"])
            .select("corridor_id", "journey_id", "service", "direction_id"))


def corridor_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services calling at each corridor."""
    return _study(spark, data_dir).services


def coach_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coach services calling at each corridor."""
    return _study(spark, data_dir).coach_services


# ------------------------------------------------------------------ observed frequency


def observed_stop_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closest GPS ping per recorded trip and stop its line is scheduled to call at."""
    s = _study(spark, data_dir)
    return s.stop_passages.select("journey_id", "stop_id", "service", "direction_id", "vehicle_id", "ts", "date",
                                  "hour", "distance_m")


def stop_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour each recorded trip passed each stop its line calls at."""
    return _study(spark, data_dir).stop_passages.select("journey_id", "stop_id", "ts", "hour", "distance_m")


def stop_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time each recorded trip spends within 30 m of each stop its line calls at."""
    s = _study(spark, data_dir)
    targets = s.mun_stops.join(s.stop_lines_mun.select("stop_id").distinct(), "stop_id", "left_semi")
    return passages.stop_dwell(s.matched, targets, s.stop_lines_mun)


def observed_stop_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed buses per hour at every stop, averaged over the study days."""
    return _study(spark, data_dir).observed_stopping.select("stop_id", "hour", "passages", "observed")


def observed_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed buses per stop, hour and ping service."""
    return _study(spark, data_dir).stopping_by_service.select("stop_id", "hour", "ping_service", "passages",
                                                              "observed")


def headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed gaps between consecutive buses of a line at a stop, per hour, against the planned headway."""
    s = _study(spark, data_dir)
    return passages.headway_regularity(passages.passage_gaps(s.stop_passages), s.arrivals)


def bunching_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of gaps between consecutive buses shorter than a quarter of the planned headway."""
    s = _study(spark, data_dir)
    return passages.bunching_share(passages.passage_gaps(s.stop_passages), s.arrivals)


def excess_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected passenger wait from observed gaps against half the planned headway, per stop, line and hour."""
    s = _study(spark, data_dir)
    return passages.excess_wait(passages.passage_gaps(s.stop_passages), s.arrivals)


def hour_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Afternoon-peak rows of observed frequency by service."""
    from busway.operators.reports import hour_band as band
    return band(observed_by_service(spark, data_dir))


def frequency_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-by-stop matrix of observed stopping frequency (long form)."""
    return passages.frequency_matrix(_study(spark, data_dir).observed_stopping)


def observed_passing_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed buses per hour passing each corridor stop."""
    return _study(spark, data_dir).observed_passing.select("corridor_id", "stop_id", "hour", "passages", "observed")


def observed_passing_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed passing buses per corridor stop, hour and ping service."""
    return _study(spark, data_dir).passing_by_service.select("corridor_id", "stop_id", "hour", "ping_service",
                                                             "passages", "observed")


# ------------------------------------------------------------------ planned passing and reports


def borrow_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times of each passing line at each corridor stop, borrowed from its proxy stop."""
    return _study(spark, data_dir).borrowed


def planned_passing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned buses per hour passing each corridor stop, per feed."""
    return _study(spark, data_dir).planned_pass.select("corridor_id", "mode", "stop_id", "hour", "planned")


def service_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct municipal services stopping at and passing each corridor stop."""
    return _study(spark, data_dir).counts


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak hour of each corridor."""
    return _study(spark, data_dir).peak


def peak_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed and planned buses at the peak hour per corridor stop."""
    return _study(spark, data_dir).peak_freq


def corridor_hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded mean observed passing frequency per corridor and hour."""
    from busway.operators.reports import corridor_hourly_mean as chm
    return chm(_study(spark, data_dir).observed_passing)


def busiest_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest stop of each corridor at its peak hour."""
    return _study(spark, data_dir).busiest


def stop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corridor stop: names, counts, peak-hour frequencies and planned totals."""
    return _study(spark, data_dir).summary


def frequency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned-versus-observed stop summary of every corridor."""
    return _study(spark, data_dir).summary


def corridor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly profile of each corridor."""
    return _study(spark, data_dir).profile


def busiest_stop_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly passing frequency at each corridor's busiest stop."""
    return _study(spark, data_dir).busiest_profile


def frequency_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table behind the frequency map."""
    from busway.operators.reports import frequency_layer as layer
    s = _study(spark, data_dir)
    return layer(s.seq_stops, s.mun_stops, s.corridors, s.busiest)


def corridor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per corridor."""
    return _study(spark, data_dir).corridor_summary


# ------------------------------------------------------------------ speeds


def locate_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned pings within 30 m of an axis with their metre marker."""
    s = _study(spark, data_dir)
    return speed.locate_pings(s.track_pings, s.axis_edges, s.axes)


def drop_tunnel_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipal boarding stops away from road tunnels."""
    s = _study(spark, data_dir)
    return speed.drop_tunnel_stops(s.mun_boarding.select("stop_id", "x_m", "y_m"), s.t.roads).select("stop_id")


def ping_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marker and time steps between consecutive located pings of recorded trips."""
    return _study(spark, data_dir).steps


def split_at_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of each axis between stops."""
    return _study(spark, data_dir).segments


def segment_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marker bounds of each segment."""
    return _study(spark, data_dir).bounds


def allocate_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance and time of each step in each segment."""
    return _study(spark, data_dir).pieces


def trip_segment_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed of each recorded trip over each segment."""
    return _study(spark, data_dir).trip_speeds


def segment_hourly_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance-weighted mean speed per segment and hour."""
    return _study(spark, data_dir).segment_speeds


def corridor_hourly_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length-weighted mean speed per corridor and hour."""
    return _study(spark, data_dir).corridor_speeds


def corridor_speed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly speed of every corridor."""
    return _study(spark, data_dir).corridor_speeds


def worst_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slowest well-sampled hour of each corridor."""
    return _study(spark, data_dir).worst


def worst_hour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment speeds in each corridor's worst hour."""
    return _study(spark, data_dir).worst_segments


def speed_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table behind the speed map."""
    return _study(spark, data_dir).speed_layer


def running_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment speeds per hour with and without the time buses stand at stops."""
    return _study(spark, data_dir).running_speeds


def bus_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bus minutes lost a day per segment and hour, against the segment's fastest hour."""
    return _study(spark, data_dir).delay


def network_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed of buses on every major road of the city per hour of day."""
    return _study(spark, data_dir).network_speed


def lane_effect(spark: SparkSession, data_dir: str, before: Sequence[str] = ("2025-09-08", "2025-09-09"),
                after: Sequence[str] = ("2025-09-10", "2025-09-11")) -> DataFrame:
    """Bus minutes saved a day per segment and hour since the road was changed between the two lists of days."""
    days = [[datetime.date.fromisoformat(d) for d in period] for period in (before, after)]
    return _study(spark, data_dir).lane_effect(*days)


def corridor_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time buses take from end to end of each corridor per hour, on a usual and on a bad trip."""
    return _study(spark, data_dir).travel_times


def stop_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most buses at each stop at once per hour, and for how long two or more stand there."""
    return _study(spark, data_dir).stop_queues


def corridor_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stretch of every line that most planned buses share, as a proposal for the next corridor."""
    return _study(spark, data_dir).corridor_candidates.select(
        "base_service", "base_direction", "shape_id", "start_sample", "end_sample", "buses")


# ------------------------------------------------------------------ plan against service, and inference against records


def timetable_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed against planned time from departure to every stop, per line and hour of departure."""
    return _study(spark, data_dir).run_times


def trip_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned departures and recorded trips per municipal bus line and date."""
    return _study(spark, data_dir).fulfilment


def inference_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many recorded trips of ordinary bus services are found when trips are inferred from their pings alone."""
    return Study(spark, data_dir, inferred_type=feed.BUS_ROUTE_TYPE).inference_accuracy


def planned_passing_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned buses per hour passing each corridor stop, split by service."""
    return _study(spark, data_dir).planned_pass_by_service


def planned_at_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned buses per hour stopping at and passing every corridor stop, per feed."""
    s = _study(spark, data_dir)
    return reports.planned_at_stops(s.seq_stops, s.planned_stopping, s.planned_pass)


def observed_with_coaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed buses per hour at corridor stops, inferred coach trips included where the corridor asks for them."""
    return _study(spark, data_dir).frequency_with_coaches


def passing_frequency_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-by-stop matrix of observed passing frequency of each corridor (long form)."""
    return passages.frequency_matrix(_study(spark, data_dir).observed_passing, ["corridor_id"])
