"""Input tables of a study, read from a folder of Parquet files.

``Tables`` reads each input lazily by name from ``<data_dir>/<name>.parquet`` and
selects the typed columns the operators use, so Catalyst prunes every other
column at the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busway.functions.geo import with_utm

FEED_TABLES = ("stops", "routes", "trips", "stop_times", "shapes", "frequencies", "calendar")
WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")

COLUMNS = {
    "stops": "stop_id string, stop_name string, stop_lat double, stop_lon double, location_type int, mode string",
    "routes": "route_id string, route_short_name string, route_type int, mode string",
    "trips": ("trip_id string, route_id string, service_id string, shape_id string, trip_short_name string, "
              "trip_headsign string, direction_id int, mode string"),
    "stop_times": ("trip_id string, stop_id string, stop_sequence int, arrival_time string, "
                   "departure_time string, mode string"),
    "shapes": "shape_id string, shape_pt_sequence int, shape_pt_lat double, shape_pt_lon double, mode string",
    "frequencies": "trip_id string, start_time string, end_time string, headway_secs int, mode string",
    "calendar": ("service_id string, monday int, tuesday int, wednesday int, thursday int, friday int, "
                 "saturday int, sunday int, mode string"),
    "aliases": "alias string, service string",
    "corridors": ("corridor_id string, label string, base_service string, base_direction int, "
                  "start_sample int, end_sample int, piece int, selective boolean, two_way boolean, "
                  "infer_coach_trips boolean, excluded_stops array<string>"),
    "roads": "way_id bigint, highway string, tunnel string, vertices array<struct<lon:double,lat:double>>",
    "pings": ("vehicle_id string, ts timestamp_ntz, captured_ts timestamp_ntz, date date, service string, "
              "lat double, lon double, speed_kmh double, place_type string"),
    "recorded_trips": ("journey_id string, vehicle_id string, date date, declared_service string, "
                       "service string, shape_id string, direction string, departure_ts timestamp_ntz, "
                       "arrival_ts timestamp_ntz"),
}


def column_names(table: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in _split_top(COLUMNS[table])]


def _split_top(spec: str) -> list[str]:
    out, depth, cur = [], 0, ""
    for ch in spec:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    if cur.strip():
        out.append(cur)
    return out


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared columns, cast to their types."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    cols = []
    for part in _split_top(COLUMNS[name]):
        col, typ = part.strip().split(" ", 1)
        cols.append(F.col(col).cast(typ).alias(col) if col in df.columns else F.lit(None).cast(typ).alias(col))
    return df.select(*cols)


class Tables:
    """Lazy access to the input tables of one folder; the timetable may lie in another one."""

    def __init__(self, spark: SparkSession, data_dir: str, feed_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.feed_dir = feed_dir or data_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.feed_dir if name in FEED_TABLES else self.data_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in COLUMNS:
            return self.read(name)
        raise AttributeError(name)

    @cached_property
    def alias_map(self) -> DataFrame:
        """Distinct (alias, service) pairs; a hand-kept repeated row counts once."""
        return self.read("aliases").where(F.col("alias").isNotNull()).dropDuplicates(["alias"])


def stops_xy(stops: DataFrame) -> DataFrame:
    """Stops with UTM metres x_m, y_m."""
    return with_utm(stops, "stop_lon", "stop_lat", "x_m", "y_m")
