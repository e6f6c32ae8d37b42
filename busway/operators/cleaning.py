"""Cleaning of raw observations: alias remapping, ping and trip deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busway.functions.clock import secs_between
from busway.functions.geo import with_utm
from busway.functions.joins import TIME_BUCKET, bounded_broadcast, time_bucket

ALIAS_BROADCAST_ROWS = 1_000_000


def remap_aliases(df: DataFrame, aliases: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Replace values of ``col`` equal to an alias (exact match) by the service it stands for.

    Other values, NULL included, stay.  ``aliases`` must be distinct by alias.
    """
    out = out or col
    a = bounded_broadcast(aliases.select(F.col("alias").alias("__alias"),
                                         F.col("service").alias("__alias_service")),
                          ALIAS_BROADCAST_ROWS)
    j = df.join(a, F.col(col) == F.col("__alias"), "left")
    return j.withColumn(out, F.coalesce(F.col("__alias_service"), F.col(col))).drop("__alias", "__alias_service")


def expand_aliases(services: DataFrame, aliases: DataFrame) -> DataFrame:
    """Codes that stand for the listed services: the services plus their aliases.

    ``services`` has a ``service`` column.  Returns distinct (code, is_alias).
    """
    s = services.select(F.col("service").alias("code")).distinct()
    al = aliases.join(services.select("service").distinct(), "service", "left_semi")
    codes = s.withColumn("is_alias", F.lit(False)).unionByName(
        al.select(F.col("alias").alias("code"), F.lit(True).alias("is_alias")))
    # A code that is both a service and an alias is reported as a service.
    return codes.groupBy("code").agg(F.min("is_alias").alias("is_alias"))


def bad_position(lat: str = "lat", lon: str = "lon"):
    """Reason a ping position is invalid, or NULL when it is usable."""
    return (F.when(F.col(lat).isNull() | F.col(lon).isNull(), F.lit("missing position"))
             .when((F.col(lat) == 0) & (F.col(lon) == 0), F.lit("zero position"))
             .when((F.col(lat) < -90) | (F.col(lat) > 90) | (F.col(lon) < -180) | (F.col(lon) > 180),
                   F.lit("position out of range")))


PING_COLUMNS = ["vehicle_id", "ts", "captured_ts", "date", "service", "lat", "lon", "x_m", "y_m",
                "speed_kmh", "place_type"]


def quarantined_pings(pings: DataFrame) -> DataFrame:
    """Raw ping rows rejected by validation, with the reason."""
    return pings.withColumn("reason", bad_position()).where(F.col("reason").isNotNull())


PING_ORDER = ["captured_ts", "lat", "lon"]


PING_CARRIED = ("date", "service", "speed_kmh", "place_type")


def dedupe_pings(pings: DataFrame, carried: tuple[str, ...] = PING_CARRIED,
                 extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per (vehicle_id, ts): earliest captured_ts, then lowest lat, then lowest lon.

    Written as a min over a struct so the choice is pre-aggregated on the map
    side before the shuffle by (vehicle_id, ts); any split of the rows into
    batches keeps the same row.  ``carried`` lists the other columns kept, in
    tie-break order; a prefix of the full list keeps the same winner's values,
    so callers that need fewer columns let the scan skip the rest.
    """
    keep = F.min(F.struct(*PING_ORDER, *carried))
    return (pings.groupBy("vehicle_id", *extra_keys, "ts").agg(keep.alias("k"))
                 .select("vehicle_id", "ts", *[F.col(f"k.{c}").alias(c) for c in PING_ORDER + list(carried)],
                         *extra_keys))


def valid_pings(pings: DataFrame) -> DataFrame:
    """Raw pings with a usable position and key."""
    return pings.where(bad_position().isNull() & F.col("vehicle_id").isNotNull() & F.col("ts").isNotNull())


def clean_pings(pings: DataFrame, aliases: DataFrame, carried: tuple[str, ...] = PING_CARRIED,
                cluster_by_hour: bool = False) -> DataFrame:
    """Valid, deduplicated pings with alias-mapped service and UTM metres.

    Aliases are mapped row by row before deduplication, so the kept row does not
    depend on how the input is split (the streaming cleaner relies on this).
    With a shorter ``carried`` (a prefix of the default) only those columns are
    kept besides the key, time and position.

    With ``cluster_by_hour`` the pings are shuffled once by (vehicle_id, hour
    bucket of ts) and keep the bucket column: the deduplication (the bucket is a
    function of ts) and a later interval join on (vehicle_id, bucket) both use
    that one shuffle instead of one each.  The price is that the deduplication
    then runs after the shuffle, without map-side pre-aggregation, so use it only
    where repeated rows are known to be few.
    """
    d = remap_aliases(valid_pings(pings), aliases, "service")
    extra: tuple[str, ...] = ()
    if cluster_by_hour:
        d = d.withColumn(TIME_BUCKET, time_bucket("ts")).repartition("vehicle_id", TIME_BUCKET)
        extra = (TIME_BUCKET,)
    d = dedupe_pings(d, carried, extra)
    d = with_utm(d, "lon", "lat", "x_m", "y_m")
    return d.select(*[c for c in PING_COLUMNS if c in d.columns], *extra)


LATE_PING_S = 90


def late_ping_share(pings: DataFrame, threshold_s: int = LATE_PING_S) -> DataFrame:
    """Per service and hour of GPS time: how many cleaned pings reached the system late.

    The delay is the whole wall-clock seconds from a ping's GPS time to its
    capture time; a ping is late when the delay exceeds ``threshold_s``.  Pings
    captured before their GPS time have a negative delay and are not late.
    Counts combine map-side, so a busy service never reaches one task whole.
    Columns: service, hour, pings, late_pings, late_share (percent), max_delay_s.
    """
    d = pings.select("service", F.hour("ts").alias("hour"),
                     secs_between(F.col("ts"), F.col("captured_ts")).alias("delay_s"))
    out = d.groupBy("service", "hour").agg(
        F.count(F.lit(1)).alias("pings"),
        F.sum(F.when(F.col("delay_s") > threshold_s, 1).otherwise(0)).cast("long").alias("late_pings"),
        F.max("delay_s").alias("max_delay_s"))
    return out.select("service", "hour", "pings", "late_pings",
                      (F.lit(100.0) * F.col("late_pings") / F.col("pings")).alias("late_share"), "max_delay_s")


TRIP_COLUMNS = ["journey_id", "vehicle_id", "date", "declared_service", "service", "shape_id",
                "direction_id", "departure_ts", "arrival_ts"]


def direction_code(col: str = "direction"):
    """'V' (return) is 1; any other non-NULL code is 0; NULL stays NULL."""
    return F.when(F.col(col).isNull(), F.lit(None)).when(F.col(col) == "V", F.lit(1)).otherwise(F.lit(0)).cast("int")


TRIP_ORDER = ["arrival_ts", "departure_ts"]


def clean_recorded_trips(trips: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per journey_id (earliest arrival_ts, then lowest departure_ts), alias-mapped.

    Aliases and the integer direction are applied row by row first, so the
    result is the same for any split of the input (see ``upsert_recorded_trips``).
    """
    d = trips.where(F.col("journey_id").isNotNull())
    d = remap_aliases(d, aliases, "service")
    d = remap_aliases(d, aliases, "declared_service")
    d = d.withColumn("direction_id", direction_code()).select(*TRIP_COLUMNS)
    keep = F.min(F.struct(*TRIP_ORDER, "vehicle_id", "date", "declared_service", "service", "shape_id",
                          "direction_id"))
    return (d.groupBy("journey_id").agg(keep.alias("k"))
             .select("journey_id", "k.*").select(*TRIP_COLUMNS))
