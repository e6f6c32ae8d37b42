"""Planned-versus-observed reports per corridor: peak hour, busiest stop, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busway.functions.clock import round_half_even
from busway.operators.feed import COACH_ROUTE_TYPE, INTERCITY, MUNICIPAL, line_code

AFTERNOON_PEAK_HOURS = (17, 18)
SIX = ["obs_stopping", "obs_passing", "plan_mun_stopping", "plan_int_stopping", "plan_mun_passing",
       "plan_int_passing"]


def hour_spine(df: DataFrame) -> DataFrame:
    """Rows of ``df`` repeated for hours 0 to 23."""
    return df.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))


def service_counts(seq_stops: DataFrame, stop_lines_mun: DataFrame, passing: DataFrame) -> DataFrame:
    s = seq_stops.select("corridor_id", "stop_id")
    stopping = (s.join(stop_lines_mun.select("stop_id", "service"), "stop_id")
                 .groupBy("corridor_id", "stop_id").agg(F.countDistinct("service").alias("n_stopping")))
    pas = passing.groupBy("corridor_id", "stop_id").agg(F.countDistinct("service").alias("n_passing"))
    out = s.join(stopping, ["corridor_id", "stop_id"], "left").join(pas, ["corridor_id", "stop_id"], "left")
    return out.select("corridor_id", "stop_id", F.coalesce("n_stopping", F.lit(0)).cast("long").alias("n_stopping"),
                      F.coalesce("n_passing", F.lit(0)).cast("long").alias("n_passing"))


def peak_hour(observed_passing: DataFrame) -> DataFrame:
    """Hour with the highest mean observed passing frequency over stops with a row; earliest on ties."""
    m = observed_passing.groupBy("corridor_id", "hour").agg(F.avg("observed").alias("mean_observed"))
    best = m.groupBy("corridor_id").agg(F.min(F.struct((-F.col("mean_observed")).alias("neg"), "hour",
                                                       "mean_observed")).alias("b"))
    return best.select("corridor_id", "b.hour", "b.mean_observed")


def _six_sources(seq_stops, obs_stopping, obs_passing, planned_stopping, planned_pass):
    """The six (corridor_id, stop_id, hour, value) tables restricted to corridor stops."""
    s = seq_stops.select("corridor_id", "stop_id")
    out = {
        "obs_stopping": s.join(obs_stopping.select("stop_id", "hour", F.col("observed").alias("v")), "stop_id"),
        "obs_passing": obs_passing.join(s, ["corridor_id", "stop_id"], "left_semi").select(
            "corridor_id", "stop_id", "hour", F.col("observed").alias("v")),
        "plan_mun_stopping": s.join(planned_stopping.where(F.col("mode") == MUNICIPAL).select(
            "stop_id", "hour", F.col("planned").alias("v")), "stop_id"),
        "plan_int_stopping": s.join(planned_stopping.where(F.col("mode") == INTERCITY).select(
            "stop_id", "hour", F.col("planned").alias("v")), "stop_id"),
        "plan_mun_passing": planned_pass.where(F.col("mode") == MUNICIPAL).join(
            s, ["corridor_id", "stop_id"], "left_semi").select("corridor_id", "stop_id", "hour",
                                                               F.col("planned").alias("v")),
        "plan_int_passing": planned_pass.where(F.col("mode") == INTERCITY).join(
            s, ["corridor_id", "stop_id"], "left_semi").select("corridor_id", "stop_id", "hour",
                                                               F.col("planned").alias("v")),
    }
    return out


def stacked_sources(seq_stops, obs_stopping, obs_passing, planned_stopping, planned_pass) -> DataFrame:
    """The six sources as one long table (corridor_id, stop_id, hour, metric, v)."""
    parts = _six_sources(seq_stops, obs_stopping, obs_passing, planned_stopping, planned_pass)
    out = None
    for name, df in parts.items():
        d = df.select("corridor_id", "stop_id", "hour", F.lit(name).alias("metric"), F.col("v").cast("long"))
        out = d if out is None else out.unionByName(d)
    return out


def peak_frequencies(seq_stops, peak, stacked) -> DataFrame:
    """The six frequencies of every corridor stop at its corridor's peak hour, 0 when absent."""
    s = seq_stops.select("corridor_id", "stop_id").join(peak.select("corridor_id", "hour"), "corridor_id")
    at = stacked.join(peak.select("corridor_id", "hour"), ["corridor_id", "hour"], "left_semi")
    wide = at.groupBy("corridor_id", "stop_id").pivot("metric", SIX).agg(F.sum("v"))
    out = s.join(wide, ["corridor_id", "stop_id"], "left")
    return out.select("corridor_id", "stop_id", "hour",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in SIX])


def stop_summary(seq_stops, counts, peak_freq) -> DataFrame:
    s = seq_stops.select("corridor_id", "stop_id", "stop_name", "stop_sequence")
    out = (s.join(counts, ["corridor_id", "stop_id"], "left")
            .join(peak_freq.drop("hour"), ["corridor_id", "stop_id"], "left"))
    cols = ["n_stopping", "n_passing"] + SIX
    out = out.select("corridor_id", "stop_id", "stop_name", "stop_sequence",
                     *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
    return (out.withColumn("plan_total_stopping", F.col("plan_mun_stopping") + F.col("plan_int_stopping"))
               .withColumn("plan_total_passing", F.col("plan_mun_passing") + F.col("plan_int_passing")))


def hourly_means(values: DataFrame, corridors: DataFrame) -> DataFrame:
    """Per corridor and hour 0-23: round half even(sum of the hour / k), k = stops with any row.

    ``values``: (corridor_id, stop_id, hour, v).  0 where the hour has no row.
    """
    k = values.groupBy("corridor_id").agg(F.countDistinct("stop_id").alias("k"))
    sums = values.groupBy("corridor_id", "hour").agg(F.sum("v").alias("s"))
    spine = hour_spine(corridors.select("corridor_id").distinct())
    out = spine.join(k, "corridor_id", "left").join(sums, ["corridor_id", "hour"], "left")
    mean = F.when((F.col("k") > 0) & F.col("s").isNotNull(),
                  round_half_even(F.col("s") / F.col("k"))).otherwise(F.lit(0))
    return out.select("corridor_id", "hour", mean.cast("long").alias("mean"))


def corridor_hourly_mean(observed_passing: DataFrame) -> DataFrame:
    v = observed_passing.select("corridor_id", "stop_id", "hour", F.col("observed").alias("v"))
    return hourly_means(v, observed_passing).withColumnRenamed("mean", "mean_observed")


def corridor_profile(stacked: DataFrame, corridors: DataFrame) -> DataFrame:
    """Hours 0-23 per corridor with the six rounded stop means and the planned totals."""
    out = hour_spine(corridors.select("corridor_id").distinct())
    k = stacked.groupBy("corridor_id", "metric").agg(F.countDistinct("stop_id").alias("k"))
    sums = stacked.groupBy("corridor_id", "metric", "hour").agg(F.sum("v").alias("s"))
    means = (sums.join(k, ["corridor_id", "metric"])
                 .withColumn("m", round_half_even(F.col("s") / F.col("k")).cast("long")))
    wide = means.groupBy("corridor_id", "hour").pivot("metric", SIX).agg(F.first("m"))
    out = out.join(wide, ["corridor_id", "hour"], "left")
    out = out.select("corridor_id", "hour", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in SIX])
    return (out.withColumn("plan_total_stopping", F.col("plan_mun_stopping") + F.col("plan_int_stopping"))
               .withColumn("plan_total_passing", F.col("plan_mun_passing") + F.col("plan_int_passing")))


def busiest_stop(seq_stops, peak, observed_passing) -> DataFrame:
    """Corridor stop with most observed passing buses at the peak hour; lowest stop_sequence on ties."""
    s = seq_stops.select("corridor_id", "stop_id", "stop_sequence").join(peak.select("corridor_id", "hour"),
                                                                         "corridor_id")
    o = observed_passing.select("corridor_id", "stop_id", "hour", "observed")
    j = s.join(o, ["corridor_id", "stop_id", "hour"], "left").withColumn(
        "observed", F.coalesce("observed", F.lit(0)).cast("long"))
    best = j.groupBy("corridor_id").agg(F.min(F.struct((-F.col("observed")).alias("neg"), "stop_sequence",
                                                       "stop_id", "observed")).alias("b"))
    return best.select("corridor_id", "b.stop_id", "b.stop_sequence", "b.observed")


def planned_at_stops(seq_stops, planned_stopping, planned_pass) -> DataFrame:
    """Planned buses stopping at and passing each corridor stop per mode and hour, 0 where only the other is planned."""
    keys = ["corridor_id", "stop_id", "mode", "hour"]
    stops = seq_stops.select("corridor_id", "stop_id")
    stopping = planned_stopping.join(stops, "stop_id").select(*keys, F.col("planned").alias("stopping"))
    passing = planned_pass.select(*keys, F.col("planned").alias("passing"))
    return stopping.join(passing, keys, "full").na.fill(0, ["stopping", "passing"]).select(*keys, "stopping", "passing")


def window_summary(corridors, peak, busiest, planned_pass, worst) -> DataFrame:
    """One row per corridor: peak hour, busiest stop then, buses observed and planned there, slowest hour."""
    plan = planned_pass.groupBy("corridor_id", "stop_id", "hour").agg(F.sum("planned").alias("planned"))
    top = (peak.select("corridor_id", "hour").join(busiest.select("corridor_id", "stop_id", "observed"), "corridor_id")
               .join(plan, ["corridor_id", "stop_id", "hour"], "left"))
    top = top.select("corridor_id", F.col("hour").alias("peak_hour"), F.col("stop_id").alias("busiest_stop_id"),
                     "observed", F.coalesce("planned", F.lit(0)).alias("planned"))
    slow = worst.select("corridor_id", F.col("hour").alias("worst_hour"), F.col("speed_kmh").alias("worst_speed_kmh"))
    return corridors.select("corridor_id").join(top, "corridor_id", "left").join(slow, "corridor_id", "left")


def busiest_stop_profile(busiest, observed_passing, planned_pass) -> DataFrame:
    b = hour_spine(busiest.select("corridor_id", "stop_id"))
    o = observed_passing.select("corridor_id", "stop_id", "hour", F.col("observed").alias("obs_passing"))
    pm = planned_pass.where(F.col("mode") == MUNICIPAL).select("corridor_id", "stop_id", "hour",
                                                               F.col("planned").alias("plan_mun_passing"))
    pi = planned_pass.where(F.col("mode") == INTERCITY).select("corridor_id", "stop_id", "hour",
                                                               F.col("planned").alias("plan_int_passing"))
    k = ["corridor_id", "stop_id", "hour"]
    out = b.join(o, k, "left").join(pm, k, "left").join(pi, k, "left")
    cols = ["obs_passing", "plan_mun_passing", "plan_int_passing"]
    out = out.select("corridor_id", "hour", "stop_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                                         for c in cols])
    return out.withColumn("plan_total", F.col("plan_mun_passing") + F.col("plan_int_passing"))


def hour_band(by_service: DataFrame, hours=AFTERNOON_PEAK_HOURS) -> DataFrame:
    return by_service.where(F.col("hour").isin(*hours))


def corridor_services(seq_stops, trips, stop_times, routes=None, route_type: int | None = None) -> DataFrame:
    """Sorted distinct municipal services calling at any stop of each corridor."""
    t = trips.where(F.col("mode") == MUNICIPAL).select("trip_id", "route_id", "service")
    if route_type is not None:
        r = routes.where((F.col("mode") == MUNICIPAL) & (F.col("route_type") == route_type)).select("route_id")
        t = t.join(r.distinct(), "route_id", "left_semi")
    st = stop_times.where(F.col("mode") == MUNICIPAL).select("trip_id", "stop_id")
    calls = st.join(seq_stops.select("corridor_id", "stop_id"), "stop_id").select("corridor_id", "trip_id").distinct()
    s = calls.join(t, "trip_id").groupBy("corridor_id").agg(F.array_sort(F.collect_set("service")).alias("services"))
    return s


def coach_services(corridors, seq_stops, trips, stop_times, routes) -> DataFrame:
    s = corridor_services(seq_stops, trips, stop_times, routes, COACH_ROUTE_TYPE)
    c = corridors.select("corridor_id", "infer_coach_trips").join(s, "corridor_id", "left")
    lst = F.coalesce(F.col("services"), F.array().cast("array<string>"))
    return c.select("corridor_id", lst.alias("coach_services"),
                    ((F.size(lst) > 0) & F.coalesce(F.col("infer_coach_trips"), F.lit(False))).alias("uses_coach"))


def corridor_summary(corridors, cover, services, coach, busiest) -> DataFrame:
    cov = cover.groupBy("corridor_id").agg(F.array_sort(F.collect_set(line_code())).alias("covering"))
    c = corridors.select("corridor_id", "label", "base_service", "base_direction")
    out = (c.join(cov, "corridor_id", "left").join(services, "corridor_id", "left")
            .join(coach, "corridor_id", "left")
            .join(busiest.select("corridor_id", F.col("stop_id").alias("busiest_stop_id")), "corridor_id", "left"))
    empty = F.array().cast("array<string>")
    return out.select("corridor_id", "label", "base_service", "base_direction",
                      F.coalesce("covering", empty).alias("covering"), F.coalesce("services", empty).alias("services"),
                      F.coalesce("coach_services", empty).alias("coach_services"),
                      F.coalesce("uses_coach", F.lit(False)).alias("uses_coach"), "busiest_stop_id")


def frequency_layer(seq_stops, mun_stops, corridors, busiest) -> DataFrame:
    s = seq_stops.select("corridor_id", "stop_id", "stop_sequence").join(
        mun_stops.select("stop_id", "stop_lat", "stop_lon"), "stop_id", "left")
    s = s.join(corridors.select("corridor_id", "label"), "corridor_id", "left")
    b = busiest.select("corridor_id", F.col("stop_id").alias("b_stop"))
    s = s.join(b, "corridor_id", "left")
    return s.select("corridor_id", "stop_id", "stop_sequence", "stop_lat", "stop_lon", "label",
                    F.coalesce(F.col("stop_id") == F.col("b_stop"), F.lit(False)).alias("is_busiest"))
