"""Plan checks: no cross products, nested-loop joins or Python UDFs on the observation path,
and scans read only the columns they need."""

from __future__ import annotations

import datetime

import pytest

from busway.operators import geometry, network
from busway.plans import queries
from busway.plans.study import Study, StudyWindow

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("name", ["clean_pings", "match_pings_to_trips", "observed_stop_frequency",
                                  "observed_passing_frequency", "corridor_hourly_speed", "planned_stop_frequency",
                                  "zone_runs", "headway_regularity", "bunching_share", "excess_wait",
                                  "late_ping_share", "stop_dwell_times"])
def test_plan_has_no_cross_product_or_python(spark, data_root, name):
    df = getattr(queries, name)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in BANNED:
        assert word not in plan, f"{name}: {word}"


def test_ping_scan_prunes_columns(spark, data_root):
    df = queries.match_pings_to_trips(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "pings.parquet" in line and "ReadSchema" in line]
    assert scans and all("speed_kmh" not in s and "place_type" not in s for s in scans)


def test_late_ping_scan_reads_only_what_it_counts(spark, data_root):
    df = queries.late_ping_share(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "pings.parquet" in line and "ReadSchema" in line]
    assert scans and all("speed_kmh" not in s and "place_type" not in s for s in scans)


def scans_of_pings(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "pings.parquet" in line]


def test_speed_reports_share_one_reading_of_the_pings(spark, data_root):
    s = Study(spark, f"{data_root}/sf0.001")
    assert len(scans_of_pings(s.steps)) == 1
    for report in (s.segment_speeds, s.corridor_speeds, s.worst_segments, s.delay):
        assert not scans_of_pings(report)


def test_study_window_reaches_the_scan_of_pings(spark, data_root):
    s = Study(spark, f"{data_root}/sf0.001", window=StudyWindow(datetime.date(2025, 9, 9), 3))
    scans = scans_of_pings(s.track_pings)
    assert scans and all("GreaterThanOrEqual(date,2025-09-09)" in x and "LessThanOrEqual(date,2025-09-11)" in x for x in scans)


def test_roads_are_not_broadcast_to_find_the_nearest(spark, data_root):
    held = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        s = Study(spark, f"{data_root}/sf0.001")
        near = network.nearest_way(s.track_pings, geometry.way_edges(s.t.roads))
        plan = near._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", held)
    assert "SortMergeJoin [cell_x" in plan
