"""The whole study: a rerun resumes without duplicates, and corridors do not affect each other."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from busway.operators import passages
from busway.plans import jobs, queries
from busway.plans.study import Study
from busway.sources.tables import COLUMNS
from tests.helpers import frame_diff


def same(a, b):
    d = frame_diff(a.toPandas(), b.toPandas())
    assert d is None, d


def test_corridor_study_resumes_without_duplicates(spark, data_root, tmp_path):
    src = f"{data_root}/sf0.001"
    out = str(tmp_path / "study")
    first = jobs.corridor_study(spark, src, out)
    same(first, queries.corridor_summary(spark, src))
    stored = sorted(glob.glob(f"{out}/*/*/run-*"))
    assert {"stop_summary", "corridor_hourly_speed"} <= {path.split("/")[-2] for path in stored}
    for path in stored:
        if path.split("/")[-3] not in ("feed", "pings", "trips"):
            assert glob.glob(f"{path}/corridor_id=*") or not glob.glob(f"{path}/*/"), path
    again = jobs.corridor_study(spark, src, out)
    assert again.count() == first.count()
    assert sorted(glob.glob(f"{out}/*/*/run-*")) == stored


def test_one_corridor_alone_equals_its_rows_in_a_joint_run(spark, data_root):
    src = f"{data_root}/sf0.001"
    both = Study(spark, src)
    first_id = both.corridors.agg(F.min("corridor_id")).first()[0]
    alone = Study(spark, src)
    alone.__dict__["corridors"] = alone.t.corridors.where(F.col("corridor_id") == first_id)
    for stage in ("seq_stops", "passing", "observed_passing", "summary", "corridor_speeds"):
        joint = getattr(both, stage).where(F.col("corridor_id") == first_id)
        same(getattr(alone, stage), joint)


def test_study_window_equals_a_study_of_those_days_alone(spark, data_root, tmp_path):
    src, alone, out = f"{data_root}/sf0.001", str(tmp_path / "days"), str(tmp_path / "out")
    for name in COLUMNS:
        t = spark.read.parquet(f"{src}/{name}.parquet")
        if name in ("pings", "recorded_trips"):
            t = t.where("date BETWEEN '2025-09-09' AND '2025-09-11'")
        t.write.parquet(f"{alone}/{name}.parquet")
    got = {r["corridor_id"]: r for r in jobs.study_window(spark, src, "2025-09-09", 3, out).collect()}
    s = Study(spark, alone)
    s.__dict__["n_days"] = 3  # means are over the days of the window, whether or not trips ran
    peak, busiest, worst = ({r["corridor_id"]: r for r in t.collect()} for t in (s.peak, s.busiest, s.worst))
    assert len(got) == s.corridors.count() and peak and worst
    for k, r in got.items():
        assert r["peak_hour"] == (peak[k]["hour"] if k in peak else None)
        assert (r["busiest_stop_id"], r["observed"]) == ((busiest[k]["stop_id"], busiest[k]["observed"]) if k in peak else (None, None))
        assert r["worst_hour"] == (worst[k]["hour"] if k in worst else None)
    first = sorted(glob.glob(f"{out}/2025-09-09_3/*/*/run-*/*/*.parquet"))
    jobs.study_window(spark, src, "2025-09-12", 1, out)
    assert sorted(glob.glob(f"{out}/2025-09-09_3/*/*/run-*/*/*.parquet")) == first
    assert {p.rsplit("/", 1)[-1] for p in glob.glob(f"{out}/*")} == {"2025-09-09_3", "2025-09-12_1"}


def test_reports_on_both_kinds_of_passages_search_the_pings_once(spark, data_root, monkeypatch):
    src, searches, search = f"{data_root}/sf0.001", [], passages.closest_passages
    monkeypatch.setattr(passages, "closest_passages", lambda *args, **kw: searches.append(1) or search(*args, **kw))
    together = Study(spark, src)
    assert together.summary.count() == together.seq_stops.count() > 0
    assert together.profile.count() > 0 and len(searches) == 1
    apart = Study(spark, src)
    for kind in ("stop_passages", "passing_passages"):
        same(getattr(together, kind), getattr(apart, kind))
    assert len(searches) == 3
