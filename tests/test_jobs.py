"""Stored results: round trips, reruns, resumed runs and streams equal their batch queries."""

from __future__ import annotations

import glob
import os
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from busway.plans import jobs, queries
from busway.plans.study import Study
from busway.sources.store import write_partitioned
from tests.helpers import frame_diff

TABLES = ("stops", "routes", "trips", "stop_times", "shapes", "frequencies", "calendar", "aliases", "corridors",
          "roads", "recorded_trips")


def same(a, b):
    d = frame_diff(a.toPandas(), b.toPandas())
    assert d is None, d


def test_write_reports_round_trip_and_rerun(spark, data_root, tmp_path):
    src = f"{data_root}/sf0.001"
    out = str(tmp_path / "reports")
    first = jobs.write_reports(spark, src, out)
    same(first, queries.planned_stop_frequency(spark, src))
    n = first.count()
    again = jobs.write_reports(spark, src, out)
    assert again.count() == n
    files = glob.glob(f"{out}/run-*/mode=*/*.csv")
    assert files and all(open(f).readline().strip() == "stop_id,hour,planned" for f in files)
    for f in files:
        keys = [tuple(line.split(",")[:2]) for line in open(f).read().splitlines()[1:]]
        assert keys == sorted(keys, key=lambda k: (k[0], int(k[1])))


def test_write_by_stop_makes_one_folder_per_stop(spark, data_root, tmp_path):
    src = f"{data_root}/sf0.001"
    out = str(tmp_path / "by_stop")
    back = jobs.write_by_stop(spark, src, out)
    same(back, queries.observed_stop_passages(spark, src))
    folders = glob.glob(f"{out}/run-*/stop_id=*")
    assert len(folders) == back.select("stop_id").distinct().count()
    one = folders[0]
    stop = one.rsplit("=", 1)[1]
    assert spark.read.parquet(one).count() == back.where(F.col("stop_id") == stop).count()


def test_store_corridor_reads_back_stops_and_axis(spark, data_root, tmp_path):
    src = f"{data_root}/sf0.001"
    out = str(tmp_path / "corridors")
    stops = jobs.store_corridor(spark, src, out)
    same(stops, queries.sequence_stops(spark, src))
    axes = jobs.read_axes(spark, out)
    same(axes, queries.cut_corridors(spark, src).select("corridor_id", "vertices"))


def test_upsert_recorded_trips_is_idempotent_and_split_free(spark, data_root, tmp_path):
    src = f"{data_root}/sf0.001"
    out = str(tmp_path / "trips")
    want = queries.clean_recorded_trips(spark, src)
    merged = jobs.upsert_recorded_trips(spark, src, out)
    same(merged, want)
    raw = spark.read.parquet(f"{src}/recorded_trips.parquet")
    aliases = spark.read.parquet(f"{src}/aliases.parquet").dropDuplicates(["alias"])
    jobs.merge_recorded_trips(spark, raw, aliases, out)
    other = str(tmp_path / "trips_other_split")
    for part in (raw.where(F.col("departure_ts") >= "2025-09-11"), raw.where(F.col("departure_ts") < "2025-09-11"),
                 raw):
        jobs.merge_recorded_trips(spark, part, aliases, other)
    cols = want.columns
    same(spark.read.parquet(out).select(*cols), want)
    same(spark.read.parquet(other).select(*cols), want)


def test_incremental_passages_resume_without_duplicates(spark, data_root, tmp_path):
    src = f"{data_root}/sf0.001"
    out = str(tmp_path / "passages")
    study = Study(spark, src)
    first_date = study.recorded_directed.agg(F.min("date")).first()[0]
    part = study.stop_passages_for(study.recorded_directed.where(F.col("date") == F.lit(first_date)))
    write_partitioned(part.select(*jobs.PASSAGE_COLUMNS, "trip_date"), out, ["trip_date"])
    full = jobs.incremental_stop_passages(spark, src, out)
    want = queries.observed_stop_passages(spark, src)
    same(full, want)
    n = full.count()
    again = jobs.incremental_stop_passages(spark, src, out)
    assert again.count() == n


def _split_ping_folder(spark, data_root, tmp_path, pieces=3):
    """A copy of the small folder whose pings table is several files in capture order."""
    dst = tmp_path / "data"
    dst.mkdir()
    for t in TABLES:
        os.symlink(f"{data_root}/sf0.001/{t}.parquet", dst / f"{t}.parquet")
    table = pq.read_table(f"{data_root}/sf0.001/pings.parquet")
    (dst / "pings.parquet").mkdir()
    n = table.num_rows
    for i in range(pieces):
        lo, hi = i * n // pieces, (i + 1) * n // pieces
        pq.write_table(table.slice(lo, hi - lo), dst / "pings.parquet" / f"part-{i:03d}.parquet")
    return str(dst)


def test_rerun_follows_removed_rows(spark, data_root, tmp_path):
    src, out = _split_ping_folder(spark, data_root, tmp_path), str(tmp_path / "corridors")
    first = jobs.store_corridor(spark, src, out)
    ids = sorted(r[0] for r in first.select("corridor_id").distinct().collect())
    assert len(ids) > 1
    table = pq.read_table(f"{src}/corridors.parquet").to_pandas()
    os.unlink(f"{src}/corridors.parquet")
    table[table.corridor_id != ids[0]].to_parquet(f"{src}/corridors.parquet")
    for back in (jobs.store_corridor(spark, src, out), jobs.read_axes(spark, out)):
        assert sorted(r[0] for r in back.select("corridor_id").distinct().collect()) == ids[1:]


def test_resumed_job_takes_in_new_files_and_reuses_unchanged_runs(spark, data_root, tmp_path):
    src, out = _split_ping_folder(spark, data_root, tmp_path), str(tmp_path / "pings")
    later = f"{src}/pings.parquet/part-002.parquet"
    held_back = pq.read_table(later)
    os.unlink(later)
    first = jobs.clean_pings_job(spark, src, out, resume=True).count()
    assert jobs.clean_pings_job(spark, src, out, resume=True).count() == first
    assert len(glob.glob(f"{out}/clean/run-*")) == 1
    pq.write_table(held_back, later)
    same(jobs.clean_pings_job(spark, src, out, resume=True), queries.clean_pings(spark, f"{data_root}/sf0.001"))
    assert len(glob.glob(f"{out}/clean/run-*")) == 2
