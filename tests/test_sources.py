"""File sources: GTFS folders and archives, typed CSV tables, CSV folder scans."""

from __future__ import annotations

import zipfile

import pandas as pd
from pyspark.sql import functions as F

from busway.sources import files, gtfs
from busway.sources.tables import FEED_TABLES, read_table
from tests.helpers import frame_diff


def _write_gtfs(data_root, mode, folder):
    folder.mkdir()
    for t in FEED_TABLES:
        df = pd.read_parquet(f"{data_root}/sf0.001/{t}.parquet")
        df = df[df["mode"] == mode].drop(columns=["mode"]).convert_dtypes()
        df.to_csv(folder / f"{t}.txt", index=False)
    return folder


def test_read_feed_from_folder_and_zip_equals_tables(spark, data_root, tmp_path):
    mun = _write_gtfs(data_root, "municipal", tmp_path / "mun")
    inter = _write_gtfs(data_root, "intercity", tmp_path / "inter")
    archive = tmp_path / "inter.zip"
    with zipfile.ZipFile(archive, "w") as z:
        for t in FEED_TABLES:
            z.write(inter / f"{t}.txt", f"{t}.txt")
    feed = gtfs.read_feed(spark, {"municipal": str(mun), "intercity": str(archive)})
    for t in ("stops", "trips", "stop_times", "frequencies", "calendar"):
        want = read_table(spark, f"{data_root}/sf0.001", t)
        got = feed[t].select(*want.columns)
        d = frame_diff(got.toPandas(), want.toPandas())
        assert d is None, f"{t}: {d}"


def test_read_csv_table_missing_gives_typed_empty(spark, tmp_path):
    df = files.read_csv_table(spark, str(tmp_path / "absent.csv"), "stop_id string, hour int, planned bigint")
    assert df.count() == 0 and df.schema.simpleString() == "struct<stop_id:string,hour:int,planned:bigint>"


def test_scan_csv_glob_stacks_matching_files(spark, tmp_path):
    for i, name in enumerate(["freq_a.csv", "sub/freq_b.csv", "other.csv"]):
        p = tmp_path / name
        p.parent.mkdir(exist_ok=True)
        p.write_text(f"stop_id,hour\nS{i},{i}\n")
    df = files.scan_csv_glob(spark, str(tmp_path), "freq_*.csv", "stop_id string, hour int")
    assert sorted(r.stop_id for r in df.collect()) == ["S0", "S1"]
    assert df.where(F.col("hour").isNull()).count() == 0


def test_archive_tells_null_from_empty_text_in_any_layout(spark, tmp_path):
    # Made-up stops: a byte-order mark, odd line ends, a quoted line break, another column order and unknown columns.
    texts = {
        "a": "﻿stop_id,stop_name,stop_lat,stop_lon,location_type\r\n1,\"\",1.5,2,\r\n\"2\",,,2,0\r\n",
        "b": "extra,location_type,stop_lon,stop_lat, stop_name ,stop_id\rx,,2,1.5,\"\",1\rx,0,2,,,2\r",
        "c": "stop_id,stop_name\n3,\"one, \"\"two\"\"\nthree\"\n",
    }
    for name, text in texts.items():
        with zipfile.ZipFile(tmp_path / f"{name}.zip", "w") as z:
            z.writestr("notes.txt", "nothing\n")
            z.writestr("feed/stops.txt", text.encode())

    def stops(name):
        t = gtfs.read_feed_table(spark, {"municipal": str(tmp_path / f"{name}.zip")}, "stops")
        return [tuple(r) for r in t.orderBy("stop_id").collect()]

    assert stops("a") == stops("b") == [("1", "", 1.5, 2.0, None, "municipal"), ("2", None, None, 2.0, 0, "municipal")]
    assert stops("c") == [("3", 'one, "two"\nthree', None, None, None, "municipal")]
    assert gtfs.read_feed_table(spark, {"municipal": str(tmp_path / "a.zip")}, "trips").count() == 0
