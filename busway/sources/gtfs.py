"""Timetable feeds from GTFS files: a folder of ``.txt`` tables or a ``.zip`` archive per feed.

Each feed is read into the same typed tables as the Parquet inputs, tagged by
``mode``, so both feeds stack into one table per kind.  Folders are read by
Spark's CSV reader; archives are read as binary files and unpacked on the
executors, one archive per task, so no archive passes through the driver.

An empty field is NULL and a quoted empty one is empty text.  The order of files, rows and columns,
further files and columns, a byte-order mark and the kind of line ends make no difference.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.csv as pa_csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from busway.sources.tables import COLUMNS, FEED_TABLES


def _feed_schema(table: str) -> StructType:
    """Typed columns of one feed table, without ``mode``."""
    return StructType([f for f in StructType.fromDDL(COLUMNS[table]).fields if f.name != "mode"])


def _typed(df: DataFrame, table: str, mode: str) -> DataFrame:
    cols = []
    for f in _feed_schema(table).fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        if f.dataType.simpleString() != "string":
            c = F.when(F.trim(c.cast("string")) == "", None).otherwise(c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols, F.lit(mode).alias("mode"))


def _read_folder(spark: SparkSession, folder: str, table: str) -> DataFrame:
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(f"{folder.rstrip('/')}/{table}.txt")
    return raw


def _unzip_table(table: str):
    """A ``mapInArrow`` function: rows of ``table.txt`` of every archive in the batch, as strings."""
    names = _feed_schema(table).fieldNames()
    convert = pa_csv.ConvertOptions(column_types={n: pa.string() for n in names}, include_columns=names,
                                    include_missing_columns=True, null_values=[""], strings_can_be_null=True,
                                    quoted_strings_can_be_null=False)
    parse = pa_csv.ParseOptions(newlines_in_values=True)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (c.as_py() for batch in batches for c in batch.column("content")):
            with zipfile.ZipFile(io.BytesIO(content)) as z:
                member = next((n for n in z.namelist() if n.rsplit("/", 1)[-1] == f"{table}.txt"), None)
                if member is None:
                    continue
                with z.open(member) as fh:
                    header = next(csv.reader(io.TextIOWrapper(fh, "utf-8-sig", newline="")), [])
                read = pa_csv.ReadOptions(column_names=[c.strip() for c in header], skip_rows=1, block_size=8 << 20)
                with z.open(member) as fh:
                    yield from pa_csv.open_csv(fh, read, parse, convert) if header else ()
    return unpack


def _read_archive(spark: SparkSession, path: str, table: str) -> DataFrame:
    out = ", ".join(f"{n} string" for n in _feed_schema(table).fieldNames())
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_unzip_table(table), out)


def read_feed_table(spark: SparkSession, feeds: Mapping[str, str], table: str) -> DataFrame:
    """One feed table of every feed in ``feeds`` (mode -> folder or ``.zip`` path), typed and stacked."""
    parts = []
    for mode, path in feeds.items():
        raw = _read_archive(spark, path, table) if path.lower().endswith(".zip") else _read_folder(spark, path, table)
        parts.append(_typed(raw, table, mode))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_feed(spark: SparkSession, feeds: Mapping[str, str]) -> dict[str, DataFrame]:
    """The seven feed tables of every feed, keyed by table name."""
    return {t: read_feed_table(spark, feeds, t) for t in FEED_TABLES}


def write_feed(feed: Mapping[str, DataFrame], out_dir: str) -> None:
    """Write feed tables as Parquet ``<out_dir>/<table>.parquet`` partitioned by mode."""
    for table, df in feed.items():
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("mode") \
          .parquet(f"{out_dir.rstrip('/')}/{table}.parquet")
