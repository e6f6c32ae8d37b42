"""Result tables in a folder: existence checks, keyed writes and keyed merges.

Every stored result is a Parquet (or CSV) folder partitioned by its grouping
keys.  A result computed whole goes into a new ``run-*`` folder each time, and
readers take the newest committed one, so rows whose input is gone never
linger.  A table that grows by batches is written with dynamic partition
overwrite instead: a batch replaces exactly the partitions it produces (one
date, one bucket) and leaves the others alone.  An interrupted write leaves
nothing that readers take.

``merge_keyed`` is an upsert without a table format: rows carry a bucket
column derived from their key, only the buckets a batch touches are read,
merged and rewritten, and the merged rows are checkpointed first so the write
never reads the folder it overwrites.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from busway.functions.joins import bounded_broadcast
from busway.session import ensure_checkpoint_dir

SUCCESS_MARK = "_SUCCESS"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single file rather than a folder."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a folder holds a committed Spark write (its success marker)."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARK}")


def completed_attempt(spark: SparkSession, path: str) -> str | None:
    """The first committed ``attempt-*`` folder under ``path``, or None.

    Stages are written into a fresh attempt folder each time, so a crashed
    write is never overwritten or deleted; a later run simply uses a committed
    attempt or starts a new one.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/attempt-*/{SUCCESS_MARK}")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern)
    if not found:
        return None
    names = sorted(str(st.getPath().getParent().toString()) for st in found)
    return names[0]


def input_state(spark: SparkSession, data_dir: str) -> str:
    """A name for what the tables of ``data_dir`` hold now: their files' paths, sizes and times of change."""
    p, fs = _fs_path(spark, data_dir)
    files, found = fs.listFiles(p, True), hashlib.sha1()
    seen = []
    while files.hasNext():
        f = files.next()
        seen.append(f"{f.getPath().toString()} {f.getLen()} {f.getModificationTime()}")
    for line in sorted(seen):
        found.update(f"{line}\n".encode())
    return found.hexdigest()[:12]


def newest_run(spark: SparkSession, path: str, state: str = "*") -> str | None:
    """The newest committed run of a result stored under ``path``, of any input or of the one named by ``state``."""
    pattern, fs = _fs_path(spark, f"{path.rstrip('/')}/run-*-{state}-*/{SUCCESS_MARK}")
    return max((str(st.getPath().getParent().toString()) for st in fs.globStatus(pattern) or []), default=None)


def write_run(df: DataFrame, path: str, partition_cols: Sequence[str], state: str = "", fmt: str = "parquet",
              options: dict | None = None) -> str:
    """Write the whole of a result as a new run under ``path`` and return the run's folder."""
    run = f"{path.rstrip('/')}/run-{time.time_ns():020d}-{state or 'any'}-{uuid.uuid4().hex[:8]}"
    df.write.partitionBy(*partition_cols).format(fmt).options(**(options or {})).save(run)
    return run


def store_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet under ``path`` unless a committed copy exists; read the copy back."""
    spark = df.sparkSession
    done = completed_attempt(spark, path)
    if done is None:
        done = f"{path.rstrip('/')}/attempt-{uuid.uuid4().hex}"
        df.write.parquet(done)
    return spark.read.schema(df.schema).parquet(done)


@contextmanager
def scratch_tables(spark: SparkSession, root: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Give a function that stores a table under a new folder of ``root`` and reads it back; the folder goes at the end.

    Cuts the lineage like a checkpoint, which stays on disk for as long as the session runs and is not compressed.
    """
    folder = f"{root.rstrip('/')}/scratch-{uuid.uuid4().hex}"
    try:
        yield lambda df: store_once(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        made, fs = _fs_path(spark, folder)
        fs.delete(made, True)


def output_root(spark: SparkSession, data_dir: str, name: str) -> str:
    """Default folder for a job's stored results: under the session's checkpoint folder.

    The folder is stable for one input folder, so reruns find their earlier
    results, and distinct for distinct inputs.
    """
    base = ensure_checkpoint_dir(spark).rstrip("/")
    token = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{base}/busway-results/{token}/{name}"


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str], fmt: str = "parquet",
                      options: dict | None = None) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds."""
    w = (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(*partition_cols).format(fmt))
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save(path)
    mark_complete(df.sparkSession, path)


def mark_complete(spark: SparkSession, path: str) -> None:
    """Leave the success marker at the folder's root once a write has committed.

    Dynamic partition overwrite commits partition by partition and leaves no
    marker at the root, so it is added here; readers use it to tell a stored
    table from one never written.
    """
    p, fs = _fs_path(spark, f"{path.rstrip('/')}/{SUCCESS_MARK}")
    if not fs.exists(p):
        fs.create(p, True).close()


def read_stored(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                options: dict | None = None) -> DataFrame:
    """Read a stored folder with its declared schema (partition columns included)."""
    r = spark.read.schema(schema).format(fmt)
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return r.load(path)


def key_bucket(cols: Sequence[str], buckets: int) -> Column:
    """Stable bucket 0..buckets-1 of a key, used to rewrite only touched parts of a table."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the least by ``order`` and then by every remaining column.

    Written as a min over a struct, so it combines on the map side before the
    shuffle by key and gives the same row whatever the input split.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in list(order) + rest])).alias("__k")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"__k.{c}").alias(c) for c in list(order) + rest]) \
             .select(*df.columns)


def merge_keyed(spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str], order: Sequence[str],
                partition_cols: Sequence[str], schema: StructType) -> DataFrame:
    """Upsert ``batch`` into the table at ``path``: per key the least row by ``order`` wins.

    ``batch`` already carries ``partition_cols`` (for example a date and a key
    bucket).  Merging the same batch twice changes nothing, and any split of the
    input into batches gives the same final table.  Returns the merged rows of
    the touched partitions.
    """
    batch = batch.select(*schema.fieldNames())
    if is_complete(spark, path):
        touched = bounded_broadcast(batch.select(*partition_cols).distinct())
        current = read_stored(spark, path, schema).join(touched, list(partition_cols), "left_semi")
        rows = current.unionByName(batch)
    else:
        rows = batch
    merged = keep_first(rows, keys, order).checkpoint(eager=True)
    write_partitioned(merged, path, partition_cols)
    return merged
