"""Join building blocks that keep big joins shuffle-friendly and skew-safe.

* ``bounded_broadcast`` broadcasts a side only after counting it under a limit;
  above the limit the join falls back to a shuffle join.
* ``grid_join`` is a spatial proximity join: the line-segment side is exploded to
  every square cell its radius-padded box touches, each point gets its one cell,
  and the equi-join on the cell is followed by the exact distance test.
* ``keep_near`` cuts points down to the grid cells around some targets, before dearer joins.
* ``interval_join`` attaches points in time to intervals of the same key through
  hour buckets, so no task ever holds a whole vehicle's history.
* ``range_join_1d`` pairs marker intervals with segment ranges through buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busway.functions.clock import epoch_secs
from busway.functions.geo import lerp, seg_param

DEFAULT_BROADCAST_ROWS = 2_000_000
ESTIMATE_BROADCAST_BYTES = 10 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes, or None when it has none."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return None


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      max_bytes: int = ESTIMATE_BROADCAST_BYTES) -> DataFrame:
    """Return ``df`` marked for broadcast when its size is proven small.

    A side whose optimizer estimate (file sizes carried through filters,
    projections and aggregates, the bound Spark's own broadcast threshold uses)
    is at most ``max_bytes`` is marked at once.  Otherwise, and whenever the plan
    explodes rows (the estimate does not bound those), the side is counted,
    stopping after ``max_rows + 1`` rows; a larger side is returned unmarked and
    the join shuffles instead.
    """
    est = estimated_bytes(df)
    if est is not None and est <= max_bytes and "Generate" not in df._jdf.queryExecution().optimizedPlan().toString():
        return F.broadcast(df)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def grid_join(points: DataFrame, segments: DataFrame, radius: float, cell: float,
              keys: Sequence[str] = (), px: str = "x_m", py: str = "y_m",
              seg_cols: Sequence[str] = ("x1", "y1", "x2", "y2"),
              broadcast_segments: bool = True,
              max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """All (point, segment) pairs within ``radius`` planar metres.

    Adds ``dist_m`` (distance to the closest point of the segment), ``t`` (its
    clamped position on the segment) and ``foot_x``/``foot_y``.  A point segment
    (x1 = x2, y1 = y2) gives point-to-point distance.  Each pair appears once,
    because every point lies in exactly one cell.
    """
    x1, y1, x2, y2 = seg_cols
    cell_l = F.lit(float(cell))
    r = F.lit(float(radius))
    segs = (segments
            .withColumn("__cx", F.explode(F.sequence(
                F.floor((F.least(F.col(x1), F.col(x2)) - r) / cell_l),
                F.floor((F.greatest(F.col(x1), F.col(x2)) + r) / cell_l))))
            .withColumn("__cy", F.explode(F.sequence(
                F.floor((F.least(F.col(y1), F.col(y2)) - r) / cell_l),
                F.floor((F.greatest(F.col(y1), F.col(y2)) + r) / cell_l)))))
    if broadcast_segments:
        segs = bounded_broadcast(segs, max_broadcast_rows)
    pts = (points.withColumn("__cx", F.floor(F.col(px) / cell_l))
                 .withColumn("__cy", F.floor(F.col(py) / cell_l)))
    joined = pts.join(segs, list(keys) + ["__cx", "__cy"]).drop("__cx", "__cy")
    # Out of inline, the position is worked out once per pair.  As a plain column its formula would be copied into
    # every column below and into the filter, and code of that length is no longer compiled.
    t = seg_param(F.col(px), F.col(py), F.col(x1), F.col(y1), F.col(x2), F.col(y2))
    joined = joined.select(*[c for c in joined.columns if c != "t"], F.inline(F.array(F.struct(t.alias("t")))))
    joined = (joined.withColumn("foot_x", lerp(F.col(x1), F.col(x2), F.col("t")))
                    .withColumn("foot_y", lerp(F.col(y1), F.col(y2), F.col("t"))))
    dx = F.col(px) - F.col("foot_x")
    dy = F.col(py) - F.col("foot_y")
    joined = joined.withColumn("dist_m", F.sqrt(dx * dx + dy * dy))
    return joined.where(F.col("dist_m") <= r)


def keep_near(points: DataFrame, targets: DataFrame, radius: float, px: str = "x_m", py: str = "y_m") -> DataFrame:
    """Points in the grid cells within ``radius`` of a target point: all points that near, and some farther ones."""
    def around(c: str):
        cell = F.floor(F.col(c) / F.lit(float(radius)))
        return F.explode(F.sequence(cell - 1, cell + 1))

    cells = targets.select(around(px).alias("__cx"), py).select("__cx", around(py).alias("__cy")).distinct()
    cell_of = [(F.floor(F.col(c) / F.lit(float(radius))) == F.col(k)) for c, k in ((px, "__cx"), (py, "__cy"))]
    return points.join(bounded_broadcast(cells), cell_of, "left_semi")


TIME_BUCKET = "__b"


def time_bucket(ts: str = "ts", bucket_secs: int = 3600):
    """Bucket number of a wall-clock timestamp: whole ``bucket_secs`` periods since 1970."""
    return F.floor(epoch_secs(ts) / F.lit(bucket_secs))


def interval_join(points: DataFrame, intervals: DataFrame, keys: Sequence[str],
                  ts: str = "ts", start: str = "departure_ts", end: str = "arrival_ts",
                  bucket_secs: int = 3600) -> DataFrame:
    """Inner join of points with every interval of the same keys that contains them.

    Bounds are inclusive.  Intervals are exploded to the hour buckets they span
    and points carry their own bucket, so the equi-join key is (keys, bucket):
    each pair is produced once and no single task sees a key's whole history.
    Points that already carry the bucket column (see ``clean_pings`` with
    ``cluster_by_hour``) keep it, so a shuffle they had by (keys, bucket) is reused.
    """
    iv = intervals.withColumn(TIME_BUCKET, F.explode(F.sequence(
        time_bucket(start, bucket_secs), F.greatest(time_bucket(start, bucket_secs), time_bucket(end, bucket_secs)))))
    pts = points if TIME_BUCKET in points.columns else points.withColumn(TIME_BUCKET, time_bucket(ts, bucket_secs))
    joined = pts.join(iv, list(keys) + [TIME_BUCKET])
    return joined.where((F.col(start) <= F.col(ts)) & (F.col(ts) <= F.col(end))).drop(TIME_BUCKET)


def range_join_1d(left: DataFrame, right: DataFrame, keys: Sequence[str],
                  left_lo: str, left_hi: str, right_lo: str, right_hi: str,
                  bucket: int = 256) -> DataFrame:
    """Pairs whose closed ranges [left_lo, left_hi] and [right_lo, right_hi] overlap.

    Both sides are exploded to fixed-width buckets; a pair is kept only in the
    first bucket both share, so it appears once.  Callers add their own exact
    condition on top.
    """
    bw = F.lit(bucket)
    lq = left.withColumn("__rb", F.explode(F.sequence(
        F.floor(F.col(left_lo) / bw), F.floor(F.col(left_hi) / bw))))
    rq = (right.withColumn("__rlo", F.col(right_lo)).withColumn("__rhi", F.col(right_hi))
               .withColumn("__rb", F.explode(F.sequence(F.floor(F.col(right_lo) / bw),
                                                        F.floor(F.col(right_hi) / bw)))))
    j = lq.join(rq, list(keys) + ["__rb"])
    first = F.floor(F.greatest(F.col(left_lo), F.col("__rlo")) / bw)
    return j.where((F.col("__rb") == first) & (F.col(left_lo) <= F.col("__rhi"))
                   & (F.col("__rlo") <= F.col(left_hi))).drop("__rb", "__rlo", "__rhi")
