"""Line geometry as tables: shape edges, lengths, samples, corridor axes.

Lines are edge tables ``(line keys, seq, x1, y1, x2, y2, start_m, length_m, end_m)``
in UTM metres; positions along a line are distances from its first vertex.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from busway.functions.geo import lerp, with_lonlat, with_utm
from busway.functions.joins import range_join_1d

SAMPLE_SPACING_M = 50.0
DENSIFY_MAX_M = 10.0
EXTENT_PAD_M = 500.0
# Road classes drawn on the maps: the major classes and their link roads.
MAJOR_ROAD_CLASSES = ("motorway", "trunk", "primary", "secondary", "tertiary",
                      "motorway_link", "trunk_link", "primary_link", "secondary_link", "tertiary_link")


def edges_from_points(points: DataFrame, keys: Sequence[str], order: str, x: str = "x_m",
                      y: str = "y_m") -> DataFrame:
    """Polyline edges of ordered points: one edge per consecutive pair, numbered from 1."""
    w = Window.partitionBy(*keys).orderBy(order)
    e = (points.withColumn("x2", F.lead(x).over(w)).withColumn("y2", F.lead(y).over(w))
               .withColumn("seq", F.row_number().over(w))
               .where(F.col("x2").isNotNull())
               .withColumnRenamed(x, "x1").withColumnRenamed(y, "y1"))
    dx = F.col("x2") - F.col("x1")
    dy = F.col("y2") - F.col("y1")
    e = e.withColumn("length_m", F.sqrt(dx * dx + dy * dy))
    we = Window.partitionBy(*keys).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    e = e.withColumn("start_m", F.coalesce(F.sum("length_m").over(we), F.lit(0.0)))
    return e.withColumn("end_m", F.col("start_m") + F.col("length_m")).select(
        *keys, F.col("seq").cast("int").alias("seq"), "x1", "y1", "x2", "y2", "start_m", "length_m", "end_m")


def shape_points(shapes: DataFrame) -> DataFrame:
    return with_utm(shapes, "shape_pt_lon", "shape_pt_lat", "x_m", "y_m")


def shape_edges(shapes: DataFrame) -> DataFrame:
    """Edges of every (shape_id, mode) ordered by shape_pt_sequence."""
    return edges_from_points(shape_points(shapes), ["shape_id", "mode"], "shape_pt_sequence")


def line_lengths(shapes: DataFrame) -> DataFrame:
    """Planar length of every shape, and its floor; a one-point shape has length 0."""
    e = shape_edges(shapes).groupBy("shape_id", "mode").agg(F.sum("length_m").alias("length_m"))
    keys = shapes.select("shape_id", "mode").distinct()
    out = keys.join(e, ["shape_id", "mode"], "left").withColumn("length_m", F.coalesce("length_m", F.lit(0.0)))
    return out.withColumn("length_int", F.floor("length_m").cast("long"))


def point_at(edges: DataFrame, points: DataFrame, keys: Sequence[str], along: str) -> DataFrame:
    """Coordinates x_m, y_m of positions ``along`` on the lines of ``edges``.

    Each position falls in exactly one edge [start_m, end_m); a position at the
    very end of a line takes the end of the last edge.
    """
    last = (edges.groupBy(*keys).agg(F.max(F.struct("seq", "end_m", "x2", "y2")).alias("l"))
                 .select(*keys, F.col("l.end_m").alias("__L"), F.col("l.x2").alias("__lx"),
                         F.col("l.y2").alias("__ly")))
    p = points.join(last, list(keys))
    at_end = p.where(F.col(along) >= F.col("__L")).withColumn("x_m", F.col("__lx")).withColumn("y_m", F.col("__ly"))
    inner = p.where(F.col(along) < F.col("__L"))
    e = edges.where(F.col("length_m") > 0).select(*keys, "x1", "y1", "x2", "y2", "start_m", "length_m", "end_m")
    m = range_join_1d(inner.withColumn("__a", F.col(along)), e, keys, "__a", "__a", "start_m", "end_m",
                      bucket=500)
    m = m.where((F.col("start_m") <= F.col(along)) & (F.col(along) < F.col("end_m")))
    t = (F.col(along) - F.col("start_m")) / F.col("length_m")
    m = m.withColumn("x_m", lerp(F.col("x1"), F.col("x2"), t)).withColumn("y_m", lerp(F.col("y1"), F.col("y2"), t))
    cols = points.columns + ["x_m", "y_m"]
    return m.select(*cols).unionByName(at_end.select(*cols))


def sample_lines(edges: DataFrame, keys: Sequence[str], spacing: float = SAMPLE_SPACING_M) -> DataFrame:
    """Numbered samples i = 1..n at (i - 0.5) * L / n with n = round(L / spacing)."""
    lengths = edges.groupBy(*keys).agg(F.sum("length_m").alias("L"))
    lengths = lengths.withColumn("n", F.bround(F.col("L") / spacing, 0).cast("int")).where(F.col("n") >= 1)
    s = (lengths.withColumn("sample", F.explode(F.sequence(F.lit(1), F.col("n"))))
                .withColumn("along_m", (F.col("sample") - 0.5) * F.col("L") / F.col("n"))
                .select(*keys, "sample", "along_m"))
    return point_at(edges, s, keys, "along_m").select(*keys, "sample", "along_m", "x_m", "y_m")


def base_shape(corridors: DataFrame, trips_with_service: DataFrame, mode: str = "municipal") -> DataFrame:
    """Lowest shape_id among municipal trips of each corridor's base service and direction."""
    t = trips_with_service.where(F.col("mode") == mode).select("service", "direction_id", "shape_id")
    c = corridors.select("corridor_id", "base_service", "base_direction")
    j = c.join(t, (c.base_service == t.service) & (c.base_direction == t.direction_id))
    return j.groupBy("corridor_id").agg(F.min("shape_id").alias("shape_id"))


def axis_points(corridors: DataFrame, base: DataFrame, edges: DataFrame, samples: DataFrame,
                mode: str = "municipal") -> DataFrame:
    """Ordered vertices of each corridor's axis cut from its base shape between two samples.

    One row per vertex: (corridor_id, shape_id, lo, hi, ord, pos, x_m, y_m), where
    lo and hi are the cut positions on the base shape, ord orders the vertices
    and pos is the distance from the first cut point.  The cut points are the
    first and last vertices.
    """
    e = edges.where(F.col("mode") == mode).drop("mode")
    s = samples.where(F.col("mode") == mode).drop("mode")
    c = corridors.select("corridor_id", "start_sample", "end_sample", "piece").join(base, "corridor_id")
    sa = s.select("shape_id", F.col("sample").alias("start_sample"), F.col("along_m").alias("a"),
                  F.col("x_m").alias("ax"), F.col("y_m").alias("ay"))
    sb = s.select("shape_id", F.col("sample").alias("end_sample"), F.col("along_m").alias("b"),
                  F.col("x_m").alias("bx"), F.col("y_m").alias("by"))
    ends = (e.groupBy("shape_id").agg(F.min(F.struct("seq", "x1", "y1")).alias("f"),
                                      F.max(F.struct("seq", "end_m", "x2", "y2")).alias("l"))
             .select("shape_id", F.col("f.x1").alias("fx"), F.col("f.y1").alias("fy"),
                     F.col("l.end_m").alias("L"), F.col("l.x2").alias("lx"), F.col("l.y2").alias("ly")))
    c = c.join(sa, ["shape_id", "start_sample"]).join(sb, ["shape_id", "end_sample"]).join(ends, "shape_id")
    piece = F.coalesce(F.col("piece"), F.lit(2))
    c = (c.withColumn("lo", F.when(piece == 1, F.lit(0.0)).when(piece == 3, F.col("b")).otherwise(F.col("a")))
          .withColumn("hi", F.when(piece == 1, F.col("a")).when(piece == 3, F.col("L")).otherwise(F.col("b")))
          .withColumn("lo_x", F.when(piece == 1, F.col("fx")).when(piece == 3, F.col("bx")).otherwise(F.col("ax")))
          .withColumn("lo_y", F.when(piece == 1, F.col("fy")).when(piece == 3, F.col("by")).otherwise(F.col("ay")))
          .withColumn("hi_x", F.when(piece == 1, F.col("ax")).when(piece == 3, F.col("lx")).otherwise(F.col("bx")))
          .withColumn("hi_y", F.when(piece == 1, F.col("ay")).when(piece == 3, F.col("ly")).otherwise(F.col("by"))))
    c = c.select("corridor_id", "shape_id", "lo", "hi", "lo_x", "lo_y", "hi_x", "hi_y")
    # Interior vertices: every shape vertex strictly between the cuts (vertex k starts edge k).
    verts = e.select("shape_id", F.col("seq").alias("k"), F.col("start_m").alias("pos"),
                     F.col("x1").alias("x_m"), F.col("y1").alias("y_m")).unionByName(
        e.groupBy("shape_id").agg(F.max(F.struct("seq", "end_m", "x2", "y2")).alias("l")).select(
            "shape_id", (F.col("l.seq") + 1).alias("k"), F.col("l.end_m").alias("pos"),
            F.col("l.x2").alias("x_m"), F.col("l.y2").alias("y_m")))
    inner = (c.select("corridor_id", "shape_id", "lo", "hi").join(verts, "shape_id")
              .where((F.col("pos") > F.col("lo")) & (F.col("pos") < F.col("hi")))
              .select("corridor_id", F.col("k").cast("double").alias("ord"), (F.col("pos") - F.col("lo")).alias("pos"),
                      "x_m", "y_m"))
    first = c.select("corridor_id", F.lit(-1.0).alias("ord"), F.lit(0.0).alias("pos"),
                     F.col("lo_x").alias("x_m"), F.col("lo_y").alias("y_m"))
    last = c.select("corridor_id", F.lit(1e18).alias("ord"), (F.col("hi") - F.col("lo")).alias("pos"),
                    F.col("hi_x").alias("x_m"), F.col("hi_y").alias("y_m"))
    pts = first.unionByName(inner).unionByName(last)
    info = c.select("corridor_id", "shape_id", "lo", "hi")
    return pts.join(info, "corridor_id").select("corridor_id", "shape_id", "lo", "hi", "ord", "pos", "x_m", "y_m")


def axes_from_points(pts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(axes, axis_edges)`` from :func:`axis_points`.

    ``axes`` has one row per corridor with the cut positions, length and ordered
    vertices; ``axis_edges`` is the axis as an edge table whose positions start
    at 0 at the first cut point.
    """
    w = Window.partitionBy("corridor_id").orderBy("ord")
    ax_edges = (pts.withColumn("x2", F.lead("x_m").over(w)).withColumn("y2", F.lead("y_m").over(w))
                   .withColumn("end_m", F.lead("pos").over(w)).withColumn("seq", F.row_number().over(w))
                   .where(F.col("x2").isNotNull())
                   .select("corridor_id", F.col("seq").cast("int").alias("seq"), F.col("x_m").alias("x1"),
                           F.col("y_m").alias("y1"), "x2", "y2", F.col("pos").alias("start_m"),
                           (F.col("end_m") - F.col("pos")).alias("length_m"), "end_m"))
    axes = (pts.groupBy("corridor_id", "shape_id", "lo", "hi")
               .agg(F.array_sort(F.collect_list(F.struct("ord", "x_m", "y_m"))).alias("v"))
               .select("corridor_id", "shape_id", F.col("lo").alias("axis_start_m"), F.col("hi").alias("axis_end_m"),
                       (F.col("hi") - F.col("lo")).alias("length_m"),
                       F.floor(F.col("hi") - F.col("lo")).cast("long").alias("length_int"),
                       F.transform("v", lambda p: F.struct(p["x_m"].alias("x_m"), p["y_m"].alias("y_m")))
                        .alias("vertices")))
    return axes, ax_edges


def cut_corridors(corridors: DataFrame, base: DataFrame, edges: DataFrame, samples: DataFrame,
                  mode: str = "municipal") -> tuple[DataFrame, DataFrame]:
    """Cut each corridor's axis from its base shape between two samples: ``(axes, axis_edges)``."""
    return axes_from_points(axis_points(corridors, base, edges, samples, mode))


def densify_lines(axis_edges: DataFrame, max_m: float = DENSIFY_MAX_M) -> DataFrame:
    """Vertices of each axis with every edge split into ceil(l / max_m) equal parts."""
    parts = F.greatest(F.ceil(F.col("length_m") / max_m), F.lit(1)).cast("int")
    e = axis_edges.withColumn("parts", parts)
    p = (e.withColumn("k", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
          .withColumn("f", F.col("k") / F.col("parts"))
          .select("corridor_id", "seq", "k", (F.col("start_m") + F.col("f") * F.col("length_m")).alias("along_m"),
                  lerp(F.col("x1"), F.col("x2"), F.col("f")).alias("x_m"),
                  lerp(F.col("y1"), F.col("y2"), F.col("f")).alias("y_m")))
    last = (axis_edges.groupBy("corridor_id").agg(F.max(F.struct("seq", "end_m", "x2", "y2")).alias("l"))
                      .select("corridor_id", (F.col("l.seq") + 1).alias("seq"), F.lit(0).alias("k"),
                              F.col("l.end_m").alias("along_m"), F.col("l.x2").alias("x_m"),
                              F.col("l.y2").alias("y_m")))
    allp = p.unionByName(last)
    w = Window.partitionBy("corridor_id").orderBy("seq", "k")
    return allp.withColumn("vertex", F.row_number().over(w).cast("int")).select(
        "corridor_id", "vertex", "along_m", "x_m", "y_m")


def corridor_extent(axis_edges: DataFrame, pad_m: float = EXTENT_PAD_M) -> DataFrame:
    """Bounding box of each axis and the same box padded by ``pad_m``."""
    b = axis_edges.groupBy("corridor_id").agg(
        F.least(F.min("x1"), F.min("x2")).alias("min_x"), F.least(F.min("y1"), F.min("y2")).alias("min_y"),
        F.greatest(F.max("x1"), F.max("x2")).alias("max_x"), F.greatest(F.max("y1"), F.max("y2")).alias("max_y"))
    return (b.withColumn("pad_min_x", F.col("min_x") - pad_m).withColumn("pad_min_y", F.col("min_y") - pad_m)
             .withColumn("pad_max_x", F.col("max_x") + pad_m).withColumn("pad_max_y", F.col("max_y") + pad_m))


def way_points(roads: DataFrame) -> DataFrame:
    """One row per road vertex, in drawing order, with UTM metres."""
    p = roads.select("way_id", "highway", "tunnel", F.posexplode("vertices").alias("pos", "v"))
    p = p.select("way_id", "highway", "tunnel", "pos", F.col("v.lon").alias("lon"), F.col("v.lat").alias("lat"))
    return with_utm(p, "lon", "lat", "x_m", "y_m")


def way_edges(roads: DataFrame) -> DataFrame:
    """Road polylines as edge tables keyed by way_id."""
    pts = way_points(roads)
    e = edges_from_points(pts, ["way_id"], "pos")
    attrs = roads.select("way_id", "highway", "tunnel")
    single = (pts.groupBy("way_id").agg(F.count(F.lit(1)).alias("n"), F.first("x_m").alias("x1"),
                                        F.first("y_m").alias("y1"))
                 .where(F.col("n") == 1)
                 .select("way_id", F.lit(1).alias("seq"), "x1", "y1", F.col("x1").alias("x2"),
                         F.col("y1").alias("y2"), F.lit(0.0).alias("start_m"), F.lit(0.0).alias("length_m"),
                         F.lit(0.0).alias("end_m")))
    return e.unionByName(single).join(attrs, "way_id")


def box_overlap_join(left: DataFrame, right: DataFrame, cell: float, lbox: Sequence[str],
                     rbox: Sequence[str]) -> DataFrame:
    """Pairs of boxes that overlap (borders included), each pair once.

    Boxes are (min_x, min_y, max_x, max_y) column names.  Both sides explode to
    grid cells; a pair is kept in the first cell both share.
    """
    c = F.lit(float(cell))

    def cells(df, b, p):
        return (df.withColumn(f"{p}cx", F.explode(F.sequence(F.floor(F.col(b[0]) / c), F.floor(F.col(b[2]) / c))))
                  .withColumn(f"{p}cy", F.explode(F.sequence(F.floor(F.col(b[1]) / c), F.floor(F.col(b[3]) / c)))))
    lq = cells(left, lbox, "__l")
    rq = cells(right, rbox, "__r")
    j = lq.join(rq, (F.col("__lcx") == F.col("__rcx")) & (F.col("__lcy") == F.col("__rcy")))
    ov = ((F.col(lbox[0]) <= F.col(rbox[2])) & (F.col(rbox[0]) <= F.col(lbox[2]))
          & (F.col(lbox[1]) <= F.col(rbox[3])) & (F.col(rbox[1]) <= F.col(lbox[3])))
    first = ((F.col("__lcx") == F.floor(F.greatest(F.col(lbox[0]), F.col(rbox[0])) / c))
             & (F.col("__lcy") == F.floor(F.greatest(F.col(lbox[1]), F.col(rbox[1])) / c)))
    return j.where(ov & first).drop("__lcx", "__lcy", "__rcx", "__rcy")


def major_roads(roads: DataFrame, extent: DataFrame, cell: float = 1000.0) -> DataFrame:
    """Major ways whose vertex bounding box overlaps each corridor's padded extent."""
    r = roads.where(F.col("highway").isin(*MAJOR_ROAD_CLASSES))
    boxes = (way_points(r).groupBy("way_id", "highway")
             .agg(F.min("x_m").alias("w_min_x"), F.min("y_m").alias("w_min_y"),
                  F.max("x_m").alias("w_max_x"), F.max("y_m").alias("w_max_y")))
    ext = extent.select("corridor_id", "pad_min_x", "pad_min_y", "pad_max_x", "pad_max_y")
    j = box_overlap_join(boxes, ext, cell, ("w_min_x", "w_min_y", "w_max_x", "w_max_y"),
                         ("pad_min_x", "pad_min_y", "pad_max_x", "pad_max_y"))
    return j.select("corridor_id", "way_id", "highway")


def to_lonlat_points(df: DataFrame, x: str = "x_m", y: str = "y_m") -> DataFrame:
    return with_lonlat(df, x, y, "lon", "lat")
