"""Benchmark items quoted in documents, with a few characters changed.

An item may occur with up to k edits, k being a share of its length.  Cut into k + 1 pieces, at
least one piece must then occur unchanged: k edits cannot touch k + 1 pieces.  A join on hashes
finds where the first characters of a piece stand in a text, and around each such place Myers'
bit-parallel algorithm computes the smallest edit distance between the item and any stretch of it.

Each text is searched once for all pieces, however many there are.  Items and pieces stay in
Spark tables; only a bitmap of fixed size, which tells most other places of the texts from
pieces before the join, passes through the driver.

Texts are compared in lower case, as words and numbers separated by single blanks.  Items of
fewer than five words identify nothing and are not sought; in scripts written without blanks, such
as Chinese, Japanese and Thai, every character counts as a word.  Null and empty texts leak nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from busway.llm import words

ERROR_PCT = 5
MIN_WORDS = 5
# Lengths at which the beginnings of pieces are hashed; an item uses the longest that fits its pieces.
STARTS = (1, 2, 3, 4, 5, 6, 8, 10, 13, 16)
MARKS = 1 << 26
_BUCKET = 1 << 15
# Thai and Lao, Burmese, Khmer, kana and Han characters.
_UNSPACED = (r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
             r"\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff")
_WORD = re.compile(f"[{_UNSPACED}]|[^ {_UNSPACED}]+")


def plain(text: str) -> Column:
    """Lower-case words and numbers of a text column, separated by single blanks."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def edits(item: str, text: str, most: int) -> tuple[int, int] | None:
    """Least edit distance of ``item`` to any stretch of ``text`` and where that ends, if at most ``most``.

    One bit per character of the item, in Python integers of any length; the stretch may start anywhere.
    """
    n = len(item)
    full, top = (1 << n) - 1, 1 << n - 1
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    up, down, score, best = full, 0, n, (most + 1, 0)
    for k, c in enumerate(text):
        eq = where.get(c, 0)
        x = eq | down
        across = ((eq & up) + up ^ up) | eq
        right = down | ~(across | up) & full
        left = up & across
        if right & top:
            score += 1
        elif left & top:
            score -= 1
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(x | right) & full, right & x
        if score < best[0]:
            best = score, k + 1
    return best if best[0] <= most else None


def _characters(texts: list[bytes]) -> np.ndarray:
    """Code points of UTF-8 texts, with a line feed after each but the last."""
    return np.frombuffer(b"\n".join(texts).decode().encode("utf-32-le"), np.uint32).astype(np.uint64)


def _items(benchmark: DataFrame) -> DataFrame:
    """item_id, item (the plain text) and _item (its digest) of every item worth seeking."""
    @F.arrow_udf("boolean")
    def telling(texts: pa.Array) -> pa.Array:
        return pa.array([len(_WORD.findall(t.as_py() or "")) >= MIN_WORDS for t in texts], pa.bool_())

    items = benchmark.select("item_id", plain("text").alias("item")).distinct().where(telling("item"))
    return items.withColumn("_item", F.unhex(F.md5("item")))


def _pieces(items: DataFrame, error_pct: int) -> DataFrame:
    """Hash of the first ``size`` characters of every piece, and the piece's place in its item."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, t in enumerate(batch["item"]):
                chars = _characters([t.as_py().encode()])
                most = len(chars) * error_pct // 100
                size = max(x for x in STARTS if x <= max(1, len(chars) // (most + 1)))
                at = np.arange(most + 1) * len(chars) // (most + 1)
                start = words.windows(words.mix(chars), size)[at].view(np.int64)
                n = len(at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(start), pa.array([size] * n, pa.int32()), pa.array(at, pa.int64()),
                     pa.array([len(chars)] * n, pa.int64()), pa.array([most] * n, pa.int64()),
                     batch["_item"].take(pa.array([k] * n, pa.int64()))],
                    names=["start", "size", "place", "length", "most", "_item"])
    return items.select("item", "_item").distinct().mapInArrow(
        cut, "start long, size int, place long, length long, most long, _item binary")


def _marks(pieces: DataFrame) -> tuple[np.ndarray, list[int]]:
    """Bitmap of the pieces' hashes modulo ``MARKS``, and the lengths hashed."""
    bit = F.col("start").bitwiseAND(MARKS - 1) + 1
    rows = pieces.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"), F.collect_set("size").alias("sizes")).collect()
    marks = np.zeros(MARKS // 8, np.uint8)
    for r in rows:
        first = (r["bucket"] - 1) * _BUCKET // 8
        marks[first:first + _BUCKET // 8] = np.frombuffer(r["bits"], np.uint8)
    return marks, sorted({x for r in rows for x in r["sizes"]})


def _hits(texts: DataFrame, marks: np.ndarray, sizes: list[int]) -> DataFrame:
    """Places (``at``) of the texts where a piece may begin, with the hash of what stands there."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, some in words.slices(t.as_py() for t in batch["plain"]):
                chars = _characters(some)
                begins = np.concatenate([np.zeros(1, np.int64), np.flatnonzero(chars == 10) + 1])
                mixed = words.mix(chars)
                for size in sizes:
                    h = words.windows(mixed, size)
                    bit = h & np.uint64(MARKS - 1)
                    at = np.flatnonzero(marks[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                    text = np.searchsorted(begins, at, "right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [batch["_text"].take(pa.array(first + text)), pa.array(h[at].view(np.int64)),
                         pa.array(at - begins[text])], names=["_text", "start", "at"])
    return texts.mapInArrow(find, "_text binary, start long, at long")


@F.arrow_udf(IntegerType())
def _distance(items: pa.Array, stretches: pa.Array, most: pa.Array) -> pa.Array:
    found = (edits(*(x.as_py() for x in row)) for row in zip(items, stretches, most))
    return pa.array([f and f[0] for f in found], pa.int32())


def _digest() -> Column:
    return F.unhex(F.md5("text"))


def _quotes(docs: DataFrame, benchmark: DataFrame, error_pct: int) -> DataFrame:
    """_text (digest of a text), item_id and distance for every item that the text quotes."""
    items = _items(benchmark)
    pieces = _pieces(items, error_pct)
    texts = docs.where("text is not null").select(_digest().alias("_text"), plain("text").alias("plain"))
    # Places less than an item's length apart are searched as one stretch.
    begin = F.col("at") - F.col("place")
    near = _hits(texts, *_marks(pieces)).join(pieces, "start").groupBy(
        "_text", "_item", "length", "most", F.floor(begin / F.col("length")).alias("_near")).agg(
        F.greatest(F.min(begin) - F.col("most"), F.lit(0)).alias("low"),
        (F.max(begin) + F.col("length") + F.col("most")).alias("high"))
    stretch = F.col("plain").substr((F.col("low") + 1).cast("int"), (F.col("high") - F.col("low")).cast("int"))
    # Equal texts give equal stretches, which are compared once; the comparisons are spread over all tasks.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stretches = texts.join(near, "_text").select("_text", "_item", "most", stretch.alias("stretch")).distinct()
    compared = stretches.join(items, "_item").repartition(parts).withColumn("distance", _distance("item", "stretch", "most"))
    return compared.groupBy("_text", "_item", "item_id").agg(F.min("distance").alias("distance")) \
                   .where("distance is not null").drop("_item")


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_pct: int = ERROR_PCT) -> DataFrame:
    """doc_id, item_id and distance (edits) for every benchmark item that a document quotes."""
    quotes = _quotes(docs, benchmark, error_pct)
    return docs.select("doc_id", _digest().alias("_text")).join(quotes, "_text").select("doc_id", "item_id", "distance")


def without_leaks(docs: DataFrame, benchmark: DataFrame, error_pct: int = ERROR_PCT) -> DataFrame:
    """The documents that quote no benchmark item, with all their columns."""
    quotes = _quotes(docs, benchmark, error_pct).select("_text").distinct()
    return docs.withColumn("_text", _digest()).join(quotes, "_text", "left_anti").select(*docs.columns)
