"""Passages repeated word for word, within a text or across texts, and texts without them.

A window of W words is repeated when the same words also start anywhere else; every word under a
repeated window goes, at each place.  Texts are indexed by fixed blocks of B words, B being at
most (W + 1) / 2, so that any window of W words holds a whole block.  Every run of B words of
every text probes that index.  Around each hit the windows of W words that contain it are
compared in turn, which extends the hits to the repeats' full length.

Texts are handled in chunks.  A chunk sends each distinct hash once, packed by range of hash, so a
passage that a third of all texts share weighs no more than any other.  Hash ranges and chunks are
sized by the bytes of the texts, and no task holds more than one of each at a time.

Null and empty texts have no words and stay as they are.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from busway.llm import words

WINDOW = 35
CHUNK_BYTES = 16 << 20
RANGE_BYTES = 128 << 20
_MARKS = 1 << 22
_WORDS = re.compile(rb"[ \t-\r]*[^ \t-\r]+")  # with the white space before them


def _rows(ddl_names: list[str], columns: list[pa.Array]) -> pa.Table:
    return pa.Table.from_arrays(columns, names=ddl_names)


def _by_range(chunk: int, names: list[str], packed: list[list[np.ndarray]]) -> pa.Table:
    """One row for each range that the chunk has hashes in, the first of ``packed`` holding them all."""
    filled = [k for k, x in enumerate(packed[0]) if len(x)]
    return _rows(["_chunk", "_range", *names], [
        pa.array([chunk] * len(filled), pa.int32()), pa.array(filled, pa.int32()),
        *[_binary([x[k] for k in filled]) for x in packed]])


class Chunk:
    """Word hashes of a chunk's texts."""

    def __init__(self, table: pa.Table):
        parts, counts = [], [np.zeros(1, np.int64)]
        for _, some in words.slices(x.as_py() for x in table["text"]):
            h, first = words.hashes(some)
            parts.append(h)
            counts.append(np.diff(first))
        self.words = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
        self.first = np.cumsum(np.concatenate(counts))
        self.place = np.arange(len(self.words)) - np.repeat(self.first[:-1], np.diff(self.first))
        self.left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.words))

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of ``size`` words within one text, and where it starts."""
        at = np.flatnonzero(self.left >= size)
        return words.windows(self.words, size)[at], at


def _range(h: np.ndarray, ranges: int) -> np.ndarray:
    return ((h >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _packed(h: np.ndarray, ranges: int) -> list[np.ndarray]:
    """Sorted hashes cut by range."""
    return np.split(h, np.searchsorted(_range(h, ranges), np.arange(1, ranges)))


def _binary(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([a.tobytes() for a in arrays], pa.binary())


class Known:
    """Sorted distinct hashes, with a table of marks that rules most others out before any search."""

    def __init__(self, known: np.ndarray):
        self.known, self.marks = known, np.zeros(_MARKS, bool)
        self.marks[known % _MARKS] = True

    def place(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indices of the hashes that are known, and their places among the known ones."""
        some = np.flatnonzero(self.marks[h & h.dtype.type(_MARKS - 1)])
        at = np.searchsorted(self.known, h[some])
        at[at == len(self.known)] = 0
        same = self.known[at] == h[some] if len(some) else np.zeros(0, bool)
        return some[same], at[same]


def _among(h: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which hashes are among the known, sorted ones."""
    out = np.zeros(len(h), bool)
    out[Known(known).place(h)[0]] = True
    return out


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for x in column), kind)


def without_repeats(docs: DataFrame, window: int = WINDOW, one_stays: bool = False) -> DataFrame:
    """Add n_words, n_removed and kept_text, the words that no repeated window covers, joined by blanks.

    With ``one_stays``, the first place of each repeated window stays (by chunk, then by text), with all
    its words, and the kept words keep the white space before them.
    """
    spark, block = docs.sparkSession, (window + 1) // 2
    docs = docs.drop("n_words", "n_removed", "kept_text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunks, ranges = max(2 * parts, size // CHUNK_BYTES), max(parts, size // RANGE_BYTES)
    # One shuffle of the texts serves all three passes below.
    chunked = docs.withColumn("_chunk", F.pmod(F.xxhash64("text", *[c for c in docs.columns if c == "doc_id"]),
                                               F.lit(chunks)).cast("int")).repartition("_chunk")

    def probe(table: pa.Table) -> pa.Table:
        c = Chunk(table)
        h, at = c.runs(block)
        blocks = np.unique(h[c.place[at] % block == 0])
        return _by_range(table["_chunk"][0].as_py(), ["runs", "blocks"], [
            [x.astype(np.uint32) for x in _packed(values, ranges)] for values in (np.unique(h), blocks)])

    def hits(table: pa.Table) -> pa.Table:
        """For each chunk, the runs that are blocks of another chunk.  The range stands for a hash's upper half."""
        blocks = [np.unique(np.frombuffer(x.as_py(), np.uint32)) for x in table["blocks"]]
        known, count = np.unique(np.concatenate(blocks), return_counts=True)
        known, out = Known(known), []
        for x, own in zip(table["runs"], blocks):
            h = np.frombuffer(x.as_py(), np.uint32)
            which, at = known.place(h)
            h = h[which]
            h = h[count[at] > np.isin(h, own)]
            out.append(h.astype(np.uint64) | np.uint64(table["_range"][0].as_py()) << np.uint64(32))
        return _rows(["_chunk", "hits"], [table["_chunk"].combine_chunks(), _binary(out)])

    def extend(table: pa.Table, found: pa.Table) -> pa.Table:
        """Hashes of the whole windows around hits; one that occurs twice in the chunk is sent twice."""
        if not len(table):
            return _rows(["_chunk", "_range", "windows"], [pa.array([], pa.int32()), pa.array([], pa.int32()), _binary([])])
        c = Chunk(table)
        h, at = c.runs(block)
        short = _range(h, ranges).astype(np.uint64) << np.uint64(32) | h & np.uint64(0xFFFFFFFF)
        hit = _among(short, np.unique(_joined(found["hits"], np.uint64)))
        value, count = np.unique(h, return_counts=True)
        twice = value[count > 1]
        hit |= _among(h, twice[np.isin(twice, h[c.place[at] % block == 0])])
        # Windows that contain a hit start at most window - block words before it.
        near = np.zeros(len(c.words) + 1, np.int64)
        np.add.at(near, np.maximum(at[hit] - (window - block), 0), 1)
        np.add.at(near, at[hit] + 1, -1)
        w, start = c.runs(window)
        value, count = np.unique(w[np.cumsum(near)[start] > 0], return_counts=True)
        return _by_range(table["_chunk"][0].as_py(), ["windows"], [_packed(np.repeat(value, np.minimum(count, 2)), ranges)])

    def shared(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(x.as_py(), np.uint64) for x in table["windows"]]
        value, count = np.unique(np.concatenate(sent), return_counts=True)
        twice = Known(value[count > 1])
        if not one_stays:
            return _rows(["_chunk", "repeated"], [table["_chunk"].combine_chunks(),
                                                  _binary([x[twice.place(x)[0]] for x in sent])])
        # The lowest chunk that has a window is where it stays, so that one text keeps a passage whole.
        seen, again, first = np.zeros(len(twice.known), bool), [None] * len(sent), [None] * len(sent)
        for k in np.argsort(table["_chunk"].to_numpy()):
            which, at = twice.place(sent[k])
            again[k], first[k] = sent[k][which[seen[at]]], sent[k][which[~seen[at]]]
            seen[at] = True
        return _rows(["_chunk", "repeated", "stays"], [table["_chunk"].combine_chunks(), _binary(again), _binary(first)])

    kept_schema = StructType(docs.schema.fields + StructType.fromDDL("n_words long, n_removed long, kept_text string").fields)

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        table_kept = table.drop_columns(["_chunk"])
        c = Chunk(table)
        w, start = c.runs(window)

        def covered(start: np.ndarray) -> np.ndarray:
            cover = np.zeros(len(c.words) + 1, np.int64)
            np.add.at(cover, start, 1)
            np.add.at(cover, start + window, -1)
            return np.cumsum(cover)[:-1] > 0

        again = _among(w, np.unique(_joined(found["repeated"], np.uint64)))
        if one_stays:
            mine = np.flatnonzero(_among(w, np.unique(_joined(found["stays"], np.uint64))))
            first = mine[np.unique(w[mine], return_index=True)[1]]
            again[mine] = True
            again[first] = False
            gone = covered(start[again]) & ~covered(start[first])
        else:
            gone = covered(start[again])
        removed, kept = [], []
        for k, t in enumerate(table["text"]):
            own = gone[c.first[k]:c.first[k + 1]]
            text = (t.as_py() or "").encode()
            removed.append(int(own.sum()))
            if one_stays:
                kept.append(b"".join([x for x, g in zip(_WORDS.findall(text), own.tolist()) if not g] if removed[-1] else [text]).decode())
                continue
            split = text.split()
            kept.append(b" ".join(split if not removed[-1] else [x for x, g in zip(split, own.tolist()) if not g]).decode())
        return (table_kept.append_column("n_words", pa.array(np.diff(c.first), pa.int64()))
                .append_column("n_removed", pa.array(removed, pa.int64())).append_column("kept_text", pa.array(kept, pa.string())))

    by_chunk = chunked.groupBy("_chunk")
    found = by_chunk.applyInArrow(probe, "_chunk int, _range int, runs binary, blocks binary") \
                    .groupBy("_range").applyInArrow(hits, "_chunk int, hits binary")
    repeated = by_chunk.cogroup(found.groupBy("_chunk")).applyInArrow(extend, "_chunk int, _range int, windows binary") \
                       .groupBy("_range").applyInArrow(shared, "_chunk int, repeated binary" + ", stays binary" * one_stays)
    return by_chunk.cogroup(repeated.groupBy("_chunk")).applyInArrow(cut, kept_schema)


def cut_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents with repeated passages cut out of their text, but for one copy of each; the rest stays as it was."""
    d = without_repeats(docs.select(F.struct("*").alias("_row"), "text", F.xxhash64(*docs.columns).alias("doc_id")), window,
                        one_stays=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("_row.text"))
    return d.select(*[text.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns])
