"""Token ids in word-aligned files: texts in, documents' ids out.

Ids are packed Simple-8b style: each 64-bit word has a 4-bit selector and 60 bits that hold as
many ids as fit at the selector's width.  An id over 60 bits takes an escape word and a raw word.
Ids are packed in blocks, whose first words are listed, so blocks can be read alone and all at
once with vector operations.

A file is a Parquet table of pages.  A page holds some consecutive documents: their ids and
lengths, the packed words, and the word offset of each block.  Pages are in ascending order of
document id, null ids first; ``part`` and ``page`` give the order, and ``before`` the ids of the
earlier pages of the part.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from busway.functions.joins import bounded_broadcast
from busway.llm.words import slices

BLOCK = 256
PAGE_IDS = 1 << 18
REMEMBERED = 800_000
SLICE_BYTES = 4 << 20
ESCAPE = 15
# Bits per id of each selector; a word holds 60 // bits ids.
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
COUNTS = 60 // WIDTHS
_ALNUM = np.array([chr(k).isalnum() and k < 128 for k in range(256)])
PAGE_DDL = ("part int, page int, before bigint, doc_ids array<bigint>, lengths array<bigint>, n_ids bigint, words binary, "
            "blocks binary")


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit words for the ids, and the word at which each block of ids starts."""
    n = len(ids)
    ids = ids.astype(np.uint64)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint32)
    # The narrowest selector for each id, in rows of a block; what pads the last row fits none.
    least = np.full(-(-n // BLOCK) * BLOCK, ESCAPE + 1, np.uint8)
    least[:n] = np.searchsorted(np.uint64(1) << WIDTHS.astype(np.uint64), ids, side="right")
    least = least.reshape(-1, BLOCK)
    choice = np.full(least.shape, ESCAPE, np.uint8)
    # Narrow selectors hold more ids, so they are tried last and overwrite wider ones.
    for s in range(len(WIDTHS) - 1, -1, -1):
        fits, length = least <= s, 1
        while length < COUNTS[s]:  # runs of twice the length, until they are as long as the word holds
            more = min(length, COUNTS[s] - length)
            fits = fits[:, :-more] & fits[:, more:]
            length += more
        np.copyto(choice[:, :fits.shape[1]], s, where=fits)
    choice = choice.ravel()[:n]
    step = np.append(COUNTS, [0, 1])[choice]
    heads, now = [], np.arange(0, n, BLOCK)
    while len(now):  # all blocks advance together, a word at a time
        heads.append(now)
        now = now + step[now]
        now = now[(now < n) & (now % BLOCK != 0)]
    head = np.sort(np.concatenate(heads))
    chosen = choice[head]
    place = np.cumsum(1 + (chosen == ESCAPE)) - 1 - (chosen == ESCAPE)
    words = np.zeros(place[-1] + 1 + (chosen[-1] == ESCAPE), np.uint64)
    words[place] = chosen.astype(np.uint64) << np.uint64(60)
    words[place[chosen == ESCAPE] + 1] = ids[head[chosen == ESCAPE]]
    for s in np.unique(chosen[chosen != ESCAPE]):
        mine = chosen == s
        for j in range(COUNTS[s]):
            words[place[mine]] |= ids[head[mine] + j] << np.uint64(j * WIDTHS[s])
    return words, place[head % BLOCK == 0].astype(np.uint32)


def unpack(words: np.ndarray, blocks: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids packed in whole blocks."""
    out = np.zeros(n, np.uint64)
    if not n:
        return out
    selector = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    marks = np.flatnonzero(selector == ESCAPE)
    if len(marks):  # a raw word may look like an escape: walk those runs in order
        last = -2
        for m in marks.tolist():
            if last != m - 1:
                raw[m + 1] = True
                last = m
        selector[raw] = 14
    count = np.append(COUNTS, [0, 1])[selector]
    first = np.cumsum(count) - count
    for s in np.unique(selector[~raw]):
        mine = np.flatnonzero((selector == s) & ~raw)
        if s == ESCAPE:
            out[first[mine]] = words[mine + 1]
            continue
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for j in range(COUNTS[s]):
            out[first[mine] + j] = words[mine] >> np.uint64(j * WIDTHS[s]) & mask
    return out


class WordIds(dict):
    """Ids of words, as little-endian 32-bit integers, by a tokenizer that drops white space."""

    def __init__(self, spec: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_str(spec)
        # Plain words need no more than the model: they are encoded as one text, and cut again where
        # a token ends a word.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ends = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        for token, k in self.tokenizer.get_vocab().items():
            self.ends[k] = token.endswith("</w>")

    def learn(self, words: list[str]) -> None:
        """Have ids for all these words, which start with a blank unless they are marks (see ``cut``)."""
        if len(self) + len(words) > REMEMBERED:
            self.clear()
        new, plain, cased = [], {}, []
        for w in words:
            if w not in self:
                low = w.lower()
                if not low[1:].isalpha() or not low.isascii() and max(low) >= "\u0180":
                    new.append(w)
                    continue
                if low not in self:
                    plain[low] = None
                if low != w:
                    cased.append(w)
        if plain:
            ids = np.array(self.plain.encode_batch_fast(["".join(plain)], add_special_tokens=False)[0].ids, "<u4")
            cuts = ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()
            flat = ids.tobytes()
            self.update(zip(plain, map(flat.__getitem__, map(slice, [0, *cuts], cuts))))
        for w in cased:
            self[w] = self[w.lower()]
        for k in range(0, len(new), 20_000):
            some = new[k:k + 20_000]
            for w, e in zip(some, self.tokenizer.encode_batch_fast([w.removeprefix(" ") for w in some], add_special_tokens=False)):
                self[w] = np.array(e.ids, "<u4").tobytes()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids before each text (one more entry than texts)."""
        words, first = cut(texts)
        words = words.dictionary_encode()  # each different word is looked up once
        different, word = words.dictionary.to_pylist(), words.indices.to_numpy()
        self.learn(different)
        known = [self[w] for w in different]
        size = np.fromiter(map(len, known), np.int64, len(known)) // 4
        start, n = (np.cumsum(size) - size)[word], size[word]
        before = np.append(0, np.cumsum(n))
        at = np.repeat(start - before[:-1], n) + np.arange(before[-1])
        return np.frombuffer(b"".join(known), "<u4")[at], before[first]


def cut(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Words of UTF-8 texts, each with the blank or line feed before it as a blank, and the number of words before each text.

    A full stop or comma that ends a word after an ASCII letter or digit is a word of its own, without a blank.
    """
    data = (b" " + b" ".join(texts)).replace(b"\n", b" ")
    char = np.frombuffer(data, np.uint8)
    starts = char == 32
    ends = np.append(starts[1:], True)
    marks = np.flatnonzero(((char == 46) | (char == 44)) & ends)
    starts[marks[_ALNUM[char[marks - 1]]]] = True
    starts = np.flatnonzero(starts)
    words = pa.Array.from_buffers(pa.string(), len(starts), [
        None, pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(data)])
    return words, np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))


@lru_cache(maxsize=2)
def word_ids(spec: str) -> WordIds:
    return WordIds(spec)


def _pages(batches: Iterator[pa.RecordBatch], spec: str, end_id: int) -> Iterator[pa.RecordBatch]:
    known, part, page = word_ids(spec), TaskContext.get().partitionId(), 0
    docs: list[int | None] = []
    ids: list[np.ndarray] = []
    held = before = 0

    def flush() -> pa.RecordBatch:
        lengths = [len(x) + 1 for x in ids]
        flat = np.insert(np.concatenate(ids), np.cumsum([len(x) for x in ids]), end_id)
        words, blocks = pack(flat)
        row = [part, page, before, docs, lengths, len(flat), words.tobytes(), blocks.tobytes()]
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)],
                                          names=[c.split()[0] for c in PAGE_DDL.split(", ")])

    for batch in batches:
        doc_ids = batch["doc_id"].to_pylist()
        # White space separates tokens, so the words can be encoded one by one.
        for first, texts in slices((t.as_py() for t in batch["text"]), SLICE_BYTES):
            flat, cuts = known.encode(texts)
            for k in range(len(texts)):
                docs.append(doc_ids[first + k])
                ids.append(flat[cuts[k]:cuts[k + 1]])
                held += len(ids[-1]) + 1
                if held >= PAGE_IDS:
                    yield flush()
                    docs, ids, held, page, before = [], [], 0, page + 1, before + held
    if docs:
        yield flush()


def write(docs: DataFrame, spec: str, path: str, end_id: int = 1) -> None:
    """Encode doc_id and text with the tokenizer described by ``spec`` (its JSON) and write the file.

    ``end_id`` follows each document.  Equal ids are ordered and spread by text.
    """
    order = ["doc_id", "_th"]
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("_th")).repartitionByRange(*order)
    (rows.sortWithinPartitions(*order).drop("_th")
         .mapInArrow(lambda it: _pages(it, spec, end_id), PAGE_DDL).write.parquet(path))


def read(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (little-endian, 32 bits)."""
    pages = spark.read.schema(PAGE_DDL).parquet(path)
    # A running sum over the parts, of which there are as many as files; within one the pages know their place.
    parts = pages.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = bounded_broadcast(parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier")))

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(len(batch)):
                row = {c: batch[c][r].as_py() for c in batch.schema.names}
                ids = unpack(np.frombuffer(row["words"], np.uint64), np.frombuffer(row["blocks"], np.uint32), row["n_ids"])
                flat, n = ids.astype("<u4"), np.array(row["lengths"], np.int64)
                offsets = np.append(0, np.cumsum(n))
                data = pa.Array.from_buffers(pa.binary(), len(n), [
                    None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(flat)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + offsets[:-1]), pa.array(n), data],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return pages.join(parts, "part").select((F.col("earlier") + F.col("before")).alias("start"), "doc_ids", "lengths", "n_ids", "words", "blocks") \
                .mapInArrow(unpacked, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
