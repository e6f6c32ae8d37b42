"""Phrases whose words stand together more often than their counts apart explain.

Counts of phrases are the leaf totals of a suffix tree over words, cut off at a depth of ``DEPTH``.  The
tree of all texts fits no machine, so it is partitioned vertically:

1. A first scan counts every word, which is how often each one-word prefix starts a suffix.
2. Prefixes are dealt to groups of about ``budget`` suffixes.  A word too frequent for a share of a group
   is extended by its next word, and a pair of two such words by the third, so no group outgrows its memory.
3. A second scan sends the distinct suffixes of each buffer, with their counts, to the group of their prefix.
4. Each group is sorted into its own subtree, and the counts of phrases are read off its branches.

Words go by 64-bit hashes that include the language; their spelling comes back at the end, from the counts of
the first scan.  Texts are lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line ends, and pieces into words at
blanks and tabs.  Null texts are empty; null languages are ``und``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from busway.llm import words

DEPTH = 3
BUFFER = 1 << 20  # suffixes of a buffer; local numbers of words then take 21 bits
_END, _BITS = 0, 21
_PLAIN = bytes.maketrans(b".,;:!?\v\f\r" + bytes(range(65, 91)), b"\n" * 9 + bytes(range(97, 123)))
SUFFIXES = "part int, w1 binary, w2 binary, w3 binary, n binary"
PHRASES = "w1 long, w2 long, w3 long, n long"


@lru_cache(maxsize=10_000)
def _salt(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For about a megabyte of texts at a time: hash of every word, whether it ends its piece, languages, index of
    each word's language, and the pieces themselves."""
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for first, texts in words.slices(t.as_py() for t in batch.column("text")):
            cut = [t.translate(_PLAIN).split(b"\n") for t in texts]
            pieces = [p for some in cut for p in some]
            ids, starts = words.hashes(pieces)
            n = np.diff(starts)
            of = np.repeat(np.repeat(np.arange(len(texts)), [len(some) for some in cut]), n)
            ends = np.zeros(len(ids), bool)
            ends[starts[1:][n > 0] - 1] = True
            some = langs[first:first + len(texts)]
            salts = np.array([_salt(x) for x in some], np.uint64)
            yield words.mix(ids ^ salts[of]) | np.uint64(1), ends, some, of, pieces


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each slice of texts, with their counts."""
    for ids, _, langs, of, pieces in _scan(batches):
        word, at, n = np.unique(ids, return_index=True, return_counts=True)
        spelled = b" ".join(pieces).split()
        yield pa.RecordBatch.from_arrays([
            pa.array(word.view(np.int64)), pa.array([langs[k] for k in of[at]], pa.string()),
            pa.array([spelled[k].decode() for k in at], pa.string()), pa.array(n)], names=["w", "lang", "word", "f"])


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences f of every word w in each language, of (lang, text)."""
    return docs.mapInArrow(_counted, "w long, lang string, word string, f long").groupBy("w", "lang", "word").agg(
        F.sum("f").alias("f"))


def distinct_suffixes(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words (0: none) and count of every distinct suffix of two or three words; the last two ids start none."""
    known, at = np.unique(ids, return_inverse=True)
    second = np.where(ends[:-2], _END, at[1:-1] + 1)
    third = np.where(ends[:-2] | ends[1:-1], _END, at[2:] + 1)
    key = (at[:-2] + 1) << 2 * _BITS | second << _BITS | third
    key, n = np.unique(key[second != _END], return_counts=True)
    known = np.append(np.uint64(0), known)
    mask = (1 << _BITS) - 1
    return known[key >> 2 * _BITS], known[key >> _BITS & mask], known[key & mask], n.astype(np.uint32)


def groups_of(w1: np.ndarray, w2: np.ndarray, w3: np.ndarray, frequent: np.ndarray, groups: int) -> np.ndarray:
    """Group of each suffix, by the shortest prefix that does not end in a frequent word."""
    often = np.isin(w1, frequent)
    prefix = np.where(often, words.mix(w1 + w2, 1), w1)
    prefix = np.where(often & np.isin(w2, frequent), words.mix(prefix + w3, 2), prefix)
    return (words.mix(prefix, 3) % np.uint64(groups)).astype(np.int32)


def _dealt(frequent: np.ndarray, groups: int):
    """Function for mapInArrow: suffixes of each buffer, packed by group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for ids, ends, *_ in _scan(batches):
            held.append((ids, ends))
            size += len(ids)
            if size >= BUFFER:
                yield from pack(held)
                held, size = [], 0
        yield from pack(held)

    def pack(held: list) -> Iterator[pa.RecordBatch]:
        # Two empty pieces at the end, so that every word has two after it.
        ids = np.concatenate([*(i for i, _ in held), np.zeros(2, np.uint64)])
        ends = np.concatenate([*(e for _, e in held), np.ones(2, bool)])
        for k in range(0, len(ids) - 2, BUFFER):
            suffixes = distinct_suffixes(ids[k:k + BUFFER + 2], ends[k:k + BUFFER + 2])
            part = groups_of(*suffixes[:3], frequent, groups)
            order = part.argsort(kind="stable")
            part = part[order]
            cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
            if len(part):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[cuts[:-1]]), *(_binary(column[order], cuts) for column in suffixes)],
                    names=["part", "w1", "w2", "w3", "n"])

    return run


def _binary(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Consecutive slices of an array as binary values."""
    offsets = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _subtree(frequent: np.ndarray, least: int):
    """Function for applyInArrow: counts of the phrases of one group."""
    def run(table: pa.Table) -> pa.Table:
        w1, w2, w3, n = (np.frombuffer(b"".join(table.column(c).to_pylist()), t)
                         for c, t in (("w1", np.uint64), ("w2", np.uint64), ("w3", np.uint64), ("n", np.uint32)))
        order = np.lexsort((w3, w2, w1))
        w1, w2, w3, n = w1[order], w2[order], w3[order], n[order].astype(np.int64)
        pair = np.append(True, (w1[1:] != w1[:-1]) | (w2[1:] != w2[:-1]))
        pairs, triples = np.flatnonzero(pair), np.flatnonzero(pair | np.append(True, w3[1:] != w3[:-1]))
        of_pair, of_triple = np.add.reduceat(n, pairs), np.add.reduceat(n, triples)
        # The suffixes of two frequent words lie in several groups, whose counts are added up later.
        pairs, of_pair = (x[(of_pair >= least) | np.isin(w1[pairs], frequent) & np.isin(w2[pairs], frequent)]
                          for x in (pairs, of_pair))
        triples, of_triple = (x[(of_triple >= least) & (w3[triples] != _END)] for x in (triples, of_triple))
        at = np.concatenate([pairs, triples])
        third = np.concatenate([np.zeros(len(pairs), np.uint64), w3[triples]])
        return pa.table({"w1": w1[at].view(np.int64), "w2": w2[at].view(np.int64), "w3": third.view(np.int64),
                         "n": np.concatenate([of_pair, of_triple])})

    return run


def phrase_counts(docs: DataFrame, counts: DataFrame, least: int, budget: int = 1 << 20) -> DataFrame:
    """Phrases of two words (w3 = 0) and three that occur ``least`` times or more, given the ``word_counts``.

    The frequent words go to every task.  There are at most 8 for each group, and by the way words are
    distributed far fewer; with a larger ``budget`` both groups and frequent words become fewer.
    """
    total = counts.agg(F.sum("f")).first()[0] or 0
    frequent = np.array([r["w"] for r in counts.where(F.col("f") > budget // 8).select("w").toLocalIterator()],
                        np.int64).view(np.uint64)
    groups = total // budget + 1
    return (docs.mapInArrow(_dealt(frequent, groups), SUFFIXES).groupBy("part")
            .applyInArrow(_subtree(frequent, least), PHRASES)
            .groupBy("w1", "w2", "w3").agg(F.sum("n").alias("a")).where(F.col("a") >= least))


def _score(a: str, left: str, right: str) -> Column:
    """floor(1,000,000 a^2 / (left right)), exact for counts up to 10^15."""
    big = "CAST({} AS DECIMAL(15))"
    return F.expr(f"(CAST(1000000 AS DECIMAL(7)) * ({big.format(a)} * {big.format(a)})) DIV "
                  f"({big.format(left)} * {big.format(right)})")


def collocations(docs: DataFrame, least: int = 10, absorbed_pct: int = 50, budget: int = 1 << 20) -> DataFrame:
    """Phrases of two or three words: lang, phrase, count a, counts l and r of the parts at its weakest cut, words n
    of the language, and score.

    A phrase is left out if a longer one around it has at least ``absorbed_pct`` percent of its count.
    """
    d = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = word_counts(d).checkpoint()
    found = phrase_counts(d, counts, least, budget).checkpoint()
    sizes = counts.groupBy("lang").agg(F.sum("f").alias("n"))
    known = counts.where(F.col("f") >= least)
    first, second = (known.select(F.col("w").alias(f"w{k}"), F.col("word").alias(f"t{k}"), F.col("f").alias(f"f{k}"),
                                  *["lang"] * (k == 1)) for k in (1, 2))
    pairs = found.where("w3 = 0").drop("w3").join(first, "w1").join(second, "w2").checkpoint()
    tails = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("tail"),
                         F.col("t2").alias("t3"), F.col("f2").alias("f3"))
    heads = pairs.select("w1", "w2", "lang", "t1", "t2", "f1", F.col("a").alias("head"))
    triples = found.where("w3 <> 0").join(heads, ["w1", "w2"]).join(tails, ["w2", "w3"])
    weakest = F.least(F.struct(_score("a", "f1", "tail").alias("score"), F.lit(1).alias("k"), F.col("f1").alias("l"), F.col("tail").alias("r")),
                      F.struct(_score("a", "head", "f3").alias("score"), F.lit(2).alias("k"), F.col("head").alias("l"), F.col("f3").alias("r")))
    triples = triples.withColumn("cut", weakest).select(
        "lang", F.concat_ws(" ", "t1", "t2", "t3").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    long = found.where("w3 <> 0")
    around = (long.select("w1", "w2", "a").union(long.select("w2", "w3", "a")).groupBy("w1", "w2")
              .agg(F.max("a").alias("longer")))
    alone = pairs.join(around, ["w1", "w2"], "left").where(
        F.coalesce(100 * F.col("longer") < absorbed_pct * F.col("a"), F.lit(True)))
    alone = alone.select("lang", F.concat_ws(" ", "t1", "t2").alias("phrase"), "a", F.col("f1").alias("l"),
                         F.col("f2").alias("r"), _score("a", "f1", "f2").alias("score"))
    return alone.unionByName(triples).join(sizes, "lang")


def best(phrases: DataFrame, top: int) -> DataFrame:
    """The ``top`` phrases of each language by score, count and spelling, with their rank."""
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # Each part of a language is cut down first, so that no task sorts all phrases of one.
    for part in ("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))), ("lang",):
        phrases = phrases.withColumn("rank", F.row_number().over(Window.partitionBy(*part).orderBy(*order)).cast("long"))
        phrases = phrases.where(F.col("rank") <= top)
    return phrases
