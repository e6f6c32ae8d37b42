"""Byte-level BPE: texts to token ids and back, by a vocabulary given as ranks.

Within a pre-token the adjacent pair of lowest rank merges first, the leftmost of equal ones.  A
queue finds it: each rank has a bucket of positions, and a two-level bitmap marks the ranks whose
bucket holds any, so the next rank is two find-first-set steps away however long the pre-token.
Entries are not removed when a merge makes them obsolete; they are skipped when their turn comes.

Many pre-tokens share one queue, and a bucket's pairs are merged together by vector operations.
Words repeat, so each Python worker remembers the ids of those it has met, up to a fixed number.
A null text is encoded as an empty one.  Special tokens are ordinary text here.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pre-tokens that a worker remembers, and the length above which it forgets them at once.
REMEMBERED, LONG = 300_000, 48
SLICE_CHARS = 2_000_000
GAP = b"\xff"  # a byte that no UTF-8 text has


def read_ranks(path: str) -> bytes:
    """Content of a rank file (base64 token, blank, rank on each line), to be sent to the tasks."""
    with open(path, "rb") as f:
        return f.read()


class RankQueue:
    """Positions by merge rank; ``pop`` empties the bucket of the lowest rank."""

    def __init__(self):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.high = 0
        self.low: dict[int, int] = {}

    def push(self, ranks: np.ndarray, at: np.ndarray) -> None:
        """Put each position in the bucket of its rank."""
        order = ranks.argsort(kind="stable")
        ranks, at = ranks[order], at[order]
        cuts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist(), len(ranks)]
        for rank, a, b in zip(ranks[cuts[:-1]].tolist() if len(ranks) else (), cuts, cuts[1:]):
            if rank in self.buckets:
                self.buckets[rank].append(at[a:b])
            else:
                self.buckets[rank] = [at[a:b]]
                h = rank >> 8
                self.low[h] = self.low.get(h, 0) | 1 << (rank & 255)
                self.high |= 1 << h

    def pop(self) -> tuple[int, np.ndarray]:
        h = (self.high & -self.high).bit_length() - 1
        bits = self.low[h]
        rank = h << 8 | (bits & -bits).bit_length() - 1
        bits &= bits - 1
        self.low[h] = bits
        if not bits:
            self.high &= self.high - 1
        held = self.buckets.pop(rank)
        return rank, held[0] if len(held) == 1 else np.concatenate(held)


class Bpe(dict):
    """Ids, as little-endian 32-bit integers, of the pre-tokens met so far; ``encode`` adds to them."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.gap = max(ranks.values(), default=-1) + 1
        self.tokens = [b""] * self.gap
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.of_byte = np.array([ranks.get(bytes([b]), self.gap) for b in range(256)])
        self.of_byte[GAP[0]] = self.gap
        # Every way to put a token together from two others.
        pairs = sorted((ranks[t[:k]] * (self.gap + 1) + ranks[t[k:]], rank) for t, rank in ranks.items()
                       for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks)
        self.pairs, self.merged = np.array([*pairs, (1 << 62, -1)], np.int64).T.copy()
        self.find = regex.compile(SPLIT).findall

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair of tokens makes, or -1."""
        pair = left * (self.gap + 1) + right
        at = self.pairs.searchsorted(pair)
        return np.where(self.pairs[at] == pair, self.merged[at], -1)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each pre-token; gaps, which merge with nothing, keep them apart."""
        token = self.of_byte[np.frombuffer(GAP + GAP.join(pieces) + GAP, np.uint8)]
        n, queue = len(token), RankQueue()
        gaps = (token == self.gap).nonzero()[0]
        after, before, alive = np.arange(1, n + 1), np.arange(-1, n - 1), np.ones(n, bool)
        rank_at = np.append(self.rank(token[:-1], token[1:]), -1)
        at = (rank_at >= 0).nonzero()[0]
        queue.push(rank_at[at], at)
        while queue.high:
            r, at = queue.pop()
            at = at[rank_at[at] == r]
            if len(at) > 1:
                at = np.unique(at)
            elif not len(at):
                continue
            bucket, gone = at, after[at]
            overlap = gone[:-1] == at[1:]
            if overlap.any():  # of pairs that overlap, every other one merges, from the left
                k = np.arange(len(at))
                keep = (k - np.maximum.accumulate(np.where(np.append(False, overlap), 0, k))) % 2 == 0
                at, gone = at[keep], gone[keep]
            end = after[gone]
            touch = end[:-1] == at[1:]
            left = token[before[at]]
            left[1:][touch] = r
            made = np.full(len(at), r)
            new = self.rank(np.concatenate([left, made]), np.concatenate([made, token[end]]))
            first = (new >= 0) & (new <= r)
            if len(at) > 1 and first.any():
                # A pair just made comes before the rest of its pre-token, which goes back to the bucket.
                first = first[:len(at)] | first[len(at):]
                earlier, piece = np.cumsum(first) - first, gaps.searchsorted(at)
                keep = earlier == earlier[piece.searchsorted(piece)]
                queue.push(np.full(len(bucket), r), bucket)
                at, gone, end, new = at[keep], gone[keep], end[keep], new[np.append(keep, keep)]
                touch = end[:-1] == at[1:]
            before_it, after_it = new[:len(at)], new[len(at):]
            after_it[:-1][touch] = before_it[1:][touch]
            after[at], before[end], token[at] = end, at, r
            alive[gone], rank_at[gone] = False, -1
            changed = np.concatenate([before[at], at])
            rank_at[changed] = new
            some = new >= 0
            queue.push(new[some], changed[some])
        ids = token[alive]
        cuts = (ids == self.gap).nonzero()[0]
        cuts = ((cuts - np.arange(len(cuts))) * 4).tolist()
        flat = ids[ids != self.gap].astype("<u4").tobytes()
        return [flat[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text."""
        if len(self) > REMEMBERED:
            self.clear()
        seen: dict[str, str] = {}
        # Equal pre-tokens are kept as one string.
        cut = [list(map(seen.setdefault, found, found)) for found in map(self.find, texts)]
        new = [p for p in seen if p not in self]
        self.update(zip(new, self.merge([p.encode() for p in new])))
        ids = [b"".join(map(self.__getitem__, found)) for found in cut]
        for p in new:
            if len(p) > LONG:
                del self[p]
        return ids

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    some, size = [], 0
    for t in texts:
        some.append(t.as_py() or "")
        size += len(some[-1])
        if size >= SLICE_CHARS:
            yield some
            some, size = [], 0
    yield some


@lru_cache(maxsize=2)
def vocabulary(ranks: bytes) -> Bpe:
    """The vocabulary of a rank file's content, built once per Python worker."""
    return Bpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token})


def encode(text: Column | str, ranks: bytes) -> Column:
    """Binary column: the text's ids as little-endian unsigned 32-bit integers."""
    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        bpe = vocabulary(ranks)
        return pa.array((ids for some in _slices(texts) for ids in bpe.encode(some)), pa.binary())
    # Otherwise the optimizer would encode once more within every use of the ids in Python, decoding included.
    return ids.asNondeterministic()(text)


def decode(ids: Column | str, ranks: bytes) -> Column:
    """Binary column: the bytes that the ids stand for."""
    @F.arrow_udf("binary")
    def text(column: pa.Array) -> pa.Array:
        bpe = vocabulary(ranks)
        return pa.array((bpe.decode(x.as_py() or b"") for x in column), pa.binary())
    return text(ids)
