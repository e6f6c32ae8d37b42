"""Texts whose word shingles overlap by a given share, linked exactly, without comparing all pairs.

Sets of shingles are grouped in bands of size.  Within a band the universe of shingles is cut into
H + 1 + L segments, H being the most elements in which two linked sets of these sizes can differ.  So
few differences cannot touch every segment: linked sets agree in more than L of them, and a hash of
each segment's subset finds the pair even if a set leaves out L segments of its choice.

Each set leaves out the segments whose subset many sets are likely to have, being empty or made of
frequent shingles.  L grows with the set, as does the number of such segments; otherwise long texts
that have nothing in common would meet in them, all with all.

A few segments are also indexed with every single element left out.  A set that looks there too
meets sets that differ by one element, so that segment bears two differences instead of one, and
the set need not look in one other segment.  It leaves out more of the costliest segments this way,
as long as looking at neighbours elsewhere is cheaper.

Candidates are verified on the whole sets.  First each hash links its sets to one of them only.
What is then still apart, though it shares a hash, is compared pair by pair, so that no link
between components is lost while a large group of copies costs no more than its size.  Pairs whose
sets must differ too much, by the parities of how many shingles fall in each of some bins, never
leave that comparison.
Equal sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from busway.llm import words
from busway.llm.components import components

SHINGLE = 4
PERCENT = 85
SPARE = 3  # segments indexed with one element left out
LEFT_OUT = 8  # a set leaves out one segment for every so many elements in which linked sets can differ
GROWTH = 1.3
CENTRES = 2
PER_BIN = 8  # shingles to a bin of the counts that are compared
LEAST_BINS = 64
BINS = 1024  # linked sets differ in fewer than there are, unless they have over 6000 shingles
PARITIES = [f"p{k}" for k in range(BINS // 64)]  # of the counts in these bins, 64 to a number
BROADCAST_ROWS = 500_000
BUFFER_BYTES = 1 << 20
PARTS = 8
RANGE_BYTES = 16 << 20  # of text; its hashes take about four times as much


def sets_of(texts: list[bytes], shingle: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: hash, text and how many of the texts have it, in order of hash.

    Shorter texts count whole as one shingle; texts without words have none.
    """
    h, first = words.hashes(texts, lower=True)
    n = np.diff(first)
    left = np.repeat(first[1:], n) - np.arange(len(h))
    at = np.flatnonzero(left >= shingle)
    value, text = words.windows(h, shingle)[at], np.repeat(np.arange(len(texts)), n)[at]
    for size in range(1, shingle):
        short = np.flatnonzero(n == size)
        if len(short):
            value = np.concatenate([value, words.windows(h, size)[first[short]]])
            text = np.concatenate([text, short])
    order = np.lexsort((text, value)) if len(value) and (n < shingle).any() else np.argsort(value, kind="stable")
    value, text = value[order], text[order]
    new = np.append(True, (value[1:] != value[:-1]) | (text[1:] != text[:-1]))[:len(value)]
    value, text = value[new], text[new]
    head = np.flatnonzero(np.append(True, value[1:] != value[:-1])[:len(value)])
    return value, text, np.repeat(np.diff(np.append(head, len(value))), np.diff(np.append(head, len(value))))


def summed(values: np.ndarray, to: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros(n, np.uint64)
    np.add.at(out, to, values)
    return out


def nodes_of(value: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each text's set and a hash of the whole set, which names its node."""
    size = np.bincount(text, minlength=n)
    return size, words.mix(summed(words.mix(value, 1), text, n) + size.astype(np.uint64)).astype(np.int64)


def bands(percent: int, largest: int) -> list[tuple[int, int]]:
    """Largest size in each band, and the most elements in which a set of it and a linked, larger one differ."""
    out, top = [], 0
    while top < largest:
        top = max(top + 1, int(top * GROWTH), 5)
        larger = top * 100 // percent
        out.append((top, (100 - percent) * (top + larger) // (100 + percent)))
    return out


def signatures(texts: list[bytes], percent: int = PERCENT, shingle: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, node, whether the set looks for partners there) for the distinct sets of the texts."""
    value, text, df = sets_of(texts, shingle)
    size, node = nodes_of(value, text, len(texts))
    _, sole = np.unique(node, return_index=True)
    own = np.zeros(len(texts), bool)
    own[sole] = True
    own &= size > 0
    table = bands(percent, int(size.max(initial=0)))
    top = np.array([t for t, _ in table] or [0])
    most = np.array([h for _, h in table] or [0])
    home = np.searchsorted(top, size)
    out = []
    for below in range(len(table)):
        # A set also joins each lower band that may hold smaller partners.
        band = home - below
        part = own & (band >= 0) & (top[np.maximum(band, 0)] * 100 >= size * percent)
        part &= most[np.maximum(band, 0)] > 0  # sets that may not differ are one node already
        if not part.any():
            break
        docs = np.flatnonzero(part)
        left_out = most[band[docs]] // LEFT_OUT
        segments = most[band[docs]] + 1 + left_out
        spare = np.minimum(SPARE, segments // 2)
        offset = np.cumsum(segments) - segments
        index = np.full(len(texts), -1)
        index[docs] = np.arange(len(docs))
        mine = index[text] >= 0
        e, d, f = value[mine], index[text[mine]], df[mine]
        segment = ((e >> np.uint64(32)) * segments[d].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        at, total = offset[d] + segment, int(segments.sum())
        parts = words.mix(e, 2)
        subset = summed(parts, at, total)
        doc = np.repeat(np.arange(len(docs)), segments)
        number = np.arange(total) - offset[doc]
        salt = words.mix((band[docs][doc] * 1_000_003 + number).astype(np.uint64), 3)
        # A subset is about as frequent as its rarest shingle; an empty one is had by all.
        cost = np.full(total, len(texts) + 1)
        np.minimum.at(cost, at, f)
        double = number < spare[doc]
        # With one element less, it is about as frequent as the next rarest.
        less = double[at]
        order = np.lexsort((f[less], at[less]))
        seg, freq = at[less][order], f[less][order]
        second = np.append(False, seg[1:] == seg[:-1])[:len(seg)]
        second &= ~np.append(False, second[:-1])[:len(seg)]
        wider = np.full(total, len(texts) + 1)
        wider[seg[second]] = freq[second]
        # Beyond those always left out, the k-th costliest segment is if the k-th cheapest neighbourhood costs less.
        # Of equally costly subsets, larger ones are likely to be rarer.
        elements = np.bincount(at, minlength=total)
        costs = np.zeros((2, len(docs), SPARE), np.int64)
        costs[1] = len(texts) + 2
        rank = np.empty(total, np.int64)
        for side, (mine, by, then) in enumerate(((~double, -cost, elements), (double, wider, -elements))):
            k = np.flatnonzero(mine)
            k = k[np.lexsort((then[k], by[k], doc[k]))]
            head = np.flatnonzero(np.append(True, doc[k][1:] != doc[k][:-1])[:len(k)])
            rank[k] = np.arange(len(k)) - np.repeat(head, np.diff(np.append(head, len(k))))
            if side == 0:
                rank[k] -= left_out[doc[k]]
            k = k[(rank[k] >= 0) & (rank[k] < SPARE)]
            costs[side, doc[k], rank[k]] = np.abs(by[k])
        trade = np.append(costs[0] > costs[1], np.zeros((len(docs), 1), bool), axis=1)[doc, np.clip(rank, 0, SPARE)]
        trade |= rank < 0
        name = node[docs]
        out.append((words.mix(subset + salt, 4), name[doc], double | ~trade))
        # Neighbourhoods have hashes of their own, where whole subsets meet those with one element less.
        out.append((words.mix(subset + salt, 5)[double], name[doc[double]], trade[double]))
        out.append((words.mix(subset[at] - parts + salt[at], 5)[less], name[d[less]], trade[at][less]))
    if not out:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool)
    return tuple(np.concatenate(x) for x in zip(*out))


def met(key: np.ndarray, name: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes that at least two nodes share, one of which looks for partners, as the lowest bit of its name tells."""
    order = np.argsort(key, kind="stable")
    key = key[order]
    common = np.append(key[1:] == key[:-1], False)[:len(key)]
    common[1:] |= common[:-1].copy()
    key, name = key[common], name[order][common]
    order = np.lexsort((-(name & 1), name & ~1, key))
    key, name = key[order], name[order]
    new = np.append(True, (key[1:] != key[:-1]) | (name[1:] & ~1 != name[:-1] & ~1))[:len(key)]
    key, name = key[new], name[new]
    head = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    length = np.diff(np.append(head, len(key)))
    useful = (length > 1) & (np.add.reduceat(name & 1, head) > 0) if len(head) else np.zeros(0, bool)
    keep = np.repeat(useful, length)
    return key[keep], name[keep]


def _nodes(shingle: int):
    """Size and node of each text's set, how many of its shingles fall in each of some bins, and parities of such counts.

    A set has about a bin for every ``PER_BIN`` shingles, so that bins tell long texts apart as well as short ones.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, some in words.slices(x.as_py() for x in batch["text"]):
                value, text, _ = sets_of(some, shingle)
                size, node = nodes_of(value, text, len(some))
                odd = np.zeros(len(some) * len(PARITIES), np.uint64)
                np.bitwise_xor.at(odd, text * len(PARITIES) + (value % BINS >> np.uint64(6)).astype(np.int64),
                                  np.uint64(1) << (value & np.uint64(63)))
                odd = odd.view(np.int64).reshape(-1, len(PARITIES))
                width = 1 << np.ceil(np.log2(np.maximum(size / PER_BIN, LEAST_BINS))).astype(np.int64)
                ends = np.cumsum(width)
                at = (ends - width)[text] + (value & (width[text] - 1).astype(np.uint64)).astype(np.int64)
                bins = np.split(np.minimum(np.bincount(at, minlength=ends[-1]), 255).astype(np.uint8), ends[:-1])
                own = batch.slice(first, len(some))
                yield pa.RecordBatch.from_arrays(
                    [own["doc_id"], own["_th"], pa.array(size), pa.array(node, mask=size == 0),
                     pa.array([x.tobytes() for x in bins], pa.binary()), *[pa.array(x) for x in odd.T.copy()]],
                    names=["doc_id", "_th", "n_shingles", "node", "bins", *PARITIES])
    return measure


def _sets(shingle: int):
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.sort(sets_of([(t.as_py() or "").encode()], shingle)[0]).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(sets, pa.binary())], names=["node", "shingles"])
    return collect


def _possible(percent: int):
    """Pairs whose bins don't rule them out: sets differ in at least as many elements as their bins do."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (batch[c].to_pylist() for c in "xy")
            apart = np.zeros(len(x), np.int64)
            widths = np.array([(len(a), len(b)) for a, b in zip(x, y)]).reshape(-1, 2)
            for pair in np.unique(widths, axis=0):
                rows = np.flatnonzero((widths == pair).all(1))
                # The wider bins are added up to as many as the other set has.
                a, b = (np.frombuffer(b"".join([side[k] for k in rows]), np.uint8).reshape(len(rows), -1, pair.min()).sum(1, dtype=np.int64)
                        for side in (x, y))
                apart[rows] = np.abs(a - b).sum(1)
            keep = apart * (100 + percent) <= (100 - percent) * (batch["na"].to_numpy() + batch["nb"].to_numpy())
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(keep))
    return check


def _linked(percent: int):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return check


def _row_key():
    """A key that rows share only if they are the same document, never null."""
    return F.xxhash64("doc_id", "text")


def groups(docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """For every document: doc_id, _th (row key), n_shingles, component_id and first_key.

    Texts are linked when at least ``percent`` of their shingles of ``shingle`` words are common.
    ``component_id`` is the smallest doc_id that links reach; ``first_key`` the row key of the
    group's first document.  Documents without words are groups of their own.  Null ids take part,
    but name a group only if all its ids are null.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", _row_key().alias("_th"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    base = docs.mapInArrow(_nodes(shingle), f"doc_id {kind}, _th bigint, n_shingles bigint, node bigint, bins binary, "
                           + ", ".join(f"{p} bigint" for p in PARITIES)).checkpoint()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // RANGE_BYTES)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, some in words.slices((x.as_py() for x in batch["text"]), BUFFER_BYTES):
                key, node, looks = signatures(some, percent, shingle)
                order = np.argsort(key)
                key, node, looks = key[order], node[order], looks[order]
                cuts = np.searchsorted((key >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), np.arange(1, ranges))
                # The lowest bit of a node's name gives way to the flag.
                name = (node & ~1) | looks
                filled = np.flatnonzero(np.diff(np.concatenate([[0], cuts, [len(key)]])))
                packed = [[part[k].tobytes() for k in filled]
                          for part in (np.split(key.astype(np.uint32), cuts), np.split(name, cuts))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(filled, pa.int32()), *[pa.array(x, pa.binary()) for x in packed]],
                    names=["_range", "keys", "names"])

    def meet(table: pa.Table) -> pa.Table:
        """Hashes that at least two nodes share, one of which looks for partners."""
        keys, names = ([np.frombuffer(x.as_buffer(), kind) for x in table[c]] for c, kind in (("keys", np.uint32), ("names", np.int64)))
        found = []
        for part in range(PARTS):  # by the hash's highest bits, so that only a part is copied and sorted at a time
            mine = [np.flatnonzero(k >> np.uint32(32 - PARTS.bit_length() + 1) == part) for k in keys]
            found.append(met(*(np.concatenate([x[m] for x, m in zip(side, mine)]) for side in (keys, names))))
        key, name = (np.concatenate(x) for x in zip(*found))
        full = key.astype(np.int64) | table["_range"][0].as_py() << 32
        return pa.Table.from_arrays([pa.array(full, pa.int64()), pa.array(name & ~1, pa.int64()),
                                     pa.array((name & 1).astype(bool))], names=["hash", "node", "looks"])

    shared = (docs.select("text").mapInArrow(pack, "_range int, keys binary, names binary").groupBy("_range")
              .applyInArrow(meet, "hash bigint, node bigint, looks boolean").checkpoint())
    even = F.col("node").bitwiseAND(F.lit(-2))
    nodes = base.where("node IS NOT NULL").groupBy(even.alias("node")).agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("last"), "doc_id", "_th", F.col("n_shingles").alias("n"), "bins", *PARITIES)).alias("first")).checkpoint()

    def verified(pairs: DataFrame) -> DataFrame:
        """Those of the pairs (a, b) that are linked."""
        near = pairs.distinct()
        for c, x in ("a", "x"), ("b", "y"):
            near = near.join(nodes.select(F.col("node").alias(c), F.col("first.n").alias(f"n{c}"), F.col("first.bins").alias(x)), c)
        near = near.where(100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))
        near = near.select("na", "nb", "a", "b", "x", "y").mapInArrow(_possible(percent), "a bigint, b bigint").checkpoint()
        wanted = near.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node").select("node", "first._th")
        wanted = wanted.checkpoint()
        if wanted.count() <= BROADCAST_ROWS:  # two numbers a row; beyond that the texts are shuffled
            wanted = F.broadcast(wanted)
        sets = docs.join(wanted, "_th").dropDuplicates(["_th"]).select("node", "text").mapInArrow(_sets(shingle), "node bigint, shingles binary")
        for c, x in ("a", "x"), ("b", "y"):
            near = near.join(sets.select(F.col("node").alias(c), F.col("shingles").alias(x)), c)
        return near.select("a", "b", "x", "y").mapInArrow(_linked(percent), "a bigint, b bigint").checkpoint()

    def ordered(a: str, b: str) -> list:
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    # Stars around a few centres under each hash join most of what belongs together.
    centres = shared.where("looks").groupBy("hash").agg(
        *[F.min(F.struct(F.xxhash64("node", F.lit(k)), "node")).alias(f"c{k}") for k in range(CENTRES)])
    centres = centres.select("hash", F.explode(F.array_distinct(F.array(*[f"c{k}.node" for k in range(CENTRES)]))).alias("c"))
    measures = nodes.select("node", "first.n", *[f"first.{p}" for p in PARITIES])
    # Every bin of different parity takes an element that only one of the two sets has.
    odd = " + ".join(f"bit_count({p} ^ o{p})" for p in PARITIES)
    near = f"{100 + percent} * ({odd}) <= {100 - percent} * (n + on)"
    centres = centres.join(measures.toDF("c", "on", *[f"o{p}" for p in PARITIES]), "c")
    links = verified(shared.join(measures, "node").join(centres, "hash").where(f"node != c AND {near}").select(*ordered("node", "c")))
    group = components(links).checkpoint()

    # Then every pair that is still apart.  The component with most nodes under a hash is not paired with itself.
    apart = shared.join(group, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = apart.groupBy("hash").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi")
    apart = apart.join(mixed.select("hash"), "hash", "left_semi").join(measures, "node").checkpoint()
    most = apart.groupBy("hash", "component").agg(F.count("*").alias("k")).groupBy("hash").agg(
        F.max(F.struct("k", "component")).alias("m"))
    few = apart.join(most, "hash").where("component != m.component").select(
        "hash", F.col("node").alias("other"), F.col("component").alias("oc"), F.col("looks").alias("ol"),
        F.col("n").alias("on"), *[F.col(p).alias(f"o{p}") for p in PARITIES])
    rest = verified(apart.join(few, "hash").where(f"component != oc AND (looks OR ol) AND {near}").select(*ordered("node", "other")))
    if not rest.isEmpty():
        group = components(links.union(rest)).checkpoint()
    named = nodes.withColumn("first", F.col("first").dropFields("n", "bins", *PARITIES)).join(group, "node", "left").select("node", "first", F.coalesce("component", "node").alias("component"))
    least = named.groupBy("component").agg(F.min("first").alias("least"))
    named = named.join(least, "component").select(F.col("node").alias("_node"), "least")
    return base.join(named, even == F.col("_node"), "left").select(
        "doc_id", "_th", "n_shingles", F.coalesce("least.doc_id", "doc_id").alias("component_id"),
        F.coalesce("least._th", "_th").alias("first_key"))


def similar(docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """doc_id, n_shingles (size of its set) and component_id for every document; see ``groups``."""
    return groups(docs, percent, shingle).drop("_th", "first_key")


def one_of_each(docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """The first document of every group, with all its columns.  Rows repeated exactly are one document."""
    first = groups(docs, percent, shingle).select(F.col("first_key").alias("_key")).distinct()
    return docs.withColumn("_key", _row_key()).join(first, "_key").dropDuplicates(["_key"]).drop("_key")
