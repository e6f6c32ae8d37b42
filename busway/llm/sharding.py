"""Sharding through fixed virtual slots, in DataFrame functions only.

Each record hashes to one of thousands of slots and stays there for good.  A small, versioned
table says which shard holds each slot.  Bytes are added up per slot, and rebalancing edits that
table: it moves or swaps as few slots as it needs to make the shards' bytes nearly equal.  Only
the slots' totals, whose number is a parameter, reach the driver.

Null ids are spread by their text, so that they don't meet in one slot; a null text has no bytes.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


def slot_of(key: str, text: str, slots: int = SLOTS) -> Column:
    """Virtual slot of a record: decided by its key alone, or by its text where the key is null."""
    h = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(text))
    return F.pmod(h, F.lit(slots)).cast("int")


def first_map(shards: int, slots: int = SLOTS) -> list[int]:
    """The map before any record is known: slot s lies on shard s mod ``shards``."""
    return [s % shards for s in range(slots)]


def rebalance(held: list[int], sizes: list[int], shards: int, slack: float = 0.0005) -> list[int]:
    """Edit a slot-to-shard map until the largest and smallest shard differ by ``slack`` of the mean.

    Each step moves one slot from the largest to the smallest shard, or swaps two, whichever comes
    closest to evening the pair out; it stops early when no step narrows the gap.  Slots may name a
    shard that is new, so the same edit serves growth.
    """
    held = list(held)
    load = [0] * shards
    members: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    for slot, shard in enumerate(held):
        load[shard] += sizes[slot]
        members[shard].append((sizes[slot], slot))
    for m in members:
        m.sort()
    mean = sum(load) / shards
    for _ in range(8 * len(held)):
        high, low = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[high] - load[low]
        if gap <= max(1, slack * mean):
            break
        best = None
        for back in [(0, -1), *members[low]]:
            at = bisect_left(members[high], (back[0] + gap / 2, -1))
            for give in members[high][max(0, at - 1):at + 1]:
                moved = give[0] - back[0]
                if 0 < moved < gap and (best is None or abs(gap / 2 - moved) < best[0]):
                    best = (abs(gap / 2 - moved), give, back)
            if best and best[0] < 1:
                break
        if best is None:
            break
        _, give, back = best
        for x, a, b in ((give, high, low), (back, low, high)):
            if x[1] >= 0:
                members[a].remove(x)
                members[b].insert(bisect_left(members[b], x), x)
                load[a] -= x[0]
                load[b] += x[0]
                held[x[1]] = b
    return held


def slot_totals(records: DataFrame, slots: int = SLOTS) -> tuple[list[int], list[int]]:
    """Bytes and rows of each slot, from a table with columns virtual_slot and size."""
    sizes, rows = [0] * slots, [0] * slots
    for r in records.groupBy("virtual_slot").agg(F.sum("size").alias("b"), F.count("*").alias("n")).collect():
        sizes[r["virtual_slot"]], rows[r["virtual_slot"]] = r["b"], r["n"]
    return sizes, rows


def _numbers(values: list[int]) -> Column:
    return F.from_json(F.lit("[" + ",".join(map(str, values)) + "]"), "array<bigint>")


def map_table(spark: SparkSession, held: list[int], rows: list[int], version: int) -> DataFrame:
    """The map as a table: version, virtual_slot, shard, first_position.

    ``first_position`` is the number of records in the shard's earlier slots, so that a record's
    position within its slot gives its position within the shard.
    """
    first, seen = [], {}
    for slot, shard in enumerate(held):
        first.append(seen.get(shard, 0))
        seen[shard] = first[-1] + rows[slot]
    return (spark.range(1).select(F.posexplode(F.arrays_zip(_numbers(held), _numbers(first))).alias("virtual_slot", "x"))
            .select(F.lit(version).alias("version"), "virtual_slot", F.col("x")["0"].cast("int").alias("shard"),
                    F.col("x")["1"].alias("first_position")))


def store_map(table: DataFrame, path: str) -> None:
    """Append one version of the map; earlier versions stay readable."""
    table.write.mode("append").partitionBy("version").parquet(path)


def read_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One version of a stored map, by default the latest."""
    t = spark.read.parquet(path)
    if version is None:
        version = t.agg(F.max("version")).first()[0]
    return t.where(F.col("version") == version)


def place(records: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """Add shard and position (gapless from 0 within each shard) to records that carry virtual_slot.

    Records are numbered within their slot, never within a whole shard, so no task holds a shard.
    """
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order)) - 1
    m = F.broadcast(slot_map.select("virtual_slot", "shard", "first_position"))  # as many rows as there are slots
    return (records.withColumn("_within", within).join(m, "virtual_slot")
            .withColumn("position", F.col("first_position") + F.col("_within")).drop("_within", "first_position"))
