"""Mixing sources to target weights by repeating documents, in DataFrame functions only.

A source that is to give more words than it has repeats its documents; one that is to give fewer
leaves some out.  The rate of a source is its target over its size: each document is taken
floor(rate) times, and once more with the remaining fraction as probability.  That draw is a hash of
the document's key and a seed, so a rerun takes the same documents.

Independent draws miss a small source's target when few long documents decide its size.  So each
source draws with the seed, of ``SEEDS``, under which its words come nearest to its target.

A null source is a source of its own; documents of size 0 count for nothing and are taken like others.
Rows with equal keys draw alike.  Only the table of sources (one row each) is ever ordered as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from busway.functions.joins import bounded_broadcast

SEEDS = 32


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of (source, source_size, weight).

    The targets share ``share`` times all sizes by weight, but none passes ``most`` times its source's
    size: what is above goes to the others by weight, until none is above.  ``share`` must not pass
    ``most``.  In order of the ratio of limit to weight, the sources that stop at their limit come
    first; the first source whose part of the rest is within its limit sets the level for all others.
    """
    if share > most:
        raise ValueError("no mix can be larger than every source repeated as often as allowed")
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("_limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    d = sources.withColumn("_limit", most * F.col("source_size"))
    left = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    d = d.withColumn("_level", left / weight)
    fits = F.col("_level") * F.col("weight") <= F.col("_limit")
    d = d.withColumn("_level", F.min(F.when(fits, F.struct(F.col("_limit") / F.col("weight"), "_level"))).over(everything))
    target = F.least("_limit", F.coalesce(F.col("_level._level") * F.col("weight"), F.col("_limit")))
    return d.withColumn("target", target.cast("double")).drop("_limit", "_level")


def _extra(fraction: str, key: Sequence[str], seed: Column) -> Column:
    """1 with the probability in column ``fraction``, else 0; the same for the same key and seed."""
    drawn = F.pmod(F.xxhash64(*key, seed), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return (drawn < F.col(fraction)).cast("long")


def copies(sizes: DataFrame, targets: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add source_size, target and ``copies``, the times each row is taken, to rows with (source, size).

    ``targets`` has a row per source (see ``source_targets``); ``key`` names the columns that tell documents apart.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    t = targets.select(F.col("source").alias("_source"), "source_size", "target", F.floor(rate).alias("_whole"),
                       (rate - F.floor(rate)).alias("_fraction"))

    def of_source(table: DataFrame) -> DataFrame:
        return sizes.join(bounded_broadcast(table), F.col("source").eqNullSafe(F.col("_source")))

    drawn = of_source(t).groupBy("_source").agg(*[
        F.sum(F.col("size") * (F.col("_whole") + _extra("_fraction", key, F.lit(k)))).alias(f"_{k}") for k in range(SEEDS)])
    missed = F.least(*[F.struct(F.abs(F.col(f"_{k}") - F.col("target")), F.lit(k).alias("seed")) for k in range(SEEDS)])
    seeds = drawn.withColumnRenamed("_source", "_s").join(t, F.col("_s").eqNullSafe(F.col("_source"))).select(
        *t.columns, missed["seed"].alias("_seed"))
    return (of_source(seeds.checkpoint()).withColumn("copies", F.col("_whole") + _extra("_fraction", key, F.col("_seed")))
            .drop("_source", "_whole", "_fraction", "_seed"))


def repeat(docs: DataFrame) -> DataFrame:
    """Each row as often as its column ``copies`` says, numbered from 1 in a column ``copy``."""
    return docs.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
