"""Exact order statistics of large groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked_values(df: DataFrame, keys: Sequence[str], value: str, shares: Mapping[str, tuple[int, int]],
                  weight: str | None = None) -> DataFrame:
    """Per ``keys`` the number of rows ``n`` and, for each name of ``shares``, the value at position ceil(n * a / b).

    Positions count from 1 in ascending order of the whole numbers ``value``; a row counts ``weight`` times.  Equal values are
    counted together before anything is sorted, so a group costs no more than its distinct values.
    """
    counted = df.groupBy(*keys, value).agg(F.sum(F.col(weight) if weight else F.lit(1)).alias("c"))
    group = Window.partitionBy(*keys)
    counted = (counted.withColumn("upto", F.sum("c").over(group.orderBy(value)))
                      .withColumn("n", F.sum("c").over(group)))
    at = [F.min(F.when(F.col("upto") * b >= F.col("n") * a, F.col(value))).alias(name) for name, (a, b) in shares.items()]
    return counted.groupBy(*keys, "n").agg(*at)
