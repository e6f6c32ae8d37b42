"""Chat logs rendered as training text, without the snapshots that longer logs contain.

Chat services often log a conversation anew after each turn.  Every conversation gets a rolling
hash over its turns; the hash after its last turn stands for the whole, the earlier ones for its
proper prefixes.  A conversation whose whole hash is another's prefix hash is a snapshot of that
longer one, and an anti-join drops it.  Of equal conversations the one with the lowest id stays.

Rows repeated exactly count once; rows that share a turn number are put in order of role and text.
Rows without a conversation id belong to no conversation.  Null roles and texts read as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, turns in order, and the rolling hash after each turn."""
    t = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    c = t.groupBy("conv_id").agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
    # A turn's hash holds its place, so a running XOR tells orders apart and takes one step a turn, however long
    # the log.  Two such hashes make accidental equality of distinct prefixes negligible.
    t = c.select("conv_id", F.posexplode("turns").alias("n", "t"))
    so_far = Window.partitionBy("conv_id").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    prefix = F.struct(F.bit_xor(F.xxhash64("n", "t.role", "t.text")).over(so_far).alias("a"),
                      F.bit_xor(F.xxhash64("t.text", "t.role", "n")).over(so_far).alias("b"))
    c = t.withColumn("p", prefix).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("n", "t", "p"))).alias("c"))
    return c.select("conv_id", F.col("c.t").alias("turns"), F.col("c.p").alias("prefixes"))


def maximal(convs: DataFrame) -> DataFrame:
    """Conversations that are no snapshot of a longer one, one of each set of equal ones.

    Adds n_copies, the number of logs equal to it.  Equal conversations are reduced before the
    anti-join, and prefixes before they are sent, so a greeting that opens a third of all
    conversations is one row per task.
    """
    whole = convs.withColumn("whole", F.element_at("prefixes", -1))
    kept = whole.groupBy("whole").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    inner = convs.select(F.explode(F.expr("slice(prefixes, 1, size(prefixes) - 1)")).alias("whole")).distinct()
    kept = kept.join(inner, "whole", "left_anti")
    return convs.join(kept.select("conv_id", "n_copies"), "conv_id")


def render(convs: DataFrame) -> DataFrame:
    """conv_id, n_turns, n_copies and the text, each turn between markers under its role.

    Markers in a role or text are broken up, so that neither can open a turn of its own; a role
    is one line.  Everything else stays as it was.
    """
    def broken(c: str) -> str:
        for marker in (TURN_START, TURN_END):
            c = f"replace({c}, '{marker}', '< {marker[1:]}')"
        return c

    role = broken("translate(t.role, '\\n\\r', '  ')")
    body = F.expr(f"""array_join(transform(turns, t -> concat('{TURN_START}', {role}, '\\n', {broken("t.text")}, '{TURN_END}\\n')), '')""")
    return convs.select("conv_id", F.size("turns").alias("n_turns"), "n_copies", body.alias("text"))
