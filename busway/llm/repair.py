"""Repair of chat logs: the cheapest edits that make the roles of a conversation alternate.

A conversation in order is nothing, or an optional system turn and then pairs of a user's and an
assistant's turn.  Four edits lead there: Keep a turn (free), Rerole it to user or assistant, Delete
it, and Insert an empty turn.  Blank and repeated turns must go; a truncated turn that stays costs extra.

The repair is a lightest derivation.  An item says that the first i turns were edited so that the
result ends in some state of the pattern; an edit deduces one item from another.  Its weight is the
pair (cost, audit), the audit being the initials of the edits.  Deductions only add to a weight and keep
the order of two weights (edits of the same turns that cost the same never begin one another), so an agenda
that pops the lightest item finalises each item once, and the first final goal is the best repair.

Long conversations are cut into blocks of ``BLOCK`` turns.  Each block is derived from every state it may
begin in, and neighbouring blocks join into longer ones through deductions from two items, so the time
grows hardly faster than the number of turns.

Turns count by their order (``turn``, nulls first; equal ones by role and text).  Null roles and texts count
as one blank.  A conversation is the unit of work and must fit in a task; null ids are one conversation.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
BLOCK = 200
SPACE = " \t\n\v\f\r"
# States by the last turn so far: none, system, user, assistant; and where the next role leads.
EMPTY, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
NEXT = {EMPTY: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (EMPTY, ASSISTANT)
RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role: string, text: string>>")

Turn = tuple[str, str]  # initial of the role, fault
Weight = tuple[int, str]


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """First fault of each (role, text): blank, duplicate, truncated or none."""
    seen, out = set(), []
    for turn in turns:
        text = turn[1].rstrip(SPACE)
        out.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return out


def edits(state: str, turn: Turn | None) -> Iterator[tuple[int, int, str, str]]:
    """Deductions from an item: turns consumed, cost, initial of the edit and next state."""
    for role, then in NEXT[state].items():
        if role != "s":
            yield 0, INSERT, "I", then
    if turn:
        initial, fault = turn
        yield 1, DELETE, "D", state
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED * (fault == "truncated")
            for role, then in NEXT[state].items():
                if role == initial:
                    yield 1, extra, "K", then
                elif role != "s":
                    yield 1, REROLE + extra, "R", then


def derive(turns: list[Turn], start: str, goals: tuple[str, ...], first_only: bool) -> dict[str, Weight]:
    """Weights of the lightest edits of all turns from state ``start`` to the ``goals``, or to the best of them."""
    agenda, final, found = [(0, "", 0, start)], set(), {}
    while agenda:
        cost, audit, i, state = heapq.heappop(agenda)
        if (i, state) in final:
            continue
        final.add((i, state))
        if i == len(turns) and state in goals:
            found[state] = cost, audit
            if first_only or len(found) == len(goals):
                break
        for used, more, initial, then in edits(state, turns[i] if i < len(turns) else None):
            if (i + used, then) not in final:
                heapq.heappush(agenda, (cost + more, audit + initial, i + used, then))
    return found


def join(left: dict[str, dict[str, Weight]], right: dict[str, dict[str, Weight]]) -> dict[str, dict[str, Weight]]:
    """Two neighbouring blocks as one: from each state to each other through the best state between them."""
    return {start: {end: min((c + right[mid][end][0], a + right[mid][end][1])
                             for mid, (c, a) in ways.items() if end in right[mid])
                    for end in {e for mid in ways for e in right[mid]}} for start, ways in left.items()}


def lightest(turns: list[Turn], block: int = BLOCK) -> Weight:
    """Cost and audit of the best repair."""
    if len(turns) <= block:
        return min(derive(turns, EMPTY, COMPLETE, True).values())
    spans = [{s: derive(turns[k:k + block], s, tuple(NEXT), False) for s in NEXT} for k in range(0, len(turns), block)]
    while len(spans) > 1:
        spans = [join(*spans[k:k + 2]) if k + 1 < len(spans) else spans[k] for k in range(0, len(spans), 2)]
    return min(spans[0][EMPTY][end] for end in COMPLETE if end in spans[0][EMPTY])


def apply(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits of an audit; the roles it leaves open follow from the pattern."""
    rows, out = iter(turns), []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if out and out[-1][0][:1] == "u" else "user"
        out.append((role, text))
    return out


def repair_one(turns: list[dict]) -> dict:
    """Faults, audit and repaired turns of one conversation, given as ordered (turn, role, text)."""
    rows = [(t["role"], t["text"]) for t in turns]
    numbers = {t["turn"] for t in turns} - {None}
    found = faults(rows)
    initials = [role[:1] for role, _ in rows]
    cost, audit = lightest(list(zip(initials, found)))
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{f: found.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply(rows, audit)],
    }


def repair(turns: DataFrame) -> DataFrame:
    """One row per conv_id of (conv_id, turn, role, text): counts of faults, cost, audit and repaired turns."""
    blank = F.lit(" ")
    row = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role"), blank).alias("role"),
                   F.coalesce(F.col("text"), blank).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    schema = StructType([chats.schema["conv_id"], *StructType.fromDDL(RESULT)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"audit": pa.string(), "repaired": pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))}
        for batch in batches:
            done = [repair_one(t.as_py()) for t in batch.column("turns")]
            columns = [pa.array([d[name] for d in done], kinds.get(name, pa.int64())) for name in schema.names[1:]]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], names=schema.names)

    return chats.mapInArrow(run, schema)
