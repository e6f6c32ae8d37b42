"""Chat repair against trying every sequence of edits.  All turns are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

from busway.llm import repair


def by_trying_all(turns):
    """Least (cost, audit) over all sequences of edits with a few insertions."""
    best = None

    def go(i, roles, cost, audit, inserted):
        nonlocal best
        if best and (cost, audit) > best and cost > best[0]:
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, audit), (cost, audit))
        if inserted < len(turns) + 1:
            for r in "ua":
                if not roles or roles[-1] != r:
                    go(i, roles + r, cost + 2, audit + "I", inserted + 1)
        if i < len(turns):
            role, fault = turns[i]
            go(i + 1, roles, cost + 3, audit + "D", inserted)
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                go(i + 1, roles + role, cost + more, audit + "K", inserted)
                for r in "ua":
                    go(i + 1, roles + r, cost + more + 2, audit + "R", inserted)

    go(0, "", 0, "", 0)
    return best


def test_lightest_derivation_is_the_best_of_all_edits():
    rng = random.Random(1)
    for n in (0, 1, 2, 3, 4):
        for _ in range(40):
            turns = [(rng.choice(["s", "u", "a", "t", " "]), rng.choice(["", "", "truncated", "blank", "duplicate"])) for _ in range(n)]
            assert repair.lightest(turns) == by_trying_all(turns), turns


def test_blocks_of_a_long_conversation_give_the_same_repair():
    rng = random.Random(2)
    for n in (7, 30, 61):
        turns = [(rng.choice("suaua"), rng.choice(["", "", "truncated", "blank"])) for _ in range(n)]
        assert repair.lightest(turns, block=5) == repair.lightest(turns, block=n)
    long = [(r, "") for r in itertools.islice(itertools.cycle("ua"), 100_001)]
    assert repair.lightest(long) == (2, "K" * 100_000 + "KI")


def test_repair_of_odd_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 3, "assistant", "Hello."),
        (2, 1, "user", "Why"), (2, 2, "user", "Why"), (2, None, "assistant", "So."), (2, 9, "assistant", " \n"),
        (None, None, None, None), (None, None, "user", "é?"),
        (3, 5, "tool", "Out."),
    ]
    docs = spark.createDataFrame([(*r, "more") for r in rows], "conv_id int, turn int, role string, text string, audit string")
    got = {r["conv_id"]: r for r in repair.repair(docs).collect()}
    assert [tuple(got[1])[1:8]] == [(1, 0, 0, 0, 0, 0, "KKK")]
    # The assistant's turn without a number comes first and gets an empty user's turn before it; the others go.
    assert tuple(got[2])[1:8] == (6, 1, 1, 1, 1, 11, "IKDDD")
    assert got[None]["blank"] == 1 and [tuple(t) for t in got[None]["repaired"]] == [("user", "é?"), ("assistant", "")]
    assert got[3]["cost"] == 3 and got[3]["audit"] == "D" and got[3]["repaired"] == []
    assert repair.repair(docs.limit(0)).count() == 0
