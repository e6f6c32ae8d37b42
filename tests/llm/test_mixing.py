"""Mixes of sources against their targets, on made-up sizes."""

from __future__ import annotations

import random

from busway.llm import mixing


def by_resharing(sources, share, most):
    """Targets by sharing the excess again and again until none is above its limit."""
    left, open_, target = share * sum(s for s, _ in sources.values()), dict(sources), {}
    while open_:
        total = sum(w for _, w in open_.values())
        over = {k for k, (s, w) in open_.items() if left * w / total > most * s}
        if not over:
            return target | {k: left * w / total for k, (_, w) in open_.items()}
        for k in over:
            target[k] = most * open_.pop(k)[0]
        left = share * sum(s for s, _ in sources.values()) - sum(v for k, v in target.items())
    return target


def test_targets_reshare_what_is_above_the_limit(spark):
    rng = random.Random(4)
    for n in (1, 2, 9):
        sources = {None if k == 3 else f"s{k}": (rng.choice([0, 10, 500, 90000]), rng.choice([1, 2, 3])) for k in range(n)}
        rows = spark.createDataFrame([(k, *v) for k, v in sources.items()], "source string, source_size long, weight int")
        got = {r["source"]: r["target"] for r in mixing.source_targets(rows, 1.5, 2.0).collect()}
        want = by_resharing(sources, 1.5, 2.0)
        assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-6 * (1 + want[k]) for k in want)


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rng = random.Random(5)
    rows = [(k, rng.choice(["a", "a", "a", "b", None]), int(rng.paretovariate(1.2) * 20), "x") for k in range(3000)]
    rows += [rows[1], (None, "c", 0, "x"), (None, "b", 7, "x")]
    sizes = spark.createDataFrame(rows, "id long, source string, size long, target_ string").repartition(3)
    totals = sizes.groupBy("source").agg({"size": "sum"}).toDF("source", "source_size").selectExpr("*", "1 + length(coalesce(source, 'xx')) weight")
    runs = [mixing.copies(sizes.repartition(k), mixing.source_targets(totals, 1.5, 2.0), ["id"]) for k in (2, 7)]
    first, second = (sorted(map(str, r.collect())) for r in runs)
    assert first == second and len(first) == len(rows)
    got = runs[0].collect()
    for source in {r["source"] for r in got}:
        mine = [r for r in got if r["source"] == source]
        assert all(0 <= r["copies"] <= 2 for r in mine)
        assert abs(sum(r["copies"] * r["size"] for r in mine) - mine[0]["target"]) <= 0.01 * mine[0]["target"] + 10
    repeated = mixing.repeat(runs[0])
    assert repeated.count() == sum(r["copies"] for r in got)
    empty = sizes.limit(0)
    assert mixing.copies(empty, mixing.source_targets(totals.limit(0), 1.5, 2.0), ["id"]).count() == 0
