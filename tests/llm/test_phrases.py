"""Collocations against counting every phrase, on made-up text."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from busway.llm import phrases


def by_counting(rows, least, absorbed_pct, top):
    """The same result from plain dictionaries of phrases."""
    counts, sizes = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for p, a in f.items():
            if len(p) < 2 or a < least:
                continue
            if len(p) == 2 and any(q[:2] == p or q[1:] == p for q, b in f.items()
                                   if len(q) == 3 and b >= least and 100 * b >= absorbed_pct * a):
                continue
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


def made_up(rng):
    words = ["the", "of", "The", "and", "é", "Ünd", "x", "to", "in", "a-b", "q" * 300]
    rows = [(rng.choice(["en", "de", None]),
             "".join(rng.choice(words[:rng.randint(2, len(words))]) + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ",", "\r"])
                     for _ in range(rng.randint(0, 80)))) for _ in range(150)]
    return rows + [("en", None), ("en", ""), ("en", " \n,"), ("fr", "one"), ("und", "in the end in the end " * 20), rows[3], rows[3]]


def result(df, top):
    return sorted(tuple(r[c] for c in ("lang", "rank", "phrase", "a", "l", "r", "n", "score")) for r in phrases.best(df, top).collect())


def test_collocations_equal_plain_counts_for_any_memory_budget(spark):
    rows = made_up(random.Random(3))
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, phrase int").repartition(4)
    want = by_counting(rows, 10, 50, 40)
    assert len(want) > 50
    # The small budget makes many groups, and extends the prefixes of frequent words by one and by two words.
    for budget in (1 << 20, 400):
        assert result(phrases.collocations(docs, budget=budget), 40) == want


def test_suffixes_end_with_their_piece():
    ids = np.array([5, 7, 5, 7, 9, 0, 0], np.uint64)
    ends = np.array([False, False, False, False, True, True, True])
    w1, w2, w3, n = phrases.distinct_suffixes(ids, ends)
    assert sorted(zip(w1.tolist(), w2.tolist(), w3.tolist(), n.tolist())) == [(5, 7, 5, 1), (5, 7, 9, 1), (7, 5, 7, 1), (7, 9, 0, 1)]


def test_no_texts_have_no_collocations(spark):
    assert phrases.best(phrases.collocations(spark.createDataFrame([], "lang string, text string")), 5).count() == 0
