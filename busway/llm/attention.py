"""Text quality by attention over passages, learned from labels of whole documents.

A document is a bag of passages.  Each passage is encoded from its byte pairs; two gates, one
saying what a passage shows and one whether it matters, give it an attention weight; the weighted
mean of the passages is scored.  So a page half of which is junk is judged by that half, although
no label ever said which half that was.

The model is fitted on a bounded sample of labelled documents, the same one for the same data.
Every document is scored by all its passages.  Null and empty texts have one passage without
content; where no labels can be had, every document scores 1.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSAGE_BYTES = 384
FEATURES = 512
HIDDEN, GATES = 24, 12
SAMPLE_DOCS = 3000
STEPS = 240
SLICE_BYTES = 1 << 20


def passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Byte-pair profile of every passage, and the first passage of every text."""
    sizes = np.array([len(t) for t in texts], np.int64)
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.cumsum(counts) - counts
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64)
    at = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    passage = np.repeat(first, sizes) + at // PASSAGE_BYTES
    pair = (data[:-1] * 31 + data[1:] * 157) % FEATURES
    inside = passage[:-1] == passage[1:]
    total = int(counts.sum())
    seen = np.bincount((passage[:-1] * FEATURES + pair)[inside], minlength=total * FEATURES)
    x = np.sqrt(seen.reshape(total, FEATURES).astype(np.float32))
    return x / np.maximum(1, np.linalg.norm(x, axis=1, keepdims=True)), first


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def forward(m: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """Scores of all bags, with what the gradient needs."""
    bag = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
    h = np.tanh(x @ m["encode"] + m["encode0"])
    shows, matters = np.tanh(h @ m["shows"]), sigmoid(h @ m["matters"])
    logit = (shows * matters) @ m["attend"]
    weight = np.exp(logit - np.maximum.reduceat(logit, first)[bag])
    weight /= np.add.reduceat(weight, first)[bag]
    mean = np.add.reduceat(weight[:, None] * h, first)
    return {"bag": bag, "h": h, "shows": shows, "matters": matters, "weight": weight, "mean": mean,
            "score": sigmoid(mean @ m["judge"] + m["judge0"])}


def gradient(m: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean log loss."""
    f = forward(m, x, first)
    h, bag, shows, matters = f["h"], f["bag"], f["shows"], f["matters"]
    off = (f["score"] - label) / len(label)
    to_mean = off[:, None] * m["judge"]
    to_weight = (to_mean[bag] * h).sum(1)
    to_logit = f["weight"] * (to_weight - np.add.reduceat(f["weight"] * to_weight, first)[bag])
    gate = to_logit[:, None] * m["attend"]
    to_shows, to_matters = gate * matters * (1 - shows ** 2), gate * shows * matters * (1 - matters)
    to_h = f["weight"][:, None] * to_mean[bag] + to_shows @ m["shows"].T + to_matters @ m["matters"].T
    to_h *= 1 - h ** 2
    return {"encode": x.T @ to_h, "encode0": to_h.sum(0), "shows": h.T @ to_shows, "matters": h.T @ to_matters,
            "attend": (shows * matters).T @ to_logit, "judge": f["mean"].T @ off, "judge0": off.sum(keepdims=True)}


def fit(texts: list[bytes], labels: list[int]) -> dict[str, np.ndarray]:
    """Fit the model with Adam on all given documents."""
    x, first = passages(texts)
    y, rng = np.array(labels, np.float32), np.random.default_rng(7)
    shapes = {"encode": (FEATURES, HIDDEN), "encode0": (HIDDEN,), "shows": (HIDDEN, GATES), "matters": (HIDDEN, GATES),
              "attend": (GATES,), "judge": (HIDDEN,), "judge0": (1,)}
    m = {k: (rng.standard_normal(s) / np.sqrt(s[0] if k != "encode" else 1) * (not k.endswith("0"))).astype(np.float32)
         for k, s in shapes.items()}
    speed, spread = {k: np.zeros_like(v) for k, v in m.items()}, {k: np.zeros_like(v) for k, v in m.items()}
    for t in range(1, STEPS + 1):
        for k, g in gradient(m, x, first, y).items():
            g = g + 1e-4 * m[k]
            speed[k] += 0.1 * (g - speed[k])
            spread[k] += 0.01 * (g * g - spread[k])
            m[k] -= (0.02 * speed[k] / (1 - 0.9 ** t) / (np.sqrt(spread[k] / (1 - 0.99 ** t)) + 1e-7)).astype(np.float32)
    return m


def fit_on(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> dict[str, np.ndarray] | None:
    """Fit on at most ``sample_docs`` of the documents that ``labels`` (doc_id, label 0 or 1) names.

    The sample is drawn by a hash of the id and reaches the driver.  Ids labelled both ways are left out.
    """
    known = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("most")).where("label = most")
    some = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs).select("doc_id", "label")
    rows = docs.select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text")).join(
        F.broadcast(some), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").collect()
    return fit([bytes(r["text"]) for r in rows], [r["label"] for r in rows]) if rows else None


def score(text: Column | str, model: dict[str, np.ndarray] | None) -> Column:
    """Quality from 0 to 1 of each text, by all its passages."""
    if model is None:
        return F.lit(1.0)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        out, some, size = [], [], 0
        for k, t in enumerate(texts, 1):
            some.append((t.as_py() or "").encode())
            size += len(some[-1])
            if size >= SLICE_BYTES or k == len(texts):
                out.append(forward(model, *passages(some))["score"])
                some, size = [], 0
        return pa.array(np.concatenate(out).astype(float) if out else [], pa.float64())
    return scored(text)
