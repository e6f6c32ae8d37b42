"""Quality rules judged per document and per host, in DataFrame functions only.

Every document is measured (``text_measures``) and held against *firm* rules, which reject it
outright, and *soft* rules, whose failures may be harmless: program listings are full of symbols,
poems repeat lines.  How common a soft failure is on the document's host decides what it means.
Failures are added up by host, each host's rate is shrunk towards the rate of all hosts with a
beta prior fitted to the hosts themselves, and a soft rule is enforced only on hosts whose shrunk
rate shows a habit.  So a single odd page on a clean host stays, and a host with three documents
is not condemned for one failure.

Words are runs of characters other than ASCII white space.  A null text counts as empty; a null
host is a host of its own.  Columns of the input that bear the name of a measure are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PCT = 30
# Soft rules: share of symbols and of capitals among word characters, share of repeated lines.
SOFT_RULES = {
    "symbols_failed": "100 * n_symbols > 5 * word_chars",
    "capitals_failed": "100 * n_capitals > 30 * word_chars",
    "lines_failed": "100 * n_dup_lines > 40 * n_lines",
}
# A soft rule is enforced on hosts where more than this share of documents fails it, after shrinking.
HABIT_RATE = 0.1
# The prior is worth this many documents at least, since a few hosts tell little about how much hosts differ.
LEAST_WEIGHT = 20.0

SPACE = r" \x09-\x0D"


def _repeat_words(hashes: str) -> str:
    """SQL: words covered by windows whose hash occurs twice or more in the array ``hashes``.

    Sorting (hash, position) brings equal windows together, so the cost stays n log n for long
    texts.  Covered words are the union of [p, p + WINDOW) over the repeated positions p: each
    position adds the distance to the next one, at most a window, and the last a whole window.
    """
    ranked = f"array_sort(transform({hashes}, (h, i) -> struct(h, i)))"
    repeated = ("transform(filter(transform(s, (x, k) -> struct(x.i AS i, (k > 0 AND s[k - 1].h = x.h) OR "
                "(k + 1 < size(s) AND s[k + 1].h = x.h) AS twice)), x -> x.twice), x -> x.i)")
    covered = (f"aggregate(array_sort(r), struct(-{WINDOW} AS last, 0L AS n), (a, p) -> "
               f"struct(p AS last, a.n + least({WINDOW}, p - a.last) AS n), a -> a.n)")
    return (f"CASE WHEN size(array_distinct({hashes})) = size({hashes}) THEN 0L ELSE "
            f"transform(transform(array({ranked}), s -> {repeated}), r -> {covered})[0] END")


MEASURES = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines"]


def text_measures(docs: DataFrame, text: str = "text", repeats: bool = True) -> DataFrame:
    """Add the MEASURES and, unless ``repeats`` is false, n_repeat_words, the dearest one (all long)."""
    def left(pattern: str) -> Column:
        return F.length(F.regexp_replace(F.col("_qt"), pattern, "")).cast("long")

    d = docs.withColumn("_qt", F.coalesce(F.col(text), F.lit("")))
    # The arrays are each used more than once below, so the optimizer keeps them as columns.
    trimmed = F.btrim("_qt", F.lit(" \t\n\v\f\r"))
    d = d.withColumns({
        "_qw": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+")),
        "_ql": F.transform(F.filter(F.split("_qt", "\n"), lambda x: x.rlike(f"[^{SPACE}]")), lambda x: F.xxhash64(x)),
    })
    d = d.withColumns({
        "n_words": F.size("_qw").cast("long"),
        "_qh": F.expr(f"CASE WHEN size(_qw) < {WINDOW} THEN array() ELSE transform("
                      f"sequence(1, size(_qw) - {WINDOW - 1}), i -> xxhash64(slice(_qw, i, {WINDOW}))) END"),
        "word_chars": F.length("_qt") - left(f"[^{SPACE}]+"),
        "n_symbols": left(r"[^#*$%&|<>]+"),
        "n_capitals": left(r"\P{Lu}+"),
        "n_lines": F.size("_ql").cast("long"),
        "n_dup_lines": (F.size("_ql") - F.size(F.array_distinct("_ql"))).cast("long"),
    })
    names = MEASURES + ["n_repeat_words"] * repeats
    if repeats:
        d = d.withColumn("n_repeat_words", F.expr(_repeat_words("_qh")))
    # Given out by a generator, the measures are computed once per text: the optimizer cannot move a
    # filter on them below it, where it would put their whole expressions in place of their names.
    once = F.inline(F.array(F.struct(*names)))
    return d.select(*[c for c in docs.columns if c not in names], once)


def firm_failure() -> Column:
    """True for texts with too few words or mostly repeated windows, whatever their host."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PCT * F.col("n_words")))


def host_verdicts(measured: DataFrame, host: str = "source", habit_rate: float = HABIT_RATE) -> DataFrame:
    """One row per host: documents, shrunk failure rate per soft rule, and whether the rule is enforced.

    The beta prior of a rule has the mean and, by the method of moments, the spread of the hosts'
    own rates, less the spread that chance alone gives hosts of their sizes.  Only the moments reach the driver.
    """
    fails = {r: F.sum(F.expr(cond).cast("long")).alias(r) for r, cond in SOFT_RULES.items()}
    hosts = measured.groupBy(F.col(host).alias("host")).agg(F.count("*").alias("n_docs"), *fails.values()).checkpoint()
    moments = hosts.agg(F.sum("n_docs").alias("n"), F.count("*").alias("hosts"), *[
        x for r in SOFT_RULES for x in (F.sum(r).alias(f"{r}_sum"), F.sum(F.col(r) * F.col(r) / F.col("n_docs")).alias(f"{r}_square"))
    ]).first()
    n = moments["n"] or 1
    out = [F.col("host"), F.col("n_docs")]
    for r in SOFT_RULES:
        mean = (moments[f"{r}_sum"] or 0) / n
        chance = mean * (1 - mean) * moments["hosts"] / n
        spread = (moments[f"{r}_square"] or 0.0) / n - mean * mean - chance
        # Hosts that differ little give a heavy prior, hosts that differ much a light one.
        weight = min(1e6, max(LEAST_WEIGHT, mean * (1 - mean) / spread - 1)) if spread > 0 else 1e6
        rate = (F.col(r) + F.lit(mean * weight)) / (F.col("n_docs") + F.lit(weight))
        out += [rate.alias(f"{r}_rate"), (rate > F.lit(habit_rate)).alias(f"{r}_enforced")]
    return hosts.select(*out)


def judge(measured: DataFrame, verdicts: DataFrame, host: str = "source") -> DataFrame:
    """Add base_failed and kept: no firm failure, and no soft failure that its host makes a habit of."""
    v = verdicts.select(F.col("host").alias("_qhost"), *[F.col(f"{r}_enforced").alias(f"_q{r}") for r in SOFT_RULES])
    d = measured.join(v, F.col(host).eqNullSafe(F.col("_qhost")), "left")
    soft = F.lit(False)
    for r, cond in SOFT_RULES.items():
        soft = soft | (F.expr(cond) & F.coalesce(F.col(f"_q{r}"), F.lit(False)))
    return (d.withColumn("base_failed", firm_failure())
             .withColumn("kept", ~F.col("base_failed") & ~soft)
             .drop("_qhost", *[f"_q{r}" for r in SOFT_RULES]))


def kept(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that the rules keep, with all their columns as they were."""
    d = docs.select(F.struct("*").alias("_row"), F.col(text).alias("_text"), F.col(host).alias("_host"))
    hosts = host_verdicts(text_measures(d.drop("_row"), "_text", repeats=False), "_host")
    return judge(text_measures(d, "_text"), hosts, "_host").where("kept").select("_row.*")
