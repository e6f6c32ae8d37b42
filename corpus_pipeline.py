"""From raw documents to token ids: rules, near copies, repeats, benchmark leaks, encoding.

``STAGES`` lists (name, function); each function takes (spark, docs, data_dir) and returns the
documents for the next stage.  ``run`` stores every stage's result as Parquet in the folder that
all executors share and reads it back, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busway.llm import byte_bpe, jaccard, leaks, quality_rules, queries, repeats
from busway.session import ensure_checkpoint_dir


def drop_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules of their host keep."""
    ensure_checkpoint_dir(spark)
    return quality_rules.kept(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, which share 80 % of their runs of five words."""
    ensure_checkpoint_dir(spark)
    return jaccard.one_of_each(docs, percent=80, shingle=5)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents; of every passage that stands in several places, one copy stays."""
    cut = repeats.cut_repeats(docs)
    if "n_chars" not in docs.columns:
        return cut
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    return leaks.without_leaks(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document (little-endian, 32 bits each) and the text decoded from them."""
    ranks = byte_bpe.read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    d = docs.select("doc_id", "lang", "source", byte_bpe.encode("text", ranks).alias("ids"))
    d = d.withColumn("text", F.decode(byte_bpe.decode("ids", ranks), "UTF-8"))
    return d.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality rules", drop_junk),
    ("n-gram Jaccard join", drop_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the encoded documents."""
    docs = queries.documents(spark, data_dir)
    root = queries.scratch(spark, "pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{root}/{k}")
        docs = spark.read.parquet(f"{root}/{k}")
    return docs
