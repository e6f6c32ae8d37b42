"""Text-preparation queries: each takes (spark, data_dir) and covers a whole table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from busway.llm import (attention, byte_bpe, chat, jaccard, leaks, licences, mixing, phrases, quality_rules, repeats,
                        sharding, token_files)
from busway.session import ensure_checkpoint_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table; also makes sure that checkpoints have a folder."""
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def scratch(spark: SparkSession, name: str) -> str:
    """A new folder for one run's tables, in the folder that all executors share."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/busway-llm/{name}-{uuid.uuid4().hex}"


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training text of every conversation that is not a snapshot of a longer one."""
    turns = spark.read.parquet(f"{data_dir.rstrip('/')}/conversations.parquet")
    return chat.render(chat.maximal(chat.conversations(turns)))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Shard and position of every document, the shards' bytes nearly equal.

    ``slot`` is the document's place in its shard; ``virtual_slot`` the slot that its id hashes to.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    records = documents(spark, data_dir).select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        sharding.slot_of("doc_id", "text").alias("virtual_slot")).checkpoint()
    sizes, rows = sharding.slot_totals(records)
    path = scratch(spark, "slot-map")
    first = sharding.first_map(shards)
    sharding.store_map(sharding.map_table(spark, first, rows, 1), path)
    sharding.store_map(sharding.map_table(spark, sharding.rebalance(first, sizes, shards), rows, 2), path)
    placed = sharding.place(records, sharding.read_map(spark, path), ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    d = documents(spark, data_dir).select("doc_id", "text", "source")
    measured = quality_rules.text_measures(d).drop("text").checkpoint()
    judged = quality_rules.judge(measured, quality_rules.host_verdicts(measured))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "n_lines", "n_capitals")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence of every document, by the known licence sentences it holds."""
    return licences.recognise(documents(spark, data_dir).select("doc_id", "text")).drop("text")


def document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' token ids to files and return each document's place and checksum, read from them."""
    path = scratch(spark, "tokens")
    with open(f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json") as f:
        token_files.write(documents(spark, data_dir), f.read(), path)
    return token_files.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_byte_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    ranks = byte_bpe.read_ranks(f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    d = documents(spark, data_dir).select("doc_id", byte_bpe.encode("text", ranks).alias("ids"))
    d = d.withColumn("decoded", byte_bpe.decode("ids", ranks))
    return d.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item quoted in a document, with its edit distance."""
    return leaks.find_leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels, chosen by id, is held out from learning."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = attention.fit_on(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), attention.score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in repeated passages, and a digest of the text without them."""
    d = repeats.without_repeats(documents(spark, data_dir).select("doc_id", "text"))
    return d.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies: the group of every document under links of 85 % common shingles."""
    return jaccard.similar(documents(spark, data_dir))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    found = phrases.best(phrases.collocations(documents(spark, data_dir)), 2000)
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix one and a half times the corpus takes of every document.

    In order of name, sources weigh 3, 1, 2, 3, 1, 2 and so on; none is repeated more than twice.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^ \t-\r]+")).cast("long")
    path = scratch(spark, "sizes")
    documents(spark, data_dir).select("doc_id", "source", size.alias("size"), F.crc32("text").alias("text_crc32")
                                      ).write.parquet(path)
    sizes = spark.read.parquet(path)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (place - 1) % 3 + 1))
    mix = mixing.copies(sizes, mixing.source_targets(sources, 1.5, 2.0), ["doc_id", "text_crc32"])
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
