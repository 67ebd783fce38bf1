"""The training-data operators applied to the shared tables.

Each function takes ``(spark, tables_dir)`` and covers the whole table.
Digest columns such as checksums and sizes are derived here; the operators'
own outputs are texts, token ids and verdicts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.llm import (clustering, html_text, language_id, language_model, mixing, near_dedup, neighbours,
                            packing, quality_rules, sharding, top_k, whitening)
from shelfpulse.llm.common import remainder, table

SHARDS = 24
SEQUENCE_TOKENS, END_TOKEN = 1024, 2
SOURCE_WEIGHTS = [1.0, 2.0, 3.0]


def tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from two thirds of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    held_out = remainder("doc_id", 3) == 1
    references = language_id.reference_texts(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        language_id.language(F.col("text"), references).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality ledger of each document, with the verdicts of two policies."""
    rows = quality_rules.ledger(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "ledger.*").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base", "failed")).alias("base_failed"),
        quality_rules.passes("v1", "failed").alias("kept"), "failed")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.pieces(table(spark, tables_dir, "documents"), tokenizer(), SEQUENCE_TOKENS, END_TOKEN)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A uniform shuffle of all documents into shards of equal row counts."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    return sharding.shard(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix by source weights takes from each document."""
    rows = table(spark, tables_dir, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("words"))
    mixed = mixing.mix(rows, SOURCE_WEIGHTS, F.col("source"), F.col("words"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.times")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their word pairs."""
    return near_dedup.near_duplicates(table(spark, tables_dir, "documents"), width=2)


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of each document, learned from four fifths of them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 5) == 1
    model = language_model.train(docs.where(~held_out))
    return language_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "scores.n_tokens", "scores.n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("scores.base").alias("base_score"), F.col("scores.model").alias("score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_k.top_k(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    return (table(spark, tables_dir, "pages").select("page_id", "url", html_text.extract(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vectors of 64 components grouped around eight centroids."""
    return clustering.clusters(table(spark, tables_dir, "embeddings"), k=8, size=64)


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the five nearest other vectors, by cosine, of every fiftieth one."""
    return neighbours.nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's place along the eight main components, at unit variance."""
    return whitening.whiten(table(spark, tables_dir, "embeddings"))
