"""From raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is
written to the shared folder and read again for the next one.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.llm import language_id, mixing, near_dedup, packing, quality_rules
from shelfpulse.llm.common import save, table
from shelfpulse.llm.queries import END_TOKEN, SEQUENCE_TOKENS, SOURCE_WEIGHTS, tokenizer


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that have a letter, and correct their ``lang``.

    Null, empty and letterless texts go; repeated rows stay.  Without any
    labelled text to learn from, ``lang`` stays as it is.
    """
    # Filtering on the language itself would make Spark identify it twice.
    written = docs.where(F.col("text").rlike(r"\p{L}"))
    references = language_id.reference_texts(docs)
    return written.withColumn("lang", language_id.language(F.col("text"), references).lang) if references else written


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that pass the current quality policy.

    Null and empty texts fail it.  Repeated rows get the same verdict.
    """
    judged = quality_rules.ledger(docs.select(F.struct("*").alias("_row"), "text"))
    return judged.where(quality_rules.passes("v1")).select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the first in storage order.

    Repeated rows are copies of each other.  Texts without a word have none and stay.
    """
    rows = save(docs.withColumn("_row", F.monotonically_increasing_id()), "documents")
    groups = near_dedup.near_duplicates(rows, id="_row")
    return rows.join(groups.where("kept").select("_row"), "_row", "left_semi").drop("_row")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as the source weights ask for, none to three times.

    A null source is a source too.  Null and empty texts hold no words and go.
    """
    rows = save(docs.withColumn("_row", F.monotonically_increasing_id()), "documents")
    mixed = mixing.mix(rows.select("_row", "source", mixing.word_count(F.col("text")).alias("_words")),
                       SOURCE_WEIGHTS, F.col("source"), F.col("_words"))
    times = mixed.where("mix.times > 0").select("_row", F.col("mix.times").alias("_times"))
    return (rows.join(times, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times")))
            .select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' token ids in training sequences.

    Every row is packed, repeated ones each for itself; a null text counts as empty.
    """
    return packing.pack(packing.pieces(docs, tokenizer(), SEQUENCE_TOKENS, END_TOKEN), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each from the stored output of the one before."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, tables_dir), name)
    return docs
