"""Salting for joins whose big side has keys holding many rows.

A key with more rows than an average shuffle partition makes one join task
longer than the others.  ``hot_keys`` gives each such key as many salts as
the average partitions it would fill, so the threshold follows the number of
shuffle partitions and all copies together stay below twice that number.
``split_join`` then gives each row of a hot key a salt (a hash of the row, so
a retried task salts it the same way), copies the hot keys' rows of the small
side once per salt, and joins on (key, salt).  Every row is kept.

The big side is read twice: once to count its keys, once for the join.  Pass
a checkpointed DataFrame when it is expensive to compute, or the counts when
they are known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.session import cut_lineage


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """(key, n): the rows of each key, counted once and stored."""
    return cut_lineage(df.groupBy(key).agg(F.count("*").alias("n")))


def hot_keys(counts: DataFrame, key: str, partitions: int) -> DataFrame:
    """(key, _salts) for keys that hold more than one of ``partitions`` equal shares.

    There are fewer than ``partitions`` such keys, whatever the data.
    """
    share = max(1.0, (counts.agg(F.sum("n").alias("rows")).first()["rows"] or 0) / partitions)
    return (counts.where(F.col(key).isNotNull() & (F.col("n") > share))
            .select(key, F.ceil(F.col("n") / share).alias("_salts")))


def split_join(big: DataFrame, small: DataFrame, key: str, how: str = "left",
               counts: DataFrame | None = None) -> DataFrame:
    """``big.join(small, key, how)`` with the hot keys of ``big`` salted.

    ``how`` is inner, left or left_semi.  ``small`` should hold few rows per
    key, as those of hot keys are copied.  ``counts`` are the ``key_counts``
    of ``big``, if known.  Rows without a key match nothing and are spread too.
    """
    partitions = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Fewer rows than shuffle partitions, so safe to broadcast.
    hot = F.broadcast(hot_keys(key_counts(big, key) if counts is None else counts, key, partitions))
    salts = F.when(F.col(key).isNull(), F.lit(partitions)).otherwise(F.coalesce("_salts", F.lit(1)))
    salted = (big.join(hot, key, "left")
              .withColumn("_salt", F.pmod(F.xxhash64(*big.columns), salts.cast("bigint"))).drop("_salts"))
    last = F.coalesce("_salts", F.lit(1)).cast("bigint") - 1
    copies = (small.join(hot, key, "left")
              .withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), last))).drop("_salts"))
    return salted.join(copies, [key, "_salt"], how).drop("_salt")
