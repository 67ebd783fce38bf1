"""Helpers shared by the training-data operators."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfpulse.session import checkpoint_root

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Spark's setting to remove a query's shuffle files as soon as it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor never repeats the
    work before them, and Spark removes the shuffle files behind them at once.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def remainder(column: str, divisor: int) -> Column:
    """crc32 of the column written as text (null: the empty text), modulo ``divisor``."""
    text = F.coalesce(F.col(column).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % divisor


def number_rows(df: DataFrame, groups: list[str], order: str, bits: int, name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, as column ``name``.

    ``order`` is a long column without ties in a group.  Its bits above the
    lowest ``bits`` split a group into parts: rows are numbered within their
    part and shifted by the counts of the parts before, so a group that holds
    most rows is still numbered by many tasks.
    """
    parted = df.withColumn("_part", F.shiftright(order, bits))
    before = (Window.partitionBy(*groups).orderBy("_part")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = (parted.groupBy(*groups, "_part").agg(F.count(F.lit(1)).alias("_n"))
              .select(*groups, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy(*groups, "_part").orderBy(order)
    return (parted.withColumn(name, F.row_number().over(within) - 1)
            .join(starts, [*groups, "_part"])
            .withColumn(name, F.col(name) + F.col("_start"))
            .drop("_part", "_start"))


#: For ``number_rows``: row ids split by the partition that made them, hashes into 1,024 ranges.
ROW_BITS, HASH_BITS = 33, 54


def finite(vector: str, limit: float = float("inf")) -> Column:
    """Whether a vector is there and every component is a number below ``limit`` in size."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit)), F.lit(False))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
