"""File sinks and sources: tables, JSON lines, CSV and published snapshots.

Writers replace only the table or partition they own: ``overwrite`` for a
latest copy, dynamic partition overwrite for a run-stamped history, so a
rerun of the same run replaces its part instead of adding a second one.
"""

from __future__ import annotations

import zlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def table_name(name: str, folder: str) -> str:
    """A valid table name that stays the same for a folder."""
    return f"{name}_{zlib.crc32(folder.encode()):08x}"


def parquet_ctas(df: DataFrame, table: str, path: str) -> DataFrame:
    """Drop and recreate ``table`` as Parquet at ``path`` holding ``df``."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {_quote(table)}")
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(table)
    return spark.table(table)


def json_gzip_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as gzip-compressed JSON lines under ``path`` (replacing it)."""
    df.write.mode("overwrite").option("compression", "gzip").json(path)


def json_gzip_scan(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read every ``.gz`` JSON-lines file under ``path`` with a declared schema.

    Declared string columns keep values such as ISBNs exactly as written;
    other files and blank lines give no rows.
    """
    return (spark.read.schema(schema)
            .option("pathGlobFilter", "*.gz")
            .option("recursiveFileLookup", "true")
            .json(path))


def csv_export(df: DataFrame, path: str, table: str, schema: T.StructType) -> DataFrame:
    """Write CSV with a header under ``path`` (replacing it) and register ``table``.

    Timestamps are written to the microsecond so they round-trip.
    """
    spark = df.sparkSession
    (df.select(*schema.fieldNames()).write.mode("overwrite")
     .option("header", "true").option("timestampFormat", CSV_TIMESTAMP).csv(path))
    spark.sql(f"DROP TABLE IF EXISTS {_quote(table)}")
    spark.catalog.createTable(table, path=path, source="csv", schema=schema,
                              header="true", timestampFormat=CSV_TIMESTAMP)
    return spark.table(table)


def publish_snapshot(df: DataFrame, root: str, run_id: str, fmt: str = "json") -> None:
    """Write ``df`` as the latest copy and as history partition ``run_id``.

    History uses dynamic partition overwrite: publishing the same run again
    replaces that run's part; other runs stay.  ``df`` is computed once: the
    history part is made from the latest copy.
    """
    root = root.rstrip("/")
    df.write.mode("overwrite").format(fmt).save(f"{root}/latest")
    spark = df.sparkSession
    latest = spark.read.schema(df.schema).format(fmt).load(f"{root}/latest")
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (latest.withColumn("run_id", F.lit(run_id)).write.mode("overwrite")
         .partitionBy("run_id").format(fmt).save(f"{root}/history"))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def read_history(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read a published history (with its ``run_id`` partition column)."""
    full = T.StructType(schema.fields + [T.StructField("run_id", T.StringType())])
    return spark.read.schema(full).json(f"{root.rstrip('/')}/history")


def read_latest(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(f"{root.rstrip('/')}/latest")


def append_run(df: DataFrame, path: str, run_id: str) -> None:
    """Add ``df`` as partition ``run_id`` of a history table, replacing only that run."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (df.withColumn("run_id", F.lit(run_id)).write.mode("overwrite")
         .partitionBy("run_id").parquet(path))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def write_partitions(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` as Parquet partitioned by ``column``, replacing only the partitions it holds."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path))


def stored_runs(spark: SparkSession, path: str, column: str) -> list[str]:
    """The run ids that partition the table at ``path``, ascending; none if there is no table."""
    try:
        runs = spark.read.schema(f"{column} string").parquet(path).distinct().collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(r[0] for r in runs)


def publish_run(df: DataFrame, root: str, run_id: str, column: str = "run_id") -> DataFrame:
    """Store ``df`` as run ``run_id`` of the history under ``root`` and return it read back.

    The latest copy is replaced too, unless a later run has been published.
    ``column`` names the history's partitions and must not be one of ``df``.
    """
    spark, history = df.sparkSession, f"{root}/history"
    write_partitions(df.withColumn(column, F.lit(run_id)), history, column)
    schema = T.StructType([*df.schema.fields, T.StructField(column, T.StringType())])
    stored = spark.read.schema(schema).parquet(history).where(F.col(column) == run_id).drop(column)
    if run_id >= max(stored_runs(spark, history, column), default=""):
        stored.write.mode("overwrite").parquet(f"{root}/latest")
    return stored


# --- column-oriented JSON snapshots ----------------------------------------

def write_column_snapshot(df: DataFrame, path: str, label: str,
                          rows_per_file: int = 50_000) -> None:
    """Write ``df`` as column-oriented JSON files ``{column: {row_label: value}}``.

    ``label`` names a column with a unique value per row; it becomes the row
    label, and its hash picks the file, so a recomputed task writes exactly
    the rows it wrote before.  Files hold about ``rows_per_file`` rows, each
    file one bounded group written alone.
    """
    n = df.count()
    files = max(1, -(-n // rows_per_file))
    cols = df.columns
    labelled = df.withColumn("_label", F.col(label).cast("string"))
    labelled = labelled.withColumn("_file", F.pmod(F.xxhash64("_label"), F.lit(files)))
    aggs = [F.map_from_entries(F.collect_list(F.struct("_label", F.col(c)))).alias(c)
            for c in cols]
    grouped = labelled.groupBy("_file").agg(*aggs)
    # One object per file: each group is written alone in its own folder.
    (grouped.select("_file", F.to_json(F.struct(*cols)).alias("value"))
     .repartition("_file").write.mode("overwrite").partitionBy("_file").text(path))


def json_snapshot_scan(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read column-oriented JSON files back as rows of strings.

    Each file holds one object; each of its columns maps row labels to
    values.  The result has ``row_label`` and one string column per listed
    column (numbers as their JSON text, NULL for null or missing).  A folder
    of files gives the union of their rows.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("_file"),
        F.from_json("value", "map<string, map<string, string>>").alias("doc"))
    cells = (files.select("_file", F.explode("doc").alias("column", "cells"))
             .where(F.col("column").isin(columns))
             .select("_file", "column", F.explode("cells").alias("row_label", "value")))
    picks = [F.max(F.when(F.col("column") == c, F.col("value"))).alias(c) for c in columns]
    return cells.groupBy("_file", "row_label").agg(*picks).select("row_label", *columns)
