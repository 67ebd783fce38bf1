"""Session helpers: the shared work folder and lineage cuts.

Jobs that write files or cut lineage use the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
private temporary folder, so tests and laptops work unchanged while a
cluster never falls back to a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if missing locally."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running shelfpulse jobs")
    root = tempfile.mkdtemp(prefix="shelfpulse-")
    sc.setCheckpointDir(root)
    # setCheckpointDir adds a random subfolder; use the one Spark made.
    return (sc.getCheckpointDir() or root).rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """The path of a fresh folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/work/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and forget its plan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Deal ``df`` over the cluster's cores when one split of its source holds too many rows.

    With ``rows_per_task`` a large source is cut into more tasks than cores, so
    that a task holds about that many rows however large the source is.

    CPU-heavy per-row work (splitting post text into words) would otherwise
    run in as many tasks as the source has filled splits.  A large file that
    was written in one piece has many splits, but all its rows are in one.
    Sources split about as evenly as wanted, and streams, are returned
    unchanged.  Use it on table scans: counting the rows of a join or
    aggregation would run it.

    Spark moves later filters to the source's own tasks; a costly one should
    test a column that an ``explode_outer`` makes, which stays on the dealt rows.
    """
    if df.isStreaming:
        return df
    try:
        wanted = df.sparkSession.sparkContext.defaultParallelism
    except Exception:
        # Sessions without a Spark context (such as Spark Connect) keep the input split.
        return df
    splits = df.groupBy(F.spark_partition_id()).count()
    rows, largest = splits.agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
    if rows_per_task:
        wanted = max(wanted, -(-rows // rows_per_task))
    if largest * wanted <= 2 * rows:
        return df
    return df.repartition(wanted)
