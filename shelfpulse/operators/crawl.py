"""Mine ISBNs from the crawl index and enrich them with metadata.

The crawl to read is resolved to a literal first, so the scan filter on
``crawl`` reaches Parquet (and prunes partitions when the index is
partitioned by crawl).  The URL prefix test is written as ``startswith``,
which Parquet can use, ahead of the full pattern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse import config
from shelfpulse.operators import skew
from shelfpulse.session import cut_lineage

LOCATOR_COLUMNS = ["url", "warc_filename", "warc_record_offset", "warc_record_length"]


def latest_crawl(crawl_index: DataFrame) -> DataFrame:
    """One row: the greatest crawl id (ids embed year and week)."""
    return crawl_index.agg(F.max("crawl").alias("crawl"))


def latest_crawl_id(crawl_index: DataFrame) -> str | None:
    """The newest crawl id as a Python string (one scalar to the driver)."""
    return latest_crawl(crawl_index).first()["crawl"]


def crawl_index_scan(crawl_index: DataFrame, crawl: str) -> DataFrame:
    """Rows of one crawl with the URL and its archive locator."""
    return crawl_index.where(F.col("crawl") == F.lit(crawl)).select(*LOCATOR_COLUMNS)


def product_url_pattern(store_prefix: str = config.STORE_PREFIX) -> str:
    """Store prefix, a slug without '/', '/dp/', ten digits starting 0 or 1, '/'."""
    escaped = "".join("\\" + c if c in r".^$*+?()[]{}|\/" else c for c in store_prefix)
    return "^" + escaped + r"[^/]+/dp/[01][0-9]{9}/"


def product_url_filter(rows: DataFrame, store_prefix: str = config.STORE_PREFIX) -> DataFrame:
    """Keep captures of book product pages (ten-digit id starting with 0 or 1)."""
    url = F.col("url")
    return rows.where(url.startswith(store_prefix)
                      & url.rlike(product_url_pattern(store_prefix)))


def isbn_extract(rows: DataFrame) -> DataFrame:
    """The ISBN is the sixth '/'-separated field of a product URL."""
    return rows.select("url", F.split_part("url", F.lit("/"), F.lit(6)).alias("isbn"))


def isbn_mining(product_rows: DataFrame) -> DataFrame:
    """Distinct ISBNs of product rows."""
    return isbn_extract(product_rows).select("isbn").distinct()


def isbn_batches(isbns: DataFrame, batch_size: int = config.META_BATCH_SIZE,
                 shard_rows: int = 1_000_000) -> DataFrame:
    """Group ISBNs into request payloads ``isbns=a,b,...`` of at most ``batch_size``.

    ISBNs are hashed into shards of about ``shard_rows``; within a shard they
    are numbered in order and cut every ``batch_size``.  A batch is then one
    bounded ``collect_list``.  ``batch_id`` is shard * 2^32 + batch number.
    The ISBNs are read twice, so pass a stored or checkpointed DataFrame.
    """
    n = isbns.count()
    shards = max(1, -(-n // shard_rows))
    shard = F.pmod(F.xxhash64("isbn"), F.lit(shards))
    numbered = isbns.select("isbn", shard.alias("shard")).withColumn(
        "pos", F.row_number().over(Window.partitionBy("shard").orderBy("isbn")) - 1)
    batch_id = (F.col("shard") * F.lit(1 << 32) + F.floor(F.col("pos") / batch_size)).cast("bigint")
    grouped = numbered.groupBy(batch_id.alias("batch_id")).agg(
        F.array_sort(F.collect_list("isbn")).alias("isbns"))
    return grouped.select(
        "batch_id",
        F.concat(F.lit("isbns="), F.array_join("isbns", ",")).alias("payload"),
        F.size("isbns").cast("int").alias("n_isbns"))


def isbn_enrich(books: DataFrame, isbns: DataFrame) -> DataFrame:
    """Keep metadata rows whose ISBN was mined (string equality).

    The rows of an ISBN returned very often are salted over several tasks.
    """
    return skew.split_join(cut_lineage(books), isbns.select("isbn").distinct(), "isbn", "left_semi")
