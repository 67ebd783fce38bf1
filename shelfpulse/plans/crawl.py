"""Named queries of ISBN mining from the crawl index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.operators import crawl
from shelfpulse.plans import common
from shelfpulse.session import checkpoint_root, cut_lineage, new_work_dir
from shelfpulse.sources import files

ISBN_JSON_SCHEMA = "ISBN string"


def _product_rows(spark: SparkSession, base_dir: str, crawl_id: str | None = None) -> DataFrame:
    index = common.tables(spark, base_dir).crawl_index
    crawl_id = crawl_id or crawl.latest_crawl_id(index)
    return crawl.product_url_filter(crawl.crawl_index_scan(index, crawl_id))


def latest_crawl(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest crawl id of the index."""
    return crawl.latest_crawl(common.tables(spark, base_dir).crawl_index)


def crawl_index_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """URLs and archive locators of the newest crawl."""
    index = common.tables(spark, base_dir).crawl_index
    return crawl.crawl_index_scan(index, crawl.latest_crawl_id(index))


def product_url_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Book product pages of the newest crawl."""
    return _product_rows(spark, base_dir)


def isbn_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ISBN of each product page of the newest crawl."""
    return crawl.isbn_extract(_product_rows(spark, base_dir))


def parquet_ctas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace a named Parquet table with the newest crawl's product rows.

    Each input folder has one table of its own, however often this runs.
    """
    table = files.table_name("product_pages", base_dir)
    return files.parquet_ctas(_product_rows(spark, base_dir), table, f"{checkpoint_root(spark)}/tables/{table}")


def _export(spark: SparkSession, base_dir: str, work: str) -> str:
    products = _product_rows(spark, base_dir)
    path = f"{work}/isbn_json"
    files.json_gzip_export(crawl.isbn_extract(products).select(F.col("isbn").alias("ISBN")), path)
    return path


def json_gzip_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product-row ISBNs written as gzip JSON lines, read back."""
    path = _export(spark, base_dir, new_work_dir(spark, "isbn-export"))
    return spark.read.schema(ISBN_JSON_SCHEMA).json(path)


def json_gzip_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every .gz JSON-lines file of the ISBN export, values kept as strings."""
    path = _export(spark, base_dir, new_work_dir(spark, "isbn-scan"))
    return files.json_gzip_scan(spark, path, ISBN_JSON_SCHEMA).select(F.col("ISBN").alias("isbn"))


def isbn_mining(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct ISBNs of the newest crawl, stored as JSON files."""
    path = _export(spark, base_dir, new_work_dir(spark, "isbn-mining"))
    scanned = files.json_gzip_scan(spark, path, ISBN_JSON_SCHEMA)
    return scanned.select(F.col("ISBN").alias("isbn")).distinct()


def isbn_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mined ISBNs grouped into metadata request payloads of at most 1,000."""
    return crawl.isbn_batches(cut_lineage(crawl.isbn_mining(_product_rows(spark, base_dir))))


def isbn_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-run metadata of the ISBNs mined from the newest crawl."""
    t = common.tables(spark, base_dir)
    mined = crawl.isbn_mining(_product_rows(spark, base_dir))
    return crawl.isbn_enrich(common.new_metadata(t), mined)
