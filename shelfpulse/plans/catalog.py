"""Named queries of the keyword catalog, each over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse import config, schemas
from shelfpulse.operators import catalog as cat
from shelfpulse.operators import reports
from shelfpulse.plans import common
from shelfpulse.session import cut_lineage, new_work_dir
from shelfpulse.sources import files, replies


def _cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.author_list_clean(common.metadata_union(common.tables(spark, base_dir)))


def _normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.text_normalize(cat.short_title(_cleaned(spark, base_dir)))


def metadata_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Books of each status-200 metadata reply, one row per returned book."""
    return common.new_metadata(common.tables(spark, base_dir))


def snapshot_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored metadata history plus the current run's books, by column name."""
    return common.metadata_union(common.tables(spark, base_dir))


def meta_reply_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classify every metadata reply; non-ok replies go to a quarantine table."""
    t = common.tables(spark, base_dir)
    checked = replies.meta_reply_validation(t.meta_replies, ("body",))
    replies.quarantine(checked, f"{new_work_dir(spark, 'meta-quarantine')}/quarantine")
    return checked.drop("body")


def distinct_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct stored metadata rows, comparing every column."""
    return cat.distinct_rows(common.tables(spark, base_dir).book_meta)


def author_list_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose authors is a list, authors rendered as one string."""
    return _cleaned(spark, base_dir)


def short_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored titles cut at their first colon."""
    meta = common.tables(spark, base_dir).book_meta
    return cat.short_title(meta).select("isbn", "run_id", "title", "title_short")


def text_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title and authors as a lower-case keyword query, original word order."""
    return _normalized(spark, base_dir)


def complete_metadata_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized rows with authors, a page count and a publication date."""
    return cat.complete_metadata_filter(_normalized(spark, base_dir))


def min_distinct_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete rows whose query has at least three distinct words."""
    return cat.min_distinct_tokens(complete_metadata_filter(spark, base_dir))


def doubled_phrase_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows not made of words that all occur exactly twice."""
    return cat.doubled_phrase_filter(min_distinct_tokens(spark, base_dir))


def canonical_query_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with the order-free canonical query key."""
    return cat.canonical_query_key(doubled_phrase_filter(spark, base_dir))


def first_per_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """One edition per canonical query, oldest run first."""
    return cat.first_per_query(canonical_query_key(spark, base_dir))


def author_only_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """First editions whose query is more than the author's name."""
    return cat.author_only_filter(first_per_query(spark, base_dir))


def book_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The deduplicated keyword catalog over all stored and new metadata."""
    return common.book_catalog(common.tables(spark, base_dir))


def catalog_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the current run's catalog rows into a stored catalog, in place.

    The stored catalog is built from the metadata history and written to a
    fresh folder; the merge result is checkpointed (cutting its lineage to
    the files it replaces) and written over it.
    """
    t = common.tables(spark, base_dir)
    path = f"{new_work_dir(spark, 'catalog')}/catalog"
    cat.build_catalog(t.book_meta).write.mode("overwrite").parquet(path)
    new_rows = cat.build_catalog(common.new_metadata(t))
    stored = spark.read.schema(schemas.CATALOG).parquet(path)
    cut_lineage(cat.catalog_merge(stored, new_rows)).write.mode("overwrite").parquet(path)
    return spark.read.schema(schemas.CATALOG).parquet(path)


SNAPSHOT_COLUMNS = ["isbn", "title", "authors", "publisher", "pages", "date_published",
                    "image", "binding", "title_short", "query"]


def json_snapshot_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the catalog as column-oriented JSON and read it back as strings."""
    catalog = book_catalog(spark, base_dir).select(*SNAPSHOT_COLUMNS)
    path = f"{new_work_dir(spark, 'catalog-json')}/snapshot"
    files.write_column_snapshot(catalog, path, label="query")
    return files.json_snapshot_scan(spark, path, SNAPSHOT_COLUMNS)


def snapshot_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Books tracked by the catalog and the week the snapshot covers."""
    return reports.snapshot_summary(book_catalog(spark, base_dir), config.AS_OF)
