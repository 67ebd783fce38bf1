"""Named queries of the weekly ranking from stored count replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse import config, schemas
from shelfpulse.operators import live, mentions, ranking, reports
from shelfpulse.plans import common
from shelfpulse.session import new_work_dir
from shelfpulse.sources import files, replies


def _joined(spark: SparkSession, base_dir: str) -> DataFrame:
    t = common.tables(spark, base_dir)
    return ranking.counts_catalog_join(common.weekly_totals(t), common.book_catalog(t))


def _with_editions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = common.tables(spark, base_dir)
    rows = ranking.author_display_name(ranking.publication_year(_joined(spark, base_dir)))
    return ranking.earliest_edition_join(rows, t.earliest_editions)


def count_reply_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per time bucket of every usable count reply."""
    return replies.count_reply_flatten(common.tables(spark, base_dir).count_replies)


def count_reply_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classify every count reply; non-ok replies go to a quarantine table."""
    t = common.tables(spark, base_dir)
    checked = replies.count_reply_validation(t.count_replies, ("body",))
    replies.quarantine(checked, f"{new_work_dir(spark, 'count-quarantine')}/quarantine")
    return checked.drop("body")


def weekly_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-day totals per request URL from its latest usable reply."""
    return common.weekly_totals(common.tables(spark, base_dir))


def request_url_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog query key of each distinct count request URL."""
    return ranking.request_url_key(common.tables(spark, base_dir).count_replies)


def counts_catalog_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly totals with their catalog book."""
    return _joined(spark, base_dir)


def publication_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publication year of each joined book."""
    return ranking.publication_year(_joined(spark, base_dir)).select(
        "query", "date_published", "year")


def author_display_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display name of each joined book's authors."""
    return ranking.author_display_name(_joined(spark, base_dir)).select("query", "authors", "author")


def earliest_edition_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joined books with the curated earliest-edition year where listed."""
    return _with_editions(spark, base_dir)


def year_override(spark: SparkSession, base_dir: str) -> DataFrame:
    """Books with a year, listed titles forced to their year."""
    return ranking.year_override(_with_editions(spark, base_dir).where(F.col("year").isNotNull()))


def author_blocklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Books whose author matches no blocklisted pattern."""
    return ranking.author_blocklist(year_override(spark, base_dir))


def title_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Books with parenthesised text removed from titles, 'It' dropped."""
    return ranking.title_cleanup(author_blocklist(spark, base_dir))


def edition_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One book per title and author first word, then title and surname."""
    return ranking.edition_dedup(title_cleanup(spark, base_dir))


def top_k_books(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 books with most mentions."""
    return ranking.top_k_books(edition_dedup(spark, base_dir))


def rank_books(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top books numbered from 1."""
    return ranking.rank_books(top_k_books(spark, base_dir))


def weekly_top_books(spark: SparkSession, base_dir: str) -> DataFrame:
    """The week's 100 most-mentioned books from stored count replies."""
    return common.weekly_top_books(common.tables(spark, base_dir))


def latest_bucket_per_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request's latest count bucket; its end is the batch cursor."""
    return live.latest_bucket_per_query(count_reply_flatten(spark, base_dir))


def csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-request cursors written as CSV with a header and registered as a table."""
    work = new_work_dir(spark, "cursors")
    table = "cursors_" + work.rsplit("-", 1)[-1]
    return files.csv_export(latest_bucket_per_query(spark, base_dir), f"{work}/cursors_csv",
                            table, schemas.CURSORS_CSV)


def snapshot_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the weekly top books as latest copy and run-stamped history."""
    root = f"{new_work_dir(spark, 'top-books')}/top_books"
    files.publish_snapshot(weekly_top_books(spark, base_dir), root, config.RUN_ID)
    history = files.read_history(spark, root, schemas.TOP_BOOKS)
    return history.where(F.col("run_id") == config.RUN_ID)


def mentions_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly top-book mentions summed by publication year."""
    return reports.mentions_by_year(weekly_top_books(spark, base_dir))


def mentions_by_year_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly top-book mentions summed by 25-year publication bands."""
    return reports.mentions_by_year_band(weekly_top_books(spark, base_dir))


def sample_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    """A seeded sample of 25 weekly top-book queries."""
    return mentions.sample_queries(weekly_top_books(spark, base_dir))
