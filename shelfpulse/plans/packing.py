"""Named queries of request packing for a rate-limited count service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse import config
from shelfpulse.functions import text
from shelfpulse.operators import mentions, packing, ranking
from shelfpulse.plans import common
from shelfpulse.session import cut_lineage


def query_pack(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog queries packed into count requests under 512 characters."""
    return packing.query_pack(common.book_catalog(common.tables(spark, base_dir)))


def query_unpack(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored count request URLs split into one request per book."""
    return packing.query_unpack(common.tables(spark, base_dir).count_replies)


def _pack_counts(catalog: DataFrame, matches: DataFrame) -> DataFrame:
    packs = cut_lineage(packing.query_pack(catalog))
    return packing.pack_counts(packs, matches)


def pack_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct mentioning posts per packed request."""
    t = common.tables(spark, base_dir)
    catalog = cut_lineage(common.book_catalog(t))
    return _pack_counts(catalog, common.all_mentions(t, catalog))


def pack_prune(spark: SparkSession, base_dir: str) -> DataFrame:
    """Busiest non-empty packs expanded to single-book requests."""
    return packing.pack_prune(pack_counts(spark, base_dir))


def top_books_via_packs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The week's top 100 found by group testing over packed requests.

    Packs are counted over the week's posts, and only the busiest are expanded
    to single books, which are counted alone and ranked by the weekly chain.
    A book is never mentioned more often than its pack, so the ranking is exact
    once every pack that reaches the last ranked book's count is expanded.
    """
    t = common.tables(spark, base_dir)
    catalog = cut_lineage(common.book_catalog(t))
    week = cut_lineage(common.week_mentions(t, catalog))
    counts = cut_lineage(_pack_counts(catalog, week).where("n_posts > 0"))
    busiest = counts.orderBy(F.desc("n_posts")).limit(config.TOP_PACKS)
    floor = busiest.agg(F.coalesce(F.min("n_posts"), F.lit(1))).first()[0]
    while True:
        expanded = packing.query_unpack(counts.where(F.col("n_posts") >= floor).select("request_url"))
        singles = expanded.select(text.query_of_url("request_url").alias("query")).distinct()
        totals = week.join(singles, "query", "left_semi").transform(mentions.weekly_mentions_posts)
        top = cut_lineage(ranking.rank_top_books(totals, catalog, t.earliest_editions))
        books, last = top.agg(F.count("*"), F.min("mentions")).first()
        needed = last if books >= config.TOP_K else 1
        if floor <= needed:
            return top
        floor = needed
