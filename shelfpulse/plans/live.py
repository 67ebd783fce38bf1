"""Named queries of the speed layer and the dashboard, in batch form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.operators import live, reports
from shelfpulse.plans import common
from shelfpulse.session import cut_lineage


def _batch(spark: SparkSession, base_dir: str):
    t = common.tables(spark, base_dir)
    catalog = cut_lineage(common.book_catalog(t))
    top = cut_lineage(common.weekly_top_books(t, catalog))
    return t, catalog, top


def _deltas(spark: SparkSession, base_dir: str):
    t, catalog, top = _batch(spark, base_dir)
    return top, cut_lineage(common.deltas(t, top, catalog))


def cursor_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the batch counts stopped for each weekly top book."""
    t, _, top = _batch(spark, base_dir)
    return common.cursors(t, top)


def mention_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each top book's mentions since its batch cursor."""
    return _deltas(spark, base_dir)[1]


def live_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batch top 100 plus live deltas, re-ranked."""
    top, deltas = _deltas(spark, base_dir)
    return live.live_leaderboard(top, deltas)


def update_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """One update record per top book that gained mentions."""
    top, deltas = _deltas(spark, base_dir)
    return live.update_feed(top, deltas)


def leaderboard_refresh_rounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live top 100 refreshed one book per round, standings after each round."""
    top, deltas = _deltas(spark, base_dir)
    return live.refresh_rounds(top, deltas)


def mentions_by_author(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live leaderboard mentions per author, largest first."""
    return reports.mentions_by_author(live_leaderboard(spark, base_dir))


def author_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranked author totals split into near-equal chart pages."""
    return reports.author_pages(cut_lineage(mentions_by_author(spark, base_dir)))
