"""Building blocks shared by the named queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse import config
from shelfpulse.functions import text
from shelfpulse.operators import catalog as cat
from shelfpulse.operators import crawl, live, matching, mentions, ranking
from shelfpulse.session import spread
from shelfpulse.sources import replies
from shelfpulse.sources.tables import Tables

#: Metadata rows and count replies that one task reads, and metadata replies, which hold up to 1,000 books each.
ROWS_PER_TASK = 50_000
META_REPLIES_PER_TASK = 20


def tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


def new_metadata(t: Tables) -> DataFrame:
    """Books of the current fetch run (flattened metadata replies)."""
    return replies.metadata_flatten(spread(t.meta_replies, META_REPLIES_PER_TASK))


def metadata_union(t: Tables) -> DataFrame:
    """Stored metadata history plus the current run's books."""
    return cat.snapshot_union(spread(t.book_meta, ROWS_PER_TASK), new_metadata(t))


def book_catalog(t: Tables) -> DataFrame:
    """The catalog over all stored and new metadata."""
    return cat.build_catalog(metadata_union(t))


def editions(t: Tables) -> DataFrame:
    """Every edition with its canonical query, the incomplete ones too."""
    named = cat.short_title(cat.author_list_clean(metadata_union(t)))
    return cat.canonical_query_key(cat.text_normalize(named))


def mined_isbns(t: Tables, crawl_id: str | None = None) -> DataFrame:
    crawl_id = crawl_id or crawl.latest_crawl_id(t.crawl_index)
    rows = crawl.product_url_filter(crawl.crawl_index_scan(t.crawl_index, crawl_id))
    return crawl.isbn_mining(rows)


def weekly_totals(t: Tables, as_of: dt.datetime = config.AS_OF) -> DataFrame:
    return ranking.weekly_mentions(spread(t.count_replies, ROWS_PER_TASK), as_of)


def weekly_top_books(t: Tables, catalog: DataFrame | None = None,
                     as_of: dt.datetime = config.AS_OF, k: int = config.TOP_K) -> DataFrame:
    """The ranked weekly top-k from stored count replies."""
    catalog = book_catalog(t) if catalog is None else catalog
    return ranking.rank_top_books(weekly_totals(t, as_of), catalog, t.earliest_editions, k)


def all_mentions(t: Tables, catalog: DataFrame | None = None) -> DataFrame:
    catalog = book_catalog(t) if catalog is None else catalog
    return matching.mention_match(t.posts, catalog)


def week_mentions(t: Tables, catalog: DataFrame, as_of: dt.datetime = config.AS_OF) -> DataFrame:
    """Mentions of posts created in the week before ``as_of`` (filter pushed to the scan)."""
    return matching.mention_match(mentions.week_posts(t.posts, as_of), catalog)


def cursors(t: Tables, top: DataFrame, as_of: dt.datetime = config.AS_OF) -> DataFrame:
    """Where the counts of the books in the bounded list ``top`` stopped; only their replies are parsed."""
    urls = top.select(text.request_url("query").alias("request_url"))
    wanted = t.count_replies.join(F.broadcast(urls), "request_url", "left_semi")
    latest = live.latest_bucket_per_query(replies.count_reply_flatten(wanted))
    return live.cursor_lookup(top, latest, as_of)


def deltas(t: Tables, top: DataFrame, catalog: DataFrame,
           as_of: dt.datetime = config.AS_OF) -> DataFrame:
    return live.mention_deltas(cursors(t, top, as_of), t.posts, catalog)
