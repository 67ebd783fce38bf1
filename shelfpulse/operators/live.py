"""Speed layer: per-book cursors, deltas since the cursor, live re-ranking.

Everything after the cursor lookup concerns the bounded top-k list, so the
book side is broadcast and the post feed is read once, with a
``created_at >= earliest cursor`` filter that Parquet can use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse import config
from shelfpulse.functions import text
from shelfpulse.operators import matching

LIVE_COLUMNS = ["rank", "shortened_title", "author", "year", "mentions", "query"]


def latest_bucket_per_query(buckets: DataFrame) -> DataFrame:
    """Per request URL, the bucket with the greatest start (ties: end, reply).

    Its ``end_date`` is where the batch counts stopped for that query.
    """
    best = F.max(F.struct("start_date", "end_date", "reply_id", "tweet_count")).alias("b")
    return (buckets.groupBy("request_url").agg(best)
            .select("request_url", F.col("b.start_date").alias("start_date"),
                    F.col("b.end_date").alias("end_date"),
                    F.col("b.tweet_count").alias("tweet_count")))


def cursor_lookup(top_books: DataFrame, latest: DataFrame, as_of: dt.datetime = config.AS_OF,
                  prefix: str = config.COUNT_PREFIX) -> DataFrame:
    """Each top book's cursor: its latest bucket end, else ``as_of``."""
    keyed = latest.select(text.query_of_url("request_url", prefix).alias("query"),
                          F.col("end_date").alias("cursor"))
    books = top_books.select("query").distinct()
    return (books.join(keyed, "query", "left")
            .select("query", F.coalesce("cursor", F.lit(as_of).cast("timestamp")).alias("cursor")))


def earliest_cursor(cursors: DataFrame):
    """The earliest cursor of a bounded cursor list, as a Python value."""
    return cursors.agg(F.min("cursor").alias("c")).first()["c"]


def mention_deltas(cursors: DataFrame, posts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct posts mentioning each top book created at or after its cursor."""
    start = earliest_cursor(cursors)
    recent = posts if start is None else posts.where(F.col("created_at") >= F.lit(start))
    books = catalog.join(F.broadcast(cursors.select("query")), "query", "left_semi")
    cand = matching.mention_candidates(recent, books, ["created_at"])
    # Each (post, book) once, dated by its earliest matching delivery.
    firsts = cand.groupBy("post_id", "query").agg(F.min("created_at").alias("created_at"))
    counted = (firsts.join(F.broadcast(cursors), "query")
               .where(F.col("created_at") >= F.col("cursor"))
               .groupBy("query").agg(F.count("*").alias("delta")))
    return (cursors.join(counted, "query", "left")
            .select("query", "cursor", F.coalesce("delta", F.lit(0)).cast("bigint").alias("delta")))


def rerank(df: DataFrame) -> DataFrame:
    """Rank a bounded list from 1 by mentions descending, then query."""
    w = Window.orderBy(F.desc("mentions"), F.asc("query"))
    return df.withColumn("rank", F.row_number().over(w).cast("int")).select(*LIVE_COLUMNS)


def live_leaderboard(top_books: DataFrame, deltas: DataFrame) -> DataFrame:
    """Batch top-k plus deltas joined on query, re-ranked; no book can enter."""
    joined = top_books.join(deltas.select("query", "delta"), "query", "left")
    return rerank(joined.withColumn(
        "mentions", (F.col("mentions") + F.coalesce("delta", F.lit(0))).cast("bigint")))


def update_feed(top_books: DataFrame, deltas: DataFrame) -> DataFrame:
    """One record per top book with a positive delta, with a readable message."""
    rows = (top_books.join(deltas.where(F.col("delta") > 0), "query")
            .select("query", F.col("shortened_title").alias("title"), "author", "delta", "cursor"))
    message = F.concat(F.col("delta").cast("string"), F.lit(" mentions of "), F.col("title"),
                       F.lit(" by "), F.col("author"), F.lit(" since "),
                       F.date_format(F.to_utc_timestamp("cursor", F.current_timezone()),
                                     "yyyy-MM-dd HH:mm:ss"), F.lit("."))
    return rows.withColumn("message", message)


def refresh_rounds(top_books: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply the deltas one book per round, in batch rank order, re-ranking each time.

    Round r adds the delta of the book ranked r in the batch list.  Each row
    is one book's standing after one round: ``round``, the book updated in
    that round, and the ranked list.  The list is bounded by k, so the
    k x k rows come from exploding a bounded sequence, not from a join.
    """
    books = (top_books.join(deltas.select("query", "delta"), "query", "left")
             .withColumn("delta", F.coalesce("delta", F.lit(0)).cast("bigint")))
    n = F.count("*").over(Window.partitionBy(F.lit(1)))
    per_round = (books.withColumn("n", n)
                 .withColumn("round", F.explode(F.sequence(F.lit(1), F.col("n")))))
    applied = per_round.withColumn(
        "mentions", F.col("mentions") + F.when(F.col("rank") <= F.col("round"), F.col("delta"))
        .otherwise(F.lit(0)))
    updated = books.select(F.col("rank").alias("round"), F.col("query").alias("updated_query"),
                           F.col("delta").alias("round_delta"))
    w = Window.partitionBy("round").orderBy(F.desc("mentions"), F.asc("query"))
    return (applied.withColumn("new_rank", F.row_number().over(w).cast("int"))
            .join(F.broadcast(updated), "round")
            .select(F.col("round").cast("int"), "updated_query", "round_delta",
                    F.col("new_rank").alias("rank"), "shortened_title", "author", "year",
                    F.col("mentions").cast("bigint"), "query"))
