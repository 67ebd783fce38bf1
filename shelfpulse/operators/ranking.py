"""Weekly ranking: join totals to the catalog, clean, deduplicate, rank.

The heavy steps are the totals (one partial aggregation per request URL)
and the join to the catalog.  After that each row is one catalog book, and
the two edition-deduplication passes are partial aggregations on small keys.
The curated earliest-edition list is small and joined after a size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse import config
from shelfpulse.functions import text
from shelfpulse.sources import replies

RANK_COLUMNS = ["rank", "shortened_title", "author", "year", "mentions", "query"]
BOOK_COLUMNS = ["query", "shortened_title", "author", "year", "mentions"]


def week_bounds(as_of: dt.datetime = config.AS_OF):
    return F.lit(as_of - config.WEEK).cast("timestamp"), F.lit(as_of).cast("timestamp")


def weekly_mentions(count_replies: DataFrame, as_of: dt.datetime = config.AS_OF) -> DataFrame:
    """Seven-day totals per request URL from its latest usable reply.

    A reply is usable when it gave at least one bucket; the latest has the
    greatest ``fetched_at``, ties to the greater ``reply_id``.  Its buckets
    starting in ``[as_of - 7 days, as_of)`` are summed; URLs whose latest
    reply has no such bucket give no row.
    """
    lo, hi = week_bounds(as_of)
    in_week = lambda b: (b["start_date"] >= lo) & (b["start_date"] < hi)
    # One projection per reply, so each body is parsed once; the "usable"
    # test sits inside the aggregate (max ignores NULLs) rather than in a
    # filter that the optimizer would evaluate as a second parse.
    per_reply = (replies.reply_buckets(count_replies)
                 .select("request_url", F.when(F.size("buckets") > 0, F.struct(
                     "fetched_at", "reply_id",
                     F.size(F.filter("buckets", in_week)).alias("n_week"),
                     F.aggregate(F.filter("buckets", in_week), F.lit(0).cast("bigint"),
                                 lambda acc, b: acc + F.coalesce(b["tweet_count"], F.lit(0)))
                     .alias("total"))).alias("reply")))
    return (per_reply.groupBy("request_url").agg(F.max("reply").alias("r"))
            .where(F.col("r.n_week") > 0)
            .select("request_url", F.col("r.total").alias("total_count")))


def week_buckets(count_replies: DataFrame, as_of: dt.datetime = config.AS_OF) -> DataFrame:
    """The buckets that ``weekly_mentions`` adds up, one row each with their request URL."""
    lo, hi = week_bounds(as_of)
    usable = F.when(F.size("buckets") > 0, F.struct("fetched_at", "reply_id", "buckets"))
    return (replies.reply_buckets(count_replies).groupBy("request_url").agg(F.max(usable).alias("reply"))
            .select("request_url", F.inline("reply.buckets"))
            .where((F.col("start_date") >= lo) & (F.col("start_date") < hi)))


def first_publication_years(editions: DataFrame, catalog: DataFrame, curated: DataFrame) -> DataFrame:
    """(query, year, n_editions) per catalog query: the earliest year of any known edition.

    ``editions`` are normalized metadata rows with their canonical query, the
    incomplete ones too.  The curated list is matched on the title and author
    of every edition, not only of the one in the catalog.
    """
    listed = (curated.where(F.col("year").isNotNull()).groupBy(text.title_key("title").alias("tkey"), "author")
              .agg(F.min("year").alias("list_year")))
    known = (editions.transform(publication_year).transform(author_display_name)
             .withColumn("tkey", text.title_key("title_short")).join(listed, ["tkey", "author"], "left")
             .groupBy("query").agg(F.min(F.least("year", "list_year")).cast("int").alias("year"),
                                   F.count_distinct("isbn").alias("n_editions")))
    return catalog.select("query").join(known, "query").select("query", "year", "n_editions")


def request_url_key(urls: DataFrame, prefix: str = config.COUNT_PREFIX) -> DataFrame:
    """Distinct request URLs with the query after the count prefix (or NULL)."""
    return (urls.select("request_url").distinct()
            .select("request_url", text.query_of_url("request_url", prefix).alias("query")))


def counts_catalog_join(totals: DataFrame, catalog: DataFrame,
                        prefix: str = config.COUNT_PREFIX) -> DataFrame:
    """Attach the catalog book to each weekly total; unmatched totals drop."""
    keyed = totals.select(text.query_of_url("request_url", prefix).alias("query"),
                          "total_count").where(F.col("query").isNotNull())
    books = catalog.select("query", "title", "title_short", "authors", "date_published")
    return (keyed.join(books, "query", "inner")
            .select("query", "total_count", "title", "title_short", "authors",
                    "date_published"))


def publication_year(df: DataFrame) -> DataFrame:
    """Add ``year``: the date's first four characters as an integer, else NULL."""
    return df.withColumn("year", text.leading_year("date_published"))


def author_display_name(df: DataFrame) -> DataFrame:
    """Add ``author``: 'Last, First' flipped to 'First Last'."""
    return df.withColumn("author", text.display_author("authors"))


def earliest_edition_join(df: DataFrame, editions: DataFrame) -> DataFrame:
    """Use the curated earliest-edition year where title key and author match.

    The list is reduced to its lowest non-NULL year per (title key, author)
    so the join cannot fan out.  It is small, so Spark's size check (the
    broadcast threshold, re-checked at run time by AQE) broadcasts it; a
    larger list would fall back to a shuffle join.
    """
    curated = (editions.where(F.col("year").isNotNull())
               .groupBy(text.title_key("title").alias("tkey"), "author")
               .agg(F.min("year").alias("list_year")))
    keyed = df.withColumn("tkey", text.title_key("title_short"))
    joined = keyed.join(curated, ["tkey", "author"], "left")
    return joined.select(
        "query", F.col("title_short").alias("shortened_title"), "author",
        F.coalesce("list_year", "year").cast("int").alias("year"),
        F.col("total_count").cast("bigint").alias("mentions"))


def year_override(df: DataFrame, overrides: dict[str, int] | None = None) -> DataFrame:
    """Force the year of titles listed in ``overrides`` (exact title match)."""
    overrides = config.YEAR_OVERRIDES if overrides is None else overrides
    year = F.col("year")
    for title, forced in overrides.items():
        year = F.when(F.col("shortened_title") == title, F.lit(forced)).otherwise(year)
    return df.withColumn("year", year.cast("int"))


def author_blocklist(df: DataFrame, patterns: list[str] | None = None) -> DataFrame:
    """Drop rows whose author contains a match of any pattern."""
    patterns = config.AUTHOR_BLOCKLIST if patterns is None else patterns
    if not patterns:
        return df
    alternation = "|".join(f"(?:{p})" for p in patterns)
    return df.where(~F.coalesce(F.col("author").rlike(alternation), F.lit(False)))


def title_cleanup(df: DataFrame, dropped: list[str] | None = None) -> DataFrame:
    """Remove '(...)' from short titles, strip, and drop listed titles."""
    dropped = config.DROPPED_TITLES if dropped is None else dropped
    out = df.withColumn("shortened_title", text.remove_parens("shortened_title"))
    return out.where(~F.col("shortened_title").isin(dropped))


def _first_by_mentions(df: DataFrame, keys: list, within: tuple[str, ...]) -> DataFrame:
    """First row per key in order of mentions descending, then query."""
    best = F.min(F.struct((-F.col("mentions")).alias("neg"), *BOOK_COLUMNS)).alias("b")
    return df.groupBy(*within, *keys).agg(best).select(*within, *[F.col("b")[c].alias(c) for c in BOOK_COLUMNS])


def edition_dedup(df: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Keep one row per (title, author's first word), then per (title, surname).

    The surname is the author's third word if any, else the second, else
    NULL; NULL surnames of one title form one group.  Mentions are not summed.
    ``within`` names columns that separate rankings, such as a language.
    """
    words = F.split(F.col("author"), f"{text.WS}+")
    first = F.get(words, 0)
    surname = F.coalesce(F.get(words, 2), F.get(words, 1))
    pass1 = _first_by_mentions(df.withColumn("w1", first), ["shortened_title", "w1"], within)
    return _first_by_mentions(pass1.withColumn("sn", surname), ["shortened_title", "sn"], within)


def top_k_books(df: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """The ``k`` rows with most mentions, ties to the smaller query."""
    return df.orderBy(F.desc("mentions"), F.asc("query")).limit(k).select(*BOOK_COLUMNS)


def rank_books(df: DataFrame) -> DataFrame:
    """Number bounded top rows from 1 by mentions, then query (no ties)."""
    w = Window.orderBy(F.desc("mentions"), F.asc("query"))
    return df.withColumn("rank", F.row_number().over(w).cast("int")).select(*RANK_COLUMNS)


def cleaned_books(totals: DataFrame, catalog: DataFrame, editions: DataFrame,
                  patterns: list[str] | None = None, overrides: dict[str, int] | None = None,
                  prefix: str = config.COUNT_PREFIX) -> DataFrame:
    """The books of per-request totals with clean titles, display authors and first years."""
    return (counts_catalog_join(totals, catalog, prefix)
            .transform(publication_year)
            .transform(author_display_name)
            .transform(lambda d: earliest_edition_join(d, editions))
            .where(F.col("year").isNotNull())
            .transform(lambda d: year_override(d, overrides))
            .transform(lambda d: author_blocklist(d, patterns))
            .transform(title_cleanup))


def rank_top_books(totals: DataFrame, catalog: DataFrame, editions: DataFrame,
                   k: int = config.TOP_K,
                   patterns: list[str] | None = None,
                   overrides: dict[str, int] | None = None,
                   prefix: str = config.COUNT_PREFIX) -> DataFrame:
    """The weekly top-k chain from per-request totals to ranked rows."""
    return (cleaned_books(totals, catalog, editions, patterns, overrides, prefix)
            .transform(edition_dedup)
            .transform(lambda d: top_k_books(d, k))
            .transform(rank_books))


def rank_top_books_within(totals: DataFrame, catalog: DataFrame, editions: DataFrame, group: str,
                          k: int = config.TOP_K) -> DataFrame:
    """``rank_top_books`` for each value of ``group`` on its own, from totals per (group, query).

    Each book is cleaned once, however many groups mention it.
    """
    urls = totals.select(text.request_url("query").alias("request_url"), F.lit(0).alias("total_count")).distinct()
    books = cleaned_books(urls, catalog, editions).drop("mentions")
    ranked = Window.partitionBy(group).orderBy(F.desc("mentions"), F.asc("query"))
    return (edition_dedup(totals.join(books, "query"), (group,))
            .withColumn("rank", F.row_number().over(ranked).cast("int")).where(F.col("rank") <= k)
            .select(group, *RANK_COLUMNS))
