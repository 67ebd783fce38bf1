"""Build the keyword catalog: one canonical query per book.

Each step is a narrow transformation except ``first_per_query``, which is
one hash aggregation on the query key.  It takes the minimum of a struct
whose leading fields are the tie-break order, so it combines map-side and a
query with very many editions never lands whole in one task.  Exact repeats
of metadata rows collapse there too, which makes a separate ``distinct``
shuffle unnecessary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse import schemas
from shelfpulse.functions import text

META_COLUMNS = ["isbn", "title", "authors", "publisher", "pages",
                "date_published", "image", "binding", "run_id"]


def snapshot_union(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Stored metadata history plus a run's flattened replies, by column name."""
    out = history.unionByName(new_rows, allowMissingColumns=True)
    if "reply_id" not in out.columns:
        out = out.withColumn("reply_id", F.lit(None))
    return out.select(*META_COLUMNS, F.col("reply_id").cast("bigint"))


def distinct_rows(meta: DataFrame) -> DataFrame:
    """Remove identical metadata rows, comparing every column."""
    return meta.select(*META_COLUMNS).distinct()


def author_list_clean(meta: DataFrame) -> DataFrame:
    """Keep rows whose authors is a list; render it as one stripped string.

    NULL elements are skipped; names keep their commas; rows whose joined
    string is empty are dropped.
    """
    joined = text.strip_ws(F.array_join("authors", " "))
    return (meta.where(F.col("authors").isNotNull())
            .withColumn("authors", joined)
            .where(F.col("authors") != "")
            .select(*META_COLUMNS))


def short_title(df: DataFrame) -> DataFrame:
    """Add ``title_short``, the title before its first colon; drop NULL titles."""
    return (df.where(F.col("title").isNotNull())
            .withColumn("title_short", text.short_title("title")))


def text_normalize(df: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    """Add ``query``: title and authors as lower-case words in original order.

    The query is made once a row, by a generator that gives exactly one.  A
    plain column would be made anew for every later filter and every use in
    one, and in the few tasks that read the source.
    """
    words = text.keyword_words("title_short", "authors", stop_words)
    return df.drop("query").select("*", F.explode_outer(F.array(text.render_query(words))).alias("query"))


def complete_metadata_filter(df: DataFrame) -> DataFrame:
    """Require an author string, a page count and a publication date."""
    return df.where((text.strip_ws("authors") != "")
                    & F.col("pages").isNotNull()
                    & F.col("date_published").isNotNull())


def min_distinct_tokens(df: DataFrame, minimum: int = 3) -> DataFrame:
    """Drop queries with fewer than ``minimum`` distinct words."""
    return df.where(F.size(F.array_distinct(text.query_words("query"))) >= minimum)


def doubled_phrase_filter(df: DataFrame) -> DataFrame:
    """Drop queries in which every distinct word occurs exactly twice."""
    words = text.query_words("query")
    # Every distinct word exactly twice <=> the sorted words equal the
    # sorted distinct words each written twice (no quadratic counting).
    doubled = F.flatten(F.transform(F.array_distinct(words), lambda w: F.array(w, w)))
    all_twice = F.array_sort(words) == F.array_sort(doubled)
    return df.where(~all_twice)


def canonical_query_key(df: DataFrame) -> DataFrame:
    """Sort each query's words into the canonical key (repeats kept)."""
    return df.withColumn("query", text.canonical_key("query"))


def first_per_query(df: DataFrame) -> DataFrame:
    """One edition per query: oldest run, then smallest ISBN and fields.

    NULLs sort first.  Runs as a partial (map-side) aggregation.
    """
    order = ["run_id", "isbn", "title", "authors", "publisher", "pages",
             "date_published", "image", "binding", "title_short"]
    best = F.min(F.struct(*order)).alias("best")
    return (df.groupBy("query").agg(best)
            .select(*[F.col("best")[c].alias(c) for c in order], "query")
            .select(*schemas.CATALOG_COLUMNS))


def author_only_filter(df: DataFrame) -> DataFrame:
    """Drop queries whose word set equals the author's word set."""
    qset = F.array_sort(F.array_distinct(text.query_words("query")))
    return df.where(qset != text.author_word_set("authors"))


def build_catalog(meta: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    """The deduplicated keyword catalog from metadata rows (any history).

    Steps in order: author_list_clean, short_title, text_normalize,
    complete_metadata_filter, min_distinct_tokens, doubled_phrase_filter,
    canonical_query_key, first_per_query, author_only_filter.
    """
    return (meta
            .transform(author_list_clean)
            .transform(short_title)
            .transform(lambda d: text_normalize(d, stop_words))
            .transform(complete_metadata_filter)
            .transform(min_distinct_tokens)
            .transform(doubled_phrase_filter)
            .transform(canonical_query_key)
            .transform(first_per_query)
            .transform(author_only_filter))


def catalog_merge(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Upsert: stored queries keep their row; new queries are inserted."""
    fresh = new_rows.join(stored.select("query"), "query", "left_anti")
    return stored.unionByName(fresh.select(*schemas.CATALOG_COLUMNS))
