"""What the accounts behind the posts read and say.

Accounts are counted, not posts, so an account that repeats itself counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.functions import text
from shelfpulse.operators import matching, skew
from shelfpulse.session import cut_lineage


def _numbered(df: DataFrame, value: str, tie: str, k: int) -> DataFrame:
    """The ``k`` rows of each query with the greatest ``value``, as ``position`` from 1."""
    best = Window.partitionBy("query").orderBy(F.desc(value), F.asc(tie))
    return df.withColumn("position", F.row_number().over(best).cast("int")).where(F.col("position") <= k)


def also_mentioned(posts: DataFrame, catalog: DataFrame, top_books: DataFrame, k: int = 10) -> DataFrame:
    """For each top book the ``k`` other books whose accounts overlap most with its own.

    Only pairs that an account makes are compared.  An account's top books
    travel as one short array to each book it mentions, and the books of a
    very busy account are spread over several tasks.
    """
    pairs = cut_lineage(matching.mention_candidates(posts, catalog, ["author_id"]).select("author_id", "query").distinct())
    sizes = cut_lineage(pairs.groupBy("query").agg(F.count("*").alias("n")))
    # The top books are a bounded list.
    tops = (pairs.join(F.broadcast(top_books.select("query")), "query", "left_semi")
            .groupBy("author_id").agg(F.collect_list("query").alias("tops")))
    both = (skew.split_join(pairs.withColumnRenamed("query", "also_query"), tops, "author_id", "inner")
            .select(F.explode("tops").alias("query"), "also_query").where("query <> also_query")
            .groupBy("query", "also_query").agg(F.count("*").alias("n_accounts")))
    own = F.broadcast(sizes.join(F.broadcast(top_books.select("query")), "query", "left_semi"))
    compared = (both.join(own, "query").join(sizes.toDF("also_query", "also_n"), "also_query")
                .withColumn("similarity", F.col("n_accounts") / (F.col("n") + F.col("also_n") - F.col("n_accounts"))))
    books = catalog.select(F.col("query").alias("also_query"), F.col("title_short").alias("also_title"),
                           F.col("authors").alias("also_authors"))
    return (books.join(F.broadcast(_numbered(compared, "similarity", "also_query", k)), "also_query")
            .select("query", "position", "also_query", "also_title", "also_authors", "n_accounts", "similarity"))


def reception_words(posts: DataFrame, catalog: DataFrame, top_books: DataFrame, k: int = 10,
                    least: int = 2) -> DataFrame:
    """For each top book the ``k`` words that set its readers' posts apart from posts about other books.

    A word scores ``n * ln(n * N / (R * m))``: n of the book's R accounts use it
    in a post about the book, and m of all N accounts in a post about any book.
    Words of the title and author, of fewer than ``least`` accounts, or that are
    no commoner than elsewhere are left out.
    """
    found = cut_lineage(matching.mention_candidates(posts, catalog, ["author_id", "text"])
                        .select("author_id", "query", "text").distinct())
    accounts = found.agg(F.count_distinct("author_id")).first()[0]
    word = F.explode(text.post_words("text")).alias("word")
    anywhere = (found.select("author_id", "text").distinct().select("author_id", word).distinct()
                .groupBy("word").agg(F.count("*").alias("m")))
    own = found.join(F.broadcast(top_books.select("query")), "query", "left_semi")
    readers = F.broadcast(own.groupBy("query").agg(F.count_distinct("author_id").alias("r")))
    used = (own.select("query", "author_id", word).distinct().groupBy("query", "word")
            .agg(F.count("*").alias("n_accounts")).where(F.col("n_accounts") >= least)
            .where(~F.array_contains(text.query_words("query"), F.col("word"))))
    n = F.col("n_accounts")
    scored = (used.join(readers, "query").join(anywhere, "word").where(n * accounts > F.col("r") * F.col("m"))
              .withColumn("score", n * F.ln(n * accounts / (F.col("r") * F.col("m")))))
    return _numbered(scored, "score", "word", k).select("query", "position", "word", "n_accounts", "score")
