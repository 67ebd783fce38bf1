"""Books as works: editions spelled differently together, longer titles apart.

Both questions are containment joins of word sets, so the matcher of posts and
books answers them, with books in the place of posts.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions import text
from shelfpulse.operators import matching, skew
from shelfpulse.session import cut_lineage


@functools.cache
def _accented() -> tuple[str, str]:
    """All letters with accents, and the same letters without."""
    pairs = []
    for c in map(chr, range(128, sys.maxunicode + 1)):
        if unicodedata.decomposition(c) and c.isalpha():
            bare = "".join(x for x in unicodedata.normalize("NFD", c) if not unicodedata.combining(x))
            if bare != c and len(bare) == 1:
                pairs.append((c, bare))
    return "".join(c for c, _ in pairs), "".join(b for _, b in pairs)


def _word_set(title: Column, authors: Column) -> Column:
    words = F.split(F.translate(F.array_join(text.keyword_words(title, authors), " "), *_accented()), " ")
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: w != "")))


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component): the least node reachable over ``links`` (a, b).

    Each round joins every component to the least one it is linked to, and then
    draws the links between what remains, so the rounds grow with the logarithm
    of a component's size in all but contrived cases.
    """
    found = nodes.select("node", F.col("node").alias("component"))
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b")
        parents = cut_lineage(both.groupBy("a").agg(F.min("b").alias("b")).where("b < a"))
        if parents.isEmpty():
            return found
        found = cut_lineage(found.join(parents.withColumnRenamed("a", "component"), "component", "left")
                            .select("node", F.coalesce("b", "component").alias("component")))
        for end in ("a", "b"):
            links = (links.join(parents.toDF(end, "_up"), end, "left")
                     .withColumn(end, F.coalesce("_up", end)).drop("_up"))
        links = cut_lineage(links.select("a", "b").distinct())


def works(catalog: DataFrame) -> DataFrame:
    """(query, work) per catalog book, where ``work`` is the least query of the work.

    Two books are linked when they have the same title words and each author
    word of one is an author word of the other, or the first letter of one.
    Accents don't count.
    """
    title = F.md5(F.array_join(_word_set(F.col("title_short"), F.lit("")), " "))
    named = catalog.select("query", title.alias("title"), _word_set(F.lit(""), F.col("authors")).alias("names"))
    # Marked with its title, a name only meets the same name under the same title.
    marked = lambda names: F.concat(F.array("title"), F.transform(names, lambda w: F.concat_ws("_", "title", w)))
    initials = F.transform("names", lambda w: F.substring(w, 1, 1))
    books = cut_lineage(named.select(
        "query", text.render_query(marked(F.col("names"))).alias("node"),
        F.array_join(marked(F.array_union("names", initials)), " ").alias("text")))
    nodes = cut_lineage(books.groupBy("node").agg(F.first("text").alias("text")))
    links = matching.mention_candidates(nodes.select(F.col("node").alias("id"), "text"),
                                        nodes.select(F.col("node").alias("query")))
    joined = components(nodes, cut_lineage(links.toDF("a", "b").where("a <> b")))
    labelled = cut_lineage(books.select("query", "node").join(joined, "node"))
    least = labelled.groupBy("component").agg(F.min("query").alias("work"))
    return labelled.join(least, "component").select("query", "work")


def longer_titles(catalog: DataFrame, works: DataFrame) -> DataFrame:
    """(query, longer): books of other works that have all of a book's words, and more."""
    words = F.array_join(F.array_distinct(text.query_words("query")), " ")
    found = matching.mention_candidates(catalog.select(F.col("query").alias("id"), words.alias("text")), catalog)
    size = lambda query: F.size(F.array_distinct(text.query_words(query)))
    return (found.toDF("longer", "query").where(size("longer") > size("query"))
            .join(works, "query").join(works.toDF("longer", "_work"), "longer")
            .where("work <> _work").select("query", "longer"))


def work_mentions(posts: DataFrame, catalog: DataFrame) -> DataFrame:
    """(work, queries, mentions): distinct posts that count for any book of a work.

    A delivery doesn't count for a book if it also mentions a longer title of
    another work, so "Dune Messiah" is no mention of "Dune".
    """
    named = cut_lineage(works(catalog))
    rows = posts.select("id", "text", F.xxhash64("text").alias("delivery"))
    found = cut_lineage(matching.mention_candidates(rows, catalog, ["delivery"]).distinct())
    # A book's words hold few other books, however often it is mentioned.
    shorter = longer_titles(catalog, named).groupBy("longer").agg(F.collect_list("query").alias("shorter"))
    covered = (skew.split_join(found.withColumnRenamed("query", "longer"), shorter, "longer", "inner")
               .select("post_id", "delivery", F.explode("shorter").alias("query")))
    counted = cut_lineage(found.join(covered, ["post_id", "delivery", "query"], "left_anti").select("post_id", "query"))
    mentions = (skew.split_join(counted, named, "query", "inner").groupBy("work")
                .agg(F.count_distinct("post_id").alias("mentions")))
    return (named.groupBy("work").agg(F.array_sort(F.collect_list("query")).alias("queries"))
            .join(mentions, "work", "left")
            .select("work", "queries", F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions")))
