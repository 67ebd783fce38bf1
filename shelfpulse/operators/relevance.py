"""Is a matched post really about the book?

A keyword match only says that every query word occurs somewhere in the
post.  Posts that name a book usually carry its title as a phrase, often
with the author's name as a phrase and a reading cue ("reading", "novel",
"by" ...).  The features below are computed per candidate pair with
built-in string and array functions; the pairs come from the matcher, so
the work is proportional to the matches, not to posts x books.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions import text
from shelfpulse.operators import matching, skew
from shelfpulse.session import cut_lineage

# Words that signal a post talks about a book it names.
READING_CUES = (
    "read reading reread finished finish book books novel novels author "
    "chapter chapters pages library bookclub club recommend recommended "
    "review loved favorite favourite"
).split()


def _phrase(words: Column) -> Column:
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def _word_seq(s: Column) -> Column:
    return F.filter(F.split(F.lower(s), text.NON_WORD_RUN), lambda x: x != "")


def _keyword_seq(s: Column) -> Column:
    """Words of free text normalized like a query: tags and stop words dropped."""
    return text.keyword_words(F.regexp_replace(s, text.ANGLE_SPAN, " "), F.lit(""))


def with_phrases(pairs: DataFrame, post: Column, title: Column, authors: Column) -> DataFrame:
    """Add whether the title's words (``title_phrase``), and the authors' in either name order
    (``author_phrase``), stand together in the post.

    The word lists are columns of their own, so each is made once a row.
    """
    listed = pairs.withColumns({"_post": _phrase(_keyword_seq(post)), "_title": _keyword_seq(title),
                                "_authors": _keyword_seq(authors)})
    words = F.col("_post")
    return listed.withColumns({
        "title_phrase": (F.size("_title") > 0) & words.contains(_phrase(F.col("_title"))),
        "author_phrase": (F.size("_authors") > 0) & (words.contains(_phrase(F.col("_authors")))
                                                     | words.contains(_phrase(F.reverse("_authors")))),
    }).drop("_post", "_title", "_authors")


def score_pairs(pairs: DataFrame, cues: list[str] | None = None) -> DataFrame:
    """Score (post_id, query, text, title_short, authors) pairs.

    title_phrase: the title's words occur in order and adjacent in the post;
    author_phrase: the author's words do (either name order);
    has_cue: the post uses a reading cue word.
    """
    cues = list(READING_CUES if cues is None else cues)
    found = (with_phrases(pairs, F.col("text"), F.col("title_short"), F.col("authors"))
             .withColumn("has_cue", F.arrays_overlap(_word_seq(F.col("text")), F.array(*[F.lit(c) for c in cues]))))
    title_phrase, author_phrase, has_cue = F.col("title_phrase"), F.col("author_phrase"), F.col("has_cue")
    score = (F.when(title_phrase, 0.5).otherwise(0.0)
             + F.when(author_phrase, 0.3).otherwise(0.0)
             + F.when(has_cue, 0.2).otherwise(0.0))
    return found.select(
        "post_id", "query",
        F.coalesce(title_phrase, F.lit(False)).alias("title_phrase"),
        F.coalesce(author_phrase, F.lit(False)).alias("author_phrase"),
        F.coalesce(has_cue, F.lit(False)).alias("has_cue"),
        score.alias("score"),
        (score >= 0.5).alias("is_about_book"))


def book_post_relevance(posts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Relevance features and verdict for every distinct (post, book) match."""
    cand = matching.mention_candidates(posts, catalog, ["text"])
    books = catalog.select("query", "title_short", "authors")
    firsts = cut_lineage(cand.dropDuplicates(["post_id", "query"]))
    pairs = skew.split_join(firsts, books, "query", "inner")
    return score_pairs(pairs)
