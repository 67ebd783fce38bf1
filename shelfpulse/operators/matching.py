"""Find which catalog books each post mentions.

A post mentions a book when every distinct word of the book's query is among
the post's words.  A containment join of posts and books must not become a
cross join, so every book is anchored on its rarest catalog word: a post can
only mention a book if it contains that word.  In a large catalog even the
rarest word is shared by many books.  Then a second word goes with it: the one
that sets the book best apart from the others with its anchor.  Each post is
exploded into its distinct words, those that are crowded anchors are paired with
the post's other words, and the pairs are equi-joined to the books; each
candidate is then verified against the post's full word set.  The pairs grow with the
posts alone, however many books there are.  A candidate is produced once, from
the book's single pair, so no aggregation is needed to undo a fan-out and the
same code serves batch and streaming.

Three physical plans, picked by the anchor table's measured bytes:

* broadcast (up to ``broadcast_bytes``): the anchors go to every task, posts
  never shuffle, and the verification reads the post's word array from the
  same row, all inside one code-generated stage;
* keys (while the anchor words and the pairs' keys stay below that limit):
  only these go to every task, and the few posts that have a book's pair are
  shuffled to the books and verified there;
* shuffle: posts' (id, word) rows and anchors are partitioned on the word,
  with the rows of hot words salted over several tasks, word pairs that no book
  has are dropped, and candidates are verified by another equi-join on
  (post, word) plus a count per candidate.

All give the same rows.  A stream has no counts to salt by, so beyond the
limits its posts are joined to the anchors without a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions import text
from shelfpulse.operators import skew
from shelfpulse.session import cut_lineage, spread

#: Bytes of queries, words and keys in the anchors that every task may hold.
BROADCAST_BYTES = 128 << 20
#: Up to so many books are looked up by one word alone: a post's pairs would be as many rows.
FEW_BOOKS = 16
#: Posts that one task splits into words and looks up, so that a larger feed makes more tasks, not longer ones.
POSTS_PER_TASK = 250_000


def _word_pair(first: str, second: Column | str) -> Column:
    """A short key for two words; books that share one by chance are told apart when they are verified."""
    return F.xxhash64(first, second)


def _paired(books: DataFrame, first: str, words: str) -> DataFrame:
    """``books``, distinct in (query, first), with ``pair``: the key of ``first`` and one of ``words``.

    It is the word that the fewest books with the same ``first`` have, so few
    books share a pair.  Ties go to the earlier word.  It is "" where few books
    have ``first``, or there are no words.
    """
    books = cut_lineage(books)
    each = (books.select("*", F.posexplode(F.concat(F.array(F.lit("")), words)).alias("_place", "_word"))
            .withColumn("pair", _word_pair(first, "_word")).drop("_word"))
    counts = skew.key_counts(each, "pair")
    rest = [c for c in books.columns if c not in ("query", first)]
    # The pair with "" is counted too: it has all books with this first word.
    rank = F.when(F.col("_place") > 0, F.col("n")).when(F.col("n") <= FEW_BOOKS, 0)
    best = F.min(F.struct(rank.isNull().alias("_last"), rank.alias("_rank"), "_place", "pair", *rest)).alias("b")
    return (skew.split_join(each, counts, "pair", "inner", counts).groupBy("query", first).agg(best)
            .select("query", first, "b.pair", *[F.col("b")[c].alias(c) for c in rest]))


def _firsts(books: DataFrame, first: str) -> DataFrame:
    """(first, crowded): the first words of ``_paired`` books, and whether any book needs a second."""
    return books.groupBy(first).agg(F.bool_or(F.col("pair") != _word_pair(first, F.lit(""))).alias("crowded"))


def book_anchors(catalog: DataFrame) -> DataFrame:
    """(query, anchor, pair, book_words): each book's rarest catalog word, and its key with a second word.

    Ties go to the alphabetically smaller word; ``book_words`` has the rarest
    first.  All shuffles here are over the catalog, which is small next to the
    post feed; words that many books share are salted.
    """
    # Read twice below: once to count the words, once to join the counts.
    books = cut_lineage(catalog.select("query", F.array_distinct(text.query_words("query")).alias("book_words")))
    pairs = books.select("query", F.explode("book_words").alias("word"))
    counts = skew.key_counts(pairs, "word")
    ranked = (skew.split_join(pairs, counts.withColumnRenamed("n", "df"), "word", "inner", counts)
              .groupBy("query").agg(F.array_sort(F.collect_set(F.struct("df", "word")))["word"].alias("book_words")))
    others = F.slice("book_words", 2, F.size("book_words"))
    named = ranked.select("query", F.col("book_words")[0].alias("anchor"), "book_words", others.alias("_others"))
    return _paired(named, "anchor", "_others").drop("_others")


def _with_pairs(posts: DataFrame, first: str) -> DataFrame:
    """A row for ``pair``, the key of ``first`` alone and, if it is ``crowded``, with each word of the post (``pw``)."""
    alone = F.array(F.lit(""))
    return (posts.select("*", F.explode(F.when(F.col("crowded"), F.concat(alone, "pw")).otherwise(alone)).alias("_word"))
            .withColumn("pair", _word_pair(first, "_word")).drop("_word", "crowded"))


def _looked_up(posts: DataFrame, anchors: DataFrame, keep: list[str], small: bool) -> DataFrame:
    """(post_id, *keep, pw, pair): the posts' words, and each pair to look books up by."""
    firsts = _firsts(anchors, "anchor")
    p = posts.select(F.col("id").alias("post_id"), *keep, text.post_words("text").alias("pw"))
    # explode_outer: an inner explode makes the optimizer add a "non-empty
    # words" filter that would split every post's text a second time.
    exploded = p.select("*", F.explode_outer("pw").alias("anchor"))
    return _with_pairs(exploded.join(F.broadcast(firsts) if small else firsts, "anchor"), "anchor")


def _has_all(words: str) -> Column:
    """Whether a post has all of a book's ``words``.

    Without a lambda, so that Spark compiles the lookup of books and this test
    together and does not copy a post's words for every pair it looks up.
    """
    return F.size(F.array_except(words, "pw")) == 0


def _verified(candidates: DataFrame, keep: list[str]) -> DataFrame:
    return candidates.where(_has_all("book_words")).select("post_id", "query", *keep)


def _candidates_in_place(posts: DataFrame, anchors: DataFrame, keep: list[str], small: bool) -> DataFrame:
    books = anchors.drop("anchor")
    return _verified(_looked_up(posts, anchors, keep, small).join(F.broadcast(books) if small else books, "pair"), keep)


def _candidates_by_key(posts: DataFrame, anchors: DataFrame, keep: list[str]) -> DataFrame:
    keys = F.broadcast(anchors.select("pair").distinct())
    known = _looked_up(posts, anchors, keep, small=True).join(keys, "pair", "left_semi")
    books = anchors.drop("anchor")
    if posts.isStreaming:
        return _verified(known.join(books, "pair"), keep)
    return _verified(skew.split_join(cut_lineage(known), books, "pair", "inner"), keep)


def _candidates_shuffle(posts: DataFrame, anchors: DataFrame, keep: list[str]) -> DataFrame:
    # A delivery is (post id, hash of its text): two different posts that
    # share an id are verified on their own words, never on a mix.
    p = posts.select(F.col("id").alias("post_id"), F.xxhash64("text").alias("tkey"), *keep,
                     text.post_words("text").alias("pw"))
    words = (p.select("post_id", "tkey", F.explode_outer("pw").alias("word"))
             .where(F.col("word").isNotNull()))
    counts = skew.key_counts(words, "word")
    # Most post words occur in no book.  Drop them once, and keep the rest for all joins.
    vocab = (anchors.select(F.explode("book_words").alias("word")).distinct()
             .join(_firsts(anchors, "anchor").withColumnRenamed("anchor", "word"), "word", "left"))
    post_word = cut_lineage(skew.split_join(words, vocab, "word", "inner", counts).distinct())
    firsts = (post_word.where("crowded IS NOT NULL")
              .select("post_id", "tkey", F.col("word").alias("anchor"), "crowded"))
    alone = firsts.select("post_id", "tkey", _word_pair("anchor", F.lit("")).alias("pair"))
    pairs = (firsts.where("crowded").join(post_word.drop("crowded"), ["post_id", "tkey"])
             .select("post_id", "tkey", _word_pair("anchor", "word").alias("pair")).unionByName(alone))
    # Most pairs occur in no book either.
    known = cut_lineage(pairs.join(anchors.select("pair").distinct(), "pair", "left_semi"))
    cand = (skew.split_join(known, anchors.drop("anchor"), "pair", "inner")
            .select("post_id", "tkey", "query", "book_words"))
    need = cand.select("post_id", "tkey", "query", F.size("book_words").alias("n"),
                       F.explode("book_words").alias("word"))
    found = (need.join(post_word, ["post_id", "tkey", "word"])
             .groupBy("post_id", "tkey", "query", "n").agg(F.count_distinct("word").alias("hits"))
             .where(F.col("hits") == F.col("n"))
             .select("post_id", "tkey", "query"))
    if not keep:
        return found.select("post_id", "query")
    attrs = p.select("post_id", "tkey", *keep)
    return found.join(attrs, ["post_id", "tkey"]).select("post_id", "query", *keep)


def mention_candidates(posts: DataFrame, catalog: DataFrame, keep: list[str] | None = None,
                       broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """(post_id, query, *keep) for every delivery of a post that mentions a book.

    Repeated deliveries give repeated rows; see ``mention_match``.
    """
    keep = list(keep or [])
    posts = spread(posts.select("id", "text", *[c for c in keep if c != "text"]), POSTS_PER_TASK)
    anchors = cut_lineage(book_anchors(catalog))
    letters = F.octet_length("query") + F.octet_length(F.array_join("book_words", " "))
    whole, keys = anchors.agg(F.sum(letters), F.sum(F.octet_length("anchor") + 8)).first()
    if (whole or 0) <= broadcast_bytes:
        return _candidates_in_place(posts, anchors, keep, small=True)
    if keys <= broadcast_bytes:
        return _candidates_by_key(posts, anchors, keep)
    if posts.isStreaming:
        return _candidates_in_place(posts, anchors, keep, small=False)
    return _candidates_shuffle(posts, anchors, keep)


def mention_match(posts: DataFrame, catalog: DataFrame,
                  broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """One row per distinct (post_id, query) mention, with the post's created_at.

    Repeated deliveries collapse in a partial aggregation over the (small)
    match rows rather than by shuffling the whole post feed first.
    """
    cand = mention_candidates(posts, catalog, ["created_at"], broadcast_bytes)
    return (cand.groupBy("post_id", "query")
            .agg(F.min("created_at").alias("created_at")))


def hashtag_forms(catalog: DataFrame) -> DataFrame:
    """(query, form, pair, others): what a title looks like as one hashtag, and the query's other words.

    The words are run together with and without the title's stop words.  Many
    books may share a title, so ``pair`` is the key of the form and another word.
    """
    words = text.keyword_words("title_short", F.lit(""))
    plain = F.regexp_replace(F.lower("title_short"), text.PAREN_SPAN, "")
    plain = F.regexp_replace(F.regexp_replace(plain, text.ANGLE_SPAN, ""), text.NON_WORD_RUN, "")
    forms = F.array_distinct(F.array(F.array_join(words, ""), plain))
    named = (catalog.select(F.explode(forms).alias("form"), "query",
                            F.array_except(text.query_words("query"), words).alias("others"))
             .where(F.col("form") != ""))
    return _paired(named, "form", "others")


def hashtag_candidates(posts: DataFrame, catalog: DataFrame, keep: list[str],
                       broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """(post_id, query, *keep) for posts with a book's title as a hashtag and the query's other words."""
    forms = cut_lineage(hashtag_forms(catalog))
    letters = F.octet_length("form") + F.octet_length("query") + F.octet_length(F.array_join("others", " "))
    small = (forms.agg(F.sum(letters)).first()[0] or 0) <= broadcast_bytes
    hint = F.broadcast if small else lambda df: df
    tags = F.transform(F.regexp_extract_all("text", F.lit(r"#([\p{L}\p{N}_]+)"), 1), F.lower)
    tagged = (spread(posts.where(F.col("text").contains("#")), POSTS_PER_TASK)
              .select(F.col("id").alias("post_id"), *keep, text.post_words("text").alias("pw"),
                      F.explode(F.array_distinct(tags)).alias("form"))
              .join(hint(_firsts(forms, "form")), "form").transform(_with_pairs, "form"))
    if small:
        found = tagged.join(F.broadcast(forms), ["form", "pair"])
    else:
        known = cut_lineage(tagged.join(forms.select("form", "pair").distinct(), ["form", "pair"], "left_semi"))
        found = (skew.split_join(known.withColumnRenamed("form", "_form"), forms, "pair", "inner")
                 .where(F.col("form") == F.col("_form")))
    return found.where(_has_all("others")).select("post_id", "query", *keep)


def mention_match_variants(posts: DataFrame, catalog: DataFrame,
                           broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``mention_match`` that also accepts a hashtag made of the title as the title's words."""
    found = mention_candidates(posts, catalog, ["created_at"], broadcast_bytes).unionByName(
        hashtag_candidates(posts, catalog, ["created_at"], broadcast_bytes))
    return found.groupBy("post_id", "query").agg(F.min("created_at").alias("created_at"))
