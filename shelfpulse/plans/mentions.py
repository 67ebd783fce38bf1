"""Named queries of mention matching and counting over the post feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.operators import accounts, matching, mentions, ranking, relevance, relevance_model, works
from shelfpulse.plans import common
from shelfpulse.session import cut_lineage, new_work_dir


def original_posts_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """English posts that are neither retweets nor replies."""
    return mentions.original_posts_filter(common.tables(spark, base_dir).posts)


def mention_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (post, catalog query) mentions over the whole feed."""
    return common.all_mentions(common.tables(spark, base_dir))


def post_author_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each post with its author's latest user name."""
    t = common.tables(spark, base_dir)
    return mentions.post_author_join(t.posts, t.users)


def mention_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct mentioning posts per catalog query and hour."""
    return mentions.mention_buckets(mention_match(spark, base_dir))


def weekly_mentions_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct mentioning posts per catalog query in the batch week."""
    t = common.tables(spark, base_dir)
    return mentions.weekly_mentions_posts(common.week_mentions(t, common.book_catalog(t)))


def weekly_top_books_from_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The week's top 100 books counted directly in the post feed."""
    t = common.tables(spark, base_dir)
    catalog = cut_lineage(common.book_catalog(t))
    totals = mentions.weekly_mentions_posts(common.week_mentions(t, catalog))
    return ranking.rank_top_books(totals, catalog, t.earliest_editions)


def recent_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to 13 recent original posts about the sampled top books."""
    t = common.tables(spark, base_dir)
    catalog = cut_lineage(common.book_catalog(t))
    sample = cut_lineage(mentions.sample_queries(common.weekly_top_books(t, catalog)))
    return mentions.recent_posts(sample, t.posts, t.users, catalog)


def book_post_relevance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relevance verdict for every post that matches a catalog book."""
    t = common.tables(spark, base_dir)
    return relevance.book_post_relevance(t.posts, cut_lineage(common.book_catalog(t)))


def rising_books(spark: SparkSession, base_dir: str) -> DataFrame:
    """Week-over-week change of each catalog book's mentions in the post feed."""
    t = common.tables(spark, base_dir)
    catalog = common.book_catalog(t)
    matches = matching.mention_match(mentions.two_week_posts(t.posts), catalog)
    return mentions.weekly_change(matches)


def relevant_weekly_top_books(spark: SparkSession, base_dir: str) -> DataFrame:
    """The week's top 100 counting only mentions that the learned model finds to be about the book."""
    t = common.tables(spark, base_dir)
    catalog = cut_lineage(common.book_catalog(t))
    model = relevance_model.train(relevance_model.featured(relevance_model.majority(t.post_labels)))
    pairs = relevance_model.feed_pairs(mentions.week_posts(t.posts), catalog)
    # Stored first: a filter on the score would be moved to the texts, where each use of a word list makes it again.
    scored = cut_lineage(relevance_model.score(pairs, model))
    totals = mentions.weekly_mentions_posts(scored.where("score >= 0.5"))
    return ranking.rank_top_books(totals, catalog, t.earliest_editions)


def relevance_model_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train and store the relevance model, measure it on unseen posts, and score the feed.

    Writes ``model``, ``quality`` (one row of figures) and ``feed_scores`` (every
    mention of a catalog book), and returns the labelled pairs, each scored by a
    model that has seen no label of its post.
    """
    t = common.tables(spark, base_dir)
    out = (out_dir or new_work_dir(spark, "relevance-model")).rstrip("/")
    examples = relevance_model.featured(relevance_model.majority(t.post_labels))
    scored = relevance_model.unseen_scores(examples)
    relevance_model.quality(scored).write.mode("overwrite").parquet(f"{out}/quality")
    model = relevance_model.train(examples)
    if model is not None:
        model.write().overwrite().save(f"{out}/model")
    pairs = relevance_model.feed_pairs(t.posts, cut_lineage(common.book_catalog(t)))
    relevance_model.score(pairs, model).write.mode("overwrite").parquet(f"{out}/feed_scores")
    return scored.select("post_id", "isbn", "about_book", "score", "predicted")


def mention_match_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentions in both post feeds, with titles also accepted as one hashtag."""
    t = common.tables(spark, base_dir)
    return matching.mention_match_variants(t.posts.unionByName(t.tag_posts), cut_lineage(common.book_catalog(t)))


def weekly_top_books_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """The week's top 100 books in the posts of each language."""
    t = common.tables(spark, base_dir)
    catalog = cut_lineage(common.book_catalog(t))
    known = mentions.week_posts(t.posts).where("lang <> 'und'")
    found = matching.mention_candidates(known, catalog, ["lang"]).distinct()
    totals = cut_lineage(found.groupBy("lang", "query").agg(F.count("*").alias("mentions")))
    return ranking.rank_top_books_within(totals, catalog, t.earliest_editions, "lang")


def _top(spark: SparkSession, base_dir: str):
    t = common.tables(spark, base_dir)
    catalog = cut_lineage(common.book_catalog(t))
    return t.posts, catalog, cut_lineage(common.weekly_top_books(t, catalog))


def also_mentioned_books(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each weekly top book, the ten other books most mentioned by the same accounts."""
    return accounts.also_mentioned(*_top(spark, base_dir))


def reception_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each weekly top book, the ten words that set its readers' posts apart."""
    return accounts.reception_words(*_top(spark, base_dir))


def work_mentions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The week's mentions per work, with differently spelled editions counted together."""
    t = common.tables(spark, base_dir)
    return works.work_mentions(mentions.week_posts(t.posts), cut_lineage(common.book_catalog(t)))


def author_weekly_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly mentions per author across the whole catalog."""
    t = common.tables(spark, base_dir)
    catalog = cut_lineage(common.book_catalog(t))
    return mentions.author_weekly_mentions(common.week_mentions(t, catalog), catalog)
