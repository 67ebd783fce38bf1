"""Learn from labelled examples whether a post that names a book's words is about the book.

What sets such posts apart is the rest of the text ("third reread" or "new
single out now") and whether title and author stand together.  Both become
words of one bag: the post's other words and word pairs, with the book's own
words masked so that the model carries over to books it has never seen, and a
word for each phrase found.  A logistic regression weighs them.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions import text
from shelfpulse.operators import matching, relevance, skew
from shelfpulse.session import cut_lineage

#: Posts are dealt into this many folds; each is scored by a model that has not seen it.
FOLDS = 5
FEATURES = 1 << 16
REGULARISATION = 0.02
#: Stands for a word of the book.
MASK = "*"


def _lower_words(s: Column) -> Column:
    return F.filter(F.split(F.lower(s), text.NON_WORD_RUN), lambda w: w != "")


def _short(title: str) -> Column:
    return text.short_title(F.coalesce(title, F.lit("")))


def own_words(title: str, authors: str) -> Column:
    """The words of a book's short title and authors, which are masked in posts about it."""
    return _lower_words(F.concat_ws(" ", _short(title), F.coalesce(authors, F.lit(""))))


def majority(labels: DataFrame) -> DataFrame:
    """(post_id, isbn, about_book, text, title, authors, own): what most labels of a pair say.

    Pairs that are tied or that no labeller was sure about are left out.  The
    pairs are stored, as several models learn from them.
    """
    vote = F.sum(F.when(F.col("about_book"), 1).when(~F.col("about_book"), -1))
    first = F.min(F.struct("label_id", "text", "title", "authors")).alias("first")
    voted = (labels.groupBy("post_id", "isbn").agg(vote.alias("vote"), first).where("vote <> 0")
             .select("post_id", "isbn", (F.col("vote") > 0).alias("about_book"),
                     "first.text", "first.title", F.array_join("first.authors", " ").alias("authors")))
    return cut_lineage(voted.withColumn("own", own_words("title", "authors")))


def featured(pairs: DataFrame) -> DataFrame:
    """``pairs`` of a post's text and a book's title and authors, with their bag as a sparse vector.

    Each step is a column of its own, so it is computed once a row.  The book's
    ``own_words`` come stored or joined as ``own``: Spark would make a column
    computed here anew for every word that is compared with it.
    """
    mask = lambda w: F.when(F.array_contains("own", w), MASK).otherwise(w)
    post = F.coalesce("text", F.lit(""))
    bagged = (relevance.with_phrases(pairs, post, _short("title"), F.coalesce("authors", F.lit("")))
              .withColumn("_words", F.transform(_lower_words(post), mask))
              .withColumn("_next", F.slice("_words", 2, F.greatest(F.size("_words"), F.lit(1))))
              .withColumn("_bag", F.array_distinct(F.concat(
                  "_words", F.zip_with("_words", "_next", lambda a, b: F.concat_ws(" ", a, b)),
                  F.array(F.concat(F.lit("title "), F.col("title_phrase").cast("string")),
                          F.concat(F.lit("authors "), F.col("author_phrase").cast("string")))))))
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_bag", outputCol="features")
    return hashing.transform(bagged).drop(
        "own", "_words", "_next", "_bag", "title_phrase", "author_phrase")


def train(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit featured examples with ``about_book``; None if there are none."""
    if examples.isEmpty():
        return None
    fit = LogisticRegression(regParam=REGULARISATION, maxIter=30, tol=1e-4, standardization=False)
    return fit.fit(examples.select("features", F.col("about_book").cast("double").alias("label")))


def score(pairs: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Featured ``pairs`` with ``score``, the probability that the post is about the book (0.5 without a model)."""
    if model is None:
        return pairs.drop("features").withColumn("score", F.lit(0.5))
    model.setPredictionCol("").setRawPredictionCol("")
    return (model.transform(pairs).withColumn("score", vector_to_array("probability")[1])
            .drop("features", "probability"))


def unseen_scores(examples: DataFrame) -> DataFrame:
    """Score every featured example by a model that was trained without its post."""
    folded = examples.withColumn("_fold", F.pmod(F.xxhash64("post_id"), F.lit(FOLDS))).persist()
    try:
        with ThreadPool(FOLDS) as pool:  # small fits, which leave most cores idle one by one
            models = pool.map(inheritable_thread_target(examples.sparkSession)(
                lambda k: train(folded.where(F.col("_fold") != k))), range(FOLDS))
        parts = [score(folded.where(F.col("_fold") == k), model) for k, model in enumerate(models)]
        scored = parts[0]
        for part in parts[1:]:
            scored = scored.unionByName(part)
        return cut_lineage(scored.drop("_fold").withColumn("predicted", F.col("score") >= 0.5))
    finally:
        folded.unpersist()


def quality(scored: DataFrame) -> DataFrame:
    """One row: accuracy, precision, recall and balanced accuracy of ``predicted``."""
    right, real, said = F.col("about_book") == F.col("predicted"), F.col("about_book"), F.col("predicted")
    share = lambda part, whole: F.try_divide(F.count_if(part & whole), F.count_if(whole))
    return scored.agg(
        F.count("*").alias("pairs"), share(right, F.lit(True)).alias("accuracy"), share(real, said).alias("precision"),
        share(said, real).alias("recall"), ((share(said, real) + share(~said, ~real)) / 2).alias("balanced_accuracy"))


def feed_pairs(posts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every mention of a catalog book, featured, with the text of the first delivery that mentions it."""
    found = matching.mention_candidates(posts, catalog, ["created_at", "text"])
    firsts = cut_lineage(found.groupBy("post_id", "query").agg(F.min(F.struct("created_at", "text")).alias("post"))
                         .select("post_id", "query", "post.*"))
    books = catalog.select("query", "title", "authors", own_words("title", "authors").alias("own"))
    return featured(skew.split_join(firsts, books, "query", "inner")).select(
        "post_id", "query", "created_at", "features")
