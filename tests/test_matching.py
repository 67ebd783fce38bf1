"""Containment matching: examples, both physical plans, no cartesian product."""

import datetime as dt

from pyspark.sql import functions as F

from shelfpulse.functions import text
from shelfpulse.operators import matching, skew

T0 = dt.datetime(2026, 12, 10)


def posts(spark, texts):
    rows = [(str(i), t, T0, "u", "en", False, False, T0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "id string, text string, created_at timestamp, author_id string, "
                                       "lang string, is_retweet boolean, is_reply boolean, "
                                       "received_at timestamp")


def catalog(spark, qs):
    return spark.createDataFrame([(q,) for q in qs], "query string")


# Posts and catalog queries made up for the test.
TEXTS = ["Woolf, Virginia: WAVES!", "virginia woolf", "RT @x: the waves by virginia woolf 📚",
         "WAVES waves Virginia\tWoolf again", "the rain in spain", "Les Misérables by Hugo Victor",
         "les miserables hugo victor"]
QUERIES = ["(virginia%20waves%20woolf)", "(hugo%20les%20misérables%20victor)", "(in%20rain%20spain%20the)"]


def test_examples(spark):
    got = sorted((r["post_id"], r["query"]) for r in
                 matching.mention_match(posts(spark, TEXTS), catalog(spark, QUERIES)).collect())
    assert got == [("0", QUERIES[0]), ("2", QUERIES[0]), ("3", QUERIES[0]), ("4", QUERIES[2]),
                   ("5", QUERIES[1])]


def test_shuffle_plan_equals_broadcast_plan(spark):
    p, c = posts(spark, TEXTS * 3), catalog(spark, QUERIES)
    a = sorted(map(tuple, matching.mention_match(p, c).collect()))
    b = sorted(map(tuple, matching.mention_match(p, c, broadcast_bytes=0).collect()))
    assert a == b and len(a) == 15


def test_repeated_delivery_counts_once(spark):
    p = posts(spark, ["virginia waves woolf"]).unionByName(posts(spark, ["virginia waves woolf"]))
    assert matching.mention_match(p, catalog(spark, QUERIES)).count() == 1


def test_no_cartesian_product(spark):
    for limit in (matching.BROADCAST_BYTES, 0):
        plan = matching.mention_match(posts(spark, TEXTS), catalog(spark, QUERIES),
                                      broadcast_bytes=limit)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_hot_word_is_spread_over_tasks(spark):
    # Half of these made-up posts name one book, whose words no other post has.
    named = F.when(F.col("id") % 2 == 0, "virginia waves woolf")
    rows = spark.range(4000).select(
        F.col("id").cast("string").alias("id"), F.coalesce(named, F.concat(F.lit("word"), "id")).alias("text"),
        F.lit(T0).cast("timestamp").alias("created_at"))
    words = rows.select(F.explode(text.post_words("text")).alias("word"))
    hot = skew.hot_keys(skew.key_counts(words, "word"), "word", 8)
    assert {r["word"]: r["_salts"] for r in hot.collect()} == {"virginia": 2, "waves": 2, "woolf": 2}
    found = matching.mention_match(rows, catalog(spark, QUERIES), broadcast_bytes=0)
    assert sorted(int(r["post_id"]) for r in found.collect()) == list(range(0, 4000, 2))


def test_books_that_share_their_rarest_word(spark):
    # 400 made-up books by authors of one family: each name is shared by 20 of them, each title word too.
    books = spark.range(400).select(F.format_string("(given%d%%20smith%%20title%d)", F.col("id") % 20,
                                                    (F.col("id") / 20).cast("int")).alias("query"))
    p = posts(spark, [f"given{i % 20} smith wrote title{i // 20}" for i in range(0, 400, 7)] + ["only smith given3"])
    want = sorted((str(n), f"(given{i % 20}%20smith%20title{i // 20})") for n, i in enumerate(range(0, 400, 7)))
    for limit in (matching.BROADCAST_BYTES, 0):
        found = matching.mention_match(p, books, broadcast_bytes=limit)
        assert sorted((r["post_id"], r["query"]) for r in found.collect()) == want
    # No key is shared by more than a few books, so a post meets few that it doesn't mention.
    shared = matching.book_anchors(books).groupBy("pair").count().agg(F.max("count")).first()[0]
    assert shared <= matching.FEW_BOOKS


def test_hashtag_of_a_title_that_many_books_have(spark):
    # 60 made-up books with one title and different authors.
    books = spark.range(60).select(F.format_string("(author%d%%20sea%%20wild)", "id").alias("query"),
                                   F.lit("Wild Sea").alias("title_short"))
    p = posts(spark, ["#wildsea by author7", "author8 #WildSea author9", "#wildsea", "#wildseas author7"])
    want = [("0", "(author7%20sea%20wild)"), ("1", "(author8%20sea%20wild)"), ("1", "(author9%20sea%20wild)")]
    for limit in (matching.BROADCAST_BYTES, 0):
        found = matching.mention_match_variants(p, books, broadcast_bytes=limit)
        assert sorted((r["post_id"], r["query"]) for r in found.collect()) == want
    shared = matching.hashtag_forms(books).groupBy("form", "pair").count().agg(F.max("count")).first()[0]
    assert shared <= matching.FEW_BOOKS


def test_catalog_too_large_for_every_task(spark, monkeypatch):
    # The words of these made-up books take more than the limit, their keys less: no post word is shuffled.
    books = spark.range(400).select(F.format_string("(given%d%%20smith%%20title%d)", F.col("id") % 20,
                                                    (F.col("id") / 20).cast("int")).alias("query"))
    monkeypatch.setattr(matching, "_candidates_shuffle", None)
    p = posts(spark, ["Title3 by given4 Smith", "title3 by given4", "smith given1 title0 title2", "smith"])
    found = matching.mention_match(p, books, broadcast_bytes=10_000)
    assert sorted((r["post_id"], r["query"]) for r in found.collect()) == [
        ("0", "(given4%20smith%20title3)"), ("2", "(given1%20smith%20title0)"), ("2", "(given1%20smith%20title2)")]


def test_books_are_looked_up_in_compiled_code(spark, capsys):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the plan is compiled only when it runs
    try:
        matching.mention_candidates(posts(spark, TEXTS), catalog(spark, QUERIES), ["created_at"]).explain()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    joins = [line for line in capsys.readouterr().out.splitlines() if "BroadcastHashJoin" in line]
    # Spark marks the operators that it compiles together with a star.
    assert len(joins) == 2 and all("*(" in line for line in joins)
