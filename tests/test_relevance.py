"""Relevance rule on made-up posts."""

import datetime as dt

from shelfpulse.operators import relevance, relevance_model
from shelfpulse.session import cut_lineage

T0 = dt.datetime(2026, 12, 10)


def test_phrase_and_cues(spark):
    # Posts and books below are made up for the test.
    pairs = spark.createDataFrame([
        ("1", "(night%20red%20zerwynen)", "A Night for the Red by Tordrá Zerwynen is haunting.",
         "A Night for the Red", "Tordrá Zerwynen"),
        ("2", "(night%20red%20zerwynen)", "red sky at night, zerwynen said", "A Night for the Red",
         "Tordrá Zerwynen"),
        ("3", "(osae%20running%20tavmiket)", "OSAE TAVMIKET <I>RUNNING</I>!!!",
         "Osae Tavmiket <i>Running</i>", "Famar Obzer"),
        ("4", "(lee%20waves%20ann)", "just finished waves — great book", "Waves", "Ann Lee"),
    ], "post_id string, query string, text string, title_short string, authors string")
    got = {r["post_id"]: r for r in relevance.score_pairs(pairs).collect()}
    assert got["1"]["is_about_book"] and got["1"]["title_phrase"] and got["1"]["author_phrase"]
    assert not got["2"]["is_about_book"] and not got["2"]["title_phrase"]
    assert got["3"]["title_phrase"]
    assert got["4"]["title_phrase"] and got["4"]["has_cue"] and not got["4"]["author_phrase"]


def test_words_of_a_book_are_made_once(spark, capsys):
    # Made-up post and book.
    pairs = (spark.createDataFrame([("wild sea by lee", "Wild Sea", "Ann Lee")], "text string, title string, authors string")
             .withColumn("own", relevance_model.own_words("title", "authors")).transform(cut_lineage))
    found = relevance_model.featured(pairs)
    found.explain()
    # Not a computed list, which would be made anew for each word of the post.
    assert "array_contains(own#" in capsys.readouterr().out
    assert "own" not in found.columns and found.count() == 1
