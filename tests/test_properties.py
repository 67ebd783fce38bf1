"""Property tests of the text rules and the band totals."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfpulse.functions import text
from shelfpulse.operators import reports

# Letters whose upper case is one letter, so upper-casing keeps the word.
WORD = st.text(alphabet="abcdefgHIJKLéø_0123", min_size=1, max_size=8)


@settings(max_examples=25, deadline=None)
@given(st.lists(WORD, min_size=1, max_size=8), st.integers(0, 10_000))
def test_key_ignores_word_order_and_case(spark, words, seed):
    shuffled = words[:]
    random.Random(seed).shuffle(shuffled)
    rows = [(" ".join(words), "Ann Lee"), (" ".join(w.upper() for w in shuffled), "ann LEE")]
    df = spark.createDataFrame(rows, "t string, a string")
    keys = df.select(text.canonical_key(text.render_query(text.keyword_words("t", "a"))).alias("k"))
    got = [r["k"] for r in keys.collect()]
    assert got[0] == got[1]


@settings(max_examples=25, deadline=None)
@given(st.text(max_size=80), st.text(max_size=40))
def test_query_laws(spark, title, authors):
    df = spark.createDataFrame([(title, authors)], "t string, a string")
    q = df.select(text.render_query(text.keyword_words("t", "a")).alias("q")).first()["q"]
    inner = q[1:-1]
    assert q.startswith("(") and q.endswith(")")
    assert " " not in inner and inner == inner.lower()
    assert "" not in (inner.split("%20") if inner else [])


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(-12000, 2030), st.integers(0, 50)), max_size=30))
def test_bands_conserve_in_range_totals(spark, years):
    rows = [(f"q{i}", "t", "a b", y, m) for i, (y, m) in enumerate(years)]
    df = spark.createDataFrame(rows, "query string, shortened_title string, author string, "
                                     "year int, mentions bigint")
    bands = reports.mentions_by_year_band(df, current_year=2026).collect()
    assert len(bands) == 7
    assert sum(b["mentions"] for b in bands) == sum(m for y, m in years if -10000 < y <= 2026)
