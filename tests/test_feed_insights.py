"""Accounts, works, languages, hashtags and relevance over the post feed, against plain Python."""

import math
import re
import unicodedata

import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from shelfpulse.operators import accounts, matching, relevance_model, works
from shelfpulse.plans import mentions as pm
from tests import brute
from tests.test_against_brute import _pdf, cat, raw  # fixtures

WEEK = pd.Timedelta(days=7)


def post_words(text):
    return {w for w in brute.NON_WORD.split(text.lower()) if w}


@pytest.fixture(scope="module")
def found(raw, cat):
    """(row, queries) for each posts row that mentions a book."""
    books = [(q, set(q[1:-1].split("%20"))) for q in cat]
    rows = []
    for p in raw["posts"].itertuples():
        words = post_words(p.text)
        queries = {q for q, own in books if own <= words}
        if queries:
            rows.append((p, queries))
    return rows


@pytest.fixture(scope="module")
def top(raw, cat):
    return [r["query"] for r in brute.top_books(brute.weekly_totals(raw["count_replies"]), cat, raw["earliest_editions"])]


def positions(rows, value):
    return {(r.query, r.position): value(r) for r in rows}


def test_also_mentioned_books(spark, tables_dir, cat, found, top):
    readers = {}
    for p, queries in found:
        for q in queries:
            readers.setdefault(q, set()).add(p.author_id)
    want = {}
    for q in set(top) & set(readers):
        others = [(-len(readers[q] & b) / len(readers[q] | b), o, len(readers[q] & b))
                  for o, b in readers.items() if o != q and readers[q] & b]
        for i, (s, o, n) in enumerate(sorted(others)[:10], 1):
            want[q, i] = (o, cat[o]["title_short"], cat[o]["authors"], n, -s)
    got = pm.also_mentioned_books(spark, tables_dir).collect()
    assert positions(got, lambda r: (r.also_query, r.also_title, r.also_authors, r.n_accounts, r.similarity)) == want


def test_reception_words(spark, tables_dir, found, top):
    everyone, readers, anywhere, used = set(), {}, {}, {}
    for p, queries in found:
        everyone.add(p.author_id)
        for w in post_words(p.text):
            anywhere.setdefault(w, set()).add(p.author_id)
        for q in queries & set(top):
            readers.setdefault(q, set()).add(p.author_id)
            for w in post_words(p.text) - set(q[1:-1].split("%20")):
                used.setdefault((q, w), set()).add(p.author_id)
    scores = {}
    for (q, w), own in used.items():
        n, expected = len(own), len(readers[q]) * len(anywhere[w])
        if n >= 2 and n * len(everyone) > expected:
            scores.setdefault(q, []).append((-n * math.log(n * len(everyone) / expected), w, n))
    want = {(q, i): (w, n, pytest.approx(-s)) for q, own in scores.items() for i, (s, w, n) in enumerate(sorted(own)[:10], 1)}
    got = positions(pm.reception_words(spark, tables_dir).collect(), lambda r: (r.word, r.n_accounts, r.score))
    assert got == want


def test_weekly_top_books_by_language(spark, tables_dir, raw, cat, found):
    totals = {}
    for p, queries in found:
        if p.lang not in (None, "und") and brute.AS_OF - WEEK <= pd.Timestamp(p.created_at) < brute.AS_OF:
            for q in queries:
                totals.setdefault(p.lang, {}).setdefault(brute.PREFIX + q, set()).add(p.id)
    want = {}
    for lang, own in totals.items():
        for r in brute.top_books({u: len(ids) for u, ids in own.items()}, cat, raw["earliest_editions"]):
            want[lang, r["rank"]] = (r["shortened_title"], r["author"], r["year"], r["mentions"], r["query"])
    got = pm.weekly_top_books_by_language(spark, tables_dir).collect()
    assert {(r.lang, r["rank"]): (r.shortened_title, r.author, r.year, r.mentions, r.query) for r in got} == want


def test_mention_match_variants(spark, tables_dir, raw, cat):
    books = []
    for q, row in cat.items():
        title = brute.words_of(row["title_short"], "")
        plain = re.sub(r"<[^>]*>", "", re.sub(r"\([^)]*\)", "", row["title_short"].lower()))
        books.append((q, set(q[1:-1].split("%20")), set(title), {"".join(title), brute.NON_WORD.sub("", plain)} - {""}))
    want = {}
    for p in pd.concat([raw["posts"], _pdf(tables_dir, "tag_posts")]).itertuples():
        words, tags = post_words(p.text), {t.lower() for t in re.findall(r"#(\w+)", p.text)}
        for q, own, title, forms in books:
            if own <= words or forms & tags and own <= words | title:
                want[p.id, q] = min(want.get((p.id, q), p.created_at), p.created_at)
    got = {(r.post_id, r.query): pd.Timestamp(r.created_at, tz="UTC")
           for r in pm.mention_match_variants(spark, tables_dir).collect()}
    assert got == want
    assert {tuple(r)[:2] for r in pm.mention_match(spark, tables_dir).collect()} <= set(got)


def test_hashtag_examples(spark):
    # Posts made up for the test; the same rows must come out of both joins.
    posts = spark.createDataFrame([("1", "#TheWaves Virginia Woolf"), ("2", "so good: #waves by virginia woolf"),
                                   ("3", "#thewaves alone"), ("4", "#thewavesbook virginia woolf"),
                                   ("5", "waves, virginia (woolf)")], "id string, text string").selectExpr(
                                       "*", "timestamp'2026-12-01' AS created_at")
    catalog = spark.createDataFrame([("(virginia%20waves%20woolf)", "The Waves")], "query string, title_short string")
    for limit in (matching.BROADCAST_BYTES, 0):
        got = matching.mention_match_variants(posts, catalog, limit).collect()
        assert sorted(r.post_id for r in got) == ["1", "2", "5"]


def plain_words(title, authors):
    bare = unicodedata.normalize("NFD", " ".join(brute.words_of(title, authors)))
    return frozenset("".join(c for c in bare if not unicodedata.combining(c)).split())


def test_work_mentions(spark, tables_dir, cat, found):
    books = {q: (plain_words(r["title_short"], ""), plain_words("", r["authors"])) for q, r in cat.items()}
    covers = lambda a, b: all(w in b or w in {x[0] for x in b} for w in a)
    work = {q: q for q in books}
    for a in books:
        for b in books:
            if books[a][0] == books[b][0] and covers(books[a][1], books[b][1]) and work[a] != work[b]:
                low, high = sorted((work[a], work[b]))
                work = {q: low if w == high else w for q, w in work.items()}
    posts = {w: set() for w in work.values()}
    for p, queries in found:
        if brute.AS_OF - WEEK <= pd.Timestamp(p.created_at) < brute.AS_OF:
            sets = {q: set(q[1:-1].split("%20")) for q in queries}
            for q in queries:
                if not any(sets[q] < sets[o] and work[o] != work[q] for o in queries):
                    posts[work[q]].add(p.id)
    got = {r.work: (r.queries, r.mentions) for r in pm.work_mentions_job(spark, tables_dir).collect()}
    assert got == {w: (sorted(q for q in work if work[q] == w), len(ids)) for w, ids in posts.items()}


def test_works_and_longer_titles(spark):
    # Books and posts are made up for the test.
    titles = [("(dune%20frank%20herbert)", "Dune", "Frank Herbert"), ("(dune%20f%20herbert)", "Dune", "F. Herbért"),
              ("(dune%20frank%20herbert%20messiah)", "Dune Messiah", "Frank Herbert"), ("(dune%20other)", "Dune", "Other")]
    catalog = spark.createDataFrame(titles, "query string, title_short string, authors string")
    posts = spark.createDataFrame([("1", "Dune Messiah, Frank Herbert"), ("2", "frank herbert dune"), ("2", "Dune F Herbert"),
                                   ("3", "dune by F. Herbert")], "id string, text string")
    got = {r.work: (len(r.queries), r.mentions) for r in works.work_mentions(posts, catalog).collect()}
    assert got == {"(dune%20f%20herbert)": (2, 2), "(dune%20frank%20herbert%20messiah)": (1, 1), "(dune%20other)": (1, 0)}


def test_busy_accounts_are_not_compared_pairwise(spark):
    # One made-up account names every book, of which two are top books.
    names = [f"w{i}x w{i}y w{i}z" for i in range(200)]
    catalog = spark.createDataFrame([("(" + "%20".join(n.split()) + ")", n, "-") for n in names],
                                    "query string, title_short string, authors string")
    posts = spark.createDataFrame([(str(i), n, "busy") for i, n in enumerate(names)], "id string, text string, author_id string")
    found = accounts.also_mentioned(posts, catalog, catalog.orderBy("query").limit(2)).collect()
    assert len(found) == 20 and all(r.n_accounts == 1 and r.similarity == 1 for r in found)


def test_relevance_model(spark, tables_dir, scratch):
    votes = {}
    for r in _pdf(tables_dir, "post_labels").itertuples():
        votes.setdefault((r.post_id, r.isbn), []).append(0 if r.about_book is None else 1 if r.about_book else -1)
    want = {pair: sum(v) > 0 for pair, v in votes.items() if sum(v)}
    got = {(r.post_id, r.isbn): r for r in pm.relevance_model_job(spark, tables_dir, scratch).collect()}
    assert {pair: r.about_book for pair, r in got.items()} == want
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    shares = [sum(got[p].predicted == side for p in want if want[p] == side) / list(want.values()).count(side)
              for side in (True, False)]
    figures = spark.read.parquet(f"{scratch}/quality").first()
    assert figures.balanced_accuracy == pytest.approx(sum(shares) / 2) and figures.balanced_accuracy >= 0.7
    assert LogisticRegressionModel.load(f"{scratch}/model").numFeatures == relevance_model.FEATURES
    pairs = {(r.post_id, r.query) for r in pm.mention_match(spark, tables_dir).collect()}
    assert {(r.post_id, r.query) for r in spark.read.parquet(f"{scratch}/feed_scores").collect()} == pairs


def test_relevance_without_labels(spark, tables_dir):
    labels = spark.read.parquet(f"{tables_dir}/post_labels.parquet").where("about_book IS NULL")
    examples = relevance_model.featured(relevance_model.majority(labels))
    assert relevance_model.train(examples) is None and relevance_model.unseen_scores(examples).count() == 0


def test_labels_of_a_post_are_never_used_for_it(spark):
    # Two made-up posts that only their own labels could tell apart.
    rows = [(i, str(i % 10), "same words", str(i), "t", ["a"], i % 10 < 5, "x") for i in range(40)]
    labels = spark.createDataFrame(rows, "label_id long, post_id string, text string, isbn string, title string, "
                                         "authors array<string>, about_book boolean, labeller string")
    scored = relevance_model.unseen_scores(relevance_model.featured(relevance_model.majority(labels)))
    assert scored.where("predicted = about_book").count() <= 20
