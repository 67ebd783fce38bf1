"""The training-data operators against brute force; all rows are made up here."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfpulse.llm import (html_text, language_id, language_model, mixing, near_dedup, packing, quality_rules,
                            sharding, top_k, url_filter)

ODD = [(None, None), (1, ""), (2, " \n"), (2, "one"), (3, "one"), (None, "a b c d e f g")]


def documents(spark, rows):
    """With a column whose name clashes with the operators' own."""
    return spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, size int")


@pytest.mark.parametrize("rows", [[], ODD])
def test_odd_and_empty_tables(spark, rows):
    docs, n = documents(spark, rows), len(rows)
    assert docs.select(language_id.language(F.col("text"), {"en": "some text"}).alias("l")).count() == n
    assert quality_rules.ledger(docs).count() == n
    assert near_dedup.near_duplicates(docs).count() == n
    assert sharding.shard(docs, 4).count() == n
    assert mixing.mix(docs, [1.0, 2.0], F.col("text"), mixing.word_count(F.col("text"))).count() == n
    assert language_model.score(docs, language_model.train(docs)).count() == n


def test_phrases_are_longest_matches():
    parser = language_id.CrossParser({"a": "abcabd"})
    # abc|abd|ab and b|x: the unknown letter is a phrase of its own.
    found = parser.entropies(["abcabdab", "bx"]) * [[8], [2]] / parser.bits[0]
    assert found.ravel().tolist() == [2, 2]


def test_unlabelled_documents_are_kept(spark):
    docs = documents(spark, [(1, "some text"), (2, None), (3, "12 - 3"), (4, "été")]).withColumn("lang", F.lit(None).cast("string"))
    found = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang) for r in found) == [(1, None), (4, None)]


def test_languages_are_learned_past_a_shared_opening(spark):
    notice = "all rights are reserved by the owners of this page " * 20
    bodies = {"de": "der hund und die katze schlafen heute nicht im haus ", "fr": "le chien et le chat ne dorment pas ici "}
    docs = spark.createDataFrame([(notice + body * 60, lang) for lang, body in bodies.items()], "text string, lang string")
    references = language_id.reference_texts(docs)
    texts = spark.createDataFrame([(body, lang) for lang, body in bodies.items()], "text string, lang string")
    found = texts.select("lang", language_id.language(F.col("text"), references).alias("found")).collect()
    assert all(r.found.lang == r.lang and r.found.score > 0.2 for r in found)


def test_repeated_words_match_brute_force():
    rng = random.Random(3)
    for _ in range(50):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randrange(40))]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        assert quality_rules.repeated_words(words) == len(inside)


def test_packing_fills_sequences_without_gaps_and_keeps_ids(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "word " * 40, "Un été à Paris <|endoftext|>", "x" * 300, *("n %d" % i for i in range(60))]
    with open(path, encoding="utf-8") as file:
        cut = packing.pieces(documents(spark, enumerate(texts)), file.read(), 16, 2, ids=True)
    rows = packing.pack(cut, 16).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert sum((r.tokens for r in own), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(r.length == 16 for r in own[1:])
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 16 and len(ends) <= -(-sum(ends.values()) // 16) + 1


def test_random_letters_cannot_be_predicted(spark):
    """However many n-grams there are, no model can spell random letters better than chance on average."""
    letters = np.random.default_rng(4).integers(97, 113, (1500, 100, 20), np.uint8)
    docs = documents(spark, [(i, " ".join(w.tobytes().decode() for w in row)) for i, row in enumerate(letters)])
    model = language_model.train(docs.where("doc_id >= 100"))
    scores = language_model.score(docs.where("doc_id < 100"), model).agg(F.avg("scores.model")).first()[0]
    assert -1.2 * 2000 * np.log10(16) < scores < -2000 * np.log10(16)


def test_estimates_are_those_of_counted_ngrams():
    texts = [b"to be or not to be".split(), b"to bet".split(), []]
    data, starts = language_model.spelled(texts)
    keys = language_model.grams(data)[language_model.printed(data, starts)]
    counts = language_model.orders(keys, np.ones(len(keys)), 1, language_model.ORDER)
    plain = [b" " * 6 + b" ".join([*t, b"\n"]) for t in texts]
    windows = [t[i - 6:i + 1] for t in plain for i in range(6, len(t))]
    for order, (found, _) in enumerate(language_model.estimates(keys, counts), 1):
        ends = [w[7 - order:] for w in windows]
        contexts = [w[:-1] for w in ends]
        assert found.tolist() == [ends.count(w) / contexts.count(w[:-1]) for w in ends]


def test_shards_differ_by_one_row_at_most(spark):
    rows = sharding.shard(spark.range(1003), 7).collect()
    slots = [sorted(r.slot for r in rows if r.shard == k) for k in range(7)]
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} == {143, 144}
    rng = random.Random(1)
    mean = np.mean([sharding.hypergeometric(rng, 30, 70, 20) for _ in range(4000)])
    assert abs(mean - 6) < 0.15


def test_mixing_meets_targets(spark):
    rows = spark.createDataFrame([(s, n) for s, k in (("a", 40), ("b", 5), (None, 30)) for n in range(1, k)],
                                 "source string, n int")
    found = mixing.mix(rows, [1.0, 2.0, 3.0], F.col("source"), F.col("n")).select("source", "mix.*").collect()
    sizes = {r.source: r.source_size for r in found}
    total, caps = sum(sizes.values()), {k: 3 * v for k, v in sizes.items()}
    rest = total - caps["b"]  # b is capped; a and null share the rest 1 to 3
    want = {"a": rest / 4, "b": caps["b"], None: rest * 3 / 4}
    for source, target in want.items():
        own = [r for r in found if r.source == source]
        assert own[0].target == pytest.approx(target)
        assert abs(sum(r.size * r.times for r in own) - target) <= 1


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    rows, base = [], []
    for i in range(300):
        if i % 10 == 0:
            base = [str(rng.randrange(500)) for _ in range(rng.randrange(1, 60))]
        rows.append((i, " ".join(w if rng.random() > 0.03 else "new" for w in base)))
    sets = {i: set(zip(t.split(), t.split()[1:])) or {t} for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = near_dedup.near_duplicates(documents(spark, rows), width=2).collect()
    assert {r.doc_id: r.component_id for r in found} == group


def test_near_duplicates_of_rows_without_id(spark):
    text = " ".join(map(str, range(200)))
    rows = [(None, text), (7, text + " more"), (8, "another text"), (None, None)]
    found = near_dedup.near_duplicates(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (0, 7, False), (7, 7, True), (8, 8, True)]


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(300, 8)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [float("nan")])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_k.top_k(table, F.col("vec_id") % 50 == 0, 5).collect()
    whole = np.floor(vectors * 256).astype(int)
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        want = [i for i in sorted(range(300), key=lambda i: (-scores[i], i)) if i != q][:5]
        assert [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])] == want


def test_main_text():
    page = """<html><body><nav><a href=x>Home</a></nav><div class="ad">Buy now</div><article><h1>Title</h1>
    <p>Tea &amp; <b>bread</b><p>for the two of us in the house by the sea.</p><div class=comments>Nice!</div>
    </article><footer>&copy; us</footer></body></html>"""
    assert html_text.main_text(page) == "Title\n\nTea & bread\n\nfor the two of us in the house by the sea."
    assert html_text.main_text(None) == html_text.main_text("") == ""


def test_url_rules_and_classifier(spark):
    labelled = spark.createDataFrame([(f"http://{h}.example/{i}", b) for h, b in (("casino-win", True), ("garden", False))
                                      for i in range(5)] + [(None, None)], "url string, blocked boolean")
    urls = ["http://WWW.a.com/en/1", "http://a.com/x?q", "http://casino-win.org/9", "http://gardens.org", "none", None]
    judged = url_filter.judge(spark.createDataFrame([(u,) for u in urls], "url string"), url_filter.train(labelled),
                              {"com/": "allow", "a.com/en/": "block"}).select("url", "judged.*").collect()
    assert [(r.host, r.path, r.rule) for r in judged] == [
        ("www.a.com", "/en/1", "a.com/en/"), ("a.com", "/x", "com/"), ("casino-win.org", "/9", None),
        ("gardens.org", "", None), ("", "", None), ("", "", None)]
    assert [r.verdict for r in judged[:4]] == ["block", "allow", "block", "allow"]
