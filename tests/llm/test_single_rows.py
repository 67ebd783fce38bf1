"""Rows that are extreme or odd on their own, and columns with clashing names; all are made up here."""

import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfpulse.llm import html_text, near_dedup, packing, quality_rules, queries

LONG = [" " * 1_000_000, "\n" * 1_000_000 + "end", "a b " * 200_000, "x" * 1_000_000]


def test_very_long_runs_keep_their_ids():
    vocabulary = queries.tokenizer()
    encode, slow = packing.encoder(vocabulary), packing.slow_encoding(vocabulary)
    for text in (LONG[1], "to be <|endoftext|>\n\n\n  or not"):
        assert encode(text) == slow.encode(text, add_special_tokens=False).ids


def test_very_long_texts(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*LONG, LONG[2], None, ""])], "doc_id long, text string")
    pieces = packing.pack(packing.pieces(docs, queries.tokenizer(), 1024, 2), 1024)
    sums = {r.doc_id: r.n for r in pieces.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}
    assert len(sums) == 7 and sums[5] == sums[6] == 1
    groups = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    assert groups == {0: 0, 1: 1, 2: 2, 3: 3, 4: 2, 5: 5, 6: 6}


def test_stages_keep_clashing_columns(spark):
    text = " ".join(f"the {w} of a house was old and" for w in ("first", "second", "third", "fourth", "fifth", "sixth"))
    rows = [(1, text, "en", "a", 5, 7, 8), (1, text, "en", "a", 5, 7, 8), (2, None, None, None, 1, 1, 1), (3, "", "en", "b", 2, 2, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, ledger int, mix int, kept int")
    for name, stage in corpus_pipeline.STAGES[:4]:
        for table in (docs, docs.limit(0)):
            found = stage(spark, table, "")
            assert found.columns == docs.columns, name
            assert {r.ledger for r in found.where("doc_id = 1").collect()} <= {5}
    assert corpus_pipeline.identify_language(spark, docs, "").count() == 2
    assert corpus_pipeline.filter_quality(spark, docs, "").count() == 2
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").count() == 3
    assert corpus_pipeline.pack_sequences(spark, docs, "").where("doc_id = 1").count() == 2
    assert corpus_pipeline.pack_sequences(spark, docs.limit(0), "").count() == 0


def test_rules_judged_one_by_one(spark):
    docs = spark.createDataFrame([("",), ("word " * 200,), ("a few words",)], "text string")
    found = {r.rule: (r.failed, r.only_this) for r in quality_rules.ablation(quality_rules.ledger(docs), "base").collect()}
    assert found["few_words"] == (2, 2) and sum(only for _, only in found.values()) == 3


ARTICLE = "<p>It was the best of times and it was the worst of times for all of us in the city.</p>"


@pytest.mark.parametrize("page, text", [
    ("a<![ x ]>b<![foo[ x ]]>c<!DOCTYPE>d<!-- > -->e<?x?>f", "abcdef"),
    ("<h1>Opening hours</h1><p>Monday to Friday, nine to five.</p>", "Opening hours\n\nMonday to Friday, nine to five."),
    ("<p>Все счастливые семьи похожи друг на друга, каждая несчастливая семья несчастлива по-своему, как известно всем.</p>",
     "Все счастливые семьи похожи друг на друга, каждая несчастливая семья несчастлива по-своему, как известно всем."),
    ("<p>1 < 2 &lt; 3</p><script>var a = '<p>no</p>'</script>", "1 < 2 < 3"),
    ("<div class='x > y' id=\"main\">text</div><a href='never closed", "text"),
])
def test_odd_pages(page, text):
    assert html_text.main_text(page) == text


def test_rules_drop_a_link_list_inside_an_article():
    links = "".join(f"<li><a href=/{i}>Another story number {i}</a></li>" for i in range(5))
    page = f"<article><h1><a href=/>A tale</a></h1>{ARTICLE}<ul>{links}</ul>{ARTICLE}</article>"
    blocks = html_text.main_text(page).split("\n\n")
    assert blocks[0] == "A tale" and len(blocks) == 3 and blocks[1] == blocks[2]


@pytest.mark.parametrize("part", ["<a ", "<!--", "<script>", '<a href="', "<a href='x\" ", "<![CDATA[", "</", "<", "<div>", "<p class="])
def test_time_grows_with_the_page(part):
    start = time.process_time()
    html_text.main_text(part * 50_000)
    html_text.main_text(part * 50_000 + ">")
    assert time.process_time() - start < 5
