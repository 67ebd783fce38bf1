"""Reply bodies that almost parse: made up for these tests."""

import json

from shelfpulse.sources import replies

BOOK = {"isbn": "0000000001", "title": "A", "pages": 1}


def meta(spark, *bodies):
    return spark.createDataFrame(
        [(i, "r", "isbns=1", 200, b) for i, b in enumerate(bodies)],
        "reply_id long, run_id string, request_body string, status int, body string")


def counts(spark, *bodies):
    return spark.createDataFrame([(i, "u", 200, b) for i, b in enumerate(bodies)],
                                 "reply_id long, request_url string, status int, body string").selectExpr(
        "*", "timestamp'2026-12-12' AS fetched_at")


def test_authors_must_be_an_array_of_strings(spark):
    bodies = [json.dumps({"data": [BOOK | {"authors": a}]}) for a in (["X"], [], [1, 2], [{"n": "X"}], "X", None)]
    found = {r.reply_id: r.authors for r in replies.metadata_flatten(meta(spark, *bodies)).collect()}
    assert found == {0: ["X"], 1: [], 2: None, 3: None, 4: None, 5: None}
    bad = {r.reply_id: r.n_bad_authors for r in replies.meta_reply_validation(meta(spark, *bodies)).collect()}
    assert bad == {0: 0, 1: 0, 2: 1, 3: 1, 4: 1, 5: 1}


def test_bodies_with_more_or_other_text_do_not_parse(spark):
    good = json.dumps({"data": [BOOK]})
    rows = meta(spark, good, good + " junk", good.replace('"', "'"), good[:-1])
    assert [r.reply_id for r in replies.metadata_flatten(rows).collect()] == [0]
    assert [r.outcome for r in replies.meta_reply_validation(rows).orderBy("reply_id").collect()] == [
        "ok", "bad_json", "bad_json", "bad_json"]


def test_count_lines_are_parsed_strictly(spark):
    line = '{"data": [{"start": "2026-12-11T00:00:00Z", "end": "2026-12-12T00:00:00Z", "tweet_count": 3}]}'
    rows = counts(spark, line, line + " junk", line + "\n\t\t\n")
    assert sorted(r.reply_id for r in replies.count_reply_flatten(rows).collect()) == [0, 2]
    assert [r.outcome for r in replies.count_reply_validation(rows).orderBy("reply_id").collect()] == [
        "ok", "bad_json", "ok"]
