"""URL mining, reply parsing and validation on hand-built rows."""

import json

from pyspark.sql import functions as F

from shelfpulse import schemas
from shelfpulse.operators import crawl, ranking
from shelfpulse.sources import replies

HOST = "https://www.bookmarket.example/"


def test_product_urls(spark):
    urls = [
        (HOST + "Waves/dp/0156949601/ref=x", "0156949601"),
        (HOST + "Waves/dp/1156949601/", "1156949601"),
        (HOST + "Waves/dp/0156949601", None),           # no final slash
        (HOST + "Waves/dp/0156949601?x=1", None),       # query instead of slash
        (HOST + "Waves/dp/015694960X/", None),          # letter in the id
        (HOST + "Waves/dp/2156949601/", None),          # first digit
        (HOST + "dp/0156949601/", None),                # no slug
        (HOST + "Waves/DP/0156949601/", None),          # upper-case DP
        (HOST + "Waves/gp/product/0156949601/", None),
        ("http://www.bookmarket.example/Waves/dp/0156949601/", None),
        ("https://wwwXbookmarket.example/Waves/dp/0156949601/", None),
        ("https://www.other.example/Waves/dp/0156949601/", None),
    ]
    df = spark.createDataFrame([("C", u, "f", 1, 2) for u, _ in urls], schemas.CRAWL_INDEX)
    got = {r["url"]: r["isbn"] for r in crawl.isbn_extract(crawl.product_url_filter(df)).collect()}
    assert got == {u: i for u, i in urls if i}


def test_latest_crawl_and_scan(spark):
    df = spark.createDataFrame([("WEBCRAWL-2026-43", "u1", "f", 1, 2), ("WEBCRAWL-2026-47", "u2", "f", 1, 2),
                                ("WEBCRAWL-2026-47", "u2", "f", 1, 2)], schemas.CRAWL_INDEX)
    assert crawl.latest_crawl_id(df) == "WEBCRAWL-2026-47"
    assert crawl.crawl_index_scan(df, "WEBCRAWL-2026-47").count() == 2


def test_isbn_batches_cover_every_isbn_once(spark):
    for n in [1, 999, 1000, 1001, 2500]:
        isbns = spark.range(n).select(F.format_string("%010d", "id").alias("isbn"))
        out = crawl.isbn_batches(isbns, shard_rows=900).collect()
        members = [i for r in out for i in r["payload"][len("isbns="):].split(",")]
        assert sorted(members) == [f"{i:010d}" for i in range(n)]
        assert all(0 < r["n_isbns"] <= 1000 for r in out)
        assert len({r["batch_id"] for r in out}) == len(out)


def test_metadata_flatten_dirty_values(spark):
    # Made-up reply bodies for the test.
    body = json.dumps({"total": 3, "data": [
        {"isbn": "0001", "title": "A", "authors": ["X Y"], "pages": 320, "extra": 1},
        {"isbn": "0002", "title": "B", "authors": "Solo", "pages": "320 pp."},
        {"isbn": "0003", "title": "Löve"},
    ]}, ensure_ascii=True)
    rows = [(1, "r", None, "isbns=0001,0002,0003,0004", 200, body),
            (2, "r", None, "isbns=0005", 429, '{"title": "Too Many Requests", "status": 429}'),
            (3, "r", None, "isbns=0006", 200, None),
            (4, "r", None, "isbns=0007", 200, "{not json"),
            (5, "r", None, "isbns=0008", 200, '{"total": 0}')]
    df = spark.createDataFrame(rows, schemas.META_REPLIES)
    flat = {r["isbn"]: r for r in replies.metadata_flatten(df).collect()}
    assert set(flat) == {"0001", "0002", "0003"}
    assert flat["0001"]["pages"] == 320 and flat["0001"]["authors"] == ["X Y"]
    assert flat["0002"]["pages"] is None and flat["0002"]["authors"] is None
    assert flat["0003"]["title"] == "Löve" and flat["0003"]["binding"] is None
    checked = {r["reply_id"]: r for r in replies.meta_reply_validation(df).collect()}
    assert [checked[i]["outcome"] for i in range(1, 6)] == ["ok", "http_error", "bad_json",
                                                            "bad_json", "no_data"]
    assert (checked[1]["n_requested"], checked[1]["n_books"], checked[1]["n_bad_authors"]) == (4, 3, 2)


def test_count_replies(spark):
    line1 = json.dumps({"data": [{"start": "2026-12-05T00:00:00.000Z", "end": "2026-12-05T04:00:00.000Z",
                                  "tweet_count": 3}]})
    line2 = json.dumps({"data": [{"start": "2026-12-04T00:00:00.000Z", "end": "2026-12-05T00:00:00.000Z",
                                  "tweet_count": 4}], "meta": {}})
    url = "https://api.socialposts.example/2/counts/recent?query=(a%20b%20c)"
    rows = [(1, url, None, 200, line1 + "\n\n" + line2 + "\n"),
            (2, url, None, 503, None),
            (3, url, None, 200, "   \n"),
            (4, url, None, 200, line1 + "\n{broken"),
            (5, url, None, 200, '{"meta": {"total_tweet_count": 0}}'),
            (6, url, None, 200, None)]
    df = spark.createDataFrame(rows, schemas.COUNT_REPLIES)
    flat = replies.count_reply_flatten(df).collect()
    assert sorted((r["reply_id"], r["tweet_count"]) for r in flat) == [(1, 3), (1, 4), (4, 3)]
    checked = {r["reply_id"]: (r["outcome"], r["n_buckets"]) for r in replies.count_reply_validation(df).collect()}
    assert checked == {1: ("ok", 2), 2: ("http_error", 0), 3: ("empty", 0), 4: ("bad_json", 0),
                       5: ("no_data", 0), 6: ("empty", 0)}


def test_weekly_mentions_latest_reply_wins(spark):
    import datetime as dt
    def body(*pairs):
        return json.dumps({"data": [{"start": s, "end": s, "tweet_count": n} for s, n in pairs]})
    url = "https://api.socialposts.example/2/counts/recent?query=(a%20b%20c)"
    other = url.replace("a%20b", "x%20y")
    rows = [
        (1, url, dt.datetime(2026, 12, 5, 4), 200, body(("2026-12-01T00:00:00Z", 9))),
        (2, url, dt.datetime(2026, 12, 12, 1), 200, body(("2026-12-06T00:00:00Z", 2), ("2026-12-11T00:00:00Z", 1),
                                                         ("2026-12-12T00:00:00Z", 50))),
        (3, url, dt.datetime(2026, 12, 12, 2), 200, "\n"),              # no buckets: not usable
        (4, other, dt.datetime(2026, 12, 12, 1), 200, body(("2026-12-12T00:00:00Z", 5))),  # after the week
        (5, other.replace("x", "z"), dt.datetime(2026, 12, 12, 1), 200, body(("2026-12-10T00:00:00Z", 0))),
    ]
    df = spark.createDataFrame(rows, schemas.COUNT_REPLIES)
    got = {r["request_url"]: r["total_count"] for r in ranking.weekly_mentions(df).collect()}
    assert got == {url: 3, other.replace("x", "z"): 0}
