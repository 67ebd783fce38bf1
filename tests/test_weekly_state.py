"""Weekly runs that build on each other, and the follow-up of requests, against plain Python."""

import json
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfpulse import config
from shelfpulse.plans import weekly
from shelfpulse.sources import files, replies
from tests import brute
from tests.test_against_brute import _pdf, cat, raw  # fixtures

WEEK = pd.Timedelta(days=7)


@pytest.fixture(scope="module")
def metadata(raw, tables_dir):
    """Stored metadata, and the fetched books whose ISBN the newest crawl has."""
    index = _pdf(tables_dir, "crawl_index")
    newest = index[index.crawl == index.crawl.max()].url
    found = (re.match(r"https://www\.bookmarket\.example/[^/]+/dp/([01][0-9]{9})/", u) for u in newest)
    mined = {m[1] for m in found if m}
    return ([r._asdict() for r in raw["book_meta"].itertuples(index=False)]
            + [b for b in brute.flatten_meta(raw["meta_replies"]) if b["isbn"] in mined])


def stored(spark, out):
    return {name: sorted(map(repr, spark.read.parquet(f"{out}/{name}").collect()))
            for name in ("metadata_history", "catalog/latest", "catalog/history", "weekly_totals",
                         "top_books/latest", "top_books/history")}


def test_weekly_runs_build_on_each_other(spark, tables_dir, raw, metadata, scratch):
    got = weekly.weekly_batch_runs(spark, tables_dir, scratch).collect()
    catalogs = []
    for run_id in config.WEEKLY_RUNS:
        as_of = pd.Timestamp(run_id[:8], tz="UTC")
        catalogs.append(brute.catalog([m for m in metadata if m["run_id"] <= run_id]))
        replies_then = raw["count_replies"][[pd.Timestamp(x) < as_of + WEEK for x in raw["count_replies"].fetched_at]]
        want = brute.top_books(brute.weekly_totals(replies_then, as_of), catalogs[-1], raw["earliest_editions"])
        own = sorted((r for r in got if r.run_id == run_id), key=lambda r: r["rank"])
        assert [(r["rank"], r.query, r.mentions, r.year, r.author, r.shortened_title) for r in own] == [
            (r["rank"], r["query"], r["mentions"], r["year"], r["author"], r["shortened_title"]) for r in want]
    # A book stays in the catalog as it first got there.
    assert catalogs[0].items() <= catalogs[1].items()

    before = stored(spark, scratch)
    weekly.weekly_batch_runs(spark, tables_dir, scratch, config.WEEKLY_RUNS[:1])
    assert stored(spark, scratch) == before  # a run carried out again, after a later one


def test_a_later_run_leaves_earlier_rows_alone(spark, tables_dir, scratch):
    first = weekly.weekly_batch_runs(spark, tables_dir, scratch, config.WEEKLY_RUNS[:1]).collect()
    both = weekly.weekly_batch_runs(spark, tables_dir, scratch, config.WEEKLY_RUNS[1:])
    assert set(first) == set(both.where(F.col("run_id") == config.WEEKLY_RUNS[0]).collect())
    latest = spark.read.parquet(f"{scratch}/top_books/latest").count()
    assert latest == both.where(F.col("run_id") == config.WEEKLY_RUNS[1]).count()


def outcome(reply):
    lines = [line for line in re.split(r"\r?\n", reply.body or "") if line.strip()]
    if reply.status != 200:
        return "http_error"
    if not lines:
        return "empty"
    try:
        found = [json.loads(line) for line in lines]
    except ValueError:
        return "bad_json"
    return "ok" if any(isinstance(x, dict) and isinstance(x.get("data"), list) for x in found) else "no_data"


def test_open_count_requests(spark, tables_dir, raw, cat, scratch, caplog):
    books, sent = {brute.PREFIX + q for q in cat}, {}
    for r in raw["count_replies"].itertuples():
        if brute.AS_OF <= pd.Timestamp(r.fetched_at) < brute.AS_OF + WEEK:
            sent.setdefault(r.request_url, []).append((pd.Timestamp(r.fetched_at), r.reply_id, outcome(r)))
    want, asked = set(), set()
    for url, tries in sent.items():
        base, _, payload = url.partition("=")
        members = {f"{base}={m}" for m in payload.split("%20OR%20")} & books
        asked |= members
        if members and all(t[2] != "ok" for t in tries):
            want.add((url, len(tries), max(tries)[2]))
    want |= {(url, 0, "not_sent") for url in books - asked}
    got = {tuple(r) for r in weekly.count_followup_job(spark, tables_dir, scratch).collect()}
    assert got == want
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/open_requests").collect()} == want
    assert bool(want) == ("requests are open" in caplog.text)


def editions(raw):
    """Every edition with an author and a title: (query, row)."""
    meta = [r._asdict() for r in raw["book_meta"].itertuples(index=False)] + brute.flatten_meta(raw["meta_replies"])
    for m in meta:
        authors = " ".join(a for a in (m["authors"] if m["authors"] is not None else []) if a is not None).strip()
        if authors and m["title"] is not None:
            short = m["title"].split(":", 1)[0]
            yield "(" + "%20".join(sorted(brute.words_of(short, authors))) + ")", m | {"authors": authors, "short": short}


def test_first_publication_years(spark, tables_dir, raw, cat):
    key = lambda title: brute.NON_WORD_CHAR.sub(" ", title)
    listed = {}
    for e in raw["earliest_editions"].itertuples():
        listed.setdefault((key(e.title), e.author), []).append(e.year)
    years, isbns = {q: [] for q in cat}, {q: set() for q in cat}
    for q, m in editions(raw):
        if q in cat:
            isbns[q].add(m["isbn"])
            years[q] += [brute.leading_year(m["date_published"] or ""),
                         *listed.get((key(m["short"]), brute.display_author(m["authors"])), [])]
    want = {q: (min((int(y) for y in years[q] if y is not None), default=None), len(isbns[q] - {None})) for q in cat}
    got = {r.query: (r.year, r.n_editions) for r in weekly.first_publication_years(spark, tables_dir).collect()}
    assert got == want
    for q, row in cat.items():  # never later than the catalog's own edition
        own = brute.leading_year(row["date_published"])
        assert own is None or got[q][0] <= own


def test_catalog_gaps(spark, tables_dir, raw, cat, scratch):
    known = {}
    for q, m in editions(raw):
        if q not in cat:
            known.setdefault(q, []).append(m)
    found = {}
    for post, q in brute.mentions(raw["posts"], [q for q in known if q != "()"]):
        found.setdefault(q, set()).add(post)
    want = {}
    for q, posts in found.items():
        words = q[1:-1].split("%20")
        step = ("complete_metadata_filter" if all(m["pages"] is None or m["date_published"] is None for m in known[q])
                else "min_distinct_tokens" if len(set(words)) < 3
                else "doubled_phrase_filter" if all(words.count(w) == 2 for w in words) else "author_only_filter")
        want[q] = (step, sorted({m["isbn"] for m in known[q]} - {None}), len(posts))
    got = {r.query: (r.dropped_by, r.isbns, r.mentions) for r in weekly.catalog_gap_job(spark, tables_dir, scratch).collect()}
    assert got == want and got
    asked = spark.read.parquet(f"{scratch}/isbn_batches").collect()
    assert {i for r in asked for i in r.payload.removeprefix("isbns=").split(",")} == {
        i for step, isbns, _ in want.values() if step == "complete_metadata_filter" for i in isbns}


def test_feed_reconciliation(spark, tables_dir, raw, cat):
    mentioned, latest, want = brute.mentions(raw["posts"], cat), {}, {}
    for r in raw["count_replies"].itertuples():
        buckets = brute.bucket_lines(r.body) if r.status == 200 and r.body else []
        q = r.request_url.removeprefix(brute.PREFIX)
        if buckets and q in cat and r.request_url != q:
            latest[q] = max(latest.get(q, ()), (pd.Timestamp(r.fetched_at), r.reply_id, r.body))
    for q, (_, _, body) in latest.items():
        for b in brute.bucket_lines(body):
            start = pd.Timestamp(b["start"])
            if brute.AS_OF - WEEK <= start < brute.AS_OF and b.get("end"):
                key = q, start, pd.Timestamp(b["end"])
                want[key] = want.get(key, 0) + (b["tweet_count"] or 0)
    got = {(r.query, pd.Timestamp(r.start_date, tz="UTC"), pd.Timestamp(r.end_date, tz="UTC")): r
           for r in weekly.feed_reconciliation_job(spark, tables_dir).collect()}
    assert set(got) == set(want) and got
    for (q, start, end), n in want.items():
        feed = sum(start <= pd.Timestamp(at) < end for (_, book), at in mentioned.items() if book == q)
        r = got[q, start, end]
        assert (r.service_count, r.feed_count, r.difference) == (n, feed, feed - n)


def test_text_after_a_json_value_is_rejected(spark):
    good = '{"data": [{"isbn": "1", "authors": ["A"]}]}'
    bodies = [good, good + "] junk", good + " {}", good + ', {"a": 1}', good + '], "x"', good[:-1], "", None]
    table = spark.createDataFrame([(i, "r", "isbns=1", 200, b) for i, b in enumerate(bodies)],
                                  "reply_id long, run_id string, request_body string, status int, body string")
    assert [r.reply_id for r in replies.metadata_flatten(table).collect()] == [0]
    outcomes = {r.reply_id: r.outcome for r in replies.meta_reply_validation(table).collect()}
    assert outcomes == {i: "bad_json" if i else "ok" for i in range(len(bodies))}


def test_a_table_keeps_its_name(spark, tables_dir):
    from shelfpulse.plans import crawl
    before = crawl.parquet_ctas(spark, tables_dir).count()
    names = {t.name for t in spark.catalog.listTables()}
    assert crawl.parquet_ctas(spark, tables_dir).count() == before
    assert {t.name for t in spark.catalog.listTables()} == names and files.table_name("product_pages", tables_dir) in names
