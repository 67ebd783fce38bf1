"""The Spark queries against naive row-by-row versions of the same rules."""

import pandas as pd
import pytest

from shelfpulse.plans import catalog as pc
from shelfpulse.plans import live as pl
from shelfpulse.plans import mentions as pm
from shelfpulse.plans import ranking as pr
from tests import brute


def _pdf(tables_dir, name):
    df = pd.read_parquet(f"{tables_dir}/{name}.parquet")
    return df.astype(object).where(df.notna(), None)


@pytest.fixture(scope="module")
def raw(tables_dir):
    names = ["book_meta", "meta_replies", "count_replies", "posts", "earliest_editions", "users"]
    return {n: _pdf(tables_dir, n) for n in names}


@pytest.fixture(scope="module")
def cat(raw):
    meta = [dict(r._asdict()) for r in raw["book_meta"].itertuples(index=False)]
    meta += brute.flatten_meta(raw["meta_replies"])
    return brute.catalog(meta)


def test_book_catalog(spark, tables_dir, cat):
    got = {r["query"]: r.asDict() for r in pc.book_catalog(spark, tables_dir).collect()}
    assert set(got) == set(cat)
    for q, row in cat.items():
        g = got[q]
        assert g["isbn"] == row["isbn"] and g["run_id"] == row["run_id"], q
        assert g["authors"] == row["authors"] and g["title_short"] == row["title_short"], q


def test_weekly_mentions(spark, tables_dir, raw):
    want = brute.weekly_totals(raw["count_replies"])
    got = {r["request_url"]: r["total_count"] for r in pr.weekly_mentions(spark, tables_dir).collect()}
    assert got == want


def test_weekly_top_books(spark, tables_dir, raw, cat):
    want = brute.top_books(brute.weekly_totals(raw["count_replies"]), cat, raw["earliest_editions"])
    got = [r.asDict() for r in pr.weekly_top_books(spark, tables_dir).orderBy("rank").collect()]
    assert [(r["rank"], r["query"], r["mentions"], r["year"], r["author"], r["shortened_title"])
            for r in got] == [(r["rank"], r["query"], r["mentions"], r["year"], r["author"],
                               r["shortened_title"]) for r in want]


def test_mention_match(spark, tables_dir, raw, cat):
    want = brute.mentions(raw["posts"], cat.keys())
    got = {(r["post_id"], r["query"]): r["created_at"]
           for r in pm.mention_match(spark, tables_dir).collect()}
    assert set(got) == set(want)
    for k, ts in want.items():
        assert got[k] == brute.to_utc(ts).replace(tzinfo=None) or \
            got[k].astimezone() == brute.to_utc(ts)


def test_weekly_top_books_from_posts(spark, tables_dir, raw, cat):
    found = brute.mentions(raw["posts"], cat.keys())
    lo, hi = brute.AS_OF - pd.Timedelta(days=7), brute.AS_OF
    totals = {}
    for (pid, q), ts in found.items():
        if lo <= pd.Timestamp(ts) < hi:
            totals[brute.PREFIX + q] = totals.get(brute.PREFIX + q, 0) + 1
    want = brute.top_books(totals, cat, raw["earliest_editions"])
    got = pm.weekly_top_books_from_posts(spark, tables_dir).orderBy("rank").collect()
    assert [(r["query"], r["mentions"]) for r in got] == [(r["query"], r["mentions"]) for r in want]


def test_live_leaderboard(spark, tables_dir, raw, cat):
    top = brute.top_books(brute.weekly_totals(raw["count_replies"]), cat, raw["earliest_editions"])
    latest = brute.latest_buckets(raw["count_replies"])
    found = brute.mentions(raw["posts"], [r["query"] for r in top])
    rows = []
    for r in top:
        key = latest.get(brute.PREFIX + r["query"])
        cursor = key[1] if key else brute.AS_OF
        delta = len({pid for (pid, q), ts in found.items()
                     if q == r["query"] and pd.Timestamp(ts) >= cursor})
        rows.append((r["query"], r["mentions"] + delta))
    rows.sort(key=lambda x: (-x[1], x[0]))
    got = pl.live_leaderboard(spark, tables_dir).orderBy("rank").collect()
    assert [(r["query"], r["mentions"]) for r in got] == rows
    assert [r["rank"] for r in got] == list(range(1, len(rows) + 1))


def test_sample_queries(spark, tables_dir, raw, cat):
    top = brute.top_books(brute.weekly_totals(raw["count_replies"]), cat, raw["earliest_editions"])
    want = brute.md5_sample([r["query"] for r in top])
    got = pr.sample_queries(spark, tables_dir).orderBy("position").collect()
    assert [r["query"] for r in got] == want
