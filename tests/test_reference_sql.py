"""Each query against its reference SQL (DuckDB over the same tables)."""

import datetime as dt
import decimal
import importlib

import duckdb
import pytest

from shelfpulse.plans import reference_sql

PLAN_MODULES = ["catalog", "crawl", "ranking", "mentions", "packing", "live", "jobs"]
TABLES = ["crawl_index", "book_meta", "meta_replies", "count_replies", "posts", "users",
          "earliest_editions"]


def spark_query(name):
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"shelfpulse.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def canon(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(reference_sql.all_sql()))
def test_query_matches_sql(spark, tables_dir, duck, name):
    sql = reference_sql.all_sql()[name]
    want = duck.execute(sql)
    cols = [d[0] for d in want.description]
    want_rows = canon(want.fetchall())
    got = spark_query(name)(spark, tables_dir)
    assert got.columns == cols
    got_rows = canon(got.collect())
    assert len(got_rows) == len(want_rows)
    assert got_rows == want_rows
