"""Packing laws: every short query packed once, each pack under the limit."""

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfpulse import config
from shelfpulse.operators import packing

PREFIX = config.COUNT_PREFIX


def pack(spark, queries, partitions=3):
    df = spark.createDataFrame([(q,) for q in queries], "query string")
    return packing.query_pack(df, partitions=partitions).collect()


def members(rows):
    return [m for r in rows for m in r["request_url"][len(PREFIX):].split(config.PACK_SEPARATOR)]


def test_greedy_examples(spark):
    qs = ["(" + c * 248 + ")" for c in "abcd"]          # four queries of 250 characters
    rows = pack(spark, qs, partitions=1)
    assert sorted(r["n_queries"] for r in rows) == [2, 2]
    # 250 + 8 + 253 = 511 fits one request; 250 + 8 + 254 = 512 does not.
    rows = pack(spark, ["(" + "a" * 248 + ")", "(" + "b" * 251 + ")"], partitions=1)
    assert [r["n_queries"] for r in rows] == [2]
    rows = pack(spark, ["(" + "a" * 248 + ")", "(" + "b" * 252 + ")"], partitions=1)
    assert [r["n_queries"] for r in rows] == [1, 1]
    rows = pack(spark, ["(" + "a" * 510 + ")"], partitions=1)
    assert rows == []


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="abcdefghij", min_size=1, max_size=300), min_size=1, max_size=60,
                unique=True))
def test_pack_laws(spark, words):
    qs = ["(" + w + ")" for w in words]
    rows = pack(spark, qs)
    got = members(rows)
    assert sorted(got) == sorted(q for q in qs if len(q) < 512)
    assert all(len(r["request_url"]) - len(PREFIX) < 512 for r in rows)
    assert all(r["n_queries"] == len(r["request_url"][len(PREFIX):].split(config.PACK_SEPARATOR))
               for r in rows)


def test_unpack_round_trip(spark):
    packed = PREFIX + "(a%20b)%20OR%20(c%20d)"
    single = PREFIX + "(e%20f)"
    df = spark.createDataFrame([(packed,), (single,), (packed,), ("no-equals-sign",)], "request_url string")
    got = sorted((r["pack_url"], r["request_url"]) for r in packing.query_unpack(df).collect())
    assert got == sorted([(packed, PREFIX + "(a%20b)"), (packed, PREFIX + "(c%20d)"), (single, single),
                          ("no-equals-sign", "no-equals-sign")])


def test_pack_counts_and_prune(spark):
    packs = spark.createDataFrame([(PREFIX + "(a)%20OR%20(b)", 2), (PREFIX + "(c)", 1), (PREFIX + "(d)", 1)],
                                  "request_url string, n_queries int")
    matches = spark.createDataFrame([("p1", "(a)"), ("p1", "(b)"), ("p2", "(b)"), ("p3", "(c)")],
                                    "post_id string, query string")
    counts = {r["request_url"]: r["n_posts"] for r in packing.pack_counts(packs, matches).collect()}
    assert counts == {PREFIX + "(a)%20OR%20(b)": 2, PREFIX + "(c)": 1, PREFIX + "(d)": 0}
    pruned = packing.pack_prune(packing.pack_counts(packs, matches), top_n=1).collect()
    assert sorted((r["request_url"], r["pack_posts"]) for r in pruned) == [
        (PREFIX + "(a)", 2), (PREFIX + "(b)", 2)]
