"""A hot key holding a third of the rows: results stay whole, the key is salted."""

import datetime as dt

from pyspark.sql import functions as F

from shelfpulse.operators import skew

T0 = dt.datetime(2026, 12, 10)


def test_threshold_follows_the_shuffle_partitions(spark):
    # 0.9% of the rows are little for 8 tasks, but 90 times an average one of 10,000.
    keys = spark.range(100_000).select(F.when(F.col("id") < 900, -1).otherwise(F.col("id")).alias("k"))
    counts = skew.key_counts(keys, "k")
    assert skew.hot_keys(counts, "k", 8).count() == 0
    assert [tuple(r) for r in skew.hot_keys(counts, "k", 10_000).collect()] == [(-1, 90)]


def test_split_join_equals_plain_join(spark):
    big = spark.createDataFrame([("a", i) for i in range(50)] + [("b", 1), ("c", 2), (None, 3), (None, 4)],
                                "k string, v int")
    small = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "z"), (None, "n"), ("d", "w")], "k string, w string")
    for how in ("inner", "left", "left_semi"):
        want = big.join(small, "k", how)
        got = skew.split_join(big, small, "k", how)
        assert got.columns == want.columns
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
