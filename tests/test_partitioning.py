"""Results do not depend on how the work is partitioned."""

from pyspark.sql import functions as F

from shelfpulse.operators import matching
from shelfpulse.plans import common, ranking
from shelfpulse.session import spread


def test_top_books_independent_of_shuffle_partitions(spark, tables_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append([tuple(r) for r in ranking.weekly_top_books(spark, tables_dir)
                            .orderBy("rank").collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_matches_independent_of_input_split(spark, tables_dir):
    t = common.tables(spark, tables_dir)
    catalog = common.book_catalog(t)
    a = sorted(map(tuple, matching.mention_match(t.posts, catalog).collect()))
    b = sorted(map(tuple, matching.mention_match(t.posts.repartition(13), catalog).collect()))
    assert a == b


def test_shuffle_matcher_equals_broadcast_matcher(spark, tables_dir):
    t = common.tables(spark, tables_dir)
    catalog = common.book_catalog(t)
    a = sorted(map(tuple, matching.mention_match(t.posts, catalog).collect()))
    b = sorted(map(tuple, matching.mention_match(t.posts, catalog, broadcast_bytes=0).collect()))
    assert a == b and len(a) > 0


def test_last_refresh_round_equals_live_leaderboard(spark, tables_dir):
    from pyspark.sql import functions as F
    from shelfpulse.plans import live
    rounds = live.leaderboard_refresh_rounds(spark, tables_dir)
    last = rounds.agg(F.max("round")).first()[0]
    final = rounds.where(F.col("round") == last).select(
        "rank", "shortened_title", "author", "year", "mentions", "query")
    board = live.live_leaderboard(spark, tables_dir)
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, board.collect()))


def test_a_larger_feed_makes_more_tasks(spark):
    rows = spark.range(0, 1000, numPartitions=4)
    assert spread(rows).rdd.getNumPartitions() == 4
    cut = spread(rows, rows_per_task=100)
    assert cut.rdd.getNumPartitions() == 10 and cut.distinct().count() == 1000


def test_rows_in_one_of_many_splits_are_dealt_out(spark):
    # Like a large file written in one piece: four splits, and all rows in the last.
    rows = spark.range(0, 1000, numPartitions=4).where("id >= 750")
    dealt = spread(rows)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 4 and max(sizes) < 125 and dealt.distinct().count() == 250
