"""A uniform shuffle into shards of exact sizes by a communication matrix.

Dealing rows to shards independently gives shards of uneven size.  Here the
number of rows that each input partition sends to each shard is drawn first,
from the multivariate hypergeometric distribution that a uniform permutation
of all rows would give these counts.  Each partition then permutes its rows
and deals them out by its counts, and each shard permutes what it receives.
Every assignment of rows to places is equally likely, and shard sizes differ
by one at most.
"""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.common import HASH_BITS, ROW_BITS, number_rows, save


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items, taken without return, are good.

    Inverts the distribution outward from its mode, so it takes a number of
    steps near the standard deviation, whatever the counts.
    """
    low, high = max(0, draws - bad), min(draws, good)
    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    up = down = math.exp(log_choose(good, mode) + log_choose(bad, draws - mode)
                         - log_choose(good + bad, draws))
    a = b = mode
    left = rng.random() - up
    while left > 0 and (a > low or b < high):
        if b < high:
            up *= (good - b) * (draws - b) / ((b + 1) * (bad - draws + b + 1))
            b += 1
            left -= up
            if left <= 0:
                return b
        if a > low:
            down *= a * (bad - draws + a) / ((good - a + 1) * (draws - a + 1))
            a -= 1
            left -= down
            if left <= 0:
                return a
    return mode


def matrix(rng: random.Random, partitions: list[int], shards: int) -> list[list[int]]:
    """Rows that each partition (given by its row count) sends to each shard."""
    total = sum(partitions)
    room = [total // shards + (k < total % shards) for k in range(shards)]
    out = []
    for count in partitions:
        rest, counts = sum(room), []
        for free in room:
            rest -= free
            counts.append(hypergeometric(rng, free, rest, count))
            count -= counts[-1]
        room = [free - n for free, n in zip(room, counts)]
        out.append(counts)
    return out


def shard(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` (keep them narrow) with ``shard`` (from 0) and ``slot`` (gapless from 0).

    Nulls and repeated rows are dealt like any others.  The driver holds one
    count per partition and shard.  With fewer rows than shards, the last
    shards stay empty.
    """
    spark = rows.sparkSession
    # Row ids number the rows of a partition in their order, here a random one.
    stored = save(rows.withColumn("_key", F.rand(seed)).sortWithinPartitions("_key")
                  .withColumn("_row", F.monotonically_increasing_id()).drop("_key"), "shards")
    parted = stored.withColumn("_source", F.shiftright("_row", ROW_BITS))
    counts = {r["_source"]: r["n"] for r in parted.groupBy("_source").agg(F.count("*").alias("n")).collect()}
    sources = sorted(counts)
    ends, rng = [], random.Random(seed)
    for source, sent in zip(sources, matrix(rng, [counts[s] for s in sources], shards)):
        ends.append({"_source": source, "_ends": [sum(sent[:k + 1]) for k in range(shards)]})
    dealt = spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(ends)), "array<struct<_source: long, _ends: array<long>>>")))
    position = F.col("_row").bitwiseAND((1 << ROW_BITS) - 1)
    placed = (parted.join(dealt, "_source")
              .withColumn("shard", F.size(F.filter("_ends", lambda end: end <= position)))
              .withColumn("_order", F.xxhash64(F.lit(seed), "_row")))
    return (number_rows(placed, ["shard"], "_order", HASH_BITS, "slot")
            .select(*rows.columns, "shard", "slot"))
