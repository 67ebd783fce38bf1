"""Mixing sources to target weights by subset-sum budget fitting.

Each source has a budget of words.  Whole passes over the source spend most of
a large budget.  What remains is fitted with whole documents: from the number
of documents of each exact length, bounded-knapsack dynamic programming finds
how many of each to take so that their words add up to the budget.  Documents
of equal length are interchangeable, so which ones are taken is left to a
seeded choice.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.llm.common import HASH_BITS, WORD, number_rows, save

#: A source is repeated at most this often.
PASSES = 3
#: Largest remainder, in words, that the exact search fits.
EXACT = 1 << 16


def targets(sizes: DataFrame, weights: list[float]) -> DataFrame:
    """Each source's share of all words: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per source.  Sources sorted by code point, null
    last, take the ``weights`` in turn.  No target exceeds ``PASSES`` times the
    source's size; what is cut off is shared among the others by weight, until
    none is above.  That is a common level times weight, capped: sources are
    capped in order of size per weight.  A source without words has target 0.
    """
    named = Window.orderBy(F.col("source").isNull(), "source")
    by_room = Window.orderBy("room", F.col("source").isNull(), "source")
    after = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.row_number().over(named) - 1) % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    cap = F.col("source_size") * PASSES
    leveled = (sizes.withColumn("weight", weight.cast("double")).withColumn("room", cap / F.col("weight"))
               .withColumn("level", (F.sum("source_size").over(everything)
                                     - F.coalesce(F.sum(cap).over(before), F.lit(0)))
                           / F.sum("weight").over(after))
               # Levels only fall after the first source that stays under its cap.
               .withColumn("level", F.max(F.when(F.col("level") <= F.col("room"), F.col("level")))
                           .over(everything)))
    return leveled.select("source", "source_size",
                          F.least(cap.cast("double"), F.col("weight") * F.col("level")).alias("target"))


def fit(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take for a sum nearest to ``budget``.

    Every length first gives the same share of its documents, rounded down.
    Single documents, longest first, bring the rest under ``EXACT`` words (or
    under twice the longest length), and a subset-sum search over the documents
    left fits that rest; it also looks above the budget.
    """
    order = np.argsort(-lengths, kind="stable")
    lengths, counts = lengths[order], counts[order]
    total = int((lengths * counts).sum())
    if budget >= total:
        taken = counts.copy()
    else:
        taken = np.array([int(c) * budget // total for c in counts], np.int64)
        rest = budget - int((lengths * taken).sum())
        exact = max(EXACT, 2 * int(lengths[0]))
        for i in range(len(lengths)):
            if rest <= exact:
                break
            if taken[i] < counts[i] and lengths[i] <= rest:
                taken[i] += 1
                rest -= int(lengths[i])
        taken += subset(lengths, counts - taken, rest)
    out = np.empty_like(taken)
    out[order] = taken
    return out


def subset(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Bounded knapsack: counts of each length whose sum is nearest to ``budget``."""
    chosen = np.zeros(len(lengths), np.int64)
    limit = (1 << 2 * budget + 1) - 1
    reach, steps = 1, []  # bit n: the sum n can be made
    for i, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist())):
        count, part = min(count, 2 * budget // length), 1
        while count > 0:  # 1, 2, 4, ... copies at once make every number up to the count
            part = min(part, count)
            steps.append((i, part, reach))
            reach = (reach | reach << length * part) & limit
            count -= part
            part *= 2
        if reach >> budget & 1:
            break
    below = (reach & ((1 << budget + 1) - 1)).bit_length() - 1
    above = reach >> budget
    above = budget + (above & -above).bit_length() - 1 if above else None
    total = above if above is not None and above - budget < budget - below else below
    for i, part, before in reversed(steps):
        if not before >> total & 1:
            chosen[i] += part
            total -= int(lengths[i]) * part
    return chosen


def _fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    size, target = int(rows["source_size"].iat[0]), float(rows["target"].iat[0])
    passes = min(PASSES, int(target // size))
    extra = fit(rows["size"].to_numpy(), rows["n"].to_numpy(), round(target) - passes * size)
    return pd.DataFrame({"_key": rows["_key"], "size": rows["size"], "passes": passes, "extra": extra})


def mix(docs: DataFrame, weights: list[float], source: Column, size: Column, seed: int = 0) -> DataFrame:
    """``docs`` (keep them narrow) with ``mix``: a struct of its ``size``, ``source_size``, ``target`` and ``times``.

    ``times`` says how often the mix takes the document, from 0 to ``PASSES``.
    A document without words is taken 0 times.  Repeated rows are separate
    documents; reruns over the same files agree.  An empty table stays empty.
    """
    key = F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))
    stored = save(docs.select(F.struct("*").alias("_doc"), source.alias("source"), key.alias("_key"),
                              F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
                              F.monotonically_increasing_id().alias("_row")), "mix")
    counts = stored.groupBy("_key", "size").agg(F.first("source").alias("source"), F.count("*").alias("n"))
    sizes = (counts.groupBy("_key").agg(F.first("source").alias("source"),
                                        F.sum(F.col("size") * F.col("n")).alias("source_size")))
    shares = targets(sizes, weights).withColumn(
        "_key", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))).drop("source")
    fitted = (counts.where("size > 0").join(shares, "_key").groupBy("_key")
              .applyInPandas(_fit_source, "_key string, size long, passes int, extra long"))
    drawn = stored.withColumn("_order", F.xxhash64(F.lit(seed), "_row"))
    numbered = number_rows(drawn, ["_key", "size"], "_order", HASH_BITS, "_number")
    times = F.coalesce(F.col("passes") + (F.col("_number") < F.col("extra")).cast("int"), F.lit(0))
    return (numbered.join(shares, "_key").join(fitted, ["_key", "size"], "left")
            .select("_doc.*", F.struct("size", "source_size", "target", times.alias("times")).alias("mix")))


def word_count(text: Column) -> Column:
    """Words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
