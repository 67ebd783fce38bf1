"""Exact top-k search by inner product with MaxScore.

Each dimension is a query term.  Its largest and smallest value in a shard of
vectors bound what it can add to a score.  Terms whose bounds together cannot
lift a vector past the k-th best score so far are non-essential: vectors are
scored on the essential terms first, and the others are probed, widest bounds
first, only for vectors that can still compete.  The shards' results are
merged at the end.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.llm.common import save

#: Vectors in a shard, queries sent to it together, and queries scored at once.
SHARD, QUERIES, TOGETHER = 2048, 4096, 256
#: Vectors scored in full for a first threshold, and terms probed per step.
FIRST, STEP = 64, 8


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of equal width, short ones followed by zeros."""
    vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def max_score(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int):
    """Per query, every vector whose score reaches the k-th best: (query, vector, score).

    ``own`` marks the pairs (query, vector) that don't count.  May return more
    than ``k`` vectors a query; never leaves out one of the k best or a tie.
    """
    ends = np.stack([vectors.min(axis=0), vectors.max(axis=0)])[:, None] * queries
    low, high = ends.min(axis=0), ends.max(axis=0)
    first = queries @ vectors[:FIRST].T
    first[own[:, :FIRST]] = -np.inf
    best = np.partition(first, -k, axis=1)[:, -k] if first.shape[1] >= k else np.full(len(queries), -np.inf)

    order = np.argsort(high - low, axis=1)  # narrow bounds first
    spread = np.cumsum(np.take_along_axis(high - low, order, axis=1), axis=1)
    other = np.zeros(queries.shape, bool)  # the non-essential terms
    np.put_along_axis(other, order, spread < (best - low.sum(axis=1))[:, None], axis=1)
    scores = np.where(other, 0, queries) @ vectors.T
    rest = np.where(other, high, 0).sum(axis=1)
    q, v = np.nonzero((scores + rest[:, None] >= best[:, None]) & ~own)
    score, rest = scores[q, v], rest[q]
    left = other.sum(axis=1)
    for at in range(0, int(left.max(initial=0)), STEP):
        place = left[:, None] - 1 - np.arange(at, at + STEP)  # widest first
        terms = np.take_along_axis(order, np.maximum(place, 0), axis=1)
        weights = np.where(place >= 0, np.take_along_axis(queries, terms, axis=1), 0)
        bounds = np.where(place >= 0, np.take_along_axis(high, terms, axis=1), 0).sum(axis=1)
        score = score + (weights[q] * vectors[v[:, None], terms[q]]).sum(axis=1)
        rest = rest - bounds[q]
        alive = score + rest >= best[q]
        q, v, score, rest = q[alive], v[alive], score[alive], rest[alive]
    return q, v, score


def _search(k: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64),) * 4]
        if vectors.num_rows and queries.num_rows:
            width = max(int(pc.max(pc.list_value_length(t["vector"])).as_py() or 0)
                        for t in (vectors, queries)) or 1
            rows, wanted = _matrix(vectors["vector"], width), _matrix(queries["vector"], width)
            row, query = vectors["row"].to_numpy(), queries["row"].to_numpy()
            ids = vectors["id"].to_numpy()
            for at in range(0, len(wanted), TOGETHER):
                own = query[at:at + TOGETHER, None] == row
                q, v, score = max_score(wanted[at:at + TOGETHER], rows, own, k)
                order = np.lexsort((row[v], ids[v], -score, q))
                q, v, score = q[order], v[order], score[order]
                best = np.arange(len(q)) - np.searchsorted(q, q) < k
                found.append((query[at + q[best]], ids[v[best]], row[v[best]], score[best].astype(np.int64)))
        return pa.table(dict(zip(("query", "id", "row", "score"), map(np.concatenate, zip(*found)))))
    return search


def top_k(vectors: DataFrame, query: Column, k: int, scale: int = 256,
          id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` best other rows for each row where ``query`` holds.

    Components become ``floor(scale * x)``; the score is the integer inner
    product, exact up to 2**53.  Ties go to the smaller ``id``.  Returns
    ``query_id``, ``rank`` (from 1), the found row's ``id`` and ``score``.
    Vectors that are null or hold a null or non-finite component take no part,
    nor do rows without an id.  Shorter vectors count as ended by zeros.  Rows
    that repeat an id are separate rows: each is searched for and can be found.
    """
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = save(vectors.where(F.col(id).isNotNull() & whole).select(
        F.monotonically_increasing_id().alias("row"), F.col(id).cast("long").alias("id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        F.coalesce(query, F.lit(False)).alias("query")), "vectors")
    count, wanted = rows.agg(F.count("*"), F.count_if("query")).first()
    shards, blocks = -(-count // SHARD) or 1, -(-wanted // QUERIES) or 1

    def dealt(parts: int, seed: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "row"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    base = ("row", "id", "vector")
    sharded = rows.select(*base, dealt(shards, 0).alias("shard"), every(blocks).alias("block"))
    asked = rows.where("query").select(*base, dealt(blocks, 1).alias("block"), every(shards).alias("shard"))
    found = (sharded.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
             .applyInArrow(_search(k), "query long, id long, row long, score long"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id", "row")
    names = rows.where("query").select(F.col("row").alias("query"), F.col("id").alias("query_id"))
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .join(names, "query").select("query_id", "rank", F.col("id").alias(id), "score"))
