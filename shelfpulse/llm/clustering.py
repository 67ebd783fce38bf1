"""Centroid clustering with an equal-average equal-variance search.

Centroids are sorted by the mean of their components.  The nearest centroid of
a vector is looked for outward from the vector's own mean.  Two inequalities
save most distances: the difference of the means bounds the distance from
below, and so does that difference together with the one of the deviations.
All arithmetic on components is exact, so reruns agree on every cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.common import finite, matrix, save

#: Components reach this size at most, so that squared distances fit 64 bits.
LARGEST = 1 << 27


class Centroids:
    """Finds the nearest of some integer centroids, numbered in the order given."""

    def __init__(self, centroids: np.ndarray):
        self.order = np.argsort(centroids.sum(axis=1), kind="stable")
        self.sorted = centroids[self.order]
        self.sums, self.deviations = self.outline(self.sorted)
        self.ends = np.concatenate([[-np.inf], self.sums, [np.inf]])

    @staticmethod
    def outline(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum of each row, and the root of its summed squared deviations times its length."""
        sums, squares = rows.sum(axis=1).astype(float), np.square(rows.astype(float)).sum(axis=1)
        return sums, np.sqrt(np.maximum(rows.shape[1] * squares - sums * sums, 0))

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each row's nearest centroid (ties: the smaller) and the squared distance."""
        sums, deviations = self.outline(rows)
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        best = np.full(len(rows), np.iinfo(np.int64).max)
        found = np.full(len(rows), len(self.order))
        limit = np.full(len(rows), np.inf)  # of the bounds, with some room for rounding
        left = np.arange(len(rows))
        while len(left):
            down, up = sums[left] - self.ends[below[left] + 1], self.ends[above[left] + 1] - sums[left]
            lower, gap = down <= up, np.minimum(down, up)
            near = np.isfinite(gap) & (gap * gap <= limit[left])  # else no centroid further out is nearer
            left, lower, gap = left[near], lower[near], gap[near]
            at = np.where(lower, below[left], above[left])
            below[left] -= lower
            above[left] += ~lower
            near = gap * gap + np.square(deviations[left] - self.deviations[at]) <= limit[left]
            row, at = left[near], at[near]
            distance, number = np.square(rows[row] - self.sorted[at]).sum(axis=1), self.order[at]
            better = (distance < best[row]) | (distance == best[row]) & (number < found[row])
            row = row[better]
            best[row], found[row] = distance[better], number[better]
            limit[row] = best[row] * (rows.shape[1] * (1 + 1e-9)) + 1
        return found, best


def _summed(centroids: np.ndarray):
    """(x) to each cluster's number of vectors and their sums, a row for each cluster and task."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Centroids(centroids)
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            rows = matrix(batch.column("x"))
            cluster, _ = search.nearest(rows)
            counts += np.bincount(cluster, minlength=len(counts))
            np.add.at(sums, cluster, rows)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(some), pa.array(counts[some]), pa.array(list(sums[some]), pa.list_(pa.int64()))],
            ["cluster", "n", "sums"])
    return summed


def _assigned(centroids: np.ndarray):
    """(id, x) to the id, its cluster and the squared distance."""
    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Centroids(centroids)
        for batch in batches:
            cluster, distance = search.nearest(matrix(batch.column("x")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                ["id", "cluster", "distance"])
    return assigned


def clusters(vectors: DataFrame, k: int, size: int, rounds: int = 10, scale: int = 1024, seed: int = 3,
             id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Group vectors of ``size`` components around ``k`` centroids.

    Components become ``floor(scale * x)``.  The centroids start as the ``k``
    vectors with the smallest SHA-256 of ``<seed>:<id>``.  In each round every
    vector goes to its nearest centroid (ties: the smaller number), and each
    centroid moves to the mean of its vectors, rounded down; one without
    vectors stays.  Spark sums the vectors; only ``k`` sums reach the driver.

    Returns ``id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``,
    ``inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256``, a digest of the final centroid.  Vectors that are null,
    of another length, or hold a null, a non-finite number or one whose integer
    reaches ``LARGEST`` are left out.  With fewer vectors than ``k`` there are
    fewer centroids, and an empty table gives an empty result.  Rows that repeat
    an id are separate vectors; one without an id never starts a centroid.
    """
    spark = vectors.sparkSession
    rows = save(vectors.where(finite(vector, LARGEST / scale) & (F.size(vector) == size)).select(
        F.col(id).alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("x")), "vectors")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.where("id is not null").orderBy(digest, "x").limit(k).select("x").collect()
    centroids = np.array([r.x for r in first], np.int64).reshape(-1, size)
    kind = rows.schema["id"].dataType.simpleString()
    if not len(centroids):
        return spark.createDataFrame([], f"`{id}` {kind}, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    for _ in range(rounds):
        parts = rows.select("x").mapInArrow(_summed(centroids), "cluster long, n long, sums array<long>")
        sums = parts.groupBy("cluster").agg(
            F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]).alias("sums")).collect()
        moved = centroids.copy()
        for r in sums:
            moved[r.cluster] = [total // r.n for total in r.sums]
        if (moved == centroids).all():
            break  # later rounds would change nothing
        centroids = moved

    found = save(rows.mapInArrow(_assigned(centroids), f"id {kind}, cluster int, distance long"), "clusters")
    inertia = {r.cluster: r.d for r in found.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    totals = spark.createDataFrame([(c, d, sum(inertia.values()), digests[c]) for c, d in inertia.items()],
                                   "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(totals), "cluster").select(
        F.col("id").alias(id), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
