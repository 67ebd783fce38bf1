"""Clustering, approximate search and whitening of vectors against brute force; all rows are made up here."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfpulse.llm import clustering, neighbours, whitening

NAN, INF = float("nan"), float("inf")
ODD = [(9001, None), (9002, [1.0, None, 2.0, 0.0]), (9003, [NAN, 1.0, 1.0, 1.0]), (9004, [1.0, INF, 0.0, 0.0])]


def table(spark, rows):
    """Vectors with columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, v, "x", 7, 8) for i, v in rows],
                                 "vec_id long, embedding array<double>, cluster string, n int, row int")


def vectors(n=400, size=4, seed=1):
    """Random vectors, of which a third are copies of one."""
    rng = np.random.default_rng(seed)
    found = np.round(rng.normal(size=(n, size)), 2)
    found[::3] = found[0]
    return found


def whole(found):
    return [(i, v.tolist()) for i, v in enumerate(found)]


def test_nearest_centroid_is_that_of_a_full_search():
    rng = np.random.default_rng(5)
    for spread in (3, 1000, 1 << 27):  # many ties, few, and the largest components
        centroids = rng.integers(-spread, spread, (40, 6))
        centroids[7] = centroids[31]
        rows = np.concatenate([rng.integers(-spread, spread, (3000, 6)), centroids])
        distances = np.square(rows[:, None] - centroids).sum(axis=2)
        cluster, distance = clustering.Centroids(centroids).nearest(rows)
        assert (cluster == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_clusters_match_brute_force(spark):
    found = vectors()
    rows = table(spark, whole(found) + ODD + [(9005, [1.0] * 5), (9006, [])])
    values = np.floor(found * 1024).astype(np.int64)
    order = sorted(range(len(values)), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = values[order[:5]]
    for step in range(5):
        distances = np.square(values[:, None] - centroids).sum(axis=2)
        cluster = distances.argmin(axis=1)
        if step < 4:
            centroids = np.stack([values[cluster == k].sum(axis=0) // (cluster == k).sum() if (cluster == k).any()
                                  else centroids[k] for k in range(5)])
    got = {r.vec_id: r for r in clustering.clusters(rows, k=5, size=4, rounds=4).collect()}
    assert sorted(got) == list(range(len(values)))
    for i, r in got.items():
        assert (r.cluster, r.distance) == (cluster[i], distances[i].min())
        assert r.inertia == distances.min(axis=1).sum()
        assert r.cluster_inertia == distances.min(axis=1)[cluster == r.cluster].sum()
        text = ",".join(map(str, centroids[r.cluster]))
        assert r.centroid_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_fewer_vectors_than_centroids(spark):
    rows = table(spark, [(1, [0.0, 1.0]), (1, [0.0, 1.0]), (2, [5.0, 5.0])])
    assert sorted(r.distance for r in clustering.clusters(rows, k=8, size=2).collect()) == [0, 0, 0]


def test_neighbours_reach_the_wanted_recall(spark):
    found = np.random.default_rng(3).normal(size=(3000, 8))
    found[::3] = found[0]
    rows = table(spark, whole(found) + ODD + [(9050, [0.0] * 8), (9100, [1.0])])
    got = neighbours.nearest(rows, F.col("vec_id") % 50 == 0, 5, leaf_size=40).collect()
    found = np.vstack([found, [1.0] + [0.0] * 7])
    ids = np.array([*range(3000), 9100])
    lengths = np.sqrt(np.square(found).sum(axis=1))
    hits = 0
    for q in np.flatnonzero(ids % 50 == 0):
        scores = (found * found[q]).sum(axis=1) / (lengths * lengths[q])
        scores[q] = -2
        best = ids[np.lexsort((ids, -scores))[:5]]
        own = sorted((r for r in got if r.query_id == ids[q]), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        assert all(r.score == pytest.approx(scores[list(ids).index(r.vec_id)], abs=1e-12) for r in own)
        hits += len({r.vec_id for r in own} & set(best.tolist()))
    assert hits >= 0.9 * 5 * 61


def test_neighbours_in_a_small_table(spark):
    rows = table(spark, [(50, [1.0, 0.0]), (50, [2.0, 0.0]), (3, [0.0, 1.0]), (None, [1.0, 1.0])])
    got = neighbours.nearest(rows, F.col("vec_id") % 50 == 0, 5).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == [
        (50, 1, 50, 1.0), (50, 1, 50, 1.0), (50, 2, 3, 0.0), (50, 2, 3, 0.0)]


def test_bit_planes_give_exact_products():
    rng = np.random.default_rng(2)
    for low, high in ((0, 1), (-5, 900), (10**11, 10**11 + 3), (-2**40, 2**40)):
        values = rng.integers(low, high, (131, 5), endpoint=True)
        exact = values.astype(object)
        assert (whitening.products(values) == exact.T @ exact).all()


def test_whitening_matches_brute_force(spark):
    found = vectors(size=10)
    got = whitening.whiten(table(spark, whole(found) + ODD)).toPandas()
    values = np.floor(found * 1024).astype(np.int64) + whitening.ORIGIN
    n, sums = len(values), values.sum(axis=0)
    spread, axes = np.linalg.eigh(np.cov(values.T, bias=True))
    wanted = (values - sums / n) @ axes[:, ::-1][:, :8] / np.sqrt(spread[::-1][:8])
    places = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(places), np.abs(wanted), atol=1e-9)
    assert np.allclose(np.cov(places.T, bias=True), np.eye(8), atol=1e-9) and got.identity_error.max() < 1e-9
    assert np.allclose(got.groupby("component").explained.first(), (spread / spread.sum())[::-1][:8])
    deviations = np.square(n * values - sums).sum(axis=1)
    assert (got.groupby("vec_id").deviation.first() == deviations).all() and (got.n == n).all()


def test_whitening_without_variation(spark):
    got = whitening.whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [1.0, 2.0])])).collect()
    assert len(got) == 6 and all(r.whitened is None and r.deviation == 0 and r.explained == 0 for r in got)
    # A line: one component holds all variance.  The short vector ends in a zero.
    got = whitening.whiten(table(spark, [(1, [1.0]), (2, [1.0, 2.0]), (3, [1.0, 4.0])])).collect()
    assert sorted((r.component, r.whitened is None) for r in got) == [(1, False)] * 3 + [(2, True)] * 3
    assert math.isclose(max(r.explained for r in got), 1)


def test_tables_without_vectors(spark):
    for rows in (table(spark, []), table(spark, ODD)):
        assert clustering.clusters(rows, k=2, size=4).columns[1] == "cluster"
        assert clustering.clusters(rows, k=2, size=4).count() == 0
        assert neighbours.nearest(rows, F.lit(True), 5).count() == 0
        assert whitening.whiten(rows).count() == 0
