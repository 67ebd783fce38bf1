"""Approximate nearest neighbours by cosine, with a hierarchical k-means tree.

A bounded sample is split by k-means again and again until its parts are small.
Every vector then goes down the tree to its leaf.  A query visits leaves best
bin first: a priority queue holds the branches not yet taken, nearest centre
first.  How many leaves are visited is not guessed.  For some queries the true
neighbours are found by brute force over all rows, and the visits are widened
until those queries would have met enough of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.llm.common import finite, matrix, save

#: Vectors that shape the tree, and branches of a node.  All vectors are indexed.
SAMPLE, BRANCHES = 32_768, 8
#: Vectors a leaf should hold, and vectors of the sample that a leaf needs.
LEAF, LEAST = 512, 8
#: Queries whose true neighbours are looked up, and the share of those to be met.
CALIBRATION, RECALL = 256, 0.95
#: Vectors and queries compared in one group, and queries compared at once.
PART, BLOCK, TOGETHER = 4096, 16_384, 32
#: Components reach this size at most, so that lengths are finite.
LARGEST = 1e150


def directions(vectors: np.ndarray) -> np.ndarray:
    """Each row divided by its length."""
    return vectors / np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, less each row's own squared length."""
    return np.square(centres).sum(axis=1) - 2 * rows @ centres.T


class Tree:
    """Nodes in order of creation; those without ``children`` are leaves."""

    def __init__(self, sample: np.ndarray, leaf_size: int, seed: int = 12):
        rng = np.random.default_rng(seed)
        self.centres, self.children = [np.zeros(sample.shape[1])], [[]]
        todo = [(0, sample)]
        while todo:
            node, rows = todo.pop()
            if len(rows) <= leaf_size:
                continue
            centres, nearest = self.split(rows, rng)
            if len(centres) < 2:
                continue  # copies of one vector
            for k, centre in enumerate(centres):
                self.children[node].append(len(self.centres))
                todo.append((len(self.centres), rows[nearest == k]))
                self.centres.append(centre)
                self.children.append([])
        self.centres = np.stack(self.centres)
        self.leaves = sum(not c for c in self.children)

    @staticmethod
    def split(rows: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Centres of up to ``BRANCHES`` groups, and each row's group."""
        centres = np.unique(rows[rng.choice(len(rows), min(BRANCHES, len(rows)), replace=False)], axis=0)
        for _ in range(8):
            nearest = _distances(rows, centres).argmin(axis=1)
            used, nearest = np.unique(nearest, return_inverse=True)
            centres = np.stack([rows[nearest == k].mean(axis=0) for k in range(len(used))])
        return centres, nearest

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf each row falls into, by always taking the nearest branch."""
        out = np.zeros(len(rows), np.int32)
        todo = [(0, np.arange(len(rows)))]
        while todo:
            node, at = todo.pop()
            below = self.children[node]
            if not below:
                out[at] = node
            elif len(at):
                nearest = _distances(rows[at], self.centres[below]).argmin(axis=1)
                todo += [(child, at[nearest == k]) for k, child in enumerate(below)]
        return out

    def visits(self, rows: np.ndarray, count: int) -> list[list[int]]:
        """For each row the first ``count`` leaves, best bin first."""
        out = []
        for distance in _distances(rows, self.centres).tolist():
            queue, leaves = [(0.0, 0)], []
            while queue and len(leaves) < count:
                node = heapq.heappop(queue)[1]
                while self.children[node]:
                    best, *others = sorted((distance[c], c) for c in self.children[node])
                    for other in others:
                        heapq.heappush(queue, other)
                    node = best[1]
                leaves.append(node)
            out.append(leaves)
        return out


def leading(found: dict[str, np.ndarray], k: int) -> dict[str, np.ndarray]:
    """The ``k`` best rows of each query: greatest score, then smallest id."""
    order = np.lexsort((found["row"], found["id"], -found["score"], found["query"]))
    query = found["query"][order]
    order = order[np.arange(len(query)) - np.searchsorted(query, query) < k]
    return {name: values[order] for name, values in found.items()}


def matches(queries: np.ndarray, query: np.ndarray, vectors: np.ndarray, rows: dict[str, np.ndarray],
            k: int) -> dict[str, np.ndarray]:
    """The ``k`` vectors nearest to each query, itself left out: query, score and what ``rows`` holds.

    A fast product picks the candidates, ties and near ties included.  Their
    scores are then summed in one fixed order, so that copies score alike.
    """
    asked, others = directions(queries), directions(vectors)
    lengths = np.sqrt(np.square(vectors).sum(axis=1))
    parts = []
    for at in range(0, len(queries), TOGETHER):
        near = asked[at:at + TOGETHER] @ others.T
        near[query[at:at + TOGETHER, None] == rows["row"]] = -np.inf
        least = np.partition(near, -k, axis=1)[:, -k, None] if near.shape[1] > k else -2.0
        q, v = np.nonzero(near >= np.maximum(least, -2.0) - 1e-9)
        own = queries[at + q]
        score = (own * vectors[v]).sum(axis=1) / (np.sqrt(np.square(own).sum(axis=1)) * lengths[v])
        parts.append(leading({"query": query[at + q], "score": score} | {c: x[v] for c, x in rows.items()}, k))
    return {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}


def _doubles(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return matrix(vectors).astype(np.float64)


def _leaves(tree: Tree):
    """(row, id, query, vector) with the leaf of each."""
    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.leaf_of(directions(_doubles(batch.column("vector"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], [*batch.schema.names, "leaf"])
    return leaves


def _true_leaves(queries: np.ndarray, query: np.ndarray, k: int):
    """Every row against some queries: the best ``k`` of a task, with their leaves."""
    def true_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            for at in range(0, batch.num_rows, PART):
                part = batch.slice(at, PART)
                rows = {c: part.column(c).to_numpy() for c in ("row", "id", "leaf")}
                found = matches(queries, query, _doubles(part.column("vector")), rows, k)
                best = found if best is None else leading(
                    {c: np.concatenate([best[c], found[c]]) for c in found}, k)
        if best:
            yield pa.RecordBatch.from_pydict({c: best[c] for c in ("query", "id", "row", "score", "leaf")})
    return true_leaves


def _visited(tree: Tree, count: int, groups: dict[int, tuple[int, int]]):
    """(row, vector) for each group of leaves that a query visits, and each part of the group."""
    def visited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys, leaves = [], [], []
            for row, order in enumerate(tree.visits(directions(_doubles(batch.column("vector"))), count)):
                own: dict[tuple[int, int], list[int]] = {}
                for leaf in order:
                    group, parts = groups.get(leaf, (0, 0))
                    for part in range(parts):
                        own.setdefault((group, part), []).append(leaf)
                rows += [row] * len(own)
                keys += own
                leaves += own.values()
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(c.take(at) for c in batch.columns), pa.array([g for g, _ in keys], pa.int32()),
                 pa.array([p for _, p in keys], pa.int32()), pa.array(leaves, pa.list_(pa.int32()))],
                [*batch.schema.names, "group", "part", "leaves"])
    return visited


def grouped(sizes: dict[int, int]) -> dict[int, tuple[int, int]]:
    """For each leaf its group and the group's parts.

    Leaves that follow each other share a group of about ``PART`` vectors; a
    larger leaf has a group of its own, in parts.
    """
    out, group, held = {}, 0, 0
    for leaf, n in sorted(sizes.items()):
        if held and held + n > PART:
            group, held = group + 1, 0
        out[leaf] = group, -(-n // PART)
        held += n
    return out


def _search(k: int):
    """A group's vectors against the queries that visit their leaves: the best ``k`` for each query."""
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = [{"query": np.empty(0, np.int64), "score": np.empty(0), "row": np.empty(0, np.int64),
                  "id": np.empty(0, np.int64)}]
        if vectors.num_rows and queries.num_rows:
            held, asked = _doubles(vectors["vector"]), _doubles(queries["vector"])
            leaf, numbers = vectors["leaf"].to_numpy(), queries["row"].to_numpy()
            rows = {c: vectors[c].to_numpy() for c in ("row", "id")}
            visits = queries["leaves"].combine_chunks()
            visitor = np.repeat(np.arange(len(visits)), visits.value_lengths().to_numpy())
            visited = visits.flatten().to_numpy()
            for own in np.unique(leaf):
                v, q = np.flatnonzero(leaf == own), visitor[visited == own]
                if len(q):
                    found.append(matches(asked[q], numbers[q], held[v], {c: x[v] for c, x in rows.items()}, k))
        best = leading({c: np.concatenate([f[c] for f in found]) for c in found[0]}, k)
        return pa.table({c: best[c] for c in ("query", "id", "row", "score")})
    return search


def _best(found: DataFrame, k: int) -> DataFrame:
    """Numbers each query's ``k`` best rows from 1."""
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, query: Column, k: int, recall: float = RECALL, leaf_size: int = LEAF,
            id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """About the ``k`` nearest other rows, by cosine, for each row where ``query`` holds.

    Returns ``query_id``, ``rank`` (from 1), the found row's ``id`` and the
    cosine as ``score``, exact for each row found; ties go to the smaller
    ``id``.  ``recall`` is the share of true neighbours that the calibrating
    queries must meet; 1 means that they all do.  Fewer than ``k`` other rows
    give fewer results.

    Vectors that are null, zero, or hold a null, a non-finite component or one
    of ``LARGEST`` or more take no part, nor do rows without an id.  Shorter
    vectors count as ended by zeros.  Rows that repeat an id are separate rows.
    A leaf with many vectors, such as the copies of one, is searched in parts.
    """
    kept = vectors.where(F.col(id).isNotNull() & finite(vector, LARGEST)
                         & (F.aggregate(vector, F.lit(0.0), lambda s, x: s + x * x.cast("double")) > 0))
    count, wanted, width = kept.agg(F.count("*"), F.count_if(query), F.max(F.size(vector))).first()
    kind = vectors.schema[vector].dataType.elementType
    held = f"vector array<{kind.simpleString()}>"
    ended = F.concat(vector, F.array_repeat(F.lit(0).cast(kind), F.lit(width or 0) - F.size(vector)))
    rows = kept.select(F.monotonically_increasing_id().alias("row"), F.col(id).cast("long").alias("id"),
                       F.coalesce(query, F.lit(False)).alias("query"), ended.alias("vector"))
    if not wanted:
        return rows.limit(0).select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias(id),
                                    F.lit(0.0).alias("score"))
    rows = save(rows, "vectors")
    mixed = F.xxhash64("row")
    sample = directions(_doubles(rows.orderBy(mixed).limit(SAMPLE).select("vector").toArrow()["vector"]))
    tree = Tree(sample, max(LEAST, len(sample) * leaf_size // count))
    indexed = save(rows.mapInArrow(_leaves(tree), f"row long, id long, query boolean, {held}, leaf int"), "leaves")

    some = rows.where("query").orderBy(mixed).limit(CALIBRATION).select("row", "vector").toArrow()
    asked, numbers = _doubles(some["vector"]), some["row"].to_numpy()
    truth = _best(indexed.mapInArrow(_true_leaves(asked, numbers, k),
                                     "query long, id long, row long, score double, leaf int"), k).collect()
    order = dict(zip(numbers.tolist(), tree.visits(directions(asked), tree.leaves)))
    needed = sorted(order[t.query].index(t.leaf) + 1 for t in truth) or [1]
    visits = needed[max(0, int(np.ceil(recall * len(needed))) - 1)]

    # The sample bounds the number of leaves.
    groups = grouped({r.leaf: r["count"] for r in indexed.groupBy("leaf").count().collect()})
    places = F.broadcast(rows.sparkSession.createDataFrame(
        [(leaf, *place) for leaf, place in groups.items()], "leaf int, group int, parts int"))
    blocks = -(-wanted // BLOCK)
    searched = indexed.join(places, "leaf").select(
        "leaf", "row", "id", "vector", "group", F.pmod(mixed, "parts").cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    sent = rows.where("query").select("row", "vector").mapInArrow(
        _visited(tree, visits, groups), f"row long, {held}, group int, part int, leaves array<int>").withColumn(
            "block", F.pmod(mixed, F.lit(blocks)).cast("int"))
    keys = ["group", "part", "block"]
    found = searched.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInArrow(
        _search(k), "query long, id long, row long, score double")
    names = rows.where("query").select(F.col("row").alias("query"), F.col("id").alias("query_id"))
    return _best(found, k).join(names, "query").select("query_id", "rank", F.col("id").alias(id), "score")
