"""Near-duplicate documents by circulant MinHash.

Two permutations give a whole signature.  The first scatters shingles over a
circle of slots.  The second ranks the slots, and coordinate k of the
signature is the least rank after turning the circle by k.  A shingle's ranks
for all coordinates are therefore one run of the second permutation.  Documents
that agree on a band of coordinates are candidates; a candidate pair is linked
only after comparing the full shingle sets.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.common import save

#: Bands and the coordinates of each: at a similarity of 0.8, a pair shares no
#: band with a probability of 3 in a million; at 0.3 it shares one in 3%.
BANDS, BAND_SIZE = 42, 6
SLOTS = 1 << 20
#: Rounds that link documents through one centre each before all open pairs are compared.
CENTRE_ROUNDS = 2
#: The comparison of all open pairs may begin earlier if it takes this many a bucket member.
EACH = 2
#: Members of a bucket compared with each other at once, and rows and shingles handled together.
BLOCK, TOGETHER, COLUMNS = 1024, 4000, 4096
#: A sketch has one bit per coordinate.  At a similarity of 0.8, 231 of 256 bits agree on average
#: and fewer than 200 once in ten million pairs, so only pairs from there on are compared in full.
SKETCH, ALIKE = ["s0", "s1", "s2", "s3"], 200


@functools.lru_cache(maxsize=1)
def _ranks() -> np.ndarray:
    """Row i: the ranks of slot i for every coordinate."""
    ranks = np.random.Generator(np.random.PCG64(20)).permutation(SLOTS).astype(np.int32)
    return np.lib.stride_tricks.sliding_window_view(
        np.concatenate([ranks, ranks[:BANDS * BAND_SIZE]]), BANDS * BAND_SIZE)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ x >> np.uint64(33)


def _word_hash(word: bytes) -> int:
    import xxhash
    return xxhash.xxh3_64_intdigest(word)


def shingles(text: str | None, width: int, known: dict[bytes, int]) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles; ``known`` caches word hashes.

    A-Z is lower-cased and ASCII white space separates words.  A text with
    fewer words than ``width`` has all of them as its one shingle, and none if
    there is no word.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(known) > 50_000:
        known.clear()
    for word in words:
        if word not in known:
            known[word] = _word_hash(word)
    ids = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    width = min(width, len(ids))
    out = np.full(len(ids) - width + 1, width, np.uint64)
    for k in range(width):
        out = _mix(out * np.uint64(0x9E3779B97F4A7C15) + ids[k:k + len(out)])
    return np.unique(out)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least rank for every coordinate."""
    slots = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
    least = None
    for at in range(0, len(slots), 4096):
        part = _ranks()[slots[at:at + 4096]].min(axis=0)
        least = part if least is None else np.minimum(least, part)
    return least


def bands(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of the signature."""
    rows = signature.astype(np.uint64).reshape(BANDS, BAND_SIZE)
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_SIZE):
        keys = _mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return keys.view(np.int64)


def sketch(signature: np.ndarray) -> np.ndarray:
    """The lowest bits of all coordinates, as four 64-bit numbers."""
    return np.packbits(np.resize(signature & 1, 256).astype(bool)).view(np.int64)


def _set_id(hashes: np.ndarray) -> int:
    import xxhash
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63)


def _found(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Some hundred rows at a time, with the shingles of their last column."""
    known: dict[bytes, int] = {}
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows = batch.slice(at, 500)
            yield rows, [shingles(text, width, known) for text in rows.column(rows.num_columns - 1).to_pylist()]


def _signatures(width: int):
    """(id, text) to the id, the number of shingles, the id of their set and the band keys."""
    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in _found(batches, width):
            signed = [signature(x) if len(x) else None for x in found]
            sketches = np.array([np.zeros(4, np.int64) if x is None else sketch(x) for x in signed])
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([len(x) for x in found], pa.int64()),
                 pa.array([_set_id(x) if len(x) else None for x in found], pa.int64()),
                 pa.array([None if x is None else bands(x) for x in signed], pa.list_(pa.int64())),
                 *map(pa.array, np.ascontiguousarray(sketches.T))],
                ["id", "n_shingles", "node", "bands", *SKETCH])
    return signatures


def _sets(width: int):
    """(text) to the id of its set and the set."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _found(batches, width):
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_id(x) for x in found], pa.int64()),
                 pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64()))], ["node", "hashes"])
    return sets


def agreement(*pairs: tuple[Column, Column]) -> Column:
    """How many bits of two sketches agree."""
    return F.lit(64 * len(pairs)) - sum(F.bit_count(a.bitwiseXOR(b)) for a, b in pairs)


def closest(rows: np.ndarray, slots: np.ndarray, sizes: np.ndarray, other: np.ndarray, percent: int):
    """Pairs of an ``other`` row and one of the rest whose sets may be similar enough.

    ``slots`` are the lowest 16 bits of the shingles of ``rows``, row by row.
    The slots two sets share, and those that a set lost to collisions, bound
    the shingles they share from above, so no pair is missed and few are added.
    """
    both = np.unique(rows << 16 | slots)
    rows, slots = both >> 16, both & 0xFFFF
    lost = sizes - np.bincount(rows, minlength=len(sizes))
    common = np.bincount(slots, minlength=1 << 16) > 1
    place = np.cumsum(common) - 1
    rows, columns = rows[common[slots]], place[slots[common[slots]]]
    a, b = np.flatnonzero(other), np.flatnonzero(~other)
    shared = np.zeros((len(a), len(b)), np.float32)
    for at in range(0, int(common.sum()), COLUMNS):
        part = (columns >= at) & (columns < at + COLUMNS)
        holds = np.zeros((len(sizes), min(COLUMNS, int(common.sum()) - at)), np.float32)
        holds[rows[part], columns[part] - at] = 1
        shared += holds[a] @ holds[b].T
    shared += np.minimum(lost[a][:, None], lost[b])
    x, y = np.nonzero(100 * shared >= percent * (sizes[a][:, None] + sizes[b] - shared))
    return a[x], b[y]


def _close(percent: int):
    """Cells of buckets to the pairs (a, b) of nodes in different components that may be linked."""
    def close(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by([("bucket", "ascending"), ("i", "ascending"), ("j", "ascending")]).combine_chunks()
        key = np.stack([cells[c].to_numpy() for c in ("bucket", "i", "j")])
        starts = np.flatnonzero(np.r_[True, (key[:, 1:] != key[:, :-1]).any(axis=0)])
        node, component, sizes, other = (cells[c].to_numpy() for c in ("node", "component", "size", "other"))
        slots = cells["slots"].combine_chunks()
        ends = np.r_[0, np.cumsum(slots.value_lengths().to_numpy())]
        values = slots.flatten().to_numpy()
        found = [(np.empty(0, np.int64),) * 2]
        for start, end in zip(starts, [*starts[1:], len(node)]):
            rows = np.repeat(np.arange(end - start), np.diff(ends[start:end + 1]))
            own = values[ends[start]:ends[end]].astype(np.int64) + (1 << 15)
            a, b = closest(rows, own, sizes[start:end], other[start:end], percent)
            apart = component[start + a] != component[start + b]
            pairs = node[start + a[apart]], node[start + b[apart]]
            found.append((np.minimum(*pairs), np.maximum(*pairs)))
        return pa.table(dict(zip("ab", map(np.concatenate, zip(*found)))))
    return close


def close_pairs(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of members of a bucket that are in different components and may be linked.

    Members outside the bucket's main component are compared with all others, in
    cells of bounded size.  Only pairs that pass leave the cells.
    """
    sizes = rows.groupBy("bucket").agg(
        F.ceil(F.count_if(F.expr("component <> main")) / BLOCK).cast("int").alias("others"),
        F.ceil(F.count("*") / BLOCK).cast("int").alias("members"))
    slots = F.transform("hashes", lambda x: (x.bitwiseAND(0xFFFF) - (1 << 15)).cast("short"))
    held = (rows.select("bucket", "node", "component", "main").join(sizes, "bucket")
            .join(sets.select("node", F.size("hashes").cast("long").alias("size"), slots.alias("slots")), "node"))

    def dealt(parts: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(parts)).cast("int")

    def every(parts: str) -> Column:
        return F.sequence(F.lit(0), F.col(parts) - 1)

    roles = F.array(F.struct(F.lit(False).alias("other"), every("others").alias("i"), F.array(dealt("members")).alias("j")),
                    F.struct(F.lit(True).alias("other"), F.array(dealt("others")).alias("i"), every("members").alias("j")))
    cells = (held.select("*", F.explode(F.filter(roles, lambda r: ~r["other"] | F.expr("component <> main"))).alias("role"))
             .select("bucket", "node", "component", "size", "slots", "role.other", F.explode("role.i").alias("i"), "role.j")
             .withColumn("j", F.explode("j")))
    groups = rows.count() // TOGETHER + 1
    return (cells.groupBy(F.pmod(F.xxhash64("bucket", "i", "j"), F.lit(groups)).alias("group"))
            .applyInArrow(_close(percent), "a long, b long").distinct())


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of nodes whose shingle sets are similar enough."""
    a = sets.select(F.col("node").alias("a"), F.col("hashes").alias("_a"))
    b = sets.select(F.col("node").alias("b"), F.col("hashes").alias("_b"))
    both = F.size(F.array_intersect("_a", "_b"))
    return (pairs.join(a, "a").join(b, "b")
            .where(100 * both >= percent * (F.size("_a") + F.size("_b") - both)).select("a", "b"))


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each of ``nodes`` (node, component, ...) with the least label it is linked to.

    ``links`` (a, b) join components by label.  In each round a component takes
    the least label among its neighbours, and the links are then drawn between
    the labels that remain.
    """
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = save(both.groupBy("a").agg(F.min("b").alias("b")).where("b < a"), "parents")
        if parent.isEmpty():
            return nodes
        nodes = save(nodes.join(parent.withColumnRenamed("a", "component"), "component", "left")
                     .withColumn("component", F.coalesce("b", "component")).drop("b"), "components")
        for end in ("a", "b"):
            up = parent.select(F.col("a").alias(end), F.col("b").alias("_up"))
            links = links.join(up, end, "left").withColumn(end, F.coalesce("_up", end)).drop("_up")
        links = save(links.where("a <> b").distinct(), "links")


def _open_members(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Members of buckets that hold more than one component, with the commonest one (main)."""
    labelled = members.join(nodes, "node")
    sizes = labelled.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    main = (sizes.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("top"),
                                        F.count("*").alias("parts"))
            .where("parts > 1").select("bucket", F.col("top.component").alias("main")))
    return save(labelled.join(save(main, "buckets"), "bucket"), "open")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of ``width``-word shingles have a
    Jaccard similarity of ``percent`` or more; a component is what links reach,
    and ``component_id`` its least ``id``.  ``kept`` marks documents that carry
    their component's id.  A text that is null or has no word is linked with
    nothing.  Rows that repeat an id are judged by their own texts.

    Equal sets share a node (a 64-bit hash), so exact copies cost one row each.
    In each bucket of documents that agree on a band, members are compared with
    a centre instead of with each other.  After two centres, members that are
    still apart from the bucket's main component are compared with all others.
    """
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    marked = save(texts.mapInArrow(_signatures(width), f"id {kind}, n_shingles long, node long, bands array<long>, "
                                       + ", ".join(f"{c} long" for c in SKETCH)), "signatures")
    members = marked.where("node is not null").select(F.explode("bands").alias("bucket"), "node")
    shared = (members.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high"))
              .where("low < high").select("bucket"))
    members = save(members.join(save(shared, "shared"), "bucket").distinct(), "members")
    nodes = save(marked.join(members.select("node").distinct(), "node").groupBy("node").agg(
        F.first("node").alias("component"), F.min("id").alias("id"), *[F.first(c).alias(c) for c in SKETCH]), "nodes")
    # A null id matches nothing in a join, so the texts of such rows are all taken.
    sources = (texts.join(save(nodes.select("id").distinct(), "sources"), "id", "left_semi")
               .unionByName(texts.where("id is null")).select("text"))
    sets = save(sources.mapInArrow(_sets(width), "node long, hashes array<long>")
                .join(nodes.select("node"), "node", "left_semi").dropDuplicates(["node"]), "sets")
    nodes = nodes.drop("id")

    for turn in range(CENTRE_ROUNDS + 1):
        rows = _open_members(members, nodes)
        work, size = (rows.groupBy("bucket").agg(
            F.count("*").alias("n"), F.count_if(F.expr("component <> main")).alias("others"))
            .agg(F.sum(F.col("n") * F.col("others")), F.sum("n")).first())
        if not size:
            break
        last = turn == CENTRE_ROUNDS or work <= EACH * size
        if not last:
            order = F.struct(F.xxhash64(F.lit(turn), "bucket", "node").alias("hash"), "node", "component", *SKETCH)
            centres = save(rows.groupBy("bucket").agg(F.min(order).alias("centre")), "centres")
            # Of the centres a node meets, it is compared with the one most like it.
            alike = agreement(*[(F.col(c), F.col(f"centre.{c}")) for c in SKETCH])
            pairs = (rows.join(centres, "bucket").where("component <> centre.component").where(alike >= ALIKE)
                     .groupBy(F.col("node").alias("a"))
                     .agg(F.max(F.struct(alike.alias("alike"), F.col("centre.node").alias("b"))).alias("best"))
                     .select("a", "best.b"))
        else:
            pairs = close_pairs(rows, sets, percent)
        found = save(linked(save(pairs, "pairs"), sets, percent), "similar")
        label = nodes.select(F.col("node").alias("a"), F.col("component").alias("_a"))
        links = (found.join(label, "a").join(label.toDF("b", "_b"), "b")
                 .select(F.col("_a").alias("a"), F.col("_b").alias("b")))
        nodes = components(nodes, links)
        if last:
            break

    labelled = marked.join(nodes, "node", "left").select(
        "id", "n_shingles", F.coalesce("component", "node").alias("component"))
    least = labelled.where("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    joined = labelled.join(least, "component", "left").withColumn(
        "component_id", F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("least")))
    return joined.select(F.col("id").alias(id), "n_shingles", "component_id",
                         F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
