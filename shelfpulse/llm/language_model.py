"""Language-model scores by deleted interpolation.

The model spells a text's words byte by byte.  For each byte it mixes the
maximum-likelihood estimates of all orders, from no context up to ``ORDER - 1``
bytes.  How far an order is trusted depends on how often its context was seen:
contexts are put into buckets by frequency, and each bucket's weight is learned
by expectation-maximisation on counts of documents that were held out.  A word's
spelling is mixed with its frequency as a whole in the same way, so words that
were never seen still get a fitting probability.

Every n-gram has its own count.  The counts lie in a table that grows with the
corpus, in parts by the last bytes of the context.  To score texts, a chunk of
them asks each part once for the probabilities of its distinct n-grams.

Beside it stands a smoothed word-frequency score, the baseline to beat.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, DoubleType, IntegerType, LongType, StringType,
                               StructType)

from shelfpulse.llm.common import save

#: Longest n-gram in bytes, and the longest whose counts go to every task.
ORDER, SHORT = 7, 3
#: The table of n-grams has this many parts, and one more for so many words of the corpus.
PARTS, PART_WORDS = 64, 4_000_000
#: Contexts seen up to 1, 3, 7, ... times; the last bucket takes the rest.
BUCKETS = 24
ITERATIONS = 12
#: Every so many training documents, one is held out while weights are learned.
HELD_OUT = 40
#: The most frequent words, whose counts go to every task.  Others are joined.
COMMON_WORDS = 1 << 17
#: Texts handled at once, in bytes, and how many such pieces ask for their n-grams together.
CHUNK, PIECES = 1_500_000, 20


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_key(word: bytes) -> int:
    """64-bit hash of a word; the empty word stands for a text's end."""
    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


def spelled(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins.

    Each word ends with a space, and a newline is the token that ends a text.
    ``ORDER`` spaces stand before each text, as the context of its first byte.
    """
    parts = [b" ".join([b" " * (ORDER - 1), *t, b"\n"]) for t in texts]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum(sizes) - sizes


def printed(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Marks the bytes that belong to a text, not to the spaces before it."""
    use = np.ones(len(data), bool)
    for k in range(ORDER):
        use[starts + k] = False
    return use


def grams(data: np.ndarray) -> np.ndarray:
    """Each byte with the ``ORDER - 1`` before it as a number: the nearest come first, the byte itself last."""
    key = data.astype(np.int64)
    for lag in range(1, ORDER):
        key[lag:] |= data[:len(data) - lag].astype(np.int64) << 8 * (ORDER - lag)
    return key


def shortened(keys: np.ndarray, order: int) -> np.ndarray:
    """The n-grams' last ``order`` bytes."""
    return keys >> 8 * (ORDER + 1 - order) << 8 | keys & 255


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of the table for each n-gram; those that share ``SHORT`` bytes of context share it."""
    return ((keys >> 8 * (ORDER - SHORT)) * 0x9E3779B1 >> 16) % parts


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct numbers, and the place of each of ``keys`` among them."""
    codes, found = pd.factorize(keys)
    order = np.argsort(found)
    rank = np.empty(len(found), np.int64)
    rank[order] = np.arange(len(found))
    return found[order], rank[codes]


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal numbers begins in the sorted ``keys``."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])


def counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct ``keys`` and how often each occurs."""
    keys = np.sort(keys)
    starts = run_starts(keys)
    return keys[starts], np.diff(starts, append=len(keys))


def summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct ``keys`` with the sum of ``n`` for each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = run_starts(keys)
    return keys[starts], np.add.reduceat(n[order], starts, dtype=np.int64)


def packed(numbers: np.ndarray) -> bytes:
    """Differences of the numbers, compressed with bytes of equal rank side by side."""
    steps = np.diff(numbers, prepend=0).astype(np.int64)
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(value: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(value.as_py()), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.int64).ravel())


def split(keys: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """The numbers of the parts that hold ``keys``, and the places of those in each."""
    part = part_of(keys, parts)
    order = np.argsort(part, kind="stable")
    bounds = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1))
    for a, b in zip(bounds, bounds[1:]):
        yield int(part[order[a]]), order[a:b]


def orders(keys: np.ndarray, n: np.ndarray, first: int, last: int) -> list[tuple[np.ndarray, ...]]:
    """For each order: its n-grams and their counts, its contexts and theirs."""
    out = []
    for order in range(first, last + 1):
        found = summed(shortened(keys, order), n)
        out.append((*found, *summed(found[0] >> 8, found[1])))
    return out


def looked_up(keys: np.ndarray, n: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The ``n`` of each wanted key, 0 if it is not among the sorted ``keys``."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, n[at], 0)


def estimates(keys: np.ndarray, counts: list[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per order: the estimate of each n-gram's last byte and its context's bucket (-1: never seen)."""
    for order, (found, n, contexts, seen) in enumerate(counts, 1):
        wanted = shortened(keys, order)
        times = looked_up(contexts, seen, wanted >> 8)
        bucket = np.minimum(np.frexp(times.astype(np.float64))[1] - 1, BUCKETS - 1)
        yield looked_up(found, n, wanted) / np.maximum(times, 1), bucket


def mixed(parts, weights: np.ndarray) -> Iterator[np.ndarray]:
    """Interpolated probability of each byte up to each order, starting from a uniform one."""
    p = 1 / 256
    for order, (estimate, bucket) in enumerate(parts):
        p = p + weights[order].take(bucket) * (estimate - p)  # the last weight, for -1, is 0
        yield p


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts to (key, n): their words and ends."""
    seen: Counter[bytes] = Counter()

    def counts() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(map(word_key, seen), pa.int64()), pa.array(seen.values(), pa.int64())], ["key", "n"])

    for batch in batches:
        for texts, _ in chunks(batch):
            for text in texts:
                seen.update(text)
            seen[b""] += len(texts)
            if len(seen) > 300_000:
                yield counts()
                seen.clear()
    yield counts()


class Tally:
    """Sums of n-gram counts, merged whenever a million or more have come together."""

    def __init__(self):
        self.found, self.size = [(np.empty(0, np.int64), np.empty(0, np.int64))], 0

    def add(self, keys: np.ndarray, n: np.ndarray) -> None:
        self.found.append((keys, n))
        self.size += len(keys)
        if self.size > max(1_000_000, len(self.found[0][0])):
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        self.found, self.size = [summed(*map(np.concatenate, zip(*self.found)))], 0
        return self.found[0]


def tallied(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of stored ``rows`` and their counts."""
    tally = Tally()
    for keys, n in zip(rows["keys"], rows["n"]) if rows.num_rows else ():
        tally.add(unpacked(keys), unpacked(n))
    return tally.total()


GRAMS = "held boolean, part int, keys binary, n binary"


def _count_grams(parts: int):
    """(text, held) to the n-grams of held-out and other texts, by part of the table."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = {False: Tally(), True: Tally()}
        for batch in batches:
            for texts, rows in chunks(batch):
                flags = rows.column(1).to_pylist()
                for held, tally in tallies.items():
                    if own := [text for text, flag in zip(texts, flags) if flag == held]:
                        data, starts = spelled(own)
                        keys = grams(data)[printed(data, starts)]
                        tally.add(*counted(keys))
        for held, tally in tallies.items():
            keys, n = tally.total()
            rows = [(held, part, packed(keys[at]), packed(n[at])) for part, at in split(keys, parts)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.bool_(), pa.int32(), pa.binary(), pa.binary()))],
                    ["held", "part", "keys", "n"])
    return count


def _add_grams(rows: pa.Table) -> pa.Table:
    keys, n = tallied(rows)
    return pa.table({"held": rows["held"][:1], "part": rows["part"][:1],
                     "keys": pa.array([packed(keys)], pa.binary()), "n": pa.array([packed(n)], pa.binary())})


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stored n-grams to (key, n) of their last ``SHORT`` bytes."""
    for batch in batches:
        for at in range(batch.num_rows):
            keys, n = tallied(pa.Table.from_batches([batch.slice(at, 1)]))
            far = 8 * (ORDER + 1 - SHORT)
            yield pa.RecordBatch.from_arrays([*map(pa.array, summed(keys >> far << far | keys & 255, n))], ["key", "n"])


def short_orders(table: DataFrame) -> list[tuple[np.ndarray, ...]]:
    """Counts of the orders up to ``SHORT``: at most one for each combination of so many bytes."""
    found = table.mapInArrow(_shorten, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    return orders(found["key"].to_numpy(), found["n"].to_numpy(), 1, SHORT)


def chunks(batch: pa.RecordBatch) -> Iterator[tuple[list[list[bytes]], pa.RecordBatch]]:
    """A few megabytes of rows at a time, with the words of their first column."""
    sizes = pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // CHUNK
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(bounds, bounds[1:]):
        if b > a:
            rows = batch.slice(a, b - a)
            yield [words(text) for text in rows.column(0).to_pylist()], rows


@dataclass
class Model:
    """``words`` (key, n) holds all word counts and ``grams`` those of n-grams; the rest has a fixed size."""

    words: DataFrame
    common: tuple[np.ndarray, np.ndarray]
    tokens: int
    types: int
    grams: DataFrame
    parts: int
    weights: np.ndarray
    whole: float  # the weight of a word's own frequency


def _features(short: list[tuple[np.ndarray, ...]]):
    """One part's n-grams to those held out: counts, and estimates and buckets from the others."""
    def features(rows: pa.Table) -> pa.Table:
        counts = short + orders(*tallied(rows.filter(pc.invert(rows["held"]))), SHORT + 1, ORDER)
        keys, n = tallied(rows.filter(rows["held"]))
        out = []
        for at in range(0, len(keys), 1_000_000):
            found = list(estimates(keys[at:at + 1_000_000], counts))
            out.append((n[at:at + 1_000_000].tobytes(), np.array([e for e, _ in found], np.float32).tobytes(),
                        np.array([b for _, b in found], np.int8).tobytes()))
        return pa.table({name: pa.array([row[k] for row in out], pa.binary())
                         for k, name in enumerate(("n", "estimates", "buckets"))})
    return features


def _expect(weights: np.ndarray):
    """Expectation step over ``_features``: how often each order is reached and used, by bucket."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, ORDER, BUCKETS + 1))
        for batch in batches:
            for row in batch.to_pylist():
                parts = list(zip(np.frombuffer(row["estimates"], np.float32).reshape(ORDER, -1),
                                 np.frombuffer(row["buckets"], np.int8).reshape(ORDER, -1).astype(np.int64)))
                levels = list(mixed(parts, weights))
                reached = np.frombuffer(row["n"], np.int64).astype(np.float64)
                for k in reversed(range(ORDER)):
                    estimate, bucket = parts[k]
                    used = reached * weights[k].take(bucket) * estimate / levels[k]
                    for to, value in ((0, reached), (1, used)):
                        sums[to, k] += np.bincount(bucket % (BUCKETS + 1), value, BUCKETS + 1)
                    reached = reached - used
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(sums[0].size)), *(pa.array(x.ravel()) for x in sums)], ["cell", "reached", "used"])
    return step


def train(docs: DataFrame, text: str = "text") -> Model:
    """Learn from all texts of ``docs``; null and empty ones count as an end each.

    Word and n-gram counts cover every text.  Repeated rows count repeatedly.
    Weights are learned on the texts whose hash falls in one of ``HELD_OUT``
    parts, from the counts of the others, so copies never stand on both sides.
    Without any text, every score is that of uniform bytes.
    """
    texts = docs.select(F.col(text).alias("text"))
    held = F.pmod(F.xxhash64("text"), F.lit(HELD_OUT)) == 0
    known = save(texts.mapInArrow(_count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "words")
    tokens, types = known.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = known.orderBy(F.desc("n"), "key").limit(COMMON_WORDS).toArrow()

    parts = PARTS + tokens // PART_WORDS
    table = save(texts.select("text", held.alias("held")).mapInArrow(_count_grams(parts), GRAMS)
                 .groupBy("held", "part").applyInArrow(_add_grams, GRAMS), "grams")
    kept = table.where("not held")
    short = short_orders(kept)
    tests = save(table.groupBy("part").applyInArrow(
        _features(short), "n binary, estimates binary, buckets binary"), "tests")
    weights = np.full((ORDER, BUCKETS + 1), 0.5)
    weights[:, -1] = 0
    for _ in range(ITERATIONS):
        sums = (tests.mapInArrow(_expect(weights), "cell long, reached double, used double")
                .groupBy("cell").agg(F.sum("reached"), F.sum("used")).collect())
        for cell, reached, used in sums:
            order, bucket = divmod(cell, BUCKETS + 1)
            if bucket < BUCKETS and reached > 0:  # the bottom keeps every byte possible
                weights[order, bucket] = min(used / reached, 0.9999)

    words = (with_spelling(texts.where(held).withColumn("_row", F.lit(None).cast("int")), kept, short, parts, weights,
                           _spell, "key long, n long, p double")
             .groupBy("key").agg(F.sum("n").alias("n"), F.sum("p").alias("p")))
    tested = save(words.join(known.withColumnRenamed("n", "all"), "key").select(
        "n", (F.col("all") - F.col("n")).alias("kept"), (F.col("p") / F.col("n")).alias("spell")), "tested")
    deleted = tested.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    whole = 0.5
    for _ in range(ITERATIONS if 0 < deleted < tokens else 0):
        own = F.col("kept") * (whole / (tokens - deleted))
        used = F.sum(F.when(own > 0, F.col("n") * own / (own + F.col("spell") * (1 - whole))).otherwise(0))
        whole = min(tested.agg(used).first()[0] / deleted, 0.9999)
    return Model(known, (top["key"].to_numpy(), top["n"].to_numpy()), tokens, types, table, parts, weights, whole)


def _ask(parts: int):
    """(text, _row) to numbered chunks of these rows, and each chunk's distinct n-grams by part of the table."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, names = TaskContext.get().partitionId() << 32, ["chunk", "text", "_row", "part", "keys"]
        kinds, found, waiting = None, np.empty(0, np.int64), 0

        def asked() -> pa.RecordBatch:
            wanted = [(part, packed(found[at])) for part, at in split(found, parts)]
            n = len(wanted)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, chunk)), *(pa.nulls(n, kind) for kind in kinds),
                 pa.array([part for part, _ in wanted], pa.int32()), pa.array([x for _, x in wanted], pa.binary())], names)

        for batch in batches:
            kinds = batch.schema.types
            for texts, rows in chunks(batch):
                n = rows.num_rows
                yield pa.RecordBatch.from_arrays([pa.array(np.full(n, chunk)), rows.column(0), rows.column(1),
                                                  pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names)
                data, starts = spelled(texts)
                own, _ = counted(grams(data)[printed(data, starts)])
                found, _ = counted(np.concatenate([found, own]))
                waiting += len(data)
                if waiting >= PIECES * CHUNK:
                    yield asked()
                    chunk, found, waiting = chunk + 1, found[:0], 0
        if waiting:
            yield asked()
    return ask


def _answer(short: list[tuple[np.ndarray, ...]], weights: np.ndarray):
    """What chunks ask of a part of the table: their n-grams with log10 probabilities."""
    def answer(asked: pa.Table, table: pa.Table) -> pa.Table:
        counts, out = short + orders(*tallied(table), SHORT + 1, ORDER) if asked.num_rows else [], []
        for keys in asked["keys"] if asked.num_rows else ():
            *_, p = mixed(estimates(unpacked(keys), counts), weights)
            out.append(np.log10(p).astype(np.float32).tobytes())
        return pa.table({"chunk": asked["chunk"] if out else pa.array([], pa.int64()),
                         "keys": asked["keys"] if out else pa.array([], pa.binary()), "p": pa.array(out, pa.binary())})
    return answer


def with_spelling(rows: DataFrame, table: DataFrame, short: list[tuple[np.ndarray, ...]], parts: int,
                  weights: np.ndarray, use: Callable, schema: StructType | str) -> DataFrame:
    """``use(texts, rows, spelling)`` for all ``rows`` (text, _row), some at a time, from the n-grams of ``table``."""
    kind = (StructType().add("chunk", LongType()).add("text", StringType()).add("_row", rows.schema["_row"].dataType)
            .add("part", IntegerType()).add("keys", BinaryType()))
    asked = save(rows.mapInArrow(_ask(parts), kind), "asked")
    answers = (asked.where("keys is not null").select("chunk", "part", "keys").groupBy("part")
               .cogroup(table.groupBy("part")).applyInArrow(_answer(short, weights), "chunk long, keys binary, p binary"))

    def finish(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        keys = np.concatenate([unpacked(x) for x in answers["keys"]])
        p = np.concatenate([np.frombuffer(x.as_py(), np.float32) for x in answers["p"]])
        order = np.argsort(keys)
        keys, p = keys[order], p[order]
        return pa.concat_tables(use(texts, pa.Table.from_batches([piece]), spelling(texts, keys, p))
                                for batch in chunk.to_batches() for texts, piece in chunks(batch))

    return (asked.where("keys is null").select("text", "_row", "chunk").groupBy("chunk")
            .cogroup(answers.groupBy("chunk")).applyInArrow(finish, schema))


def spelling(texts: list[list[bytes]], keys: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Log10 probability of spelling each token, the ends of the texts included, from that of the sorted n-grams."""
    data, starts = spelled(texts)
    use = printed(data, starts)
    own, place = distinct(grams(data)[use])
    each = p[np.searchsorted(keys, own)].astype(np.float64)
    data = data[use]
    ends = np.flatnonzero((data == 32) | (data == 10))
    return np.add.reduceat(each[place], np.concatenate([[0], ends[:-1] + 1]))


def _spell(texts: list[list[bytes]], rows: pa.Table, spell: np.ndarray) -> pa.Table:
    """Held-out texts to (key, n, p): their words, and the summed probability of the spellings."""
    ids: dict[bytes, int] = {}
    flat = [ids.setdefault(w, len(ids)) for text in texts for w in (*text, b"")]
    return pa.table({"key": pa.array(map(word_key, ids), pa.int64()), "n": np.bincount(flat),
                     "p": np.bincount(flat, 10 ** spell)})


def _score(model: Model):
    keys, counts = model.common
    tokens, types, whole = model.tokens, model.types, model.whole

    def score(texts: list[list[bytes]], rows: pa.Table, spell: np.ndarray) -> pa.Table:
        common = dict(zip(keys.tolist(), counts.tolist()))
        flat = [w for text in texts for w in (*text, b"")]
        known = {word: common.get(word_key(word), -1) for word in set(flat)}
        n = np.fromiter(map(known.__getitem__, flat), np.float64, len(flat))
        rare = n < 0
        n[rare] = 0
        base = np.where(rare, 0, np.log10((n + 0.5) / (tokens + 0.5 * (types + 1))))
        mix = np.where(rare, 0, np.log10(whole * n / max(tokens, 1) + (1 - whole) * 10 ** spell))
        sizes = np.array([len(text) + 1 for text in texts])
        starts = np.cumsum(sizes) - sizes
        others = np.flatnonzero(rare)
        offsets = pa.array(np.searchsorted(others, [*starts, len(flat)]).astype(np.int32))
        return pa.table(
            [rows["_row"], pa.array(sizes), pa.array(np.add.reduceat(~rare, starts, dtype=np.int64)),
             pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(mix, starts)),
             pa.ListArray.from_arrays(offsets, pa.array([word_key(flat[i]) for i in others], pa.int64())),
             pa.ListArray.from_arrays(offsets, pa.array(spell[others]))],
            ["_row", "n_tokens", "n_known", "base", "model", "_rare", "_spell"])
    return score


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Log10 probabilities of each text as ``scores``, beside the other columns of ``docs``.

    ``n_tokens`` counts words and the end; ``n_known`` those seen in training.
    ``base`` sums log10((c + 0.5) / (N + 0.5 (V + 1))) over them, where c is
    the token's count in training, N the count of all and V of distinct ones.
    ``model`` is the interpolated score.  Null texts count as empty.  Repeated
    rows are scored one by one.
    """
    rows = docs.select(F.col(text).alias("text"), F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("_row"))
    numbers = (StructType().add("n_tokens", LongType()).add("n_known", LongType()).add("base", DoubleType())
               .add("model", DoubleType()).add("_rare", ArrayType(LongType())).add("_spell", ArrayType(DoubleType())))
    schema = StructType([rows.schema["_row"], *numbers])
    scored = save(with_spelling(rows, model.grams, short_orders(model.grams), model.parts, model.weights,
                                _score(model), schema)
                  .withColumn("_id", F.monotonically_increasing_id()), "scores")
    n = F.coalesce("n", F.lit(0))
    base = F.log10((n + 0.5) / (model.tokens + 0.5 * (model.types + 1)))
    # A long new word's probability may be too small for a double, but its logarithm is not.
    mix = F.when(n == 0, F.col("_spell") + math.log10(1 - model.whole)).otherwise(
        F.log10(n * (model.whole / max(model.tokens, 1)) + F.pow(F.lit(10.0), "_spell") * (1 - model.whole)))
    rare = (scored.select("_id", F.inline(F.arrays_zip(F.col("_rare").alias("key"), F.col("_spell"))))
            .join(model.words, "key", "left")
            .groupBy("_id").agg(F.count("n").alias("_n"), F.sum(base).alias("_base"), F.sum(mix).alias("_model")))
    added = [(F.col(c) + F.coalesce(d, F.lit(0))).alias(c)
             for c, d in (("n_known", "_n"), ("base", "_base"), ("model", "_model"))]
    return scored.join(rare, "_id", "left").select("_row.*", F.struct("n_tokens", *added).alias("scores"))
