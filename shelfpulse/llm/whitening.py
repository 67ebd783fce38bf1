"""Whitening of embeddings from exact, bit-sliced cross-products.

Components are integers.  Each task shifts every dimension to start at zero and
cuts it into bit planes, one bit a row, packed into 64-bit words.  The product
sum of two dimensions is then the number of common bits of each pair of planes,
weighted by powers of two.  Sums stay exact however many rows there are, so the
covariance is centred as integers and rounded once, before the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.common import finite, matrix, save

#: Added to each component, so that common ones are positive.
ORIGIN = 100_000
#: Components reach this size at most, so that their integers are exact.
LARGEST = float(1 << 40)
#: Eigenvalues below this share of the largest count as zero.
FLAT = 1e-12


def planes(values: np.ndarray) -> np.ndarray:
    """Bit planes of non-negative columns: (bit, column, word), with 64 rows to a word."""
    bits = max(1, int(values.max(initial=0)).bit_length())
    out = []
    for bit in range(bits):
        packed = np.packbits((values >> bit & 1).astype(bool), axis=0).T
        padded = np.zeros((values.shape[1], -(-packed.shape[1] // 8) * 8), np.uint8)
        padded[:, :packed.shape[1]] = packed
        out.append(padded.view(np.uint64))
    return np.stack(out)


def products(values: np.ndarray) -> np.ndarray:
    """For every two columns the exact sum of their products, as Python integers."""
    low = values.min(axis=0)
    sliced = planes(values - low)
    common = np.zeros((2 * len(sliced) - 1, values.shape[1], values.shape[1]), np.int64)
    for a, first in enumerate(sliced):
        for b in range(a + 1):
            counts = np.bitwise_count(first[:, None] & sliced[b]).sum(axis=2, dtype=np.int64)
            common[a + b] += counts if a == b else counts + counts.T
    shifted = sum(c.astype(object) << weight for weight, c in enumerate(common))
    low, sums = low.astype(object), values.sum(axis=0).astype(object)
    moved = np.outer(low, sums)
    return shifted + moved + moved.T - len(values) * np.outer(low, low)


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(x) to the sums over a task's rows: of products (i, j), of column i (i, -1), of rows (-1, -1)."""
    n, sums, crossed = 0, 0, 0
    for batch in batches:
        values = matrix(batch.column("x"))
        if len(values):
            n += len(values)
            sums = sums + values.sum(axis=0).astype(object)
            crossed = crossed + products(values)
    cells = {(-1, -1): n} if n else {}
    for i in range(len(sums) if n else 0):
        cells[i, -1] = sums[i]
        cells |= {(i, j): crossed[i, j] for j in range(i + 1)}
    yield pa.RecordBatch.from_arrays(
        [pa.array([i for i, _ in cells], pa.int32()), pa.array([j for _, j in cells], pa.int32()),
         pa.array([Decimal(v) for v in cells.values()], pa.decimal128(38, 0))], ["i", "j", "total"])


def _projected(n: int, sums: np.ndarray, axes: np.ndarray):
    """(id, x) to the id, the exact squared deviation, and the place along each of ``axes``."""
    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch.column("x"))
            small = max(map(abs, sums), default=0) + n * int(np.abs(values).max(initial=0)) < 1 << 62
            centred = values * n - sums.astype(np.int64) if small else values.astype(object) * n - sums
            if values.shape[1] * int(np.abs(centred).max(initial=0)) ** 2 >= 1 << 63:
                centred = centred.astype(object)
            total = [int(t) if t < 1 << 63 else None for t in np.square(centred).sum(axis=1)]
            places = (centred / n).astype(float) @ axes
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(total, pa.int64()), pa.array(list(places), pa.list_(pa.float64()))],
                ["id", "deviation", "places"])
    return projected


def whiten(vectors: DataFrame, components: int = 8, scale: int = 1024,
           id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each vector's place along the main ``components``, scaled to unit variance.

    A component c becomes the integer ``floor(scale * c) + ORIGIN``.  Returns a
    row for each vector and component, numbered from 1 by falling variance:
    ``id``, ``component``, ``n`` (vectors in the fit), ``deviation`` (n squared
    times the squared distance from the mean, null beyond 64 bits),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error``, the largest entry by which the covariance of the
    returned values differs from the identity.

    Vectors that are null or hold a null, a non-finite component or one of
    ``LARGEST`` or more are left out.  Shorter vectors count as ended by zeros.
    Where vectors don't vary along a component, as in a table of equal rows,
    ``whitened`` is null; a table without vectors gives an empty result.
    """
    spark = vectors.sparkSession
    kept = vectors.where(finite(vector, LARGEST / scale))
    width = kept.agg(F.max(F.size(vector))).first()[0] or 0
    kind = vectors.schema[id].dataType.simpleString()
    if not width:
        return spark.createDataFrame([], f"`{id}` {kind}, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    ended = F.concat(F.transform(vector, lambda x: x.cast("double")),
                     F.array_repeat(F.lit(0.0), F.lit(width) - F.size(vector)))
    rows = save(kept.select(F.col(id).alias("id"),
                            F.transform(ended, lambda x: F.floor(x * scale) + ORIGIN).alias("x")), "vectors")

    cells = {(r.i, r.j): int(r.total) for r in rows.select("x").mapInArrow(
        _scatter, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}
    n, sums = cells[-1, -1], np.array([cells[i, -1] for i in range(width)], object)
    covariance = np.array([[(n * cells[max(i, j), min(i, j)] - sums[i] * sums[j]) / n ** 2 for j in range(width)]
                           for i in range(width)])
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    varied = int((values > max(FLAT * values[0], 0)).sum())
    stored = save(rows.mapInArrow(_projected(n, sums, axes[:, :varied] / np.sqrt(values[:varied])),
                                  f"id {kind}, deviation long, places array<double>"), "whitened")

    place = [F.col("places")[i] for i in range(varied)]
    pairs = [(i, j) for i in range(varied) for j in range(i + 1)]
    moments = stored.agg(F.count("*"), *map(F.avg, place), *[F.avg(place[i] * place[j]) for i, j in pairs]).first()[1:]
    error = max((abs(m - moments[i] * moments[j] - (i == j)) for (i, j), m in zip(pairs, moments[varied:])), default=0.0)
    explained = F.array(*[F.lit(float(max(v, 0) / (covariance.trace() or 1))) for v in values])
    return (stored.withColumn("component", F.explode(F.sequence(F.lit(1), F.lit(len(values)))))
            .select(F.col("id").alias(id), "component", F.lit(n).cast("long").alias("n"), "deviation",
                    F.get("places", F.col("component") - 1).alias("whitened"),
                    F.get(explained, F.col("component") - 1).alias("explained"),
                    F.lit(float(error)).alias("identity_error")))
