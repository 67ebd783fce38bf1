"""Packing tokenised documents into fixed-length training sequences.

Minimum bin slack: for each sequence, a subset-sum search over the lengths
still available finds the combination that fills it best, and that combination
is taken out.  Pieces of equal length are interchangeable, so the search works
on the count of each length (at most ``size`` numbers, however many documents
there are) and uses a combination as often as the counts allow.
"""

from __future__ import annotations

import functools
import json
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.common import ROW_BITS, number_rows, save

#: The split pattern of byte-level BPE vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=2)
def encoding(vocabulary: str):
    """The byte-level BPE tokenizer of a ``tokenizers`` JSON file.

    The merges of such a file are ranked by token id, so ``tiktoken`` gives the
    same ids from the same file, several times as fast.
    """
    import tiktoken

    model = json.loads(vocabulary)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): rank
             for token, rank in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@functools.lru_cache(maxsize=2)
def slow_encoding(vocabulary: str):
    """The same tokenizer in the library that the file is made for."""
    from tokenizers import Tokenizer
    return Tokenizer.from_str(vocabulary)


def encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """The function from a text to its token ids.

    A run of some hundred thousand spaces is too deep for the fast tokenizer's
    pattern; such a text goes through the slower one.
    """
    bpe = encoding(vocabulary)

    def encode(text: str) -> list[int]:
        try:
            return bpe.encode(text, allowed_special="all")
        except ValueError:
            return slow_encoding(vocabulary).encode(text, add_special_tokens=False).ids
    return encode


def pieces(docs: DataFrame, tokenizer: str, size: int, end: int,
           id: str = "doc_id", text: str = "text", ids: bool = False) -> DataFrame:
    """Cut each document's token ids into pieces of at most ``size``.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer.  Each text
    (null: empty) is followed by the id ``end``; an added token
    of the file, such as ``<|endoftext|>``, keeps its one id inside a text.  A
    longer document is cut into pieces of ``size`` ids, where the first takes
    what is left over.  Returns
    the ``id`` column and ``piece``, ``start``, ``length`` and ``ids_crc32``
    (of little-endian 32-bit ids), with the ids as ``tokens`` if asked for.
    Repeated rows are separate documents.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows, numbers, starts, lengths, sums, tokens = [], [], [], [], [], []
                for row, value in enumerate(part.column(1).to_pylist()):
                    codes = np.array([*encode(value or ""), end], "<u4")
                    bounds = [0, *range((len(codes) - 1) % size + 1, len(codes) + 1, size)]
                    for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
                        rows.append(row)
                        numbers.append(k)
                        starts.append(a)
                        lengths.append(b - a)
                        sums.append(zlib.crc32(codes[a:b].tobytes()))
                        if ids:
                            tokens.append(codes[a:b].astype(np.int32))
                columns = [part.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()),
                           *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))]
                names = [id, "piece", "start", "length", "ids_crc32"]
                if ids:
                    columns.append(pa.array(tokens, pa.list_(pa.int32())))
                    names.append("tokens")
                yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col(id), F.col(text))
    kind = rows.schema[id].dataType.simpleString()
    return rows.mapInArrow(cut, f"`{id}` {kind}, piece int, start long, length long, ids_crc32 long"
                           + ", tokens array<int>" * ids)


def fullest(counts: dict[int, int], size: int) -> Counter[int]:
    """The combination of available lengths with the largest sum up to ``size``.

    It holds the longest length there is, which is the hardest to place, and
    prefers long ones among equally full combinations.
    """
    first = max(counts)
    room = size - first
    reach, steps = 1, []  # bit n: the sum n can be made
    for length in sorted(counts, reverse=True):
        for _ in range(min(counts[length] - (length == first), room // length)):
            steps.append((length, reach))
            reach |= reach << length
        if reach >> room & 1:
            break
    total = (reach & ((1 << room + 1) - 1)).bit_length() - 1
    chosen = Counter([first])
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += 1
            total -= length
    return chosen


def plan(counts: dict[int, int], size: int) -> pd.DataFrame:
    """Where the pieces of each length go.

    A row says: from number ``first`` of its ``length`` on, ``each`` pieces go
    into every sequence from ``sequence`` on, the first of them at ``offset``.
    """
    left, rows, sequence = {k: n for k, n in counts.items() if n}, [], 0
    used: Counter[int] = Counter()
    while left:
        chosen = fullest(left, size)
        times = min(left[k] // n for k, n in chosen.items())
        offset = 0
        for length, n in chosen.items():
            rows.append((length, used[length], n, sequence, offset))
            offset += length * n
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "each", "sequence", "offset"], dtype="int64")


def pack(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` of ``length`` 1 to ``size`` with ``sequence_id`` and ``offset``.

    Sequences are filled without gaps from offset 0.  Lengths are counted and
    numbered over all rows by Spark; only the counts reach the driver.
    """
    stored = save(rows.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    counts = {r.length: r.n for r in stored.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = plan(counts, size).sort_values(["length", "first"])
    lengths, firsts, each, sequences, offsets = (places[c].to_numpy() for c in places)
    keys = lengths << 48 | firsts

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, length.to_numpy() << 48 | number.to_numpy(), "right") - 1
        index = number.to_numpy() - firsts[at]
        return pd.DataFrame({"sequence_id": sequences[at] + index // each[at],
                             "offset": offsets[at] + index % each[at] * length.to_numpy()})

    numbered = number_rows(stored, ["length"], "_row", ROW_BITS, "_number")
    return (numbered.withColumn("_place", place("length", "_number"))
            .select(*rows.columns, "_place.*"))


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces that carry ``tokens``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    return (packed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.flatten("parts.tokens").alias("tokens")))
