"""Language identification by cross-parsing entropy.

A suffix automaton holds every substring of some labelled text of a language.
Parsing a document against it greedily, always taking the longest match, cuts
the document into phrases.  Text in the automaton's language falls into few
long phrases, other text into many short ones.  The phrase count times the
logarithm of the reference length, per character, estimates the cross entropy;
the language with the least wins.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts sampled per language, and the characters taken from each.
REFERENCE_TEXTS, REFERENCE_CHARS = 32, 640
#: A longer text gives them in this many passages, from its start to its end.
PASSAGES = 4
#: Long texts are parsed in pieces of this many characters.
PIECE = 512
#: Characters are folded to this many classes: 0 pads, 1 stands for non-letters.
CLASSES, COMMON = 128, 94
UNDETERMINED = "und"


def passages(text: Column) -> Column:
    """``REFERENCE_CHARS`` characters spread evenly over the text, or all of a shorter one."""
    size = REFERENCE_CHARS // PASSAGES
    starts = [F.floor((F.length(text) - size) * k / (PASSAGES - 1)).cast("int") + 1 for k in range(PASSAGES)]
    return F.when(F.length(text) <= REFERENCE_CHARS, text).otherwise(
        F.concat_ws("\n", *[F.substring(text, start, F.lit(size)) for start in starts]))


def reference_texts(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, str]:
    """A bounded sample of labelled text per language, for ``language``.

    Rows without text or label are left out.  Each language's texts are dealt
    by hash into ``REFERENCE_TEXTS`` slots and the least hash of each slot is
    taken, so copies count once and reruns agree.
    """
    rows = (labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
            .where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
            .withColumn("hash", F.xxhash64("text")))
    chosen = (rows.groupBy("lang", F.pmod("hash", F.lit(REFERENCE_TEXTS)).alias("slot"))
              .agg(F.min("hash").alias("hash")))
    sample = (rows.join(F.broadcast(chosen.select("lang", "hash")), ["lang", "hash"])
              .select("lang", "hash", passages(F.col("text")).alias("text"))
              .dropDuplicates(["lang", "hash"]).collect())
    texts: dict[str, list[str]] = {}
    for row in sorted(sample, key=lambda r: (r.lang, r.hash)):
        texts.setdefault(row.lang, []).append(row.text)
    return {k: "\n".join(v) for k, v in texts.items()}


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)


def _automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the suffix automaton of a sequence; state 0 is the root."""
    edges: list[dict[int, int]] = [{}]
    link, longest, last = [-1], [0], 0
    for c in codes:
        new = len(edges)
        edges.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in edges[p]:
            edges[p][c] = new
            p = link[p]
        if p >= 0:
            q = edges[p][c]
            if longest[q] != longest[p] + 1:
                copy = len(edges)
                edges.append(dict(edges[q]))
                longest.append(longest[p] + 1)
                link.append(link[q])
                while p >= 0 and edges[p].get(c) == q:
                    edges[p][c] = copy
                    p = link[p]
                link[q] = copy
                q = copy
            link[new] = q
        last = new
    return edges


class CrossParser:
    """Counts the phrases of many texts against every language at once."""

    def __init__(self, references: dict[str, str]):
        self.languages = sorted(references)
        counts = Counter(ch for t in references.values() for ch in t.lower() if ch.isalpha())
        self.classes = np.ones(0x110000, np.uint8)
        letters = [i for i in range(0x110000) if chr(i).isalpha()]
        self.classes[letters] = [COMMON + 2 + i % (CLASSES - COMMON - 2) for i in letters]
        for k, (ch, _) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:COMMON]):
            self.classes[ord(ch)] = k + 2
        tables, self.roots, self.bits = [], [], []
        for name in self.languages:
            codes = self.classes[_codes(references[name])]
            first = sum(len(t) for t in tables) // CLASSES
            tables.append(self._table(_automaton(codes.tolist()), first).ravel())
            self.roots.append(first * CLASSES)
            self.bits.append(math.log2(len(codes) + 1))
        self.step = np.concatenate(tables)

    @staticmethod
    def _table(edges: list[dict[int, int]], first: int) -> np.ndarray:
        """For each state and class: the next state's row, and the phrases that end."""
        root = np.full(CLASSES, -1, np.int64)
        root[list(edges[0])] = list(edges[0].values())
        after = np.where(root < 0, 0, root)
        out = np.empty((len(edges), CLASSES), np.int64)
        for s, e in enumerate(edges):
            ends = (root < 0) + np.int64(s > 0)  # the open phrase, and an unknown character
            ends[0] = s > 0  # padding closes the open phrase
            out[s] = (after + first) * CLASSES * 4 + ends
            if e:
                out[s, list(e)] = (np.fromiter(e.values(), np.int64) + first) * CLASSES * 4
        return out.astype(np.int32)

    def entropies(self, texts: list[str]) -> np.ndarray:
        """Bits per character of each text (row) in each language (column)."""
        codes = self.classes[_codes("".join(texts))]
        sizes = np.array([len(_codes(t)) if not t.isascii() else len(t) for t in texts])
        pieces = -(-sizes // PIECE)
        starts = np.cumsum(pieces) - pieces
        padded = np.zeros(int(pieces.sum()) * PIECE, np.uint8)
        shift = starts * PIECE - (np.cumsum(sizes) - sizes)
        padded[np.arange(len(codes)) + np.repeat(shift, sizes)] = codes
        columns = np.zeros((PIECE + 1, int(pieces.sum())), np.int32)
        columns[:PIECE] = padded.reshape(-1, PIECE).T
        state = np.repeat(np.array(self.roots, np.int32)[:, None], columns.shape[1], axis=1)
        phrases = np.zeros(state.shape, np.int32)
        for column in columns:
            state += column
            found = self.step.take(state)
            phrases += found & 3
            state = found >> 2
        total = np.add.reduceat(phrases, starts, axis=1).T
        return total * np.array(self.bits) / sizes[:, None]


def language(text: Column, references: dict[str, str]) -> Column:
    """``struct<lang string, score double>`` for a text column.

    ``score`` is the runner-up's share of the two least entropies, scaled from
    0 (a tie) to 1.  Ties go to the name that sorts first.  A text that is
    null or has no letter, or any text when there is no reference, is ``und``
    with score 0.
    """
    key = sorted(references)

    def judged(texts: pd.Series, parser: CrossParser | None) -> pd.DataFrame:
        out = pd.DataFrame({"lang": UNDETERMINED, "score": 0.0}, index=range(len(texts)))
        known = [i for i, t in enumerate(texts) if t]
        if not known or parser is None:
            return out
        lang, score = out["lang"].to_numpy(object, copy=True), np.zeros(len(texts))
        group: list[int] = []
        size = 0
        for i in known:
            group.append(i)
            size += len(texts.iat[i])
            if size > 500_000 or i == known[-1]:
                bits = parser.entropies([texts.iat[j] for j in group])
                order = np.sort(bits, axis=1)
                lang[group] = np.array(parser.languages, object)[bits.argmin(axis=1)]
                score[group] = 1.0 if len(key) == 1 else 1 - order[:, 0] / order[:, 1]
                group, size = [], 0
        return pd.DataFrame({"lang": lang, "score": score})

    @F.pandas_udf("lang string, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        parser = CrossParser(references) if key else None  # freed with the task, as its tables are large
        for texts in batches:
            yield judged(texts, parser)

    return judge(F.when(text.rlike(r"\p{L}"), text))
