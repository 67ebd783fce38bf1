"""Quality rules kept as a ledger of failure bits.

``ledger`` measures every document once and stores, beside the measurements,
one bit per failed rule.  A policy is a set of rules, that is a bit mask, so a
new policy version or the effect of leaving a rule out is bitwise arithmetic
over the stored ledger; no text is read again.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
WINDOW = 8

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
            "n_repeat_words", "n_stutters", "n_upper_words", "n_exclamations"]

#: Rules by bit: each takes the measurements and is true where a document fails.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 20,
    "repeated_passages": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "stutters": lambda m: 100 * m["n_stutters"] > 30 * m["n_words"],
    "symbols": lambda m: 100 * m["n_symbols"] > 30 * m["n_words"],
    "upper_case": lambda m: 100 * m["n_upper_words"] > 60 * m["n_words"],
    "exclamations": lambda m: 100 * m["n_exclamations"] > 50 * m["n_words"],
    "repeated_lines": lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"],
    "long_words": lambda m: m["word_chars"] > 25 * m["n_words"],
}

#: Policy versions: the rules each applies.
POLICIES: dict[str, list[str]] = {
    "base": ["few_words", "repeated_passages"],
    "v1": list(RULES),
}


def repeated_words(words: list[bytes]) -> int:
    """Words inside 8-word windows that occur at least twice, the first included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + ids[k:k + n]
        windows ^= windows >> np.uint64(29)
    _, first, counts = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[first] > 1)
    if not len(starts):
        return 0
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + WINDOW, -1)
    return int((np.cumsum(edge)[:-1] > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of one text; a null text measures 0 throughout."""
    if not text:
        return (0,) * len(MEASURES)
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words),
            sum(map(operator.eq, words, words[1:])), sum(map(bytes.isupper, words)), text.count("!"))


def measures(text: Column) -> Column:
    """The measurements of each text as a struct column."""
    @F.pandas_udf(", ".join(f"{m} long" for m in MEASURES))
    def rows(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=MEASURES)

    return rows(text)


def mask(rules: list[str]) -> int:
    return sum(1 << k for k, name in enumerate(RULES) if name in rules)


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``ledger``: the measurements and ``failed``, the rule bits.

    Null and empty texts have no words, so they fail ``few_words``.  Every row
    is judged by itself; repeated rows get equal ledgers.  A column of ``docs``
    that is called ``ledger`` is replaced.
    """
    measured = docs.withColumn("ledger", measures(F.col(text)))
    bits = F.lit(0).cast("long")
    for k, fails in enumerate(RULES.values()):
        bits = bits + F.when(fails(F.col("ledger")), 1 << k).otherwise(0)
    return measured.withColumn("ledger", F.col("ledger").withField("failed", bits))


def passes(policy: str, failed: str = "ledger.failed") -> Column:
    """Whether a row passes every rule of a policy version."""
    return F.col(failed).bitwiseAND(mask(POLICIES[policy])) == 0


def ablation(rows: DataFrame, policy: str, failed: str = "ledger.failed") -> DataFrame:
    """Per rule of a policy: rows that fail it, and rows that only it rejects.

    An empty ledger gives a row with zeros for each rule.
    """
    whole = mask(POLICIES[policy])
    bits = F.col(failed).bitwiseAND(whole)
    sums = rows.agg(*[F.struct(
        F.lit(name).alias("rule"),
        F.count_if(bits.bitwiseAND(mask([name])) != 0).alias("failed"),
        F.count_if(bits == mask([name])).alias("only_this")).alias(name) for name in POLICIES[policy]])
    return sums.select(F.inline(F.array(*POLICIES[policy])))
