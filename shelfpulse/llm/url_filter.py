"""URL filter: a rule list first, then logistic regression on character n-grams.

The classifier learns from a small table of labelled URLs.  Hosts and paths
are cut into overlapping character n-grams, which are hashed to a fixed number
of features, so it recognises parts of names it has not seen as a whole.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 14
GRAMS = (3, 4, 5)


def host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, kept apart, with ends marked and digits as 0."""
    def cut(mark: str, text: Column, n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))

    ended = {mark: F.translate(F.concat(F.lit("^"), text, F.lit("$")), "123456789", "0" * 9)
             for mark, text in (("h", host), ("p", path))}
    return F.concat(*[cut(mark, text, n) for mark, text in ended.items() for n in GRAMS])


def train(labelled: DataFrame, regularisation: float = 0.01) -> PipelineModel:
    """Fit on a small table of ``url`` and ``blocked`` (boolean); unlabelled rows are left out."""
    rows = (labelled.where(F.col("blocked").isNotNull())
            .select(grams(host(F.col("url")), path(F.col("url"))).alias("_grams"),
                    F.col("blocked").cast("double").alias("_label")))
    hashing = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True)
    regression = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=regularisation,
                                    rawPredictionCol="_raw", probabilityCol="_probability",
                                    predictionCol="_blocked")
    return PipelineModel([hashing, regression.fit(hashing.transform(rows))])


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.

    A rule such as ``example.com/en/`` fits its host and all subdomains where
    the path starts with the rule's path.
    """
    def fits(rule: str) -> Column:
        name, _, start = rule.partition("/")
        return (((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}"))

    ordered = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(fits(r), r) for r in ordered], F.lit(None).cast("string"))


def judge(pages: DataFrame, model: PipelineModel, rules: dict[str, str], url: str = "url") -> DataFrame:
    """``pages`` with ``judged``: a struct of ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` maps a rule to ``allow`` or ``block``.  The classifier decides
    where no rule fits; a null URL, or one without ``://``, has an empty host
    and path and is judged by it as such.
    """
    split = pages.select(F.struct("*").alias("_page"), host(F.col(url)).alias("_host"),
                         path(F.col(url)).alias("_path"))
    scored = model.transform(split.withColumn("_grams", grams(F.col("_host"), F.col("_path"))))
    rule = matching_rule(F.col("_host"), F.col("_path"), rules)
    learned = F.when(F.col("_blocked") == 1, "block").otherwise("allow")
    verdict = reduce(lambda other, r: F.when(F.col("_rule") == r, rules[r]).otherwise(other), rules, learned)
    return (scored.withColumn("_rule", rule)
            .select("_page.*", F.struct(F.col("_host").alias("host"), F.col("_path").alias("path"),
                                        F.col("_rule").alias("rule"), verdict.alias("verdict")).alias("judged")))
