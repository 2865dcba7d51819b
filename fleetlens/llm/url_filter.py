"""Which URLs to keep out of a corpus: rules for hosts and paths, and a model of how unwanted addresses are spelled.

The model is a logistic regression on hashed character n-grams of host and path, fitted on a small table of labelled
URLs. Everything runs as Spark SQL functions and Spark ML transformers.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import fresh, named

GRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 16
RESULTS = ("host", "path", "rule", "verdict", "score")


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with all its subdomains, where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty where it is null or has no ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def _grams(host: Column, path: Column) -> Column:
    """All n-grams of both parts, each marked with its part. The host's ends count as characters of their own."""
    every = lambda text, n: F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1))
    marked = lambda text, mark: [F.transform(every(text, n), lambda gram: F.concat(F.lit(mark), gram)) for n in GRAM_SIZES]
    return F.flatten(F.array(*marked(F.concat(F.lit("<"), host, F.lit(">")), "h"), *marked(path, "p")))


class UrlModel(NamedTuple):
    """A fitted regression, or the one verdict (1.0: block) that all labels agree on."""

    regression: LogisticRegressionModel | None
    constant: float = 0.0

    def scored(self, df: DataFrame, grams: str, score: str) -> DataFrame:
        """``df`` with the probability that a URL is unwanted, from its n-grams."""
        if self.regression is None:
            return df.withColumn(score, F.lit(self.constant))
        features, chances = fresh(df, "features"), fresh(df, "chances")
        model = self.regression.copy().setFeaturesCol(features).setProbabilityCol(chances).setRawPredictionCol("").setPredictionCol("")
        out = model.transform(_hashing(grams, features).transform(df))
        return out.withColumn(score, vector_to_array(chances)[1]).drop(features, chances)


def _hashing(grams: str, features: str) -> HashingTF:
    return HashingTF(inputCol=grams, outputCol=features, numFeatures=BUCKETS, binary=True)


def train(labelled: DataFrame, url: str = "url", blocked: str = "blocked", penalty: float = 0.01) -> UrlModel:
    """Fit the model on a small table of URLs and whether they are ``blocked`` (0 or 1; other labels teach nothing).

    Without both kinds of label every URL gets the one there is; without any, all are allowed.
    """
    label = named(labelled, blocked).cast("double")
    rows = labelled.where(label.isin(0.0, 1.0)).select(_grams(*url_parts(named(labelled, url))).alias("grams"), label.alias("label"))
    kinds = [r.label for r in rows.select("label").distinct().collect()]
    if len(kinds) < 2:
        return UrlModel(None, kinds[0] if kinds else 0.0)
    regression = LogisticRegression(regParam=penalty, standardization=False, maxIter=50)
    return UrlModel(regression.fit(_hashing("grams", "features").transform(rows)))


def matched_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest fitting rule as text (host and path), and its verdict; both null where none fits."""
    text = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        text, verdict = F.when(fits, rule.host + rule.path).otherwise(text), F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def judge_urls(pages: DataFrame, model: UrlModel, rules: Sequence[Rule], keep: Sequence[str], url: str = "url",
               least_score: float = 0.7) -> DataFrame:
    """The columns ``keep`` of every row with host, path, rule, verdict and score of its URL.

    A fitting rule decides, else the model blocks what scores ``least_score`` or more. URLs that are null or have no
    host are judged like any other, by a model that then knows nothing but how common each label is. Repeated rows
    stay. A kept column that is named like a result is left out.
    """
    host, path = url_parts(named(pages, url))
    rows = pages.select(*(named(pages, c) for c in keep if c.lower() not in RESULTS), host.alias("host"), path.alias("path"))
    grams = fresh(rows, "grams")
    scored = model.scored(rows.withColumn(grams, _grams(F.col("host"), F.col("path"))), grams, "score")
    rule, verdict = matched_rule(F.col("host"), F.col("path"), rules)
    by_model = F.when(F.col("score") >= least_score, "block").otherwise("allow")
    return scored.withColumns({"rule": rule, "verdict": F.coalesce(verdict, by_model)}).select(
        *(named(scored, c) for c in rows.columns[:-2]), *RESULTS)
