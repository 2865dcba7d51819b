"""Text quality as a sparse ensemble of rules over text statistics.

Boosted shallow trees are grown on a bounded sample of labelled texts, every
path in them becomes a rule (a conjunction of thresholds), a logistic
regression with an L1 penalty keeps the few rules that matter, and those are
compiled into one Spark column expression over the statistics. The model is
plain data: each rule can be read, and scoring needs no Python beyond counting.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice
from operator import eq
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.common import fresh, named, per_text, share, table

STATISTICS = ("log_words", "word_chars", "distinct_words", "repeated_words", "upper_words", "title_words",
              "distinct_lines", "points", "symbols", "digits")
SAMPLE_ROWS = 12_000

_WORDY = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum() or chr(b).isspace())
_PROSE = _WORDY + b".,;:'\"?()-"
_NOT_DIGITS = bytes(b for b in range(256) if not 48 <= b <= 57)


def statistics(text: str | None) -> tuple[float, ...]:
    """The values of STATISTICS; all zero for a null text or one of white space."""
    words = (text or "").split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n, raw, lines = len(words), text.encode("utf-8", "replace"), text.split("\n")
    size, beyond = len(raw), len(raw.translate(None, _PROSE))
    return (float(np.log1p(n)), len(text) / n, float(np.log1p(len(set(words))) / np.log1p(n)), sum(map(eq, words, islice(words, 1, None))) / n,
            sum(map(str.isupper, words)) / n, sum(map(str.istitle, words)) / n, len(set(lines)) / len(lines),
            (len(raw.translate(None, _WORDY)) - beyond) / size, beyond / size, len(raw.translate(None, _NOT_DIGITS)) / size)


def with_statistics(docs: DataFrame, keep: Sequence[str], text: str = "text", prefix: str = "") -> DataFrame:
    """The columns ``keep`` and the statistics of each text as double columns."""
    fields = [T.StructField(prefix + name, T.DoubleType()) for name in STATISTICS]
    return per_text(docs, keep, text, fields, lambda texts: zip(*map(statistics, texts), strict=True) if texts else [[]] * len(fields))


class Rule(NamedTuple):
    """Thresholds that must all hold, as (statistic, above?, threshold), and the rule's weight."""

    terms: tuple[tuple[str, bool, float], ...]
    weight: float


class RuleModel(NamedTuple):
    intercept: float
    rules: tuple[Rule, ...]

    def score(self, columns: dict[str, Column]) -> Column:
        """Probability of label 1 as a column expression over the statistics."""
        total = F.lit(self.intercept)
        for terms, weight in self.rules:
            holds = F.lit(True)
            for name, above, at in terms:
                holds &= (columns[name] > at) if above else (columns[name] <= at)
            total += F.when(holds, weight).otherwise(0.0)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def _paths(binned: np.ndarray, edges: list[np.ndarray], gradient: np.ndarray, depth: int, least: int):
    """Grow one regression tree on the gradient; return its paths and its prediction."""
    fitted, paths, todo = np.zeros(len(gradient)), [], [((), np.arange(len(gradient)))]
    while todo:
        terms, rows = todo.pop()
        if terms:
            paths.append(terms)
        fitted[rows] = gradient[rows].mean()
        best = None
        for k, cuts in enumerate(edges if len(terms) < depth and len(rows) >= 2 * least else []):
            if not len(cuts):
                continue
            count = np.cumsum(np.bincount(binned[rows, k], minlength=len(cuts) + 1))[:-1]
            total = np.cumsum(np.bincount(binned[rows, k], gradient[rows], minlength=len(cuts) + 1))
            left, right = total[:-1], total[-1] - total[:-1]
            gain = np.where((count >= least) & (len(rows) - count >= least),
                            left ** 2 / np.maximum(count, 1) + right ** 2 / np.maximum(len(rows) - count, 1), -1)
            if gain.max() > max(total[-1] ** 2 / len(rows) + 1e-9, best[0] if best else 0):
                best = (gain.max(), k, int(gain.argmax()))
        if best:
            _, k, cut = best
            above = binned[rows, k] > cut
            todo += [((*terms, (k, True, cut)), rows[above]), ((*terms, (k, False, cut)), rows[~above])]
    return paths, fitted


def fit_rules(values: np.ndarray, labels: np.ndarray, trees: int = 24, depth: int = 3, penalty: float = 2e-3,
              steps: int = 400) -> RuleModel:
    """Fit the rule ensemble; with fewer than two different labels the model is that label's share alone."""
    n = len(labels)
    rate = (labels.sum() + 0.5) / (n + 1)
    start = float(np.log(rate / (1 - rate)))
    if n == 0 or labels.min() == labels.max():
        return RuleModel(start, ())
    edges = [np.unique(np.quantile(v, np.linspace(0.01, 0.99, 60))) for v in values.T]
    binned = np.stack([np.searchsorted(e, v, side="left") for e, v in zip(edges, values.T, strict=True)], axis=1)
    margin, found = np.full(n, start), {}
    for _ in range(trees):
        paths, fitted = _paths(binned, edges, labels - 1 / (1 + np.exp(-margin)), depth, max(5, n // 500))
        found |= dict.fromkeys(tuple(sorted(set(p))) for p in paths)
        margin += 2.0 * fitted
    holds = np.stack([np.logical_and.reduce([(binned[:, k] > cut) == above for k, above, cut in p]) for p in found], axis=1) if found else np.zeros((n, 0))
    x = holds.astype(np.float32)
    # Accelerated proximal gradient steps of the L1-penalised logistic loss.
    rate = 4.0 / max(1.0, float(np.linalg.norm(x.T @ x / n, 2)) + 1)
    weight = ahead = np.zeros(x.shape[1])
    bias = bias_ahead = start
    for step in range(steps):
        error = 1 / (1 + np.exp(-(x @ ahead.astype(np.float32) + bias_ahead))) - labels
        new = ahead - rate * (x.T @ error.astype(np.float32) / n)
        new = np.sign(new) * np.maximum(np.abs(new) - rate * penalty, 0)
        new_bias = bias_ahead - rate * error.mean()
        speed = step / (step + 3)
        ahead, bias_ahead = new + speed * (new - weight), new_bias + speed * (new_bias - bias)
        weight, bias = new, new_bias
    return RuleModel(float(bias), tuple(Rule(tuple((STATISTICS[k], above, float(edges[k][cut])) for k, above, cut in p), float(w))
                                        for p, w in zip(found, weight, strict=True) if abs(w) > 1e-6))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
          sample_rows: int = SAMPLE_ROWS) -> RuleModel:
    """Fit the rules on about ``sample_rows`` labelled texts, drawn by a hash of the key; null labels teach nothing."""
    known = labels.where(named(labels, label).isin(0, 1)).select(
        named(labels, key).alias("_key_"), named(labels, label).cast("double").alias("_label_"))
    known = known.where(share(F.col("_key_"), min(1.0, sample_rows / max(1, known.count()))))
    # The sampled labels are bounded by sample_rows, so their broadcast is too.
    texts = docs.select(named(docs, key).alias("_key_"), named(docs, text).alias("_text_")).join(F.broadcast(known), "_key_")
    rows = with_statistics(texts, ["_label_"], "_text_").toPandas().sort_values(["_label_", *STATISTICS])
    return fit_rules(rows[list(STATISTICS)].to_numpy(), rows["_label_"].to_numpy())


def score_texts(docs: DataFrame, model: RuleModel, keep: Sequence[str], text: str = "text", score: str = "score") -> DataFrame:
    """The columns ``keep`` and the quality score (0 to 1) of every whole text.

    Null and empty texts have all statistics at zero and are scored by the same rules.
    Repeated rows get equal scores; other columns play no part.
    """
    prefix = fresh(docs, "stat_")
    while any(c.lower().startswith(prefix) for c in docs.columns):
        prefix = f"_{prefix}"
    rows = with_statistics(docs, keep, text, prefix)
    return rows.select(*(named(rows, c) for c in keep), model.score({s: F.col(prefix + s) for s in STATISTICS}).alias(score))


def learnable(key: Column) -> Column:
    """True for the four fifths of documents whose labels may be learned from; the rest are held out."""
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit(""))), F.lit(5)) != 0


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, learned from the labels of those not held out."""
    docs, labels = table(spark, base, "documents"), table(spark, base, "labels")
    model = train(docs, labels.where(learnable(labels["doc_id"])))
    scored = score_texts(docs, model, ["doc_id"])
    return scored.select("doc_id", (~learnable(F.col("doc_id"))).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
