"""Language of a text: word frequencies first, character n-grams for words never seen.

Each word adds its log frequency in every language. A word outside the model is
judged by its longest character n-grams that the model knows, down to single
letters.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.common import named, per_text, share, table

LONGEST_GRAM = 5
UNKNOWN = "und"
_WORDS = re.compile(r"[^\W\d_]+")


class LanguageModel(NamedTuple):
    """Languages in order; log frequencies by word, and by character n-gram for each length."""

    languages: tuple[str, ...]
    words: dict[str, tuple[float, ...]]
    grams: tuple[dict[str, tuple[float, ...]], ...]

    def weigh(self, word: str) -> tuple[float, ...] | None:
        """Log frequency of a word in each language; None if it holds no letter."""
        known = self.words.get(word)
        if known is not None:
            return known
        if not word.isalpha() and not any(map(str.isalpha, word)):
            return None
        padded = f" {word} "
        for n in range(LONGEST_GRAM, 0, -1):
            table = self.grams[n - 1]
            found = [table[g] for i in range(len(padded) - n + 1) if (g := padded[i:i + n]) in table and g != " "]
            if found:
                return tuple(sum(weights) / len(found) for weights in zip(*found))
        return (0.0,) * len(self.languages)


def _log_frequencies(counts: dict[str, np.ndarray]) -> dict[str, tuple[float, ...]]:
    if not counts:
        return {}
    values = np.array([*counts.values()]) + 0.5
    return dict(zip(counts, map(tuple, np.log(values / values.sum(axis=0)).tolist()), strict=True))


def fit(counts: list[tuple[str, str, int]], words_each: int | None = None) -> LanguageModel:
    """From (language, word, count) rows.

    Every word adds to the n-grams. The most frequent ``words_each`` of each language (ties: first by name) are known as words.
    """
    languages = tuple(sorted({language for language, _, _ in counts}))
    place = {language: i for i, language in enumerate(languages)}
    words: dict[str, np.ndarray] = {}
    grams: tuple[dict[str, np.ndarray], ...] = tuple({} for _ in range(LONGEST_GRAM))
    listed: Counter[str] = Counter()
    for language, word, count in sorted(counts, key=lambda row: (-row[2], row[1])):
        if words_each is None or listed[language] < words_each:
            listed[language] += 1
            words.setdefault(word, np.zeros(len(languages)))[place[language]] += count
        padded = f" {word} "
        for n, found in enumerate(grams, 1):
            for i in range(len(padded) - n + 1):
                found.setdefault(padded[i:i + n], np.zeros(len(languages)))[place[language]] += count
    return LanguageModel(languages, _log_frequencies(words), tuple(map(_log_frequencies, grams)))


def train(docs: DataFrame, language: str = "lang", key: str = "doc_id", text: str = "text", sample_texts: int = 3000,
          words_each: int = 15_000) -> LanguageModel:
    """Learn from about ``sample_texts`` texts of each language, drawn by a hash of the key.

    The model keeps the ``words_each`` most frequent words of each language, and the n-grams of all of them. Rows without a text or a language teach nothing.
    """
    known = docs.select(named(docs, key).alias("key"), named(docs, language).alias("lang"), named(docs, text).alias("text"))
    known = known.where("lang is not null and text is not null")
    sizes = known.groupBy("lang").count().collect()
    drawn = F.lit(False)
    for row in sizes:
        drawn |= (F.col("lang") == row["lang"]) & share(F.col("key"), min(1.0, sample_texts / row["count"]))
    words = known.where(drawn).select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    counts = words.where("word <> ''").groupBy("lang", "word").count()
    return fit([tuple(row) for row in counts.collect()], words_each)


class _Judge:
    """Judges texts with a bounded memory of words already weighed.

    A word is remembered by its row in an array of weights, so a text is judged by one sum over rows.
    """

    MOST = 200_000

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        # One column more than there are languages: 1 for words that hold a letter.
        self.weights = np.zeros((1024, len(self.model.languages) + 1))

    def _learn(self, words: set[str]) -> None:
        size = len(self.known) + len(words)
        if size > len(self.weights):
            self.weights = np.concatenate([self.weights, np.zeros((size, self.weights.shape[1]))])
        nothing = (0.0,) * self.weights.shape[1]
        found = [nothing if (weights := self.model.weigh(word)) is None else (*weights, 1.0) for word in words]
        if found:
            self.weights[len(self.known):size] = found
            self.known.update(zip(words, range(len(self.known), size)))

    def __call__(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        if len(self.known) > self.MOST:
            self._forget()
        names, scores = [], []
        for text in texts:
            words = _WORDS.findall((text or "").lower())
            self._learn({word for word in words if word not in self.known})
            rows = np.fromiter(map(self.known.__getitem__, words), np.intp, len(words))
            *total, letters = self.weights[rows].sum(axis=0)
            if not letters or not total:
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            best = int(np.argmax(total))
            names.append(self.model.languages[best])
            scores.append(float(1 / np.exp(np.array(total) - total[best]).sum()))
        return names, scores


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, ``lang_pred`` and ``score`` (probability among the learned languages) of every whole text.

    A text that is null or has no letter is ``und`` with score 0, as is every text if nothing was learned. Of equally
    likely languages the first by name is taken. Equal texts get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    judges: dict[int, _Judge] = {}

    def work(texts):
        if not judges:
            judges[0] = _Judge(shared.value)
        return judges[0](texts)

    return per_text(docs, [key], text, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())], work)


def held_out(key: Column) -> Column:
    """True for the third of documents that the model never learns from."""
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit(""))), F.lit(3)) == 1


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document."""
    docs = table(spark, base, "documents")
    found = identify(docs, train(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
