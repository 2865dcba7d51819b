"""Collocations against counts of every phrase, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fleetlens.llm import phrases
from fleetlens.llm.phrases import collocations

LOWER = {i: i + 32 for i in range(65, 91)}


def reference(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            said = [w for w in re.split("[\x20\x09]+", piece) if w]
            words[lang] += len(said)
            for size in range(1, 6):
                counts[lang].update(tuple(said[i:i + size]) for i in range(len(said) - size + 1))
    out = []
    for lang, count in counts.items():
        frequent = {p: n for p, n in count.items() if len(p) > 1 and n >= least}
        longer = Counter()
        for phrase, n in frequent.items():
            for inner in {phrase[i:j] for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1)} - {phrase}:
                longer[inner] = max(longer[inner], n)
        found = []
        for phrase, n in frequent.items():
            score, cut = min((1000 * n * words[lang] // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
            if longer[phrase] < n:
                found.append((-score, -n, " ".join(phrase).encode(), count[phrase[:cut]], count[phrase[cut:]]))
        out += [(lang, i, p.decode(), -n, left, right, words[lang], -score) for i, (score, n, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("least, top, shard", [(3, 10_000, 4_000_000), (12, 40, 500), (1, 25, 60)])
def test_equals_all_counts(spark, monkeypatch, least, top, shard):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard)
    rng = random.Random(4)
    words = ["The", "of", "a", "é", "ß\x0b", "x\x00", "\x01", "new", "York", "city,", "town.", "日本", "i̇", "\u00a0", "a!b"]
    text = lambda n: "".join(rng.choice(words) + rng.choice((" ", " ", "\t ", "\n")) for _ in range(n))
    rows = [(rng.choice(("en", "en", "fr", None, "")), text(rng.randrange(40))) for _ in range(150)]
    rows += [("en", "New York City never sleeps")] * 30 + [("en", None), (None, None), ("de", ""), ("de", " .,\t"), ("fr", text(20_000))]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, word string, n int").repartition(5)
    assert sorted(map(tuple, collocations(docs, least, top).collect())) == reference(rows, least, top)


def test_rare_phrases_are_ruled_out_before_they_are_counted(spark, monkeypatch):
    """However many shards there are, and though every word is frequent."""
    monkeypatch.setattr(phrases, "SHARD_WORDS", 500)
    rng, asked = random.Random(5), []
    texts = [" ".join(["new york city", *(f"w{rng.randrange(200)}" for _ in range(300))]) for _ in range(120)]
    counted = phrases._counted
    monkeypatch.setattr(phrases, "_counted", lambda sequences, places, least: asked.append(counted(sequences, places, 1)) or counted(sequences, places, least))
    found = collocations(spark.createDataFrame([("en", t) for t in texts], "lang string, text string"), 100).collect()
    assert [(r.phrase, r.a) for r in found] == [("new york city", 120)]
    assert asked[0].count() < 20 and asked[1].count() == 3


def test_counts_to_sum_do_not_grow_with_the_number_of_partitions(spark, monkeypatch):
    frames = type(spark.range(1))
    made, work = [], frames.mapInArrow

    def watched(frame, task, schema, *more):
        out = work(frame, task, schema, *more)
        made.extend([out] if "key binary" in str(schema) else [])
        return out

    monkeypatch.setattr(frames, "mapInArrow", watched)
    words = np.arange(1, 11, dtype=np.uint64)
    rows = [("en", 10, pa.compress(words, "zstd", asbytes=True))] * 400
    sequences = spark.createDataFrame(rows, "lang string, size long, sequence binary").repartition(100)
    found = phrases._counted(sequences, lambda sequence: [(1, np.flatnonzero(sequence), sequence[sequence > 0])], 400)
    assert [r.n for r in found.collect()] == [400] * 10
    assert made[0].count() <= 10 * spark.sparkContext.defaultParallelism


def test_long_texts_come_in_small_batches(spark, monkeypatch):
    def sizes(batches):
        return (pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"]) for batch in batches)

    seen, work = [], phrases.frequent_phrases
    monkeypatch.setattr(phrases, "frequent_phrases", lambda texts, least: seen.extend(texts.mapInArrow(sizes, "size long").collect()) or work(texts, least))
    docs = spark.range(0, 3000, 1, 1).selectExpr("'en' as lang", "repeat('new york ', 300) as text")
    assert [(r.phrase, r.a) for r in collocations(docs, top=1).collect()] == [("new york", 900_000)]
    assert sum(r.size for r in seen) > 8_000_000 and max(r.size for r in seen) < 2_000_000


def test_nothing_frequent(spark):
    docs = spark.createDataFrame([("en", "one two three")], "lang string, text string")
    assert collocations(docs).count() == 0 and collocations(docs.limit(0), least=1).count() == 0


def test_score_beyond_64_bits(spark):
    n, total, left, right = 9_000_000_000, 8_000_000_000_000, 9_000_000_007, 9_000_000_011
    row = spark.createDataFrame([(n, total, left, right)], "n long, total long, l long, r long").selectExpr(f"{phrases.SCORE} as score").first()
    assert row.score == 1000 * n * total // (left * right)
