"""Benchmark passages in documents, found by winnowed fingerprints.

Of every ``window`` consecutive hashes of GRAM-word runs only the smallest is
kept, on both sides. So any shared run of ``window`` words has a fingerprint
that both texts keep: nothing that long is missed, while a fraction of the
hashes is compared. Each match is then extended word by word to the longest
common run, which also drops chance matches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.common import BitField, named, per_text, stored, table
from fleetlens.llm.words import batches, ngrams, words_of

GRAM = 5
_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def winnowed(hashes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the kept GRAM-word runs of texts that lie one after another from ``first`` on."""
    grams = ngrams(hashes, GRAM)
    for back in range(1, GRAM):  # runs over the end of a text
        ends = first[1:] - back
        grams[ends[(ends >= 0) & (ends < len(grams))]] = _LAST
    width = window - GRAM + 1
    if len(grams) < width:
        return np.zeros(0, np.int64), grams[:0]
    low = _sliding_min(grams, width)
    edge = np.zeros(width - 1, np.uint64)
    highest = _LAST - _sliding_min(_LAST - np.concatenate([edge, low, edge]), width)
    kept = np.flatnonzero((grams == highest) & (grams != _LAST))
    return kept, grams[kept]


def _item_prints(texts: list[str | None], window: int):
    """Fingerprints of each item; an item of fewer words than the window is one run of its own length."""
    for text in texts:
        found = words_of([text])
        n = len(found.hashes)
        prints = ngrams(found.hashes, n) if 0 < n < window else winnowed(found.hashes, found.first, window)[1]
        yield n, np.unique(prints).view(np.int64)


def _suspects(texts: list[str | None], window: int, lengths: list[int], present: BitField):
    """Number of words, and the fingerprints that may be an item's, of each text."""
    counts, prints = [], []
    for start, end in batches([len(t or "") for t in texts]):
        found = words_of(texts[start:end])
        places, hashes = winnowed(found.hashes, found.first, window)
        for n in lengths:
            runs = ngrams(found.hashes, n)
            whole = np.searchsorted(found.first, np.arange(len(runs)), "right") == np.searchsorted(found.first, np.arange(n - 1, len(runs) + n - 1), "right")
            places, hashes = np.concatenate([places, np.flatnonzero(whole)]), np.concatenate([hashes, runs[whole]])
        maybe = present.may_hold(hashes)
        places, hashes = places[maybe], hashes[maybe].view(np.int64)
        order = np.argsort(places, kind="stable")
        cuts = np.searchsorted(places[order], found.first)
        counts += np.diff(found.first).tolist()
        prints += [np.unique(hashes[order[a:b]]) if b > a else None for a, b in zip(cuts, cuts[1:])]
    return counts, prints


def common_runs(document: np.ndarray, item: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Longest common runs of at least ``window`` words, or of the whole item if that is shorter, as document word ranges.

    Starts from shared short runs and extends each along its diagonal.
    """
    least = min(window, len(item))
    size = min(GRAM, least)
    if not least or len(document) < least:
        return []
    ours, theirs = ngrams(document, size), ngrams(item, size)
    order = np.argsort(theirs, kind="stable")
    low, high = (np.searchsorted(theirs[order], ours, side) for side in ("left", "right"))
    at = np.repeat(np.arange(len(ours)), high - low)
    if not len(at):
        return []
    nth = np.arange(len(at)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
    diagonal = order[low[at] + nth] - at
    order = np.lexsort((at, diagonal))
    at, diagonal = at[order], diagonal[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(diagonal) != 0)]))
    lengths = np.diff(np.append(new, len(at))) + size - 1
    return [(int(at[s]), int(at[s] + n)) for s, n in zip(new, lengths, strict=True) if n >= least]


def _judge(words: np.ndarray, items: list[tuple[str, np.ndarray]], window: int) -> tuple[int, list[str]]:
    hit, found = np.zeros(len(words), bool), set()
    for name, item in items:
        for start, end in common_runs(words, item, window):
            hit[start:end] = True
            found.add(name)
    return int(hit.sum()), sorted(found)


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                  item_text: str = "text", window: int = 13) -> DataFrame:
    """One row per row of ``docs``: its key, ``text_hash`` (xxhash64 of the text), ``n_words``, ``n_hit`` and ``items``
    (sorted item keys as text).

    A document word is hit if it lies in a run of ``window`` words that an item has too, or in a whole item of fewer
    words. Null texts and texts without words have no hits, and such items match nothing; rows with a null item key
    count for hits but aren't listed. Rows of ``docs`` with equal key and text get equal results.
    """
    prints = per_text(items, [item_key], item_text, [T.StructField("words", T.LongType()), T.StructField("prints", T.ArrayType(T.LongType()))],
                      lambda texts: zip(*_item_prints(texts, window), strict=True) if texts else [[], []])
    prints = stored(prints.select(named(prints, item_key).cast("string").alias("item"), "words", F.explode("prints").alias("print")))
    # What documents are first held against is a bit field of a fixed size, however many items there are.
    present = BitField(prints, "print")
    lengths = [r.words for r in prints.where(F.col("words") < window).select("words").distinct().collect()]
    docs = docs.select(named(docs, key).alias("_id"), named(docs, text).cast("string").alias("_text")).withColumn("text_hash", F.xxhash64("_text"))
    counted = stored(per_text(docs, ["_id", "text_hash"], "_text", [T.StructField("n_words", T.LongType()), T.StructField("prints", T.ArrayType(T.LongType()))],
                              lambda texts: _suspects(texts, window, lengths, present)))
    pairs = counted.where("prints is not null").select("_id", "text_hash", F.explode("prints").alias("print")).join(
        prints.select("item", "print"), "print").select("_id", "text_hash", "item").distinct()
    suspects = pairs.select("_id", "text_hash").distinct()
    return _extended(counted, pairs, suspects, docs, items, item_key, item_text, window).withColumnRenamed("_id", key)


def _extended(counted, pairs, suspects, docs, items, item_key, item_text, window):
    texts = items.select(named(items, item_key).cast("string").alias("item"), named(items, item_text).cast("string").alias("item_text"))
    passages = pairs.join(texts, pairs["item"].eqNullSafe(texts["item"])).groupBy("_id", "text_hash").agg(
        F.collect_list(F.struct(texts["item"], "item_text")).alias("passages"))
    bodies = docs.join(suspects, docs["_id"].eqNullSafe(suspects["_id"]) & (docs["text_hash"] == suspects["text_hash"]), "left_semi")
    bodies = bodies.dropDuplicates(["_id", "text_hash"])
    both = bodies.join(passages, bodies["_id"].eqNullSafe(passages["_id"]) & (bodies["text_hash"] == passages["text_hash"])).select(
        bodies["_id"], bodies["text_hash"], "_text", "passages")
    schema = T.StructType([both.schema["_id"], both.schema["text_hash"], T.StructField("n_hit", T.LongType()),
                           T.StructField("items", T.ArrayType(T.StringType()))])

    def extend(parts):
        for part in parts:
            hits, names = [], []
            for text, passages in zip(part.column("_text").to_pylist(), part.column("passages").to_pylist(), strict=True):
                hit, found = _judge(words_of([text]).hashes, [(p["item"] or "", words_of([p["item_text"]]).hashes) for p in passages], window)
                hits.append(hit)
                names.append([n for n in found if n])
            yield pa.RecordBatch.from_arrays([part.column("_id"), part.column("text_hash"), pa.array(hits, pa.int64()), pa.array(names, pa.list_(pa.string()))],
                                             names=schema.names)

    judged = both.mapInArrow(extend, schema)
    return counted.join(judged, counted["_id"].eqNullSafe(judged["_id"]) & (counted["text_hash"] == judged["text_hash"]), "left").select(
        counted["_id"], counted["text_hash"], "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def is_contaminated(n_hit, n_words):
    """The rule on which documents are dropped: hits make up a twentieth of the words or more."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark passages of 13 or more words in every document."""
    found = contamination(table(spark, base, "documents"), table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))
