"""Similarity join of texts on their sets of word n-grams, by chosen paths.

The texts are split again and again on a shared token that a random function
samples from each set (its minimum under a random order), so two texts follow
the same path with the probability of their similarity at every split. Small
buckets are compared by brute force, exactly, and independent runs are repeated
until a pair at the threshold is met with the wanted probability. Buckets that
stay large are split further along two paths each; what is similar throughout
and can't be split is compared in blocks, so no case is dropped.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.bucket_join import BUCKET_ROWS, classes_of, links_in, memberships, with_classes, without_repeats
from fleetlens.llm.common import BitField, named, per_text, stored, table
from fleetlens.llm.words import batches, mix, ngrams, words_of

SPLITS = 3
SPARE = 16
# How many times more a large bucket is split.
FURTHER = 2


def _shingles(texts: list[str | None], words: int):
    """Per text: a digest of its word sequence (None without words), and its n-gram hashes.

    A text of fewer words is one n-gram as a whole.
    """
    for start, end in batches([len(t or "") for t in texts]):
        found = words_of(texts[start:end])
        grams = ngrams(found.hashes, words)
        for i in range(end - start):
            first, last = found.first[i], found.first[i + 1]
            own = found.hashes[first:last]
            if not len(own):
                yield None, own
                continue
            digest = mix(np.add.reduce(own * mix(np.arange(1, len(own) + 1, dtype=np.uint64)), keepdims=True))
            yield int(digest.view(np.int64)[0]), grams[first:last - words + 1] if len(own) >= words else digest


def _sketches(texts: list[str | None], words: int, runs: int):
    """Digest, one path of SPLITS sampled tokens for each run, and SPARE further sampled tokens, of each text."""
    orders = mix(np.arange(1, runs * SPLITS + SPARE + 1, dtype=np.uint64)) | np.uint64(1)
    keys, paths, spares = [], [], []
    for key, grams in _shingles(texts, words):
        keys.append(key)
        if key is None:
            paths.append(None)
            spares.append(None)
            continue
        low = np.array([(grams * order).min() for order in orders])
        path = np.arange(runs, dtype=np.uint64)
        for split in range(SPLITS):
            path = mix(path + low[split * runs:(split + 1) * runs])
        paths.append(path.view(np.int64))
        spares.append(low[runs * SPLITS:].view(np.int64))
    return keys, paths, spares


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every two sets."""
    out = np.zeros((len(sets), len(sets)), dtype=np.float32)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    useful = count > 1  # an element of one set alone is common to no two
    place = np.cumsum(useful) - 1
    row, column = row[useful[column]], place[column[useful[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 4096
    for start in range(0, int(useful.sum()), width):
        lo, hi = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), dtype=np.float32)
        part[row[lo:hi], column[lo:hi] - start] = 1
        out += part @ part.T
    return out


def _similar(bucket: pa.Table, threshold: float) -> np.ndarray:
    sets = [np.unique(np.frombuffer(s, dtype=np.uint64)) for s in bucket.column("grams").to_pylist()]
    sizes = np.array([len(s) for s in sets])
    common = _shared(sets)
    return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6


def _missed(threshold: float, runs: int) -> float:
    """Chance that two texts of similarity ``threshold`` share no bucket, if all their buckets are split FURTHER times more.

    Further splits draw from the same SPARE tokens, so the chance is summed over how many of these the texts share.
    """
    missed = 0.0
    for shared in range(SPARE + 1):
        met = 1.0
        for _ in range(FURTHER):
            met = 1 - (1 - shared / SPARE * met) ** 2
        likely = math.comb(SPARE, shared) * threshold ** shared * (1 - threshold) ** (SPARE - shared)
        missed += likely * (1 - threshold ** SPLITS * met) ** runs
    return missed


def runs_for(threshold: float, recall: float) -> int:
    """Number of runs that finds a pair at ``threshold`` with probability ``recall``, in buckets of any size."""
    runs = math.ceil(math.log(1 - recall) / math.log(1 - threshold ** SPLITS))
    while _missed(threshold, runs) > 1 - recall:
        runs += 1
    return runs


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, threshold: float = 0.8,
                    recall: float = 0.999, keep: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``docs``: its key, ``class_id``, ``n_links``, ``copies`` and ``class_key``.

    Two texts are linked if the Jaccard similarity of their sets of ``words``-word n-grams is at least ``threshold``;
    a text of fewer words is one n-gram. ``n_links`` counts the other rows linked directly, ``copies`` the rows with
    the same words, this one included. ``class_id`` is the smallest key reachable by links. Texts with the same words are handled
    as one with a count, never pair by pair. A text that is null or has no word links with nothing: its class is its
    own key and ``class_key`` is null. Rows with a null or repeated key are rows like others.
    """
    runs = runs_for(threshold, recall)
    longs = T.ArrayType(T.LongType())
    sketches = stored(per_text(docs, [key, *keep], text, [T.StructField("_key", T.LongType()), T.StructField("_paths", longs),
                                                          T.StructField("_spare", longs)], lambda t: _sketches(t, words, runs)))
    found = sketches.where("_key is not null").groupBy(F.col("_key").alias("key")).agg(
        F.count("*").alias("copies"), F.min(named(sketches, key)).alias("first_id"),
        F.first("_paths").alias("paths"), F.first("_spare").alias("spare"))
    found = stored(found)
    rows = without_repeats(_buckets(found))
    involved = memberships(rows, found)
    links = links_in(rows, _grams(docs, key, text, words, involved).join(involved, "key"), lambda bucket: _similar(bucket, threshold))
    return with_classes(sketches.drop("_paths", "_spare"), "_key", classes_of(found, links), key, keep)


def _grams(docs: DataFrame, key: str, text: str, words: int, involved: DataFrame) -> DataFrame:
    """The n-gram hashes of each text that shares a bucket, once for each key; other texts aren't sent anywhere."""
    field = BitField(involved, "key")

    def work(texts):
        keys, grams = [], []
        for found, own in _shingles(texts, words):
            wanted = found is not None and field.may_hold(np.array([found])).all()
            keys.append(found if wanted else None)
            grams.append(own.tobytes() if wanted else None)
        return keys, grams

    made = per_text(docs, [], text, [T.StructField("key", T.LongType()), T.StructField("grams", T.BinaryType())], work)
    return made.where("key is not null").groupBy("key").agg(F.first("grams").alias("grams"))


def _buckets(found: DataFrame, further: int = FURTHER) -> DataFrame:
    """Columns ``node`` and ``key``: the texts of each bucket, after splitting large buckets up to ``further`` times more."""
    rows = stored(found.select("key", F.explode("paths").alias("node")))
    done = None
    for _ in range(further):
        sizes = rows.groupBy("node").count().where(F.col("count") > BUCKET_ROWS).select("node")
        large = rows.join(sizes, "node", "left_semi")
        if large.isEmpty():
            break
        small = rows.join(sizes, "node", "left_anti")
        done = small if done is None else done.union(small)
        token = lambda way: F.get(F.col("spare"), F.pmod(F.xxhash64("node", F.lit(way)), F.lit(SPARE)).cast("int"))
        rows = stored(large.join(found.select("key", "spare"), "key").select("key", F.explode(F.array(
            *(F.xxhash64("node", F.lit(way), token(way)) for way in (1, 2)))).alias("node")))
    return rows.select("node", "key") if done is None else done.select("node", "key").union(rows.select("node", "key"))


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Class and number of links of every document: five-word n-grams, similarity 0.8 or more."""
    return near_duplicates(table(spark, base, "documents"))
