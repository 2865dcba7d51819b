"""Near-duplicate vectors by binary codes of randomly rotated coordinates.

After a random rotation a vector is close to the signs of its coordinates, up to
a factor that is stored with them. The signs and that factor give an unbiased
estimate of an inner product with a known error bound, so exact products are
worked out only for pairs that may reach the threshold. The same signs, a few at
a time, say which vectors are compared at all: similar ones agree on most.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.bucket_join import classes_of, links_in, memberships, with_classes, without_repeats
from fleetlens.llm.common import named, stored, table
from fleetlens.llm.words import mix

ERROR_BOUND = 4.0  # in standard deviations of the estimate


def rotation(size: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same for a seed everywhere."""
    return np.linalg.qr(np.random.default_rng([size, seed]).standard_normal((size, size)))[0]


def usable(vector: np.ndarray | None) -> np.ndarray | None:
    """The vector at length 1, or None if it is null, empty, zero or holds nulls or non-finite numbers."""
    if vector is None:
        return None
    values = np.array([np.nan if v is None else v for v in vector], np.float64)
    if not len(values) or not np.isfinite(values).all() or not values.any():
        return None
    values = values / np.abs(values).max()
    return values / np.sqrt(values @ values)


def code(vectors: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Signs of the rotated unit vectors (as -1 and 1) and the factor by which they fall short of the vectors."""
    turned = vectors @ rotation(vectors.shape[1], seed)
    return np.where(turned >= 0, 1.0, -1.0), np.abs(turned).sum(axis=1) / math.sqrt(vectors.shape[1])


def estimate(signs: np.ndarray, factors: np.ndarray, vectors: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Unbiased inner products of coded vectors (rows) with plain ones (columns), and the error bound of each row."""
    size = vectors.shape[1]
    products = signs @ (vectors @ rotation(size, seed)).T / math.sqrt(size)
    return products / factors[:, None], ERROR_BOUND * np.sqrt(np.maximum(1 - factors ** 2, 0) / np.maximum(size - 1, 1)) / factors


def _linked(bucket: pa.Table, threshold: float) -> np.ndarray:
    """Which vectors of a bucket have a cosine of ``threshold`` or more, in double precision."""
    vectors = [np.frombuffer(v) for v in bucket.column("unit").to_pylist()]
    out = np.zeros((len(vectors), len(vectors)), bool)
    for size in {len(v) for v in vectors}:  # vectors of different lengths aren't comparable
        members = np.array([i for i, v in enumerate(vectors) if len(v) == size])
        unit = np.stack([vectors[i] for i in members])
        guess, error = estimate(*code(unit), unit)
        maybe = guess + error[:, None] >= threshold
        left, right = np.nonzero(np.triu(maybe | maybe.T, 1))
        for start in range(0, len(left), 100_000):
            a, b = left[start:start + 100_000], right[start:start + 100_000]
            near = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
            out[members[a[near]], members[b[near]]] = out[members[b[near]], members[a[near]]] = True
    return out


def _nodes(units: list[np.ndarray | None], bits: int, bands: int) -> list[np.ndarray | None]:
    """One bucket for each band: ``bits`` signs of coordinates under rotations of their own."""
    out: list[np.ndarray | None] = [None] * len(units)
    for size in {len(u) for u in units if u is not None}:
        members = [i for i, u in enumerate(units) if u is not None and len(u) == size]
        vectors = np.stack([units[i] for i in members])
        turns = math.ceil(bits * bands / size)
        signs = np.concatenate([vectors @ rotation(size, 1 + turn) >= 0 for turn in range(turns)], axis=1)[:, :bits * bands]
        packed = signs.reshape(len(members), bands, bits) @ (np.uint64(1) << np.arange(bits, dtype=np.uint64))
        nodes = mix(mix(packed + np.uint64(size)) + np.arange(bands, dtype=np.uint64)).view(np.int64)
        for i, row in zip(members, nodes, strict=True):
            out[i] = row
    return out


def near_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.9, recall: float = 0.98) -> DataFrame:
    """One row per row: its key, ``class_id``, ``n_links``, ``copies`` and ``class_key``.

    Two vectors are linked if their cosine is at least ``threshold``. A pair just at the threshold is met with
    probability ``recall``, closer ones almost surely. Equal vectors are handled as one with a count. A vector that is
    null, empty, zero or holds a null or non-finite number links with nothing, as do vectors of different lengths.
    """
    agree = 1 - math.acos(threshold) / math.pi
    # More signs as rows grow, so that vectors without a neighbour mostly stay alone in their buckets.
    bits = min(60, max(8, math.ceil(math.log2(rows.count() + 2))))
    bands = math.ceil(math.log(1 - recall) / math.log(1 - agree ** bits))
    plain = rows.select(named(rows, key).alias("id"), named(rows, vector).cast("array<double>").alias("vector"))
    schema = T.StructType([plain.schema["id"], T.StructField("key", T.LongType()), T.StructField("unit", T.BinaryType()),
                           T.StructField("paths", T.ArrayType(T.LongType()))])

    def work(batches):
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            units = [usable(v) for v in batch.column("vector").to_pylist()]
            keys = [None if u is None else int(np.bitwise_xor.reduce(mix(u.view(np.uint64) + mix(np.arange(1, len(u) + 1, dtype=np.uint64)))).view(np.int64)) for u in units]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(keys, pa.int64()), pa.array([None if u is None else u.tobytes() for u in units], pa.binary()),
                pa.array(_nodes(units, bits, bands), pa.list_(pa.int64()))], names=schema.names)

    coded = stored(plain.mapInArrow(work, schema))
    found = stored(coded.where("key is not null").groupBy("key").agg(
        F.count("*").alias("copies"), F.min("id").alias("first_id"), F.first("unit").alias("unit"), F.first("paths").alias("paths")))
    buckets = without_repeats(found.select(F.explode("paths").alias("node"), "key"))
    items = memberships(buckets, found).join(found.select("key", "unit"), "key")
    links = links_in(buckets, items, lambda bucket: _linked(bucket, threshold))
    return with_classes(coded.select("id", "key").withColumnRenamed("key", "_key"), "_key", classes_of(found, links), "id").withColumnRenamed("id", key)


def embedding_links(spark: SparkSession, base: str) -> DataFrame:
    """Links and component of every vector of the table ``embeddings``."""
    found = near_vectors(table(spark, base, "embeddings"))
    return found.select("vec_id", "n_links", F.col("class_id").alias("component_id"), F.col("vec_id").eqNullSafe(F.col("class_id")).alias("kept"))
