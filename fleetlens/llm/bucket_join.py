"""Links between items that share buckets, each link counted once, and the classes that links join.

What lands in the same bucket is compared by brute force in one task; a bucket
of more than BUCKET_ROWS items is compared block against block. Neither pairs
nor links leave the task: each item gets its number of links and the smallest
item it is joined to there.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.common import named, per_group, stored
from fleetlens.llm.components import connected_components

BUCKET_ROWS = 1000


def without_repeats(rows: DataFrame) -> DataFrame:
    """Of buckets (``node``, ``key``) with the same members only one, with its ``size``; buckets of one item go."""
    groups = rows.groupBy("node").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("key")).alias("members"))
    groups = groups.where("size > 1").groupBy("size", "members").agg(F.min("node").alias("node")).drop("members")
    return stored(rows.join(groups, "node"))


def memberships(rows: DataFrame, found: DataFrame) -> DataFrame:
    """For each item that shares a bucket, its ``copies`` and all its ``nodes``."""
    return stored(rows.groupBy("key").agg(F.sort_array(F.collect_set("node")).alias("nodes")).join(found.select("key", "copies"), "key"))


def _link_bucket(bucket: pa.Table, compare: Callable[[pa.Table], np.ndarray]) -> pa.Table:
    """Links of each member that no earlier bucket has counted, and the smallest key it is joined to here."""
    keys = bucket.column("key").to_numpy()
    linked = compare(bucket)
    np.fill_diagonal(linked, False)
    side = bucket.column("side").to_numpy()
    if bucket.column("crossed")[0].as_py():
        linked &= side[:, None] != side[None, :]
    # Two items may meet in several buckets; the smallest bucket they share counts the link.
    here, counted, others = bucket.column("node")[0].as_py(), linked.copy(), {}
    for i, nodes in enumerate(bucket.column("nodes").to_pylist()):
        for node in nodes:
            if node < here:
                others.setdefault(node, []).append(i)
    for members in others.values():
        if len(members) > 1:
            counted[np.ix_(members, members)] = False
    links = counted @ bucket.column("copies").to_numpy().astype(np.float64)
    low = keys.copy()
    while True:
        new = np.minimum(low, np.array([low[row].min(initial=k) for row, k in zip(linked, low, strict=True)]))
        if (new == low).all():
            break
        low = new
    return pa.table({"key": keys, "links": links.astype(np.int64), "low": low})


def links_in(rows: DataFrame, items: DataFrame, compare: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Columns ``key``, ``links`` and ``low`` from every bucket.

    ``items`` has what ``compare`` needs beside ``key``, ``copies`` and ``nodes``; ``compare`` returns for a bucket
    which of its items are linked, as a square array.
    """
    blocks = F.ceil(F.col("size") / BUCKET_ROWS).cast("int")
    placed = rows.withColumn("blocks", blocks).withColumn("side", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumn("bucket", F.xxhash64("node", F.least("side", "other"), F.greatest("side", "other")))
    placed = placed.withColumn("crossed", F.col("side") != F.col("other"))
    schema = T.StructType([T.StructField(n, T.LongType()) for n in ("key", "links", "low")])
    return stored(per_group(placed.select("key", "node", "side", "crossed", "bucket").join(items, "key"), "bucket", schema,
                     lambda bucket: [_link_bucket(bucket, compare)]))


def classes_of(found: DataFrame, links: DataFrame) -> DataFrame:
    """For each ``key`` of ``found``: ``copies``, ``links``, and the ``class_key`` and smallest ``class_id`` that links lead to."""
    joined = connected_components(links.select(F.col("key").alias("a"), F.col("low").alias("b")))
    near = links.groupBy("key").agg(F.sum("links").alias("links"))
    classes = found.select("key", "copies", "first_id").join(near, "key", "left").join(
        joined.select(F.col("id").alias("key"), "component"), "key", "left").select(
        "key", "copies", "first_id", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "key").alias("class_key"))
    first = classes.groupBy("class_key").agg(F.min("first_id").alias("class_id"))
    return classes.drop("first_id").join(first, "class_key")


def with_classes(rows: DataFrame, item: str, classes: DataFrame, key: str, keep: Sequence[str] = ()) -> DataFrame:
    """The columns ``key`` and ``keep`` of every row with ``class_id``, ``n_links``, ``copies`` and ``class_key``.

    ``item`` is the column that ``classes`` calls key. Where it is null the row links with nothing and is its own class.
    """
    out = rows.join(classes, rows[item] == classes["key"], "left")
    return out.select(named(rows, key), *(named(rows, c) for c in keep),
                      F.when(rows[item].isNull(), named(rows, key)).otherwise(F.col("class_id")).alias("class_id"),
                      F.coalesce(F.col("copies") - 1 + F.col("links"), F.lit(0)).cast("long").alias("n_links"),
                      F.coalesce("copies", F.lit(1)).cast("long").alias("copies"), F.col("class_key"))
