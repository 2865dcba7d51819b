"""Duplicate pairs within a natural key, counted without building the pairs.

A duplicate group of n rows has n(n-1)/2 pairs; a hot key would turn a
self-join into a quadratic blow-up, and gathering a hot key into one task
would not fit. Rows are therefore hash-partitioned on (key, chunk): a key
within the row budget of a task is one chunk; a hot key (found from a small
seeded sample) is cut by id into chunks of about that budget, so it spreads
over many tasks. The chunk number is a fixed function of the row, so every
branch of the plan sees the same chunks.

* Pairs inside one chunk: each task scans its rows in Arrow batches with
  ``mapInPandas``; the pairs (i, j), id_i < id_j, are split by the highest
  differing bit of their positions in the group (the levels of a merge
  sort). On each level the lower half of every block is sorted and each row
  of the upper half finds its partners with a binary search: O(m log^2 m)
  per chunk of m rows, memory one chunk plus one batch.
* Pairs across chunks (hot keys only): every row of an earlier chunk has a
  smaller id, so the id order is given and only times are compared. Chunk
  numbers are split by the same merge levels; per level and block, "how many
  left rows have t_i <= x" for every right row is a running count over one
  distributed sort (range-partitioned, so a hot block spans many tasks),
  combined across tasks by prefix sums over a small per-task summary.

Two uses:

* ``count_pair_classes``: how many pairs have t_j - t_i below each bound
  (race and retry windows of the root-cause report).
* ``closest_pairs``: the k pairs with the least t_j - t_i, where the lower-id
  row passes a filter; each task returns its own k best, and across chunks
  only the k latest left rows and k earliest right rows of each block can
  take part; the final top-k is taken over those few rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import top_per

# The scans run in Python workers; shipping this module by value means the
# executors need numpy and pandas, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _group_starts(pdf: pd.DataFrame, keys: Sequence[str]) -> np.ndarray:
    """Boolean array: row starts a new key group (rows sorted by key)."""
    n = len(pdf)
    start = np.zeros(n, dtype=bool)
    if n == 0:
        return start
    start[0] = True
    for k in keys:
        v = pdf[k].to_numpy()
        start[1:] |= v[1:] != v[:-1]
    return start


def _positions(start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group index, position within group and group size for every row."""
    gid = np.cumsum(start) - 1
    first = np.flatnonzero(start)
    pos = np.arange(len(start)) - first[gid]
    sizes = np.diff(np.append(first, len(start)))
    return gid, pos, sizes[gid]


def _levels(pos: np.ndarray, size: np.ndarray):
    """Yield (left mask, right mask, block id) per merge level.

    A pair (i, j), pos_i < pos_j, is seen exactly once: on the level of the
    highest bit where pos_i and pos_j differ, with i in the left half.
    """
    max_size = int(size.max()) if len(size) else 0
    level = 0
    while (1 << level) < max_size:
        half = (pos >> level) & 1
        block = pos >> (level + 1)
        yield half == 0, half == 1, block
        level += 1


def _dense(gid: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Dense integer id of each (group, block) pair; rows are sorted by group already."""
    change = np.ones(len(gid), dtype=bool)
    change[1:] = (gid[1:] != gid[:-1]) | (block[1:] != block[:-1])
    return np.cumsum(change) - 1


def _count_lt(gid, pos, size, t, bounds: Sequence[int]) -> list[int]:
    """For each bound c: #pairs (pos_i < pos_j, same group) with t_j - t_i < c."""
    counts = [0] * len(bounds)
    sorted_t = np.sort(t)
    rank_lt = np.searchsorted(sorted_t, t, side="left")  # values strictly below t_i
    width = len(t) + 1
    for left, right, block in _levels(pos, size):
        # Dense id per (group, block) segment, so that seg * width + rank fits in int64.
        seg = _dense(gid, block)
        lkeys = np.sort(seg[left] * width + rank_lt[left])
        seg_r = seg[right]
        hi = np.searchsorted(lkeys, seg_r * width + (width - 1), side="right")
        for b, c in enumerate(bounds):
            # t_i > t_j - c  <=>  rank_lt_i >= #values <= t_j - c
            thr = np.searchsorted(sorted_t, t[right] - c, side="right")
            lo = np.searchsorted(lkeys, seg_r * width + thr, side="left")
            counts[b] += int((hi - lo).sum())
    return counts


def _not_null(keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return cond


# Rows of one key that a task scans in memory at once; larger keys are cut into chunks.
MAX_CHUNK_ROWS = 2_000_000


def _hot_keys(rows: DataFrame, keys: Sequence[str], max_chunk_rows: int) -> DataFrame | None:
    """Keys estimated above ``max_chunk_rows`` rows, with a sampled id range and a chunk count.

    Estimated from a seeded sample holding about 100 rows per chunk-sized key
    (all rows when the budget is small), so each hot key has over 100 sampled
    rows and the collected list is short. Returns a small DataFrame (keys,
    ``_lo``, ``_hi``, ``_nchunks``) or None when no key is hot. The list is
    fixed once here, so every later use of the chunk numbers agrees.
    """
    fraction = min(1.0, 100.0 / max_chunk_rows)
    sampled = rows if fraction >= 1.0 else rows.sample(fraction=fraction, seed=17)
    est = F.count(F.lit(1)) / F.lit(fraction)
    hot = (sampled.groupBy(*keys).agg(est.alias("_est"), F.min("_id").alias("_lo"), F.max("_id").alias("_hi"))
           .filter(F.col("_est") > F.lit(max_chunk_rows))
           .select(*keys, "_lo", "_hi", F.ceil(F.col("_est") / F.lit(max_chunk_rows)).cast("long").alias("_nchunks")))
    found = hot.collect()
    if not found:
        return None
    return rows.sparkSession.createDataFrame(found, hot.schema)


def _chunked(df: DataFrame, keys: Sequence[str], id_col: str, ts_col: str, partitions: int | None,
             max_chunk_rows: int, *extra: Column) -> tuple[DataFrame, bool]:
    """Rows with non-NULL keys as (keys, _id, _t, extra, _chunk, _nchunks), partitioned by (keys, _chunk).

    A key within the budget is one chunk (``_chunk`` 0). A hot key is cut by
    id into ``_nchunks`` ranges of equal id width: ``_chunk`` grows with
    ``_id``, so a row of an earlier chunk always has the smaller id. Each task
    holds whole chunks, sorted by (keys, _chunk, _id). Without ``partitions``
    the task count is left to adaptive execution, which merges small ones.
    Also returns whether any key is hot.
    """
    rows = df.filter(_not_null(keys)).select(
        *keys, F.col(id_col).alias("_id"), F.unix_micros(F.col(ts_col).cast("timestamp")).alias("_t"), *extra)
    hot = _hot_keys(rows, keys, max_chunk_rows)
    if hot is None:
        tagged = rows.withColumn("_chunk", F.lit(0).cast("long")).withColumn("_nchunks", F.lit(1).cast("long"))
    else:
        width = (F.col("_hi") - F.col("_lo") + F.lit(1)).cast("double")
        raw = F.floor((F.col("_id") - F.col("_lo")).cast("double") / width * F.col("_nchunks"))
        chunk = F.least(F.greatest(raw, F.lit(0)), F.col("_nchunks") - 1).cast("long")
        tagged = (rows.join(F.broadcast(hot), list(keys), "left")
                  .withColumn("_chunk", F.when(F.col("_nchunks").isNull(), F.lit(0)).otherwise(chunk).cast("long"))
                  .withColumn("_nchunks", F.coalesce(F.col("_nchunks"), F.lit(1)).cast("long"))
                  .drop("_lo", "_hi"))
    spread = tagged.repartition(partitions, *keys, "_chunk") if partitions else tagged.repartition(*keys, "_chunk")
    return spread.sortWithinPartitions(*keys, "_chunk", "_id"), hot is not None


def _spanning(chunked: DataFrame) -> DataFrame:
    """Rows of hot keys, with chunk number ``_c`` and ``_levels`` = bits of the largest chunk number."""
    return (chunked.filter(F.col("_nchunks") > 1).withColumn("_c", F.col("_chunk"))
            .withColumn("_levels", F.length(F.bin(F.col("_nchunks") - 1))))


def _merge_levels(spanning: DataFrame, *cols: str) -> DataFrame:
    """One row per spanning row and merge level: ``_lv``, ``_blk`` (block of chunks) and ``_half`` (0 left, 1 right).

    A pair of chunks a < b is seen on exactly one level: the highest bit where
    a and b differ, with a in the left half of the block.
    """
    lv = spanning.select(*cols, "_c", F.explode(F.sequence(F.lit(0), F.col("_levels") - 1)).alias("_lv"))
    return lv.select(*cols, "_lv", F.expr("shiftright(_c, _lv + 1)").alias("_blk"),
                     F.expr("shiftright(_c, _lv) & 1").alias("_half"))


def _running_pieces(group: Sequence[str]):
    """``mapInPandas`` function: per task, batch and group piece, left rows, queries, and queries' left-before sums."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = TaskContext.get().partitionId()
        for seq, pdf in enumerate(batches):
            if len(pdf) == 0:
                continue
            start = _group_starts(pdf, group)
            first = np.flatnonzero(start)
            gid = np.cumsum(start) - 1
            is_left = (pdf["_kind"].to_numpy() == 0).astype(np.int64)
            is_query = 1 - is_left
            running = np.cumsum(is_left)
            before = np.concatenate(([0], running))[first]
            within = running - before[gid]
            out = pdf.iloc[first][list(group)].reset_index(drop=True)
            out["_pid"] = pid
            out["_seq"] = seq
            out["_l"] = np.add.reduceat(is_left, first)
            out["_q"] = np.add.reduceat(is_query, first)
            out["_s"] = np.add.reduceat(within * is_query, first)
            yield out

    return scan


def _cross_pair_classes(spanning: DataFrame, keys: Sequence[str], bounds_us: Sequence[int],
                        partitions: int | None) -> DataFrame:
    """Pairs in different chunks of one key: one row (pairs, lt_<c>...) like ``count_pair_classes``.

    Per level, block and bound c: left rows are points t_i, right rows are
    queries x = t_j - c. A pair has t_j - t_i >= c exactly when t_i <= x, the
    number of points sorted before the query (points first on ties). The
    sorted union is cut over tasks by range partitioning; each task reports
    per group piece its points, queries and within-piece counts, and prefix
    sums over the pieces in (task, batch) order complete the counts.
    """
    levels = _merge_levels(spanning, *keys, "_t")
    bound_array = F.array(*[F.lit(int(b)) for b in bounds_us])
    u = levels.select(*keys, "_lv", "_blk", "_half", "_t", F.posexplode(bound_array).alias("_b", "_bound"))
    group = [*keys, "_lv", "_blk", "_b"]
    u = u.select(*group, F.when(F.col("_half") == 0, F.col("_t")).otherwise(F.col("_t") - F.col("_bound"))
                 .alias("_v"), F.col("_half").alias("_kind"))
    spread = (u.repartitionByRange(partitions, *group, "_v", "_kind") if partitions
              else u.repartitionByRange(*group, "_v", "_kind"))
    ordered = spread.sortWithinPartitions(*group, "_v", "_kind")
    fields = {f.name: f.dataType.simpleString() for f in ordered.schema.fields}
    schema = ", ".join(f"{c} {fields[c]}" for c in group) + ", _pid int, _seq long, _l long, _q long, _s long"
    pieces = ordered.mapInPandas(_running_pieces(group), schema)
    earlier = Window.partitionBy(*group).orderBy("_pid", "_seq").rowsBetween(Window.unboundedPreceding, -1)
    per_group = (pieces.withColumn("_lb", F.coalesce(F.sum("_l").over(earlier), F.lit(0)))
                 .groupBy(*group).agg(F.sum(F.col("_s") + F.col("_q") * F.col("_lb")).alias("_dom"),
                                      (F.sum("_l") * F.sum("_q")).alias("_lr")))
    per_bound = per_group.groupBy("_b").agg(F.sum("_lr").alias("_lr"), F.sum("_dom").alias("_dom"))
    names = [f"lt_{c}" for c in bounds_us]
    return per_bound.agg(
        F.coalesce(F.sum(F.when(F.col("_b") == 0, F.col("_lr"))), F.lit(0)).cast("long").alias("pairs"),
        *[F.coalesce(F.sum(F.when(F.col("_b") == i, F.col("_lr") - F.col("_dom"))), F.lit(0)).cast("long")
          .alias(name) for i, name in enumerate(names)])


def count_pair_classes(df: DataFrame, keys: Sequence[str], id_col: str, ts_col: str,
                       bounds_us: Sequence[int], label: str | None = None,
                       partitions: int | None = None, max_chunk_rows: int = MAX_CHUNK_ROWS) -> DataFrame:
    """Pairs (i, j), id_i < id_j, with equal non-NULL keys, by t_j - t_i bounds.

    Returns one row with ``pairs`` (all pairs) and ``lt_<c>`` = pairs with
    t_j - t_i < c microseconds, for each c in ``bounds_us``. NULL keys never
    match, so rows with a NULL key are dropped first. ``partitions`` fixes the
    number of tasks (default: sized by adaptive execution).
    """
    chunked, any_hot = _chunked(df, keys, id_col, ts_col, partitions, max_chunk_rows)
    names = [f"lt_{c}" for c in bounds_us]
    group = [*keys, "_chunk"]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(len(bounds_us) + 1, dtype=np.int64)
        for pdf in _complete_groups(batches, group):
            if len(pdf) == 0:
                continue
            gid, pos, size = _positions(_group_starts(pdf, group))
            t = pdf["_t"].to_numpy(dtype=np.int64)
            sizes = np.bincount(gid)
            totals[0] += int((sizes * (sizes - 1) // 2).sum())
            for b, v in enumerate(_count_lt(gid, pos, size, t, bounds_us)):
                totals[b + 1] += v
        yield pd.DataFrame([totals], columns=["pairs", *names])

    schema = "pairs long, " + ", ".join(f"{n} long" for n in names)
    inside = chunked.mapInPandas(scan, schema)
    if any_hot:
        inside = inside.unionByName(_cross_pair_classes(_spanning(chunked), keys, bounds_us, partitions))
    out = inside.agg(F.sum("pairs").alias("pairs"), *[F.sum(n).alias(n) for n in names])
    if label is not None:
        out = out.withColumn("table_name", F.lit(label))
    return out


def _complete_groups(batches: Iterator[pd.DataFrame], keys: Sequence[str]) -> Iterator[pd.DataFrame]:
    """Re-cut sorted Arrow batches so that no key group spans two pieces."""
    pending = None
    for pdf in batches:
        if pending is not None and len(pending):
            pdf = pd.concat([pending, pdf], ignore_index=True)
        if len(pdf) == 0:
            continue
        start = _group_starts(pdf, keys)
        last = int(np.flatnonzero(start)[-1])
        if last > 0:
            yield pdf.iloc[:last].reset_index(drop=True)
        pending = pdf.iloc[last:].reset_index(drop=True)
    if pending is not None and len(pending):
        yield pending


def closest_pairs(df: DataFrame, keys: Sequence[str], id_col: str, ts_col: str, k: int,
                  first_from=None, partitions: int | None = None,
                  max_chunk_rows: int = MAX_CHUNK_ROWS) -> DataFrame:
    """The k pairs (i, j), id_i < id_j, equal non-NULL keys, with least t_j - t_i.

    ``first_from`` (a timestamp column expression) keeps only pairs whose
    lower-id row was created after it. Ties: smaller id1, then id2. Returns
    id1, id2, the key columns and ``micros_apart``.
    """
    eligible = F.lit(True) if first_from is None else (F.col(ts_col) > first_from)
    chunked, any_hot = _chunked(df, keys, id_col, ts_col, partitions, max_chunk_rows, eligible.alias("_ok"))
    key_fields = [f for f in chunked.schema.fields if f.name in keys]
    group = [*keys, "_chunk"]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = []
        for pdf in _complete_groups(batches, group):
            if len(pdf) < 2:
                continue
            cand = _closest_in(pdf, keys, k, group)
            if cand is not None and len(cand):
                best.append(cand)
                merged = pd.concat(best, ignore_index=True)
                best = [merged.sort_values(["_d", "id1", "id2"]).head(k)]
        if best:
            yield best[0][["id1", "id2", *keys, "_d"]]

    schema = ("id1 long, id2 long, "
              + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in key_fields)
              + ", _d long")
    inside = chunked.mapInPandas(scan, schema)
    if not any_hot:
        return (inside.orderBy(F.col("_d"), F.col("id1"), F.col("id2")).limit(k)
                .withColumnRenamed("_d", "micros_apart"))
    # Across chunks the lower id is in the earlier chunk; per level and block the
    # k least differences pair the k latest eligible left rows with the k
    # earliest right rows (ties by id), so k*k candidates per block suffice.
    levels = _merge_levels(_spanning(chunked), *keys, "_id", "_t", "_ok")
    group = [*keys, "_lv", "_blk"]
    left = top_per(levels.filter((F.col("_half") == 0) & F.col("_ok")), group,
                   [F.col("_t").desc(), F.col("_id").asc()], k)
    right = top_per(levels.filter(F.col("_half") == 1), group, [F.col("_t").asc(), F.col("_id").asc()], k)
    across = (left.select(*group, F.col("_id").alias("id1"), F.col("_t").alias("_t1"))
              .join(right.select(*group, F.col("_id").alias("id2"), F.col("_t").alias("_t2")), group)
              .select("id1", "id2", *keys, (F.col("_t2") - F.col("_t1")).alias("_d")))
    return (inside.unionByName(across).orderBy(F.col("_d"), F.col("id1"), F.col("id2")).limit(k)
            .withColumnRenamed("_d", "micros_apart"))


def _closest_in(pdf: pd.DataFrame, keys: Sequence[str], k: int,
                group: Sequence[str]) -> pd.DataFrame | None:
    gid, pos, size = _positions(_group_starts(pdf, group))
    t = pdf["_t"].to_numpy(dtype=np.int64)
    ok = pdf["_ok"].to_numpy(dtype=bool)
    ids = pdf["_id"].to_numpy(dtype=np.int64)
    n = len(t)
    width = n + 1
    sorted_t = np.sort(t)
    rank_lt = np.searchsorted(sorted_t, t, side="left")
    out_i, out_j = [], []
    for left, right, block in _levels(pos, size):
        seg = _dense(gid, block)
        lidx = np.flatnonzero(left & ok)
        if len(lidx) == 0:
            continue
        # Order the lower halves by (segment, time, larger position first) so that the
        # last entries of a segment are the latest rows, smaller id first among equal times.
        order = np.lexsort((-pos[lidx], rank_lt[lidx], seg[lidx]))
        lsorted = lidx[order]
        lseg = seg[lsorted]
        ridx = np.flatnonzero(right)
        hi = np.searchsorted(lseg, seg[ridx], side="right")
        lo = np.searchsorted(lseg, seg[ridx], side="left")
        take = np.minimum(hi - lo, k)
        for step in range(1, k + 1):
            has = take >= step
            if not has.any():
                break
            out_i.append(lsorted[hi[has] - step])
            out_j.append(ridx[has])
    if not out_i:
        return None
    ii = np.concatenate(out_i)
    jj = np.concatenate(out_j)
    cand = pd.DataFrame({"id1": ids[ii], "id2": ids[jj], "_d": t[jj] - t[ii]})
    for key in keys:
        cand[key] = pdf[key].to_numpy()[jj]
    return cand.sort_values(["_d", "id1", "id2"]).head(k)
