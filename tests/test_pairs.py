"""Pair counting and closest pairs against all pairs formed by brute force.

The rows are made up for the test: one hot key large enough to span several
range partitions, many small keys, NULL keys, equal times, and creation times
that run against the id order (negative differences).
"""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.pairs import closest_pairs, count_pair_classes

START = dt.datetime(2026, 10, 1)
BOUNDS = [1_000_000, 60_000_000]


def _rows(seed: int, hot: int):
    rnd = random.Random(seed)
    rows, next_id = [], 1
    keys = [("hot", "member")] * hot
    for i in range(120):
        keys += [(f"k{i}", rnd.choice(["group", "member"]))] * rnd.randint(1, 5)
    keys += [(None, "member")] * 6 + [("k1", None)] * 3
    rnd.shuffle(keys)
    for key, typ in keys:
        step = rnd.choice([0, 0, 500_000, 30_000_000, 3_600_000_000])
        micros = rnd.randrange(0, 86_400_000_000) if rnd.random() < 0.3 else next_id * 1_000_000 + step
        rows.append((next_id, key, typ, START + dt.timedelta(microseconds=micros)))
        next_id += rnd.choice([1, 1, 2])
    return rows


def _micros(ts: dt.datetime) -> int:
    return (ts - START) // dt.timedelta(microseconds=1)


def _groups(rows):
    out = {}
    for rid, key, typ, ts in rows:
        if key is not None and typ is not None:
            out.setdefault((key, typ), []).append((rid, _micros(ts)))
    return out


def _brute_counts(rows):
    pairs, lt = 0, [0] * len(BOUNDS)
    for members in _groups(rows).values():
        for (i1, t1), (i2, t2) in combinations(sorted(members), 2):
            pairs += 1
            for b, c in enumerate(BOUNDS):
                lt[b] += (t2 - t1) < c
    return pairs, lt


def _brute_closest(rows, k, since):
    cands = []
    for (key, typ), members in _groups(rows).items():
        for (i1, t1), (i2, t2) in combinations(sorted(members), 2):
            if t1 > since:
                cands.append((t2 - t1, i1, i2, key, typ))
    return [(i1, i2, key, typ, d) for d, i1, i2, key, typ in sorted(cands)[:k]]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "id bigint, scrapping_id string, type string, system_creation_time timestamp_ntz")


@pytest.mark.parametrize("seed,hot,partitions,budget", [(1, 700, 8, 100), (2, 300, 3, 37), (3, 0, 8, 100),
                                                        (4, 900, 1, 64), (5, 400, 40, 5), (6, 700, 8, 10_000)])
def test_pair_classes_match_all_pairs(spark, seed, hot, partitions, budget):
    rows = _rows(seed, hot)
    got = count_pair_classes(_frame(spark, rows), ["scrapping_id", "type"], "id", "system_creation_time", BOUNDS,
                             partitions=partitions, max_chunk_rows=budget).first()
    pairs, lt = _brute_counts(rows)
    assert (got["pairs"], got[f"lt_{BOUNDS[0]}"], got[f"lt_{BOUNDS[1]}"]) == (pairs, *lt)


@pytest.mark.parametrize("seed,hot,partitions,budget", [(6, 700, 8, 100), (7, 250, 5, 7), (8, 0, 4, 100),
                                                        (9, 500, 8, 10_000)])
def test_closest_pairs_match_all_pairs(spark, seed, hot, partitions, budget):
    rows = _rows(seed, hot)
    since = 400 * 1_000_000
    first_from = F.lit(START + dt.timedelta(microseconds=since)).cast("timestamp_ntz")
    got = closest_pairs(_frame(spark, rows), ["scrapping_id", "type"], "id", "system_creation_time", 20,
                        first_from=first_from, partitions=partitions, max_chunk_rows=budget).collect()
    assert [tuple(r) for r in got] == _brute_closest(rows, 20, since)


def test_hot_key_is_cut_into_id_ordered_chunks(spark):
    from fleetlens.operators.pairs import _chunked

    rows = _rows(9, 800)
    chunked, any_hot = _chunked(_frame(spark, rows), ["scrapping_id", "type"], "id", "system_creation_time", 8, 100)
    assert any_hot
    hot = chunked.filter(F.col("scrapping_id") == "hot").groupBy("_chunk").agg(
        F.min("_id").alias("lo"), F.max("_id").alias("hi"), F.count(F.lit(1)).alias("n")).orderBy("_chunk").collect()
    assert len(hot) >= 4
    assert all(a.hi < b.lo for a, b in zip(hot, hot[1:]))
    assert chunked.filter(F.col("scrapping_id") != "hot").agg(F.max("_chunk")).first()[0] == 0
