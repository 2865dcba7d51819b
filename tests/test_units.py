"""Building blocks on small rows built here, including NULLs, ties and cycles."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from fleetlens.functions import pct, round_ratio, top_per, trimmed_int
from fleetlens.operators.sessions import lock_wait_tree
from fleetlens.sources.schemas import SCHEMAS
from fleetlens.sources.tables import latest


def test_round_ratio_is_exact_half_away_from_zero(spark):
    cases = [(1, 3), (2, 3), (1, 8), (-1, 8), (5, -8), (0, 5), (7, 0), (None, 4), (10**15 + 1, 7), (-3, -8)]
    df = spark.createDataFrame(cases, "n bigint, d bigint")
    got = [r[0] for r in df.select(round_ratio("n", "d")).collect()]
    for (n, d), g in zip(cases, got):
        if n is None or d == 0:
            assert g is None
        else:
            q = Decimal(n) / Decimal(d)
            want = q.copy_abs().quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            assert g == (want if q >= 0 else -want), (n, d, g)


def test_pct_of_zero_is_null(spark):
    assert spark.range(1).select(pct(F.lit(3), F.lit(0))).first()[0] is None


def test_trimmed_int(spark):
    # Made-up setting texts, including blanks, signs, units and overflow.
    texts = [" 200", "200 ", "-5", "+7", "1e3", "on", "", None, "99999999999", "3.5", "2147483647"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(trimmed_int("t")).collect()]
    assert got == [200, 200, -5, 7, None, None, None, None, None, None, 2147483647]


def test_latest_breaks_ties_by_columns(spark):
    ts = dt.datetime(2026, 1, 1)
    rows = [(1, ts, "a", None), (1, ts, "b", 1), (1, ts - dt.timedelta(days=1), "z", 9), (2, ts, None, None),
            (2, ts, None, 5)]
    df = spark.createDataFrame(rows, "k int, sample_ts timestamp_ntz, v string, w int")
    got = sorted(tuple(r) for r in latest(df, ["k"]).collect())
    assert got == [(1, ts, "b", 1), (2, ts, None, 5)]


def test_top_per_keeps_k_per_group(spark):
    rows = [(g, i) for g in range(3) for i in range(10)]
    df = spark.createDataFrame(rows, "g int, v int")
    got = top_per(df, ["g"], [F.col("v").desc()], 2).collect()
    assert sorted((r.g, r.v) for r in got) == [(g, v) for g in range(3) for v in (8, 9)]


def _locks(spark, edges, lonely_waiters=()):
    """Lock rows of one sample: a waiter w and a holder h share a made-up relation per edge."""
    ts = dt.datetime(2026, 1, 1)
    rows, lock_id = [], 0
    for i, (w, h) in enumerate(edges):
        for pid, granted in ((w, False), (h, True)):
            lock_id += 1
            rows.append((lock_id, 1, ts, pid, "relation", 1, 1000 + i, None, None, None, None, "ExclusiveLock",
                         granted))
    for pid in lonely_waiters:
        lock_id += 1
        rows.append((lock_id, 1, ts, pid, "relation", 1, 99, None, None, None, None, "ShareLock", False))
    schema = ("lock_id bigint, cluster_id bigint, sample_ts timestamp_ntz, pid int, locktype string, database bigint, "
              "relation bigint, page int, tuple int, virtualxid string, transactionid bigint, mode string, "
              "granted boolean")
    return spark.createDataFrame(rows, schema)


def _closure_brute_force(edges, max_depth=10):
    out = {}
    for root in {w for w, _ in edges}:
        frontier, seen = {root}, {root}
        for depth in range(1, max_depth + 1):
            frontier = {h for w, h in edges if w in frontier} - seen
            for p in frontier:
                out[(root, p)] = depth
            seen |= frontier
    return out


def test_lock_wait_tree_with_cycle_and_chain(spark):
    edges = [(1, 2), (2, 3), (3, 1), (4, 5), (5, 6), (6, 7), (2, 8)]
    got = {(r.root_pid, r.pid): r.depth for r in lock_wait_tree(_locks(spark, edges, lonely_waiters=(42,))).collect()}
    assert got == _closure_brute_force(edges)


def test_lock_wait_tree_depth_limit(spark):
    edges = [(i, i + 1) for i in range(1, 15)]
    got = {(r.root_pid, r.pid): r.depth for r in lock_wait_tree(_locks(spark, edges), max_depth=10).collect()}
    assert got == _closure_brute_force(edges, 10)
    assert max(got.values()) == 10


def test_fleet_comparison_keeps_report_times_apart(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from fleetlens.operators import statements
    from fleetlens.sources.schemas import SCHEMAS

    row = lambda cluster, query, calls, ms: {**dict.fromkeys(SCHEMAS["statement_samples"].names), "cluster_id": cluster, "queryid": 1, "query": query,
                                             "sample_ts": dt.datetime(2026, 10, 1), "calls": calls, "total_exec_time": ms}
    rows = spark.createDataFrame([row(1, "select\n 1 ", 2, 8.0), row(2, "select 1", 4, 4.0), row(3, "select 1", 0, 0.0), row(11, "select 1", 1, 9.0),
                                  row(12, " select\t1", 1, 3.0), row(13, "SELECT 1", 1, 3.0)], SCHEMAS["statement_samples"])
    runs = F.when(F.col("cluster_id") > 10, F.lit("2026-10-03")).otherwise(F.lit("2026-10-02")).cast("timestamp_ntz")
    found = {r.cluster_id: (r.clusters, r.mean_ms, r.fleet_mean_ms, r.ratio) for r in statements.statement_fleet_comparison(rows, runs).collect()}
    assert found == {1: (3, 4.0, 1.0, 4.0), 2: (3, 1.0, 4.0, 0.25), 3: (3, None, 2.0, None), 11: (2, 9.0, 3.0, 3.0), 12: (2, 3.0, 9.0, 1 / 3)}
