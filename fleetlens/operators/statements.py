"""Statement telemetry from snapshot histories of cumulative statement statistics.

Most reports start from the latest row per (cluster_id, queryid) at ``as_of``
and rank statements per cluster; shares of a cluster's total use a per-cluster
aggregate joined back (never a window without partitioning). The history
itself yields reset-aware deltas, timelines and percentiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import any_contains, any_like, first_chars, ladder, pct, round_half_away, round_ratio, top_per
from fleetlens.sources.schemas import SCHEMAS
from fleetlens.sources.tables import AsOf, latest, latest_sql, upto, with_as_of

KEY = ["cluster_id", "queryid"]
# Statements of the monitor itself, and protocol-level DEALLOCATE, are left out of rankings.
SELF = ("%pg_stat_statements%",)
SELF_AND_DEALLOCATE = ("%pg_stat_statements%", "DEALLOCATE%")
# Pipeline tables whose statements the table-touch report looks for.
PIPELINE_NAMES = ("entities", "items", "group_memberships", "message_application_data", "entity_images",
                  "entity_relations")
BLOCK_BYTES = 8192

LATEST = latest_sql("statement_samples", KEY)


def statement_latest(stmts: DataFrame, as_of: AsOf = None) -> DataFrame:
    """The latest snapshot row of each statement in each cluster (without datname, usename)."""
    return latest(stmts, KEY, as_of=as_of).drop("datname", "usename")


STATEMENT_LATEST_SQL = f"SELECT * EXCLUDE (datname, usename) FROM {LATEST}"


def _base(stmts: DataFrame, as_of: AsOf, exclude: Sequence[str] = ()) -> DataFrame:
    rows = latest(stmts, KEY, as_of=as_of)
    return rows.filter(~any_like("query", exclude)) if exclude else rows


def _preview(n: int = 100) -> Column:
    return first_chars("query", n).alias("query_preview")


def _by_cluster(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    return top_per(df, ["cluster_id"], order, k)


def slowest_statements(stmts: DataFrame, as_of: AsOf = None, top: int = 20,
                       exclude: Sequence[str] = SELF_AND_DEALLOCATE) -> DataFrame:
    """Per cluster, highest mean execution time, with cache-hit percent."""
    rows = _base(stmts, as_of, exclude)
    ranked = _by_cluster(rows, [F.col("mean_exec_time").desc(), F.col("queryid").asc()], top)
    return ranked.select(
        "cluster_id", "queryid", _preview(), "calls",
        round_half_away("mean_exec_time").alias("mean_ms"), round_half_away("total_exec_time").alias("total_ms"),
        pct("shared_blks_hit", F.col("shared_blks_hit") + F.col("shared_blks_read")).alias("hit_pct"))


SLOWEST_STATEMENTS_SQL = f"""
SELECT cluster_id, queryid, left(query, 100) AS query_preview, calls,
       round(mean_exec_time::DECIMAL(38,10), 2)::DECIMAL(38,2) AS mean_ms,
       round(total_exec_time::DECIMAL(38,10), 2)::DECIMAL(38,2) AS total_ms,
       CASE WHEN shared_blks_hit + shared_blks_read > 0
            THEN round(100.0 * shared_blks_hit::DECIMAL(38,10) / (shared_blks_hit + shared_blks_read), 2) END AS hit_pct
FROM (SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY mean_exec_time DESC, queryid) AS r
      FROM {LATEST} WHERE query NOT LIKE '%pg_stat_statements%' AND query NOT LIKE 'DEALLOCATE%')
WHERE r <= 20
"""


# Statements of the statistics views themselves, left out of the seconds ranking.
STATS_VIEWS = ("%pg_stat%",)


def top_statement_seconds(stmts: DataFrame, as_of: AsOf = None, top: int = 20,
                          exclude: Sequence[str] = STATS_VIEWS) -> DataFrame:
    """Per cluster, the statements with most total execution time, in seconds, with cache-hit percent."""
    rows = _base(stmts, as_of, exclude)
    ranked = _by_cluster(rows, [F.col("total_exec_time").desc(), F.col("queryid").asc()], top)
    return ranked.select(
        "cluster_id", "queryid", "calls",
        round_half_away(F.col("total_exec_time") / F.lit(1000.0), 2).alias("total_seconds"),
        round_half_away(F.col("mean_exec_time") / F.lit(1000.0), 4).alias("mean_seconds"), "rows",
        pct("shared_blks_hit", F.col("shared_blks_hit") + F.col("shared_blks_read")).alias("cache_hit_pct"),
        _preview())


TOP_STATEMENT_SECONDS_SQL = f"""
SELECT cluster_id, queryid, calls,
       round((total_exec_time / 1000.0)::DECIMAL(38,10), 2)::DECIMAL(38,2) AS total_seconds,
       round((mean_exec_time / 1000.0)::DECIMAL(38,10), 4)::DECIMAL(38,4) AS mean_seconds, rows,
       CASE WHEN shared_blks_hit + shared_blks_read > 0
            THEN round(100.0 * shared_blks_hit::DECIMAL(38,10) / (shared_blks_hit + shared_blks_read), 2) END
         AS cache_hit_pct,
       left(query, 100) AS query_preview
FROM (SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY total_exec_time DESC, queryid) AS r
      FROM {LATEST} WHERE query NOT LIKE '%pg_stat%')
WHERE r <= 20
"""


def _with_cluster_sums(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Attach per-cluster sums of ``cols`` (an aggregate joined back on cluster_id)."""
    sums = rows.groupBy("cluster_id").agg(*[F.sum(c).alias(f"_sum_{c}") for c in cols])
    return rows.join(sums, "cluster_id")


def statement_time_share(stmts: DataFrame, as_of: AsOf = None, top: int = 20,
                         exclude: Sequence[str] = SELF) -> DataFrame:
    """Per cluster, most total execution time, with shares of all time and all calls."""
    rows = _with_cluster_sums(_base(stmts, as_of, exclude), ["total_exec_time", "calls"])
    ranked = _by_cluster(rows, [F.col("total_exec_time").desc(), F.col("queryid").asc()], top)
    share = F.when(F.col("_sum_total_exec_time") != 0,
                   round_half_away(F.lit(100.0) * F.col("total_exec_time") / F.col("_sum_total_exec_time")))
    return ranked.select(
        "cluster_id", "queryid", _preview(), "calls", round_half_away("total_exec_time").alias("total_ms"),
        share.alias("pct_time"), pct("calls", "_sum_calls").alias("pct_calls"))


STATEMENT_TIME_SHARE_SQL = f"""
WITH b AS (SELECT * FROM {LATEST} WHERE query NOT LIKE '%pg_stat_statements%'),
     s AS (SELECT *, sum(total_exec_time) OVER (PARTITION BY cluster_id) AS st,
                  sum(calls) OVER (PARTITION BY cluster_id) AS sc,
                  row_number() OVER (PARTITION BY cluster_id ORDER BY total_exec_time DESC, queryid) AS r FROM b)
SELECT cluster_id, queryid, left(query, 100) AS query_preview, calls,
       round(total_exec_time::DECIMAL(38,10), 2)::DECIMAL(38,2) AS total_ms,
       CASE WHEN st <> 0 THEN round((100.0 * total_exec_time / st)::DECIMAL(38,10), 2) END AS pct_time,
       CASE WHEN sc <> 0 THEN round(100.0 * calls::DECIMAL(38,10) / sc, 2) END AS pct_calls
FROM s WHERE r <= 20
"""


def worst_cache_statements(stmts: DataFrame, as_of: AsOf = None, min_blocks: int = 1,
                           top: int = 20) -> DataFrame:
    """Per cluster, lowest shared-buffer hit ratio among statements touching >= min_blocks."""
    touched = F.col("shared_blks_hit") + F.col("shared_blks_read")
    rows = _base(stmts, as_of).filter(touched >= min_blocks).withColumn(
        "hit_pct", pct("shared_blks_hit", touched))
    ranked = _by_cluster(rows, [F.col("hit_pct").asc_nulls_last(), F.col("shared_blks_read").desc(),
                                F.col("queryid").asc()], top)
    return ranked.select("cluster_id", "queryid", _preview(), "shared_blks_hit", "shared_blks_read", "hit_pct")


WORST_CACHE_STATEMENTS_SQL = f"""
SELECT cluster_id, queryid, left(query, 100) AS query_preview, shared_blks_hit, shared_blks_read, hit_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY hit_pct NULLS LAST, shared_blks_read DESC, queryid) r
  FROM (SELECT *, CASE WHEN shared_blks_hit + shared_blks_read > 0 THEN
          round(100.0 * shared_blks_hit::DECIMAL(38,10) / (shared_blks_hit + shared_blks_read), 2) END AS hit_pct
        FROM {LATEST} WHERE shared_blks_hit + shared_blks_read >= 1))
WHERE r <= 20
"""


def temp_heavy_statements(stmts: DataFrame, as_of: AsOf = None, top: int = 20) -> DataFrame:
    """Per cluster, most temporary blocks written, with temp MB and total seconds."""
    rows = _base(stmts, as_of).filter(F.col("temp_blks_written") > 0)
    ranked = _by_cluster(rows, [F.col("temp_blks_written").desc(), F.col("queryid").asc()], top)
    return ranked.select(
        "cluster_id", "queryid", _preview(), "calls", "temp_blks_written",
        round_ratio(F.col("temp_blks_written") * BLOCK_BYTES, F.lit(1048576)).alias("temp_mb"),
        round_half_away(F.col("mean_exec_time") * F.col("calls") / F.lit(1000.0)).alias("total_sec"))


TEMP_HEAVY_STATEMENTS_SQL = f"""
SELECT cluster_id, queryid, left(query, 100) AS query_preview, calls, temp_blks_written,
       round(temp_blks_written::DECIMAL(38,10) * 8192 / 1048576, 2) AS temp_mb,
       round((mean_exec_time * calls / 1000.0)::DECIMAL(38,10), 2)::DECIMAL(38,2) AS total_sec
FROM (SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY temp_blks_written DESC, queryid) r
      FROM {LATEST} WHERE temp_blks_written > 0) WHERE r <= 20
"""


def unstable_statements(stmts: DataFrame, as_of: AsOf = None, min_calls: int = 10, top: int = 20) -> DataFrame:
    """Per cluster, highest coefficient of variation (stddev/mean) among frequent statements."""
    rows = (_base(stmts, as_of)
            .filter((F.col("calls") > min_calls) & (F.col("mean_exec_time") > 0)
                    & F.col("stddev_exec_time").isNotNull())
            .withColumn("cv", F.col("stddev_exec_time") / F.col("mean_exec_time")))
    ranked = _by_cluster(rows, [F.col("cv").desc(), F.col("queryid").asc()], top)
    return ranked.select("cluster_id", "queryid", _preview(), "calls",
                         F.col("mean_exec_time").alias("mean_ms"), F.col("stddev_exec_time").alias("stddev_ms"),
                         F.col("max_exec_time").alias("max_ms"), "cv")


UNSTABLE_STATEMENTS_SQL = f"""
SELECT cluster_id, queryid, left(query, 100) AS query_preview, calls, mean_exec_time AS mean_ms,
       stddev_exec_time AS stddev_ms, max_exec_time AS max_ms, cv FROM (
  SELECT *, stddev_exec_time / mean_exec_time AS cv,
         row_number() OVER (PARTITION BY cluster_id ORDER BY stddev_exec_time / mean_exec_time DESC, queryid) r
  FROM {LATEST} WHERE calls > 10 AND mean_exec_time > 0 AND stddev_exec_time IS NOT NULL)
WHERE r <= 20
"""


def memory_pressure_bands(stmts: DataFrame, as_of: AsOf = None, top: int = 20) -> DataFrame:
    """Per cluster, statements that spilled, banded by temp blocks written."""
    rows = _base(stmts, as_of).filter(F.col("temp_blks_written") > 0)
    ranked = _by_cluster(rows, [F.col("temp_blks_written").desc(), F.col("queryid").asc()], top)
    t = F.col("temp_blks_written")
    band = ladder([(t > 1_000_000, "Very High"), (t > 100_000, "High"), (t > 10_000, "Medium")], "Low")
    return ranked.select("cluster_id", "queryid", _preview(), "temp_blks_written", band.alias("band"))


MEMORY_PRESSURE_BANDS_SQL = f"""
SELECT cluster_id, queryid, left(query, 100) AS query_preview, temp_blks_written,
       CASE WHEN temp_blks_written > 1000000 THEN 'Very High' WHEN temp_blks_written > 100000 THEN 'High'
            WHEN temp_blks_written > 10000 THEN 'Medium' ELSE 'Low' END AS band
FROM (SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY temp_blks_written DESC, queryid) r
      FROM {LATEST} WHERE temp_blks_written > 0) WHERE r <= 20
"""


def work_mem_advice(stmts: DataFrame, as_of: AsOf = None, p: float = 0.95, approx: bool = False) -> DataFrame:
    """Per cluster, temporary MB per call: count, average, maximum and 95th percentile.

    The exact percentile holds one value per current statement of a cluster,
    which the statistics view itself caps (a fixed number of tracked
    statements per server); ``approx=True`` uses a bounded-memory sketch.
    """
    rows = _base(stmts, as_of).filter((F.col("temp_blks_written") > 0) & (F.col("calls") > 0))
    x = F.col("temp_blks_written") * F.lit(BLOCK_BYTES / 1048576.0) / F.col("calls")
    q = F.percentile_approx(x, p, 10000) if approx else F.percentile(x, F.lit(p))
    return rows.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("statements"), F.avg(x).alias("avg_mb"), F.max(x).alias("max_mb"),
        q.cast("double").alias("p95_mb"))


WORK_MEM_ADVICE_SQL = f"""
SELECT cluster_id, count(*)::BIGINT AS statements, avg(x) AS avg_mb, max(x) AS max_mb,
       quantile_cont(x, 0.95) AS p95_mb
FROM (SELECT cluster_id, temp_blks_written * 8192 / 1048576.0 / calls AS x
      FROM {LATEST} WHERE temp_blks_written > 0 AND calls > 0)
GROUP BY cluster_id
"""


def call_frequency(stmts: DataFrame, as_of: AsOf = None, top: int = 20, bytes_per_call: int = 1024,
                   exclude: Sequence[str] = SELF) -> DataFrame:
    """Per cluster, most called statements with their share of calls and a nominal bandwidth."""
    rows = _with_cluster_sums(_base(stmts, as_of, exclude), ["calls"])
    ranked = _by_cluster(rows, [F.col("calls").desc(), F.col("queryid").asc()], top)
    return ranked.select("cluster_id", "queryid", _preview(), "calls", pct("calls", "_sum_calls").alias("pct_calls"),
                         (F.col("calls") * F.lit(bytes_per_call)).alias("bandwidth_bytes"))


CALL_FREQUENCY_SQL = f"""
SELECT cluster_id, queryid, left(query, 100) AS query_preview, calls,
       CASE WHEN sc <> 0 THEN round(100.0 * calls::DECIMAL(38,10) / sc, 2) END AS pct_calls,
       calls * 1024 AS bandwidth_bytes
FROM (SELECT *, sum(calls) OVER (PARTITION BY cluster_id) AS sc,
             row_number() OVER (PARTITION BY cluster_id ORDER BY calls DESC, queryid) AS r
      FROM {LATEST} WHERE query NOT LIKE '%pg_stat_statements%') WHERE r <= 20
"""

LATENCY_EDGES = ((1, "<1ms"), (10, "1-10ms"), (100, "10-100ms"), (1000, "100ms-1s"), (10000, "1-10s"))


def latency_bands(stmts: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Per cluster, statements in six mean-latency bands: count, total calls, average mean."""
    m = F.col("mean_exec_time")
    band = ladder([(m < edge, label) for edge, label in LATENCY_EDGES], ">10s")
    return (_base(stmts, as_of).groupBy("cluster_id", band.alias("band"))
            .agg(F.count(F.lit(1)).alias("statements"), F.sum("calls").alias("calls"),
                 F.avg("mean_exec_time").alias("avg_mean_ms")))


LATENCY_BANDS_SQL = f"""
SELECT cluster_id, CASE WHEN mean_exec_time < 1 THEN '<1ms' WHEN mean_exec_time < 10 THEN '1-10ms'
       WHEN mean_exec_time < 100 THEN '10-100ms' WHEN mean_exec_time < 1000 THEN '100ms-1s'
       WHEN mean_exec_time < 10000 THEN '1-10s' ELSE '>10s' END AS band,
       count(*)::BIGINT AS statements, sum(calls)::BIGINT AS calls, avg(mean_exec_time) AS avg_mean_ms
FROM {LATEST} GROUP BY ALL
"""


def row_volume_bands(stmts: DataFrame, as_of: AsOf = None, top: int = 20) -> DataFrame:
    """Per cluster, rows per call, banded with integer division (as the statistics report)."""
    rows = _base(stmts, as_of).filter(F.col("calls") > 0)
    ranked = _by_cluster(rows, [(F.col("rows") / F.col("calls")).desc(), F.col("queryid").asc()], top)
    whole = (F.col("rows") - F.col("rows") % F.col("calls")) / F.col("calls")
    band = ladder([(whole > 10000, "Very High"), (whole > 1000, "High"), (whole > 100, "Medium")], "Low")
    return ranked.select("cluster_id", "queryid", _preview(), "calls", "rows",
                         round_ratio("rows", "calls").alias("avg_rows"), band.alias("band"))


ROW_VOLUME_BANDS_SQL = f"""
SELECT cluster_id, queryid, left(query, 100) AS query_preview, calls, "rows",
       round("rows"::DECIMAL(38,10) / calls, 2) AS avg_rows,
       CASE WHEN "rows" // calls > 10000 THEN 'Very High' WHEN "rows" // calls > 1000 THEN 'High'
            WHEN "rows" // calls > 100 THEN 'Medium' ELSE 'Low' END AS band
FROM (SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY "rows" / calls DESC, queryid) r
      FROM {LATEST} WHERE calls > 0) WHERE r <= 20
"""


def _history(stmts: DataFrame, as_of: AsOf) -> DataFrame:
    return upto(stmts, "sample_ts", as_of).dropDuplicates()


def _delta(c: str, prev: str) -> Column:
    return F.when(F.col(c) >= F.col(prev), F.col(c) - F.col(prev)).otherwise(F.col(c))


def statement_deltas(stmts: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Per statement and sample, counters added since the previous sample, aware of resets.

    A reset is a drop in calls; then the current values are the deltas. The
    window is partitioned per statement, so its size is the statement's
    number of samples.
    """
    w = Window.partitionBy(*KEY).orderBy("sample_ts")
    cols = ["calls", "total_exec_time", "rows", "shared_blks_read", "temp_blks_written"]
    rows = _history(stmts, as_of).select(*KEY, "sample_ts", *cols)
    for c in cols:
        rows = rows.withColumn(f"_p_{c}", F.lag(c).over(w))
    reset = F.col("calls") < F.col("_p_calls")

    def d(c: str) -> Column:
        return F.when(reset, F.col(c)).otherwise(F.col(c) - F.col(f"_p_{c}"))

    return (rows.filter(F.col("_p_calls").isNotNull())
            .select(*KEY, "sample_ts", d("calls").alias("calls"), d("total_exec_time").alias("exec_ms"),
                    d("rows").alias("rows"), d("shared_blks_read").alias("blks_read"),
                    d("temp_blks_written").alias("temp_written"), reset.alias("reset")))


STATEMENT_DELTAS_SQL = """
WITH h AS (SELECT DISTINCT * FROM statement_samples),
l AS (SELECT *, lag(calls) OVER w AS pc, lag(total_exec_time) OVER w AS pt, lag("rows") OVER w AS pr,
             lag(shared_blks_read) OVER w AS pb, lag(temp_blks_written) OVER w AS ptw,
             row_number() OVER w AS n
      FROM h WINDOW w AS (PARTITION BY cluster_id, queryid ORDER BY sample_ts))
SELECT cluster_id, queryid, sample_ts,
       CASE WHEN calls < pc THEN calls ELSE calls - pc END AS calls,
       CASE WHEN calls < pc THEN total_exec_time ELSE total_exec_time - pt END AS exec_ms,
       CASE WHEN calls < pc THEN "rows" ELSE "rows" - pr END AS "rows",
       CASE WHEN calls < pc THEN shared_blks_read ELSE shared_blks_read - pb END AS blks_read,
       CASE WHEN calls < pc THEN temp_blks_written ELSE temp_blks_written - ptw END AS temp_written,
       calls < pc AS reset
FROM l WHERE n > 1
"""


def _call_deltas(stmts: DataFrame, as_of: AsOf) -> DataFrame:
    w = Window.partitionBy(*KEY).orderBy("sample_ts")
    rows = _history(stmts, as_of).select(*KEY, "sample_ts", "calls").withColumn("_prev", F.lag("calls").over(w))
    return rows.filter(F.col("_prev").isNotNull()).select(
        *KEY, F.date_trunc("hour", "sample_ts").cast("timestamp_ntz").alias("hour"), _delta("calls", "_prev").alias("_d"))


def statement_timeline(stmts: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Per cluster and hour: statements with new calls, and calls added (reset-aware deltas)."""
    return (_call_deltas(stmts, as_of).groupBy("cluster_id", "hour")
            .agg(F.countDistinct(F.when(F.col("_d") > 0, F.col("queryid"))).alias("statements"),
                 F.sum("_d").alias("calls")))


STATEMENT_TIMELINE_SQL = """
WITH h AS (SELECT DISTINCT * FROM statement_samples),
d AS (SELECT cluster_id, queryid, date_trunc('hour', sample_ts) AS hour,
             calls, lag(calls) OVER (PARTITION BY cluster_id, queryid ORDER BY sample_ts) AS pc FROM h)
SELECT cluster_id, hour,
       count(DISTINCT CASE WHEN (CASE WHEN calls >= pc THEN calls - pc ELSE calls END) > 0 THEN queryid END)::BIGINT
         AS statements,
       sum(CASE WHEN calls >= pc THEN calls - pc ELSE calls END)::BIGINT AS calls
FROM d WHERE pc IS NOT NULL GROUP BY cluster_id, hour
"""


def approx_statement_timeline(stmts: DataFrame, as_of: AsOf = None, rsd: float = 0.03) -> DataFrame:
    """As ``statement_timeline`` with a HyperLogLog++ distinct count (relative error ``rsd``)."""
    return (_call_deltas(stmts, as_of).groupBy("cluster_id", "hour")
            .agg(F.approx_count_distinct(F.when(F.col("_d") > 0, F.col("queryid")), rsd).alias("statements_approx"),
                 F.sum("_d").alias("calls")))


def statements_touching_tables(stmts: DataFrame, as_of: AsOf = None, names: Sequence[str] = PIPELINE_NAMES,
                               top: int = 30) -> DataFrame:
    """Per cluster, statements with most total time whose text names any of ``names``."""
    rows = _base(stmts, as_of).filter(any_contains("query", names))
    ranked = _by_cluster(rows, [F.col("total_exec_time").desc(), F.col("queryid").asc()], top)
    return ranked.select("cluster_id", "queryid", _preview(), "calls",
                         round_half_away("total_exec_time").alias("total_ms"))


STATEMENTS_TOUCHING_TABLES_SQL = f"""
SELECT cluster_id, queryid, left(query, 100) AS query_preview, calls,
       round(total_exec_time::DECIMAL(38,10), 2)::DECIMAL(38,2) AS total_ms
FROM (SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY total_exec_time DESC, queryid) r
      FROM {LATEST} WHERE {" OR ".join(f"contains(query, '{n}')" for n in PIPELINE_NAMES)})
WHERE r <= 30
"""

PERCENTILES = (0.25, 0.5, 0.75, 0.95, 0.99)


def latency_percentiles(stmts: DataFrame, as_of: AsOf = None, min_calls: int = 10,
                        approx: bool = False) -> DataFrame:
    """Per statement, percentiles of its mean execution time over its snapshot history.

    One value per sample of a statement goes into its percentile, so the
    group size is the history length. ``approx=True`` bounds memory with a
    sketch of rank error 1 %.
    """
    hist = _history(stmts, as_of)
    frequent = latest(stmts, KEY, as_of=as_of).filter(F.col("calls") > min_calls).select(*KEY)
    values = (F.percentile_approx("mean_exec_time", list(PERCENTILES), 100) if approx
              else F.percentile("mean_exec_time", list(PERCENTILES)))
    agg = hist.join(frequent, KEY, "left_semi").groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("samples"), values.alias("_p"))
    names = ["p25", "p50", "p75", "p95", "p99"]
    return agg.select(*KEY, "samples", *[F.col("_p")[i].cast("double").alias(n) for i, n in enumerate(names)])


LATENCY_PERCENTILES_SQL = f"""
SELECT h.cluster_id, h.queryid, count(*)::BIGINT AS samples,
       quantile_cont(mean_exec_time, 0.25) AS p25, quantile_cont(mean_exec_time, 0.5) AS p50,
       quantile_cont(mean_exec_time, 0.75) AS p75, quantile_cont(mean_exec_time, 0.95) AS p95,
       quantile_cont(mean_exec_time, 0.99) AS p99
FROM (SELECT DISTINCT * FROM statement_samples) h
JOIN (SELECT cluster_id, queryid FROM {LATEST} WHERE calls > 10) f USING (cluster_id, queryid)
GROUP BY h.cluster_id, h.queryid
"""


def statement_regressions(stmts: DataFrame, as_of: AsOf = None, days: int = 7, factor: float = 2.0) -> DataFrame:
    """Statements whose mean time in the last ``days`` days is over ``factor`` times that of as many days before.

    Each sample adds what its counters rose by, or their own values after a reset (calls fell). Exact repeats add
    nothing. One shuffle by statement serves the differences and the sums.
    """
    w = Window.partitionBy(*KEY).orderBy("sample_ts", *stmts.columns)
    rows = with_as_of(upto(stmts, "sample_ts", as_of), stmts, "sample_ts", as_of, "_as_of")
    before = F.lag("calls").over(w)
    added = lambda c: F.when(F.col("calls") < before, F.col(c)).when(before.isNotNull(), F.col(c) - F.lag(c).over(w))
    age = lambda n: F.col("sample_ts") > F.col("_as_of") - F.make_dt_interval(F.lit(n))
    rows = rows.withColumns({"_calls": added("calls"), "_ms": added("total_exec_time"), "_after": age(days), "_before": ~age(days) & age(2 * days)})
    sums = [F.sum(F.when(F.col(period), F.col(c))).alias(f"{c}{period}") for c in ("_calls", "_ms") for period in ("_before", "_after")]
    last = F.max_by("query", F.struct("sample_ts", *stmts.columns)).alias("query")
    found = rows.groupBy(*KEY).agg(last, *sums).where("_calls_before > 0 and _calls_after > 0").select(
        *KEY, "query", F.col("_calls_before").alias("calls_before"), F.col("_calls_after").alias("calls_after"),
        (F.col("_ms_before") / F.col("_calls_before")).alias("mean_ms_before"), (F.col("_ms_after") / F.col("_calls_after")).alias("mean_ms_after"))
    slower = found.where((F.col("mean_ms_before") > 0) & (F.col("mean_ms_after") > factor * F.col("mean_ms_before")))
    return slower.withColumn("ratio", F.col("mean_ms_after") / F.col("mean_ms_before"))


_IN_ORDER = ", ".join(f'"{f.name}" NULLS FIRST' for f in SCHEMAS["statement_samples"].fields)
STATEMENT_REGRESSIONS_SQL = f"""
WITH l AS (SELECT *, lag(calls) OVER w AS pc, lag(total_exec_time) OVER w AS pt, row_number() OVER w AS n,
                  (SELECT max(sample_ts) FROM statement_samples) AS a
           FROM statement_samples WINDOW w AS (PARTITION BY cluster_id, queryid ORDER BY sample_ts, {_IN_ORDER})),
d AS (SELECT *, CASE WHEN calls < pc THEN calls ELSE calls - pc END AS dc,
             CASE WHEN calls < pc THEN total_exec_time ELSE total_exec_time - pt END AS dt,
             sample_ts > a - INTERVAL 7 DAY AS late, sample_ts > a - INTERVAL 14 DAY AND sample_ts <= a - INTERVAL 7 DAY AS early FROM l),
s AS (SELECT cluster_id, queryid, arg_max(query, n) AS query, sum(dc) FILTER (early)::BIGINT AS cb, sum(dc) FILTER (late)::BIGINT AS ca,
             sum(dt) FILTER (early) AS tb, sum(dt) FILTER (late) AS ta FROM d GROUP BY cluster_id, queryid)
SELECT cluster_id, queryid, query, cb AS calls_before, ca AS calls_after, tb / cb AS mean_ms_before, ta / ca AS mean_ms_after,
       (ta / ca) / (tb / cb) AS ratio
FROM s WHERE cb > 0 AND ca > 0 AND tb / cb > 0 AND ta / ca > 2 * (tb / cb)
"""


def statement_fleet_comparison(stmts: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Mean time of each statement text on a cluster against that on all other clusters which have it.

    Runs of white space in a text count as one blank. Rows are summed per cluster and text first, so a text has one row
    per cluster when clusters are compared. Clusters with report times of their own are compared with those of the same
    time.
    """
    text = F.trim(F.regexp_replace("query", r"[ \t\r\n]+", " ")).alias("query")
    own = latest(stmts, KEY, as_of=as_of).groupBy("cluster_id", text).agg(F.sum("calls").alias("calls"), F.sum("total_exec_time").alias("_ms"))
    same = Window.partitionBy("query", as_of) if isinstance(as_of, Column) else Window.partitionBy("query")
    # The others are those before and those after: subtracting from the total would lose digits.
    sides = [same.orderBy(order).rowsBetween(Window.unboundedPreceding, -1) for order in (F.asc("cluster_id"), F.desc("cluster_id"))]
    others = lambda c: sum(F.coalesce(F.sum(c).over(side), F.lit(0)) for side in sides)
    found = own.withColumns({"clusters": F.count("*").over(same), "_calls": others("calls"), "_others_ms": others("_ms")}).where("clusters > 1")
    mean, fleet = F.try_divide("_ms", "calls"), F.try_divide("_others_ms", "_calls")
    return found.select("cluster_id", "query", "clusters", "calls", mean.alias("mean_ms"), fleet.alias("fleet_mean_ms"),
                        F.try_divide(mean, fleet).alias("ratio"))


STATEMENT_FLEET_COMPARISON_SQL = f"""
WITH o AS (SELECT cluster_id, trim(regexp_replace(query, '[ \\t\\r\\n]+', ' ', 'g'), ' ') AS query, sum(calls) AS calls,
                  sum(total_exec_time) AS ms FROM {LATEST} GROUP BY 1, 2),
f AS (SELECT a.cluster_id, a.query, count(*) + 1 AS clusters, any_value(a.calls) AS calls, any_value(a.ms) / nullif(any_value(a.calls), 0) AS mean_ms,
             sum(b.ms) / nullif(sum(b.calls), 0) AS fleet_mean_ms
      FROM o a JOIN o b ON a.query = b.query AND a.cluster_id <> b.cluster_id GROUP BY 1, 2)
SELECT cluster_id, query, clusters, calls::BIGINT AS calls, mean_ms, fleet_mean_ms, mean_ms / nullif(fleet_mean_ms, 0) AS ratio FROM f
"""
