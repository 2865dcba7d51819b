"""Databases and checkpoints of each cluster, from periodic samples of their statistics.

Counters are cumulative since the last reset. Template databases and the row of
shared objects (no name) take no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import ladder, pct, round_ratio
from fleetlens.sources.tables import AsOf, latest, latest_sql

TEMPLATES = ("template0", "template1")
_NAMED_SQL = "datname NOT IN ('template0', 'template1')"


def named_databases(databases: DataFrame) -> DataFrame:
    """Rows of ordinary databases; a NULL name drops out."""
    return databases.filter(~F.col("datname").isin(*TEMPLATES))


def database_health(databases: DataFrame, as_of: AsOf = None, unranked: str = "postgres") -> DataFrame:
    """Current counters of each database with rollback and cache-hit percent, mean temporary file and size rank.

    The maintenance database ``unranked`` has no size rank, and the others skip it.
    """
    rows = latest(named_databases(databases), ["cluster_id", "datname"], as_of=as_of)
    skipped = F.col("datname") == unranked
    by_size = Window.partitionBy("cluster_id", skipped).orderBy(F.col("size_bytes").desc_nulls_last(), "datname")
    return rows.select(
        "cluster_id", "datname", "numbackends", "xact_commit", "xact_rollback",
        pct("xact_rollback", F.col("xact_commit") + F.col("xact_rollback")).alias("rollback_pct"),
        pct("blks_hit", F.col("blks_hit") + F.col("blks_read")).alias("hit_pct"), "temp_files", "temp_bytes",
        round_ratio("temp_bytes", F.col("temp_files").cast("decimal(20,0)") * F.lit(1048576)).alias("temp_file_mb"),
        "conflicts", "deadlocks", "size_bytes", F.when(~skipped, F.row_number().over(by_size)).alias("size_rank"))


def _pct_sql(part: str, whole: str) -> str:
    return f"round(100 * ({part})::DECIMAL(38,8) / nullif({whole}, 0), 2)::DECIMAL(38,2)"


_CURRENT_SQL = latest_sql("database_samples", ["cluster_id", "datname"])

DATABASE_HEALTH_SQL = f"""
SELECT cluster_id, datname, numbackends, xact_commit, xact_rollback,
       {_pct_sql("xact_rollback", "xact_commit + xact_rollback")} AS rollback_pct,
       {_pct_sql("blks_hit", "blks_hit + blks_read")} AS hit_pct, temp_files, temp_bytes,
       round(temp_bytes::DECIMAL(38,8) / nullif(temp_files * 1048576, 0), 2)::DECIMAL(38,2) AS temp_file_mb,
       conflicts, deadlocks, size_bytes,
       CASE WHEN datname <> 'postgres' THEN row_number() OVER (
         PARTITION BY cluster_id, datname = 'postgres' ORDER BY size_bytes DESC NULLS LAST, datname) END::INTEGER AS size_rank
FROM {_CURRENT_SQL} WHERE {_NAMED_SQL}
"""


def database_daily_load(databases: DataFrame) -> DataFrame:
    """Per database and day, what the counters grew by, and the size at the end of the day against the day before.

    After a reset (a counter fell) the new value is what was added. Exact repeated rows count once.
    """
    rows = named_databases(databases).distinct()
    order = Window.partitionBy("cluster_id", "datname").orderBy("sample_ts", *rows.columns)

    def added(counter: str):
        before = F.lag(counter).over(order)
        return F.when(F.col(counter) >= before, F.col(counter) - before).when(before.isNotNull(), F.col(counter))

    counters = {"xact_commit": "commits", "xact_rollback": "rollbacks", "blks_hit": "hits", "blks_read": "reads",
                "temp_files": "temp_files", "temp_bytes": "temp_bytes", "deadlocks": "deadlocks"}
    steps = rows.select("cluster_id", "datname", F.to_date("sample_ts").alias("day"), "size_bytes",
                        F.row_number().over(order).alias("nth"), *[added(c).alias(f"added_{n}") for c, n in counters.items()])
    days = steps.groupBy("cluster_id", "datname", "day").agg(
        *[F.coalesce(F.sum(f"added_{n}"), F.lit(0)).alias(n) for n in counters.values()],
        F.max_by("size_bytes", "nth").alias("size_bytes"))
    day_before = F.lag("size_bytes").over(Window.partitionBy("cluster_id", "datname").orderBy("day"))
    return days.select("cluster_id", "datname", "day", "commits", "rollbacks",
                       pct("rollbacks", F.col("commits") + F.col("rollbacks")).alias("rollback_pct"),
                       pct("hits", F.col("hits") + F.col("reads")).alias("hit_pct"), "temp_files", "temp_bytes",
                       "deadlocks", "size_bytes", (F.col("size_bytes") - day_before).alias("growth_bytes"))


_ORDER_SQL = ("PARTITION BY cluster_id, datname ORDER BY sample_ts, numbackends, xact_commit, xact_rollback, blks_read, "
              "blks_hit, tup_returned, tup_fetched, tup_inserted, tup_updated, tup_deleted, conflicts, deadlocks, "
              "temp_files, temp_bytes, size_bytes NULLS FIRST")


def _added_sql(counter: str, name: str) -> str:
    return (f"CASE WHEN {counter} >= lag({counter}) OVER w THEN {counter} - lag({counter}) OVER w "
            f"WHEN lag({counter}) OVER w IS NOT NULL THEN {counter} END AS {name}")


DATABASE_DAILY_LOAD_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM database_samples WHERE {_NAMED_SQL}),
s AS (SELECT cluster_id, datname, sample_ts::DATE AS day, size_bytes, row_number() OVER w AS nth,
             {_added_sql("xact_commit", "c")}, {_added_sql("xact_rollback", "r")}, {_added_sql("blks_hit", "h")},
             {_added_sql("blks_read", "m")}, {_added_sql("temp_files", "tf")}, {_added_sql("temp_bytes", "tb")},
             {_added_sql("deadlocks", "dl")}
      FROM r WINDOW w AS ({_ORDER_SQL})),
d AS (SELECT cluster_id, datname, day, coalesce(sum(c), 0)::BIGINT AS commits, coalesce(sum(r), 0)::BIGINT AS rollbacks,
             sum(h) AS hits, sum(m) AS reads, coalesce(sum(tf), 0)::BIGINT AS temp_files,
             coalesce(sum(tb), 0)::BIGINT AS temp_bytes, coalesce(sum(dl), 0)::BIGINT AS deadlocks,
             (list(size_bytes ORDER BY nth DESC))[1] AS size_bytes
      FROM s GROUP BY ALL)
SELECT cluster_id, datname, day, commits, rollbacks, {_pct_sql("rollbacks", "commits + rollbacks")} AS rollback_pct,
       {_pct_sql("hits", "hits + reads")} AS hit_pct, temp_files, temp_bytes, deadlocks, size_bytes,
       size_bytes - lag(size_bytes) OVER (PARTITION BY cluster_id, datname ORDER BY day) AS growth_bytes
FROM d
"""


def checkpoint_pressure(checkpoints: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Per cluster, the share of checkpoints that were forced, and the mean write and sync time of one."""
    rows = latest(checkpoints, ["cluster_id"], as_of=as_of)
    total = F.col("num_timed") + F.col("num_requested")
    return rows.select("cluster_id", "num_timed", "num_requested", pct("num_requested", total).alias("requested_pct"),
                       F.when(total != 0, F.col("write_time") / total).alias("avg_write_ms"),
                       F.when(total != 0, F.col("sync_time") / total).alias("avg_sync_ms"), "buffers_written")


CHECKPOINT_PRESSURE_SQL = f"""
SELECT cluster_id, num_timed, num_requested, {_pct_sql("num_requested", "num_timed + num_requested")} AS requested_pct,
       write_time / nullif(num_timed + num_requested, 0) AS avg_write_ms,
       sync_time / nullif(num_timed + num_requested, 0) AS avg_sync_ms, buffers_written
FROM {latest_sql("checkpoint_samples", ["cluster_id"])}
"""


def rollback_vs_bloat(databases: DataFrame, tables: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Per cluster, rolled-back transactions against dead rows: many more rollbacks make them the likely source."""
    work = latest(named_databases(databases), ["cluster_id", "datname"], as_of=as_of).groupBy("cluster_id").agg(
        F.sum("xact_commit").alias("commits"), F.sum("xact_rollback").alias("rollbacks"))
    dead = latest(tables, ["cluster_id", "relid"], as_of=as_of).groupBy("cluster_id").agg(
        F.sum("n_dead_tup").alias("dead_rows"), F.count_if(F.col("n_dead_tup") > 0).alias("tables_with_dead"))
    rollbacks, rows = F.col("rollbacks"), F.col("dead_rows")
    verdict = ladder([(rollbacks > 100 * rows, "MAJOR"), (rollbacks > 10 * rows, "SIGNIFICANT")], "MINOR")
    return work.join(dead, "cluster_id").select(
        "cluster_id", "commits", "rollbacks", pct("rollbacks", F.col("commits") + rollbacks).alias("rollback_pct"),
        "dead_rows", "tables_with_dead", verdict.alias("verdict"))


ROLLBACK_VS_BLOAT_SQL = f"""
WITH d AS (SELECT cluster_id, sum(xact_commit)::BIGINT AS commits, sum(xact_rollback)::BIGINT AS rollbacks
           FROM {_CURRENT_SQL} WHERE {_NAMED_SQL} GROUP BY cluster_id),
t AS (SELECT cluster_id, sum(n_dead_tup)::BIGINT AS dead_rows, count(*) FILTER (WHERE n_dead_tup > 0)::BIGINT AS tables_with_dead
      FROM {latest_sql("table_samples", ["cluster_id", "relid"])} GROUP BY cluster_id)
SELECT d.cluster_id, commits, rollbacks, {_pct_sql("rollbacks", "commits + rollbacks")} AS rollback_pct, dead_rows,
       tables_with_dead, CASE WHEN rollbacks > 100 * dead_rows THEN 'MAJOR' WHEN rollbacks > 10 * dead_rows
                              THEN 'SIGNIFICANT' ELSE 'MINOR' END AS verdict
FROM d JOIN t ON d.cluster_id = t.cluster_id
"""


LOAD_COUNTERS = ("xact_commit", "xact_rollback", "blks_hit", "blks_read", "temp_bytes")


def setting_change_effect(settings: DataFrame, databases: DataFrame, days: int = 7) -> DataFrame:
    """Every change of a setting with its cluster's load in the ``days`` days up to the last sample of the old value and
    in those after the first sample of the new one.

    A counter that fell was reset and adds its own value. Changes meet the load day by day, so neither a cluster with a
    long history nor one with many changes gathers in one task.
    """
    of_setting = Window.partitionBy("cluster_id", "name").orderBy("sample_ts")
    value = F.trim("setting")
    changes = latest(settings, ["cluster_id", "name", "sample_ts"]).select(
        "cluster_id", "name", F.col("sample_ts").alias("first_new"), F.lag("sample_ts").over(of_setting).alias("last_old"),
        F.lag(value).over(of_setting).alias("old_setting"), value.alias("new_setting"))
    changes = changes.where("last_old IS NOT NULL AND NOT (old_setting <=> new_setting)")

    of_database = Window.partitionBy("cluster_id", "datname").orderBy("sample_ts")
    rose = lambda c: F.when(F.col(c) < F.lag(c).over(of_database), F.col(c)).otherwise(F.col(c) - F.lag(c).over(of_database)).alias(c)
    rises = latest(named_databases(databases), ["cluster_id", "datname", "sample_ts"]).select("cluster_id", "sample_ts", *map(rose, LOAD_COUNTERS))
    load = rises.groupBy("cluster_id", "sample_ts").agg(*(F.sum(c).alias(c) for c in LOAD_COUNTERS)).withColumn("_day", F.to_date("sample_ts"))

    span = F.make_dt_interval(F.lit(days))
    touched = F.array_union(F.sequence(F.date_sub("last_old", days), F.to_date("last_old")), F.sequence(F.to_date("first_new"), F.date_add("first_new", days)))
    ts = F.col("sample_ts")
    periods = {"before": (ts > F.col("last_old") - span) & (ts <= F.col("last_old")), "after": (ts > F.col("first_new")) & (ts <= F.col("first_new") + span)}
    sums = [F.sum(F.when(when, F.col(c))).alias(f"_{c}_{period}") for period, when in periods.items() for c in LOAD_COUNTERS]
    found = changes.withColumn("_day", F.explode(touched)).join(load, ["cluster_id", "_day"], "left").groupBy(*changes.columns).agg(*sums)

    def both(name, build):
        return [build(lambda c, p=period: F.col(f"_{c}_{p}")).alias(f"{name}_{period}") for period in periods]

    txns = lambda c: F.coalesce(c("xact_commit") + c("xact_rollback"), F.lit(0).cast("long"))
    return found.select(
        "cluster_id", "name", "first_new", "last_old", "old_setting", "new_setting", *both("txns", txns),
        *both("rollback_pct", lambda c: pct(c("xact_rollback"), txns(c))), *both("hit_pct", lambda c: pct(c("blks_hit"), c("blks_hit") + c("blks_read"))),
        *both("temp_per_txn", lambda c: F.try_divide(c("temp_bytes").cast("double"), txns(c))))


def _change_sums_sql(period: str, start: str, end: str) -> str:
    sums = ", ".join(f"sum({c})::BIGINT AS {c}" for c in LOAD_COUNTERS)
    return (f"LEFT JOIN LATERAL (SELECT {sums} FROM d WHERE d.cluster_id = c.cluster_id AND d.sample_ts > {start} AND d.sample_ts <= {end}) "
            f"{period} ON true")


_RISES_SQL = ", ".join(f"CASE WHEN {c} < lag({c}) OVER w THEN {c} ELSE {c} - lag({c}) OVER w END AS {c}" for c in LOAD_COUNTERS)
_BOTH_SQL = [", ".join(text.format(p=p, n=f"(coalesce({p}.xact_commit + {p}.xact_rollback, 0))", name=name) for p in ("before", "after")) for name, text in (
    ("txns", "{n} AS {name}_{p}"), ("rollback_pct", "round(100.0 * {p}.xact_rollback / nullif({n}, 0), 2) AS {name}_{p}"),
    ("hit_pct", "round(100.0 * {p}.blks_hit / nullif({p}.blks_hit + {p}.blks_read, 0), 2) AS {name}_{p}"),
    ("temp_per_txn", "{p}.temp_bytes::DOUBLE / nullif({n}, 0) AS {name}_{p}"))]
SETTING_CHANGE_EFFECT_SQL = f"""
WITH s AS (SELECT cluster_id, name, sample_ts AS first_new, lag(sample_ts) OVER w AS last_old, lag(trim(setting)) OVER w AS old_setting,
                  trim(setting) AS new_setting FROM {latest_sql("setting_samples", ["cluster_id", "name", "sample_ts"])}
           WINDOW w AS (PARTITION BY cluster_id, name ORDER BY sample_ts)),
c AS (SELECT * FROM s WHERE last_old IS NOT NULL AND old_setting IS DISTINCT FROM new_setting),
d AS (SELECT cluster_id, sample_ts, {_RISES_SQL} FROM {latest_sql("database_samples", ["cluster_id", "datname", "sample_ts"])}
      WHERE {_NAMED_SQL} WINDOW w AS (PARTITION BY cluster_id, datname ORDER BY sample_ts))
SELECT c.*, {", ".join(_BOTH_SQL)}
FROM c {_change_sums_sql("before", "c.last_old - INTERVAL 7 DAY", "c.last_old")}
{_change_sums_sql("after", "c.first_new", "c.first_new + INTERVAL 7 DAY")}
"""
