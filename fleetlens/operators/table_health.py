"""Table health from snapshot histories of table statistics: bloat, vacuum, scans, I/O.

Every report starts from the latest row per (cluster_id, relid) at ``as_of``
(default: the newest sample of the input). Ratio thresholds are compared in
exact integer arithmetic (dead*100 > 50*live rather than a float ratio).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import ladder, micros_between, pct, round_ratio, top_per
from fleetlens.sources.schemas import SCHEMAS
from fleetlens.sources.tables import AsOf, latest, latest_sql, upto, with_as_of

KEY = ["cluster_id", "relid"]
NAMES = ["schemaname", "relname"]
LATEST = latest_sql("table_samples", KEY)
EPOCH = "1970-01-01 00:00:00"


def current_tables(tables: DataFrame, as_of: AsOf = None, with_time: bool = False) -> DataFrame:
    """Latest row per table; ``with_time`` adds the report time as column ``as_of``."""
    rows = latest(tables, KEY, as_of=as_of)
    return with_as_of(rows, tables, "sample_ts", as_of) if with_time else rows


def _names() -> list[Column]:
    return [F.col(n).asc() for n in NAMES]


def _top(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    return top_per(df, ["cluster_id"], order, k)


def _days_ago(days: int) -> Column:
    return F.col("as_of") - F.make_dt_interval(F.lit(days))


def _ratio_over(dead: Column, live: Column, pct_: int) -> Column:
    """dead/live > pct_/100, exactly; NULL (no rung) when live is 0."""
    return F.when(live != 0, dead * 100 > live * pct_)


def _sql_top(inner: str, order: str, k: int, select: str = "*") -> str:
    return (f"SELECT {select} FROM (SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY {order}) AS _r "
            f"FROM ({inner})) WHERE _r <= {k}")


AS_OF_SQL = "(SELECT max(sample_ts) FROM table_samples)"


def bloat_summary(tables: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Per cluster: tables, live and dead rows, dead %, tables over 50/20/10 % dead, total size."""
    rows = current_tables(tables, as_of)
    d, lv = F.col("n_dead_tup"), F.col("n_live_tup")
    return (rows.groupBy("cluster_id")
            .agg(F.count(F.lit(1)).alias("tables"), F.sum(lv).alias("live"), F.sum(d).alias("dead"),
                 F.count_if(_ratio_over(d, lv, 50)).alias("over_50"),
                 F.count_if(_ratio_over(d, lv, 20)).alias("over_20"),
                 F.count_if(_ratio_over(d, lv, 10)).alias("over_10"),
                 F.sum("total_bytes").alias("total_bytes"))
            .select("cluster_id", "tables", "live", "dead", pct("dead", "live").alias("dead_pct"),
                    "over_50", "over_20", "over_10", "total_bytes"))


BLOAT_SUMMARY_SQL = f"""
SELECT cluster_id, count(*)::BIGINT AS tables, sum(n_live_tup)::BIGINT AS live, sum(n_dead_tup)::BIGINT AS dead,
       CASE WHEN sum(n_live_tup) <> 0 THEN round(100.0 * sum(n_dead_tup)::DECIMAL(38,10) / sum(n_live_tup), 2) END
         AS dead_pct,
       count(*) FILTER (WHERE n_live_tup <> 0 AND n_dead_tup * 100 > n_live_tup * 50)::BIGINT AS over_50,
       count(*) FILTER (WHERE n_live_tup <> 0 AND n_dead_tup * 100 > n_live_tup * 20)::BIGINT AS over_20,
       count(*) FILTER (WHERE n_live_tup <> 0 AND n_dead_tup * 100 > n_live_tup * 10)::BIGINT AS over_10,
       sum(total_bytes)::BIGINT AS total_bytes
FROM {LATEST} GROUP BY cluster_id
"""


def _severity(d: Column, lv: Column, labels: Sequence[str]) -> Column:
    return ladder([(_ratio_over(d, lv, 50), labels[0]), (_ratio_over(d, lv, 20), labels[1]),
                   (_ratio_over(d, lv, 10), labels[2])], labels[3])


def _ts_text(c: str) -> Column:
    return F.coalesce(F.date_format(c, "yyyy-MM-dd HH:mm:ss"), F.lit("NEVER"))


def top_bloated_tables(tables: DataFrame, as_of: AsOf = None, top: int = 20) -> DataFrame:
    """Per cluster, most dead rows, with dead-ratio severity and last vacuum times."""
    rows = current_tables(tables, as_of).filter(F.col("n_dead_tup") > 0)
    ranked = _top(rows, [F.col("n_dead_tup").desc(), *_names()], top)
    d, lv = F.col("n_dead_tup"), F.col("n_live_tup")
    return ranked.select("cluster_id", *NAMES, "n_live_tup", "n_dead_tup", pct(d, lv).alias("dead_pct"),
                         _severity(d, lv, ("CRITICAL", "HIGH", "MODERATE", "LOW")).alias("severity"),
                         _ts_text("last_vacuum").alias("last_vacuum_text"),
                         _ts_text("last_autovacuum").alias("last_autovacuum_text"))


SEVERITY_CASE = """CASE WHEN n_live_tup <> 0 AND n_dead_tup * 100 > n_live_tup * 50 THEN '{0}'
     WHEN n_live_tup <> 0 AND n_dead_tup * 100 > n_live_tup * 20 THEN '{1}'
     WHEN n_live_tup <> 0 AND n_dead_tup * 100 > n_live_tup * 10 THEN '{2}' ELSE '{3}' END"""

TOP_BLOATED_TABLES_SQL = _sql_top(
    f"SELECT * FROM {LATEST} WHERE n_dead_tup > 0", "n_dead_tup DESC, schemaname, relname", 20,
    "cluster_id, schemaname, relname, n_live_tup, n_dead_tup, "
    "CASE WHEN n_live_tup <> 0 THEN round(100.0 * n_dead_tup::DECIMAL(38,10) / n_live_tup, 2) END AS dead_pct, "
    + SEVERITY_CASE.format("CRITICAL", "HIGH", "MODERATE", "LOW") + " AS severity, "
    "coalesce(strftime(last_vacuum, '%Y-%m-%d %H:%M:%S'), 'NEVER') AS last_vacuum_text, "
    "coalesce(strftime(last_autovacuum, '%Y-%m-%d %H:%M:%S'), 'NEVER') AS last_autovacuum_text")

VACUUM_OPTIONS = ("autovacuum_vacuum_threshold", "autovacuum_vacuum_scale_factor")


def table_option(name: str) -> Column:
    """Value of option ``name`` in reloptions ('key=value', split at the first '='; last one wins)."""
    matching = F.filter("reloptions", lambda e: F.substring_index(e, "=", 1) == F.lit(name))
    last = F.element_at(matching, -1)
    return F.when(F.size(matching) > 0, F.regexp_extract(last, r"(?s)^[^=]*=(.*)$", 1))


def effective_vacuum_options(tables: DataFrame, settings: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Per table, autovacuum threshold and scale factor: own option if set, else the cluster setting.

    Cluster settings are pivoted to one row per cluster before the join, so the
    join adds two columns per table and multiplies nothing.
    """
    rows = current_tables(tables, as_of)
    current = latest(settings, ["cluster_id", "name"], as_of=as_of).filter(F.col("name").isin(*VACUUM_OPTIONS))
    per_cluster = current.groupBy("cluster_id").agg(
        *[F.max(F.when(F.col("name") == n, F.trim("setting"))).alias(f"_s_{n}") for n in VACUUM_OPTIONS])
    joined = rows.join(per_cluster, "cluster_id", "left")
    out = [F.col("cluster_id"), *[F.col(n) for n in NAMES]]
    sources = []
    for n, label in zip(VACUUM_OPTIONS, ("threshold", "scale_factor")):
        own = table_option(n)
        src = F.when(own.isNotNull(), F.lit("table")).when(F.col(f"_s_{n}").isNotNull(), F.lit("cluster"))
        out += [F.coalesce(own, F.col(f"_s_{n}")).alias(label), src.alias(f"{label}_source")]
        sources.append(src)
    status = F.when((sources[0] == "table") | (sources[1] == "table"), "custom").otherwise("default")
    return joined.select(*out, status.alias("status"))


def _opt_sql(n: str) -> str:
    m = f"list_filter(reloptions, lambda e: split_part(e, '=', 1) = '{n}')"
    return f"CASE WHEN len({m}) > 0 THEN regexp_extract({m}[-1], '^[^=]*=(.*)$', 1) END"


EFFECTIVE_VACUUM_OPTIONS_SQL = f"""
WITH s AS (SELECT cluster_id,
             max(CASE WHEN name = 'autovacuum_vacuum_threshold' THEN trim(setting) END) AS st,
             max(CASE WHEN name = 'autovacuum_vacuum_scale_factor' THEN trim(setting) END) AS ss
           FROM {latest_sql("setting_samples", ["cluster_id", "name"])} GROUP BY cluster_id),
t AS (SELECT l.*, s.st, s.ss, {_opt_sql("autovacuum_vacuum_threshold")} AS ot,
             {_opt_sql("autovacuum_vacuum_scale_factor")} AS os
      FROM {LATEST} l LEFT JOIN s USING (cluster_id))
SELECT cluster_id, schemaname, relname, coalesce(ot, st) AS threshold,
       CASE WHEN ot IS NOT NULL THEN 'table' WHEN st IS NOT NULL THEN 'cluster' END AS threshold_source,
       coalesce(os, ss) AS scale_factor,
       CASE WHEN os IS NOT NULL THEN 'table' WHEN ss IS NOT NULL THEN 'cluster' END AS scale_factor_source,
       CASE WHEN ot IS NOT NULL OR os IS NOT NULL THEN 'custom' ELSE 'default' END AS status
FROM t
"""


def partition_family_vacuum(tables: DataFrame, as_of: AsOf = None, schema: str = "public",
                            prefix: str = "ledger_p", max_age_days: int = 7, top: int = 15) -> DataFrame:
    """Vacuum status of a table family (schema and name prefix); the last ``top`` names."""
    rows = (current_tables(tables, as_of, with_time=True)
            .filter((F.col("schemaname") == schema) & F.col("relname").like(prefix + "%")))
    last = F.greatest("last_vacuum", "last_autovacuum")
    status = ladder([(last.isNull(), "NEVER VACUUMED"), (last < _days_ago(max_age_days), "OVERDUE")], "RECENT")
    ranked = _top(rows, [F.col("relname").desc()], top)
    return ranked.select("cluster_id", *NAMES, "n_dead_tup", last.alias("last_maintenance"), status.alias("status"))


PARTITION_FAMILY_VACUUM_SQL = _sql_top(
    f"SELECT * FROM {LATEST} WHERE schemaname = 'public' AND relname LIKE 'ledger_p%'", "relname DESC", 15,
    "cluster_id, schemaname, relname, n_dead_tup, greatest(last_vacuum, last_autovacuum) AS last_maintenance, "
    "CASE WHEN greatest(last_vacuum, last_autovacuum) IS NULL THEN 'NEVER VACUUMED' "
    f"WHEN greatest(last_vacuum, last_autovacuum) < {AS_OF_SQL} - INTERVAL 7 DAY THEN 'OVERDUE' "
    "ELSE 'RECENT' END AS status")


def never_vacuumed_tables(tables: DataFrame, as_of: AsOf = None, top: int = 20) -> DataFrame:
    """Per cluster, tables with dead rows never vacuumed manually or automatically."""
    rows = current_tables(tables, as_of).filter(
        F.col("last_vacuum").isNull() & F.col("last_autovacuum").isNull() & (F.col("n_dead_tup") > 0))
    return _top(rows, [F.col("n_dead_tup").desc(), *_names()], top).select(
        "cluster_id", *NAMES, "n_live_tup", "n_dead_tup")


NEVER_VACUUMED_TABLES_SQL = _sql_top(
    f"SELECT * FROM {LATEST} WHERE last_vacuum IS NULL AND last_autovacuum IS NULL AND n_dead_tup > 0",
    "n_dead_tup DESC, schemaname, relname", 20, "cluster_id, schemaname, relname, n_live_tup, n_dead_tup")


def vacuum_overdue(tables: DataFrame, as_of: AsOf = None, min_dead: int = 1000, top: int = 20) -> DataFrame:
    """Per cluster, tables with over ``min_dead`` dead rows whose latest vacuum is oldest."""
    epoch = F.lit(EPOCH).cast("timestamp_ntz")
    last = F.greatest(F.coalesce("last_vacuum", epoch), F.coalesce("last_autovacuum", epoch))
    rows = (current_tables(tables, as_of, with_time=True).filter(F.col("n_dead_tup") > min_dead)
            .withColumn("last_maintenance", last))
    ranked = _top(rows, [F.col("last_maintenance").asc(), F.col("n_dead_tup").desc(), *_names()], top)
    days = F.floor(micros_between("as_of", "last_maintenance") / F.lit(86_400_000_000)).cast("bigint")
    return ranked.select("cluster_id", *NAMES, "n_dead_tup", "last_maintenance", days.alias("days_since"))


VACUUM_OVERDUE_SQL = _sql_top(
    f"SELECT *, greatest(coalesce(last_vacuum, TIMESTAMP '{EPOCH}'), coalesce(last_autovacuum, "
    f"TIMESTAMP '{EPOCH}')) AS lm FROM {LATEST} WHERE n_dead_tup > 1000",
    "lm, n_dead_tup DESC, schemaname, relname", 20,
    f"cluster_id, schemaname, relname, n_dead_tup, lm AS last_maintenance, "
    f"floor((epoch_us({AS_OF_SQL}) - epoch_us(lm)) / 86400000000)::BIGINT AS days_since")


def vacuum_priority(tables: DataFrame, as_of: AsOf = None, top: int = 20) -> DataFrame:
    """Per cluster, P0..P3 by dead ratio and dead count, with the VACUUM command to run."""
    d, lv = F.col("n_dead_tup"), F.col("n_live_tup")
    priority = ladder([(_ratio_over(d, lv, 50) & (d > 1_000_000), "P0"),
                       (_ratio_over(d, lv, 20) & (d > 100_000), "P1"),
                       (_ratio_over(d, lv, 10) & (d > 10_000), "P2")], "P3")
    rows = current_tables(tables, as_of).filter(d > 0).withColumn("priority", priority)
    ranked = _top(rows, [F.col("priority").asc(), d.desc(), *_names()], top)
    command = F.concat(F.lit("VACUUM ANALYZE "), F.col("schemaname"), F.lit("."), F.col("relname"), F.lit(";"))
    return ranked.select("cluster_id", *NAMES, "n_dead_tup", "priority", command.alias("command"))


VACUUM_PRIORITY_SQL = _sql_top(
    "SELECT *, CASE WHEN n_live_tup <> 0 AND n_dead_tup * 100 > n_live_tup * 50 AND n_dead_tup > 1000000 THEN 'P0' "
    "WHEN n_live_tup <> 0 AND n_dead_tup * 100 > n_live_tup * 20 AND n_dead_tup > 100000 THEN 'P1' "
    "WHEN n_live_tup <> 0 AND n_dead_tup * 100 > n_live_tup * 10 AND n_dead_tup > 10000 THEN 'P2' "
    f"ELSE 'P3' END AS priority FROM {LATEST} WHERE n_dead_tup > 0",
    "priority, n_dead_tup DESC, schemaname, relname", 20,
    "cluster_id, schemaname, relname, n_dead_tup, priority, "
    "'VACUUM ANALYZE ' || schemaname || '.' || relname || ';' AS command")


def tuning_candidates(tables: DataFrame, as_of: AsOf = None, min_mods: int = 100_000, top: int = 10) -> DataFrame:
    """Per cluster, most modifications since last analyze above ``min_mods``."""
    rows = current_tables(tables, as_of).filter(F.col("n_mod_since_analyze") > min_mods)
    return _top(rows, [F.col("n_mod_since_analyze").desc(), *_names()], top).select(
        "cluster_id", *NAMES, "n_live_tup", "n_mod_since_analyze")


TUNING_CANDIDATES_SQL = _sql_top(
    f"SELECT * FROM {LATEST} WHERE n_mod_since_analyze > 100000", "n_mod_since_analyze DESC, schemaname, relname",
    10, "cluster_id, schemaname, relname, n_live_tup, n_mod_since_analyze")


def slowdown_estimate(tables: DataFrame, as_of: AsOf = None, min_dead: int = 10_000) -> DataFrame:
    """Tables over ``min_dead`` dead rows with a scan-slowdown band and a timeout-risk band."""
    d, lv = F.col("n_dead_tup"), F.col("n_live_tup")
    slowdown = _severity(d, lv, ("SEVERE (2x+ slower)", "HIGH (20-50% slower)", "MODERATE (10-20% slower)", "LOW"))
    risk = ladder([(d > 1_000_000, "HIGH"), (d > 100_000, "MEDIUM")], "LOW")
    return (current_tables(tables, as_of).filter(d > min_dead)
            .select("cluster_id", *NAMES, "n_dead_tup", slowdown.alias("slowdown"), risk.alias("timeout_risk"))
            .orderBy("cluster_id", F.col("n_dead_tup").desc(), *_names()))


SLOWDOWN_ESTIMATE_SQL = (
    "SELECT cluster_id, schemaname, relname, n_dead_tup, "
    + SEVERITY_CASE.format("SEVERE (2x+ slower)", "HIGH (20-50% slower)", "MODERATE (10-20% slower)", "LOW")
    + " AS slowdown, CASE WHEN n_dead_tup > 1000000 THEN 'HIGH' WHEN n_dead_tup > 100000 THEN 'MEDIUM' "
    f"ELSE 'LOW' END AS timeout_risk FROM {LATEST} WHERE n_dead_tup > 10000")


def scan_ratio(tables: DataFrame, as_of: AsOf = None, top: int = 30) -> DataFrame:
    """Per cluster, most sequential scans, with tuples per sequential scan and index-scan percent."""
    seq, idx = F.col("seq_scan"), F.col("idx_scan")
    rows = current_tables(tables, as_of).filter((seq > 0) | (idx > 0))
    ranked = _top(rows, [seq.desc(), F.col("seq_tup_read").desc(), *_names()], top)
    avg_seq = F.when(seq == 0, F.lit(0)).otherwise(
        ((F.col("seq_tup_read") - F.col("seq_tup_read") % seq) / seq).cast("bigint"))
    return ranked.select("cluster_id", *NAMES, "seq_scan", "idx_scan", avg_seq.alias("avg_seq_tup"),
                         pct(idx, seq + idx).alias("idx_pct"))


SCAN_RATIO_SQL = _sql_top(
    f"SELECT * FROM {LATEST} WHERE seq_scan > 0 OR idx_scan > 0", "seq_scan DESC, seq_tup_read DESC, schemaname, relname",
    30, "cluster_id, schemaname, relname, seq_scan, idx_scan, "
    "CASE WHEN seq_scan = 0 THEN 0 ELSE seq_tup_read // seq_scan END AS avg_seq_tup, "
    "CASE WHEN seq_scan + idx_scan <> 0 THEN round(100.0 * idx_scan::DECIMAL(38,10) / (seq_scan + idx_scan), 2) END"
    " AS idx_pct")


def largest_tables(tables: DataFrame, as_of: AsOf = None, top: int = 30) -> DataFrame:
    """Per cluster, largest tables by total size, with heap and index bytes and dead % of all rows."""
    rows = current_tables(tables, as_of)
    ranked = _top(rows, [F.col("total_bytes").desc(), *_names()], top)
    return ranked.select("cluster_id", *NAMES, "total_bytes", "heap_bytes",
                         (F.col("total_bytes") - F.col("heap_bytes")).alias("index_bytes"),
                         pct("n_dead_tup", F.col("n_live_tup") + F.col("n_dead_tup")).alias("dead_pct"))


LARGEST_TABLES_SQL = _sql_top(
    f"SELECT * FROM {LATEST}", "total_bytes DESC, schemaname, relname", 30,
    "cluster_id, schemaname, relname, total_bytes, heap_bytes, total_bytes - heap_bytes AS index_bytes, "
    "CASE WHEN n_live_tup + n_dead_tup <> 0 THEN "
    "round(100.0 * n_dead_tup::DECIMAL(38,10) / (n_live_tup + n_dead_tup), 2) END AS dead_pct")


def table_io_ratios(tables: DataFrame, as_of: AsOf = None, top: int = 30) -> DataFrame:
    """Per cluster, most heap block reads, with heap and index cache-hit percent."""
    rows = current_tables(tables, as_of)
    ranked = _top(rows, [F.col("heap_blks_read").desc_nulls_last(), *_names()], top)
    return ranked.select(
        "cluster_id", *NAMES, "heap_blks_read",
        pct("heap_blks_hit", F.col("heap_blks_hit") + F.col("heap_blks_read")).alias("heap_hit_pct"),
        pct("idx_blks_hit", F.col("idx_blks_hit") + F.col("idx_blks_read")).alias("idx_hit_pct"))


TABLE_IO_RATIOS_SQL = _sql_top(
    f"SELECT * FROM {LATEST}", "heap_blks_read DESC NULLS LAST, schemaname, relname", 30,
    "cluster_id, schemaname, relname, heap_blks_read, "
    "CASE WHEN heap_blks_hit + heap_blks_read <> 0 THEN "
    "round(100.0 * heap_blks_hit::DECIMAL(38,10) / (heap_blks_hit + heap_blks_read), 2) END AS heap_hit_pct, "
    "CASE WHEN idx_blks_hit + idx_blks_read <> 0 THEN "
    "round(100.0 * idx_blks_hit::DECIMAL(38,10) / (idx_blks_hit + idx_blks_read), 2) END AS idx_hit_pct")


def maintenance_history(tables: DataFrame, as_of: AsOf = None, top: int = 30) -> DataFrame:
    """Hours since last vacuum; a manual vacuum wins over an automatic one even when older."""
    last = F.coalesce("last_vacuum", "last_autovacuum")
    rows = (current_tables(tables, as_of, with_time=True).withColumn("last_maintenance", last)
            .withColumn("hours_since", round_ratio(micros_between("as_of", "last_maintenance"),
                                                   F.lit(3_600_000_000))))
    ranked = _top(rows, [F.col("hours_since").desc_nulls_first(), *_names()], top)
    return ranked.select("cluster_id", *NAMES, "last_maintenance", "hours_since", "vacuum_count", "autovacuum_count")


MAINTENANCE_HISTORY_SQL = _sql_top(
    f"SELECT *, coalesce(last_vacuum, last_autovacuum) AS lm, "
    f"round((epoch_us({AS_OF_SQL}) - epoch_us(coalesce(last_vacuum, last_autovacuum)))::DECIMAL(38,6) "
    f"/ 3600000000, 2) AS hs FROM {LATEST}",
    "hs DESC NULLS FIRST, schemaname, relname", 30,
    "cluster_id, schemaname, relname, lm AS last_maintenance, hs AS hours_since, vacuum_count, autovacuum_count")


def bloat_levels(tables: DataFrame, as_of: AsOf = None, top: int = 30) -> DataFrame:
    """Per cluster, most dead rows, banded by absolute dead count."""
    d = F.col("n_dead_tup")
    level = ladder([(d > 1_000_000, "CRITICAL"), (d > 100_000, "HIGH"), (d > 10_000, "MEDIUM")], "LOW")
    return _top(current_tables(tables, as_of), [d.desc(), *_names()], top).select(
        "cluster_id", *NAMES, "n_dead_tup", level.alias("level"))


BLOAT_LEVELS_SQL = _sql_top(
    f"SELECT * FROM {LATEST}", "n_dead_tup DESC, schemaname, relname", 30,
    "cluster_id, schemaname, relname, n_dead_tup, CASE WHEN n_dead_tup > 1000000 THEN 'CRITICAL' "
    "WHEN n_dead_tup > 100000 THEN 'HIGH' WHEN n_dead_tup > 10000 THEN 'MEDIUM' ELSE 'LOW' END AS level")


def needs_vacuum_now(tables: DataFrame, as_of: AsOf = None, max_age_days: int = 7, max_dead: int = 100_000,
                     top: int = 30) -> DataFrame:
    """Tables with dead > 10 % of live, last vacuum over ``max_age_days`` old, or many dead rows.

    Three-valued OR: a NULL last vacuum leaves its term unknown, not true.
    """
    d, lv = F.col("n_dead_tup"), F.col("n_live_tup")
    last = F.coalesce("last_vacuum", "last_autovacuum")
    rows = (current_tables(tables, as_of, with_time=True)
            .filter((d * 10 > lv) | (last < _days_ago(max_age_days)) | (d > max_dead)))
    return _top(rows, [d.desc(), *_names()], top).select(
        "cluster_id", *NAMES, "n_live_tup", "n_dead_tup", last.alias("last_maintenance"))


NEEDS_VACUUM_NOW_SQL = _sql_top(
    f"SELECT * FROM {LATEST} WHERE n_dead_tup * 10 > n_live_tup OR "
    f"coalesce(last_vacuum, last_autovacuum) < {AS_OF_SQL} - INTERVAL 7 DAY OR n_dead_tup > 100000",
    "n_dead_tup DESC, schemaname, relname", 30,
    "cluster_id, schemaname, relname, n_live_tup, n_dead_tup, coalesce(last_vacuum, last_autovacuum) AS last_maintenance")


def stats_staleness(tables: DataFrame, as_of: AsOf = None, max_age_days: int = 7, top: int = 30) -> DataFrame:
    """Per cluster, tables whose planner statistics are most stale (modifications vs live rows)."""
    last = F.greatest("last_analyze", "last_autoanalyze")
    rows = (current_tables(tables, as_of, with_time=True)
            .withColumn("stale_pct", pct("n_mod_since_analyze", "n_live_tup"))
            .withColumn("last_analyzed", last))
    s = F.col("stale_pct")
    status = ladder([(s > 20, "Critical"), (s > 10, "High"), (F.col("last_analyzed") < _days_ago(max_age_days), "Stale")],
                    "OK")
    ranked = _top(rows, [s.desc_nulls_last(), *_names()], top)
    return ranked.select("cluster_id", *NAMES, "n_mod_since_analyze", "stale_pct", "last_analyzed",
                         status.alias("status"))


STATS_STALENESS_SQL = _sql_top(
    "SELECT *, CASE WHEN n_live_tup <> 0 THEN round(100.0 * n_mod_since_analyze::DECIMAL(38,10) / n_live_tup, 2) END"
    f" AS sp, greatest(last_analyze, last_autoanalyze) AS la FROM {LATEST}",
    "sp DESC NULLS LAST, schemaname, relname", 30,
    "cluster_id, schemaname, relname, n_mod_since_analyze, sp AS stale_pct, la AS last_analyzed, "
    f"CASE WHEN sp > 20 THEN 'Critical' WHEN sp > 10 THEN 'High' WHEN la < {AS_OF_SQL} - INTERVAL 7 DAY "
    "THEN 'Stale' ELSE 'OK' END AS status")


def fragmentation_risk(tables: DataFrame, as_of: AsOf = None, top: int = 20) -> DataFrame:
    """Per cluster, most modified tables with a fragmentation band from modifications and vacuum age."""
    mods = F.col("n_tup_upd") + F.col("n_tup_del")
    last = F.coalesce("last_vacuum", "last_autovacuum")
    rows = current_tables(tables, as_of, with_time=True).withColumn("mods", mods).withColumn("last_maintenance", last)
    m, lm = F.col("mods"), F.col("last_maintenance")
    risk = ladder([((m > 1_000_000) & (lm < _days_ago(3)), "High"), ((m > 500_000) & (lm < _days_ago(7)), "Medium")],
                  "Low")
    return _top(rows, [m.desc(), *_names()], top).select("cluster_id", *NAMES, "mods", "last_maintenance",
                                                          risk.alias("risk"))


FRAGMENTATION_RISK_SQL = _sql_top(
    f"SELECT *, n_tup_upd + n_tup_del AS mods, coalesce(last_vacuum, last_autovacuum) AS lm FROM {LATEST}",
    "mods DESC, schemaname, relname", 20,
    "cluster_id, schemaname, relname, mods, lm AS last_maintenance, "
    f"CASE WHEN mods > 1000000 AND lm < {AS_OF_SQL} - INTERVAL 3 DAY THEN 'High' "
    f"WHEN mods > 500000 AND lm < {AS_OF_SQL} - INTERVAL 7 DAY THEN 'Medium' ELSE 'Low' END AS risk")


def custom_table_options(tables: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Tables with any storage or autovacuum option of their own, largest first."""
    rows = current_tables(tables, as_of).filter(F.col("reloptions").isNotNull() & (F.size("reloptions") > 0))
    return (rows.select("cluster_id", *NAMES, F.array_join("reloptions", ", ").alias("options"), "total_bytes")
            .orderBy("cluster_id", F.col("total_bytes").desc(), *_names()))


CUSTOM_TABLE_OPTIONS_SQL = (
    "SELECT cluster_id, schemaname, relname, array_to_string(reloptions, ', ') AS options, total_bytes "
    f"FROM {LATEST} WHERE reloptions IS NOT NULL AND len(reloptions) > 0")


def seqscan_suspects(tables: DataFrame, as_of: AsOf = None, min_seq: int = 100, min_rows: int = 10_000,
                     top: int = 30) -> DataFrame:
    """Large tables scanned sequentially often, with index scans missing or fewer."""
    seq, idx = F.col("seq_scan"), F.col("idx_scan")
    rows = current_tables(tables, as_of).filter(
        (seq > min_seq) & (F.col("n_live_tup") > min_rows) & (idx.isNull() | (idx < seq)))
    ranked = _top(rows, [F.col("seq_tup_read").desc(), *_names()], top)
    return ranked.select("cluster_id", *NAMES, "seq_scan", "idx_scan", "n_live_tup",
                         pct(seq, seq + F.coalesce(idx, F.lit(0))).alias("seq_pct"))


SEQSCAN_SUSPECTS_SQL = _sql_top(
    f"SELECT * FROM {LATEST} WHERE seq_scan > 100 AND n_live_tup > 10000 AND (idx_scan IS NULL OR idx_scan < seq_scan)",
    "seq_tup_read DESC, schemaname, relname", 30,
    "cluster_id, schemaname, relname, seq_scan, idx_scan, n_live_tup, "
    "round(100.0 * seq_scan::DECIMAL(38,10) / (seq_scan + coalesce(idx_scan, 0)), 2) AS seq_pct")


def hot_update_share(tables: DataFrame, as_of: AsOf = None, top: int = 30) -> DataFrame:
    """Inserts, updates, deletes and the percent of heap-only updates, most written tables first."""
    rows = current_tables(tables, as_of)
    writes = F.col("n_tup_ins") + F.col("n_tup_upd") + F.col("n_tup_del")
    ranked = _top(rows, [writes.desc(), *_names()], top)
    hot = F.when(F.col("n_tup_upd") == 0, F.lit(0).cast("decimal(38,2)")).otherwise(pct("n_tup_hot_upd", "n_tup_upd"))
    return ranked.select("cluster_id", *NAMES, "n_tup_ins", "n_tup_upd", "n_tup_del", hot.alias("hot_pct"))


HOT_UPDATE_SHARE_SQL = _sql_top(
    f"SELECT * FROM {LATEST}", "n_tup_ins + n_tup_upd + n_tup_del DESC, schemaname, relname", 30,
    "cluster_id, schemaname, relname, n_tup_ins, n_tup_upd, n_tup_del, "
    "CASE WHEN n_tup_upd = 0 THEN 0 ELSE round(100.0 * n_tup_hot_upd::DECIMAL(38,10) / n_tup_upd, 2) END AS hot_pct")


COUNTERS = ("n_tup_ins", "n_tup_upd", "n_tup_del", "seq_scan", "idx_scan")


def counter_deltas(tables: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Per table and sample, counter increases since the previous sample (a drop is a reset).

    delta = cur - prev when cur >= prev, else cur; NULL on the first sample of a
    table and when either side is NULL. Partitioned per table, so a window
    holds one table's samples.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*KEY).orderBy("sample_ts")
    rows = tables if as_of is None else tables.filter(F.col("sample_ts") <= F.lit(as_of).cast("timestamp_ntz"))
    rows = rows.select(*KEY, "sample_ts", *COUNTERS).dropDuplicates()
    out = []
    for c in COUNTERS:
        prev = F.lag(c).over(w)
        out.append(F.when(F.col(c) >= prev, F.col(c) - prev).when(prev.isNotNull(), F.col(c)).alias(
            {"n_tup_ins": "ins_delta", "n_tup_upd": "upd_delta", "n_tup_del": "del_delta",
             "seq_scan": "seq_scan_delta", "idx_scan": "idx_scan_delta"}[c]))
    return rows.select(*KEY, "sample_ts", *out)


COUNTER_DELTAS_SQL = """
WITH h AS (SELECT DISTINCT cluster_id, relid, sample_ts, n_tup_ins, n_tup_upd, n_tup_del, seq_scan, idx_scan
           FROM table_samples)
SELECT cluster_id, relid, sample_ts,
""" + ",\n".join(
    f"  CASE WHEN {c} >= lag({c}) OVER w THEN {c} - lag({c}) OVER w WHEN lag({c}) OVER w IS NOT NULL THEN {c} END"
    f" AS {a}" for c, a in zip(COUNTERS, ("ins_delta", "upd_delta", "del_delta", "seq_scan_delta", "idx_scan_delta"))
) + "\nFROM h WINDOW w AS (PARTITION BY cluster_id, relid ORDER BY sample_ts)"


# Pipeline tables whose index use is listed (names as in the monitored database).
INDEX_USE_TABLES = ("entities", "group_memberships", "items", "entity_images", "personal_details", "phone_appdata",
                    "message_application_data", "item_reactions", "entity_relations", "group_application_data")
# Pipeline tables whose size and dead rows are listed: the same tables plus the country lookup.
SIZE_TABLES = INDEX_USE_TABLES + ("countries",)


def _names_in(names: Sequence[str]) -> Column:
    return F.col("relname").isin(list(names))


def _names_sql(names: Sequence[str]) -> str:
    return ", ".join(f"'{n}'" for n in names)


def index_usage_pct(tables: DataFrame, as_of: AsOf = None, names: Sequence[str] = INDEX_USE_TABLES) -> DataFrame:
    """Chosen tables: sequential and index scans and the index share of scans (0 without scans or index)."""
    rows = current_tables(tables, as_of).filter(_names_in(names))
    seq, idx = F.col("seq_scan"), F.col("idx_scan")
    share = F.when(seq + idx > 0, pct(idx, seq + idx)).otherwise(F.lit(0).cast("decimal(38,2)"))
    return rows.select("cluster_id", "schemaname", F.col("relname").alias("table_name"), "seq_scan", "idx_scan",
                       share.alias("index_usage_pct"), F.col("n_live_tup").alias("row_count"))


INDEX_USAGE_PCT_SQL = f"""
SELECT cluster_id, schemaname, relname AS table_name, seq_scan, idx_scan,
       CASE WHEN seq_scan + idx_scan > 0
            THEN round(100.0 * idx_scan::DECIMAL(38,10) / (seq_scan + idx_scan), 2)
            ELSE 0 END::DECIMAL(38,2) AS index_usage_pct,
       n_live_tup AS row_count
FROM {LATEST} WHERE relname IN ({_names_sql(INDEX_USE_TABLES)})
"""


def size_and_bloat(tables: DataFrame, as_of: AsOf = None, names: Sequence[str] = SIZE_TABLES) -> DataFrame:
    """Chosen tables: live and dead rows, dead percent of all rows (0 when no live row), maintenance times, size."""
    rows = current_tables(tables, as_of).filter(_names_in(names))
    d, lv = F.col("n_dead_tup"), F.col("n_live_tup")
    dead = F.when(lv > 0, pct(d, lv + d)).otherwise(F.lit(0).cast("decimal(38,2)"))
    return rows.select("cluster_id", "schemaname", F.col("relname").alias("table_name"),
                       lv.alias("live_rows"), d.alias("dead_rows"), dead.alias("dead_pct"), "last_vacuum",
                       "last_autovacuum", "last_analyze", "last_autoanalyze", "total_bytes")


SIZE_AND_BLOAT_SQL = f"""
SELECT cluster_id, schemaname, relname AS table_name, n_live_tup AS live_rows, n_dead_tup AS dead_rows,
       CASE WHEN n_live_tup > 0 THEN round(100.0 * n_dead_tup::DECIMAL(38,10) / (n_live_tup + n_dead_tup), 2)
            ELSE 0 END::DECIMAL(38,2) AS dead_pct,
       last_vacuum, last_autovacuum, last_analyze, last_autoanalyze, total_bytes
FROM {LATEST} WHERE relname IN ({_names_sql(SIZE_TABLES)})
"""


def dead_rows_over(tables: DataFrame, as_of: AsOf = None, min_dead: int = 10_000) -> DataFrame:
    """Tables with more than ``min_dead`` dead rows, with dead percent of all rows and autovacuum history."""
    rows = current_tables(tables, as_of).filter(F.col("n_dead_tup") > min_dead)
    d, lv = F.col("n_dead_tup"), F.col("n_live_tup")
    return rows.select("cluster_id", "schemaname", "relname", d, lv, pct(d, lv + d).alias("dead_pct"),
                       "last_autovacuum", "autovacuum_count", "total_bytes")


DEAD_ROWS_OVER_SQL = f"""
SELECT cluster_id, schemaname, relname, n_dead_tup, n_live_tup,
       CASE WHEN n_live_tup + n_dead_tup <> 0
            THEN round(100.0 * n_dead_tup::DECIMAL(38,10) / (n_live_tup + n_dead_tup), 2) END AS dead_pct,
       last_autovacuum, autovacuum_count, total_bytes
FROM {LATEST} WHERE n_dead_tup > 10000
"""


def _whole_days_since(ts: str) -> Column:
    """Whole days from ``ts`` to as_of: seconds rounded half up, then divided by 86400; 9999 when never."""
    secs = F.floor((micros_between("as_of", ts) + F.lit(500_000)) / F.lit(1_000_000))
    return F.coalesce(F.floor(secs / F.lit(86_400)), F.lit(9999)).cast("bigint")


def table_detail(tables: DataFrame, as_of: AsOf = None, schemaname: str | None = None,
                 relname: str | None = None) -> DataFrame:
    """Per table (optionally one schema or name): rows, writes, HOT-update percent, sizes, vacuum ages in days."""
    rows = current_tables(tables, as_of, with_time=True)
    if schemaname is not None:
        rows = rows.filter(F.col("schemaname") == schemaname)
    if relname is not None:
        rows = rows.filter(F.col("relname") == relname)
    d, lv = F.col("n_dead_tup"), F.col("n_live_tup")
    return rows.select(
        "cluster_id", "schemaname", "relname", lv.alias("live_tuples"), d.alias("dead_tuples"),
        pct(d, lv).alias("dead_pct"), "n_tup_ins", "n_tup_upd", "n_tup_del", "n_tup_hot_upd",
        pct("n_tup_hot_upd", "n_tup_upd").alias("hot_update_pct"), "heap_bytes", "total_bytes",
        _ts_text("last_vacuum").alias("last_manual_vacuum"), _ts_text("last_autovacuum").alias("last_autovacuum"),
        _whole_days_since("last_vacuum").alias("days_since_manual_vacuum"),
        _whole_days_since("last_autovacuum").alias("days_since_autovacuum"))


TABLE_DETAIL_SQL = f"""
SELECT cluster_id, schemaname, relname, n_live_tup AS live_tuples, n_dead_tup AS dead_tuples,
       CASE WHEN n_live_tup <> 0 THEN round(100.0 * n_dead_tup::DECIMAL(38,10) / n_live_tup, 2) END AS dead_pct,
       n_tup_ins, n_tup_upd, n_tup_del, n_tup_hot_upd,
       CASE WHEN n_tup_upd <> 0 THEN round(100.0 * n_tup_hot_upd::DECIMAL(38,10) / n_tup_upd, 2) END
         AS hot_update_pct,
       heap_bytes, total_bytes,
       coalesce(strftime(last_vacuum, '%Y-%m-%d %H:%M:%S'), 'NEVER') AS last_manual_vacuum,
       coalesce(strftime(last_autovacuum, '%Y-%m-%d %H:%M:%S'), 'NEVER') AS last_autovacuum,
       coalesce(floor(floor((epoch_us({AS_OF_SQL}) - epoch_us(last_vacuum) + 500000) / 1000000) / 86400),
                9999)::BIGINT AS days_since_manual_vacuum,
       coalesce(floor(floor((epoch_us({AS_OF_SQL}) - epoch_us(last_autovacuum) + 500000) / 1000000) / 86400),
                9999)::BIGINT AS days_since_autovacuum
FROM {LATEST}
"""


def vacuum_effect(tables: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Per table, the vacuums between its samples, the dead rows before and after them, and how many removed none.

    A vacuum lies between two samples if the later one reports a vacuum after the earlier one was taken. Exact repeated
    samples count once; tables without a vacuum have no row.
    """
    from pyspark.sql import Window

    every = F.struct(*tables.columns)
    w = Window.partitionBy(*KEY).orderBy("sample_ts", *tables.columns)
    rows = upto(tables, "sample_ts", as_of).withColumn("_repeat", every.eqNullSafe(F.lag(every).over(w))).where(~F.col("_repeat"))
    rows = rows.withColumns({"_ts": F.lag("sample_ts").over(w), "_dead": F.lag("n_dead_tup").over(w)})
    vacuumed = F.greatest("last_vacuum", "last_autovacuum") > F.col("_ts")
    over = lambda c: F.sum(F.when(vacuumed, F.col(c)))
    names = F.max(F.struct("sample_ts", *tables.columns)).alias("_last")
    found = rows.groupBy(*KEY).agg(names, F.count_if(vacuumed).alias("vacuums"), over("_dead").alias("dead_before"), over("n_dead_tup").alias("dead_after"),
                                   F.count_if(vacuumed & (F.col("_dead") > 0) & (F.col("n_dead_tup") >= F.col("_dead"))).alias("without_effect"))
    return found.where("vacuums > 0").select(*KEY, "_last.schemaname", "_last.relname", "vacuums", "dead_before", "dead_after",
                                             pct(F.col("dead_before") - F.col("dead_after"), "dead_before").alias("removed_pct"), "without_effect")


_IN_ORDER = ", ".join(f'"{f.name}" NULLS FIRST' for f in SCHEMAS["table_samples"].fields)
VACUUM_EFFECT_SQL = f"""
WITH l AS (SELECT *, lag(sample_ts) OVER w AS ps, lag(n_dead_tup) OVER w AS pd, row_number() OVER w AS n
           FROM (SELECT DISTINCT * FROM table_samples) WINDOW w AS (PARTITION BY cluster_id, relid ORDER BY sample_ts, {_IN_ORDER})),
v AS (SELECT *, coalesce(last_vacuum > ps, false) OR coalesce(last_autovacuum > ps, false) AS vac FROM l),
s AS (SELECT cluster_id, relid, arg_max(schemaname, n) AS schemaname, arg_max(relname, n) AS relname, count(*) FILTER (vac) AS vacuums,
             sum(pd) FILTER (vac)::BIGINT AS b, sum(n_dead_tup) FILTER (vac)::BIGINT AS a,
             count(*) FILTER (vac AND pd > 0 AND n_dead_tup >= pd) AS none FROM v GROUP BY cluster_id, relid)
SELECT cluster_id, relid, schemaname, relname, vacuums, b, a,
       round((100 * (b - a))::DECIMAL(38,6) / nullif(b, 0), 2)::DECIMAL(38,2) AS removed_pct, none
FROM s WHERE vacuums > 0
"""
