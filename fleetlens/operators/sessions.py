"""Sessions and locks from periodic samples of session and lock views.

Reports on "the current state" read the newest sample of each cluster
(``latest_sample``), with exact repeated rows counted once. Blocking is
derived two ways: from lock rows on the same object (``blocking_pairs``,
``lock_wait_tree``) and from each session's list of blocking pids
(``blocking_by_array``). Every join pairs rows of one (cluster, sample), whose
size is bounded by the cluster's connection limit, never by the history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import pct, round_ratio, secs_between, top_per, trimmed_int
from fleetlens.sources.tables import AsOf, latest, latest_sample, latest_sql

SAMPLE = ["cluster_id", "sample_ts"]
# Columns that identify the object a lock is taken on.
LOCK_OBJECT = ("locktype", "database", "relation", "page", "tuple", "virtualxid", "transactionid")
# Tables of the ingestion pipeline, as named in the monitored database.
PIPELINE_NAMES = ("entities", "items", "group_memberships", "message_application_data", "entity_images",
                  "entity_relations")
WRITE_WORDS = (("inserts", "INSERT"), ("updates", "UPDATE"), ("deletes", "DELETE"), ("selects", "SELECT"))

_NEWEST = ("(SELECT DISTINCT * FROM {t} s WHERE sample_ts = "
        "(SELECT max(sample_ts) FROM {t} x WHERE x.cluster_id = s.cluster_id))")
SESSIONS_NOW = _NEWEST.format(t="session_samples")
DISTINCT_SESSIONS = "(SELECT DISTINCT * FROM session_samples)"


def sessions_now(sessions: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Distinct session rows of the newest sample per cluster at or before ``as_of``."""
    return latest_sample(sessions, as_of=as_of)


def _blocked(c: str = "blocked_by") -> Column:
    return F.coalesce(F.size(F.col(c)) > 0, F.lit(False))


def _age(ts: str) -> Column:
    return secs_between("sample_ts", ts)


def active_sessions(sessions: DataFrame, as_of: AsOf = None, preview: int = 200) -> DataFrame:
    """Sessions not idle in the newest sample, with statement and transaction age in seconds."""
    rows = sessions_now(sessions, as_of).filter(F.col("state") != "idle")
    return rows.select("cluster_id", "pid", "usename", "state", _age("query_start").alias("query_secs"),
                       _age("xact_start").alias("txn_secs"), F.substring("query", 1, preview).alias("query_preview")).orderBy("cluster_id", F.desc("query_secs"), "pid")


ACTIVE_SESSIONS_SQL = f"""
SELECT cluster_id, pid, usename, state, epoch_us(sample_ts - query_start) / 1e6 AS query_secs,
       epoch_us(sample_ts - xact_start) / 1e6 AS txn_secs, left(query, 200) AS query_preview
FROM {SESSIONS_NOW} WHERE state <> 'idle'
"""


def long_running_queries(sessions: DataFrame, as_of: AsOf = None, min_secs: int = 30) -> DataFrame:
    """Active sessions of the newest sample whose statement has run over ``min_secs`` seconds."""
    micros = F.timestamp_diff("MICROSECOND", F.col("query_start"), F.col("sample_ts"))
    rows = sessions_now(sessions, as_of).filter((F.col("state") == "active") & (micros > min_secs * 1_000_000))
    return rows.select("cluster_id", "pid", "usename",
                       round_ratio(micros, F.lit(60_000_000)).alias("minutes"), "query").orderBy("cluster_id", micros.desc(), "pid")


LONG_RUNNING_QUERIES_SQL = f"""
SELECT cluster_id, pid, usename,
       round(epoch_us(sample_ts - query_start)::DECIMAL(38,6) / 60000000, 2)::DECIMAL(38,2) AS minutes, query
FROM {SESSIONS_NOW} WHERE state = 'active' AND epoch_us(sample_ts - query_start) > 30000000
"""


def idle_in_transaction(sessions: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Sessions idle inside an open transaction in the newest sample."""
    rows = sessions_now(sessions, as_of).filter(
        F.col("state").like("%transaction%") & F.col("xact_start").isNotNull())
    return rows.select("cluster_id", "pid", "state", _age("xact_start").alias("txn_secs"),
                       _age("state_change").alias("idle_secs")).orderBy("cluster_id", F.desc("txn_secs"), "pid")


IDLE_IN_TRANSACTION_SQL = f"""
SELECT cluster_id, pid, state, epoch_us(sample_ts - xact_start) / 1e6 AS txn_secs,
       epoch_us(sample_ts - state_change) / 1e6 AS idle_secs
FROM {SESSIONS_NOW} WHERE state LIKE '%transaction%' AND xact_start IS NOT NULL
"""


def sessions_by_state(sessions: DataFrame) -> DataFrame:
    """Per cluster, sample and state (NULL included): sessions and the oldest state age."""
    return (sessions.dropDuplicates().groupBy(*SAMPLE, "state")
            .agg(F.count(F.lit(1)).alias("sessions"), F.max(_age("state_change")).alias("max_state_secs")))


SESSIONS_BY_STATE_SQL = f"""
SELECT cluster_id, sample_ts, state, count(*)::BIGINT AS sessions,
       max(epoch_us(sample_ts - state_change) / 1e6) AS max_state_secs
FROM {DISTINCT_SESSIONS} GROUP BY cluster_id, sample_ts, state
"""


def sessions_by_user(sessions: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Sessions of the newest sample by database, user and state, with the oldest connection."""
    return (sessions_now(sessions, as_of).groupBy("cluster_id", "datname", "usename", "state")
            .agg(F.count(F.lit(1)).alias("sessions"), F.min("backend_start").alias("oldest_backend")))


SESSIONS_BY_USER_SQL = f"""
SELECT cluster_id, datname, usename, state, count(*)::BIGINT AS sessions, min(backend_start) AS oldest_backend
FROM {SESSIONS_NOW} GROUP BY cluster_id, datname, usename, state
"""


def setting_as_of(samples: DataFrame, settings: DataFrame, name: str, value: Callable[[Column], Column],
                  alias: str) -> DataFrame:
    """Attach to each (cluster_id, sample_ts) row the value of setting ``name`` as of that time.

    An as-of join without pairing rows: the sample keys and the setting rows
    are unioned and, per cluster in time order, each sample takes the last
    setting row at or before it (setting rows sort first at equal times). The
    window sees one row per sample and per setting change of one cluster.
    Among setting rows of one time the greatest by its columns wins.
    """
    cols = settings.columns
    chosen = (settings.filter(F.col("name") == name)
              .groupBy(*SAMPLE).agg(F.max(F.struct(*[F.col(c) for c in cols])).alias("_s"))
              .select(*SAMPLE, F.struct(value(F.col("_s.setting")).alias("v")).alias("_v"), F.lit(0).alias("_o")))
    keys = samples.select(*SAMPLE).distinct().select(
        *SAMPLE, F.lit(None).cast(chosen.schema["_v"].dataType).alias("_v"), F.lit(1).alias("_o"))
    w = (Window.partitionBy("cluster_id").orderBy("sample_ts", "_o")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = keys.unionByName(chosen).withColumn("_cur", F.last("_v", ignorenulls=True).over(w))
    found = merged.filter(F.col("_o") == 1).select(*SAMPLE, F.col("_cur.v").alias(alias))
    return samples.join(found, SAMPLE, "left")


def connection_summary(sessions: DataFrame, settings: DataFrame) -> DataFrame:
    """Per cluster and sample: sessions by state and lock wait, against max_connections."""
    st = F.col("state")
    counts = (sessions.dropDuplicates().groupBy(*SAMPLE)
              .agg(F.count(F.lit(1)).alias("total"), F.count_if(st == "active").alias("active"),
                   F.count_if(st == "idle").alias("idle"), F.count_if(st == "idle in transaction").alias("idle_in_txn"),
                   F.count_if(F.col("wait_event_type") == "Lock").alias("waiting")))
    out = setting_as_of(counts, settings, "max_connections", trimmed_int, "max_connections")
    return out.select(*SAMPLE, "total", "active", "idle", "idle_in_txn", "waiting", "max_connections",
                      pct("total", "max_connections", scale=1).alias("usage_pct"))


CONNECTION_SUMMARY_SQL = f"""
WITH c AS (SELECT cluster_id, sample_ts, count(*)::BIGINT AS total,
                  count(*) FILTER (WHERE state = 'active')::BIGINT AS active,
                  count(*) FILTER (WHERE state = 'idle')::BIGINT AS idle,
                  count(*) FILTER (WHERE state = 'idle in transaction')::BIGINT AS idle_in_txn,
                  count(*) FILTER (WHERE wait_event_type = 'Lock')::BIGINT AS waiting
           FROM {DISTINCT_SESSIONS} GROUP BY cluster_id, sample_ts),
s AS (SELECT cluster_id, sample_ts, setting FROM (
        SELECT *, row_number() OVER (PARTITION BY cluster_id, sample_ts ORDER BY cluster_id DESC, sample_ts DESC,
               name DESC, setting DESC NULLS LAST, unit DESC NULLS LAST, category DESC NULLS LAST,
               source DESC NULLS LAST, boot_val DESC NULLS LAST, reset_val DESC NULLS LAST) AS r
        FROM setting_samples WHERE name = 'max_connections') WHERE r = 1),
m AS (SELECT c.*, (SELECT CASE WHEN regexp_full_match(trim(s.setting), '[+-]?[0-9]{{1,12}}')
                              AND trim(s.setting)::HUGEINT BETWEEN -2147483648 AND 2147483647
                              THEN trim(s.setting)::INTEGER END
                   FROM s WHERE s.cluster_id = c.cluster_id AND s.sample_ts <= c.sample_ts
                   ORDER BY s.sample_ts DESC LIMIT 1) AS max_connections FROM c)
SELECT *, CASE WHEN max_connections <> 0
               THEN round(100.0 * total::DECIMAL(38,10) / max_connections, 1)::DECIMAL(38,1) END AS usage_pct FROM m
"""


def _lock_pairs(locks: DataFrame, holder_granted: bool | None, left: str, right: str) -> DataFrame:
    """Distinct (cluster, sample, waiter, other) for an ungranted lock and another pid's lock on the same object.

    ``holder_granted`` None accepts any lock of the other pid; True only granted ones.
    Both sides are reduced to distinct (sample, object, pid) before the join.
    """
    obj = [*SAMPLE, *LOCK_OBJECT]
    waiting = locks.filter(~F.col("granted")).select(*obj, F.col("pid").alias(left)).distinct()
    others = locks if holder_granted is None else locks.filter(F.col("granted") == holder_granted)
    others = others.select(*[F.col(c).alias(f"_o_{c}") for c in obj], F.col("pid").alias(right)).distinct()
    on = ([F.col(c) == F.col(f"_o_{c}") for c in SAMPLE]
          + [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in LOCK_OBJECT]
          + [F.col(left) != F.col(right)])
    return waiting.join(others, on).select(*SAMPLE, left, right).distinct()


def _queries_of(sessions: DataFrame, pid_col: str, alias: str) -> DataFrame:
    return sessions.select(*[F.col(c).alias(f"_{alias}_{c}") for c in SAMPLE], F.col("pid").alias(pid_col),
                           F.col("query").alias(alias)).distinct()


def _attach_query(df: DataFrame, sessions: DataFrame, pid_col: str, alias: str) -> DataFrame:
    q = _queries_of(sessions, pid_col, alias)
    on = [F.col(c) == F.col(f"_{alias}_{c}") for c in SAMPLE] + [df[pid_col] == q[pid_col]]
    return df.join(q, on, "left").drop(q[pid_col]).drop(*[f"_{alias}_{c}" for c in SAMPLE])


def blocking_pairs(locks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per sample, which session waits on which: an ungranted lock and another pid's lock on the same object."""
    pairs = _lock_pairs(locks, None, "blocked_pid", "blocking_pid")
    out = _attach_query(pairs, sessions, "blocked_pid", "blocked_query")
    out = _attach_query(out, sessions, "blocking_pid", "blocking_query")
    return out.select(*SAMPLE, "blocked_pid", "blocking_pid", "blocked_query", "blocking_query")


_OBJ_EQ = " AND ".join(f"b.{c} IS NOT DISTINCT FROM h.{c}" for c in LOCK_OBJECT)

BLOCKING_PAIRS_SQL = f"""
WITH p AS (SELECT DISTINCT b.cluster_id, b.sample_ts, b.pid AS blocked_pid, h.pid AS blocking_pid
           FROM lock_samples b JOIN lock_samples h ON b.cluster_id = h.cluster_id AND b.sample_ts = h.sample_ts
             AND {_OBJ_EQ} AND b.pid <> h.pid WHERE NOT b.granted),
q AS (SELECT DISTINCT cluster_id, sample_ts, pid, query FROM session_samples)
SELECT p.cluster_id, p.sample_ts, p.blocked_pid, p.blocking_pid, x.query AS blocked_query, y.query AS blocking_query
FROM p LEFT JOIN q x ON x.cluster_id = p.cluster_id AND x.sample_ts = p.sample_ts AND x.pid = p.blocked_pid
       LEFT JOIN q y ON y.cluster_id = p.cluster_id AND y.sample_ts = p.sample_ts AND y.pid = p.blocking_pid
"""


def blocking_by_array(sessions: DataFrame) -> DataFrame:
    """Blocked sessions paired with each distinct pid of their blocked_by list."""
    rows = sessions.dropDuplicates()
    blocked = rows.filter(_blocked()).select(
        *SAMPLE, F.col("pid").alias("blocked_pid"), _age("query_start").alias("wait_secs"),
        F.col("query").alias("blocked_query"),
        F.explode(F.array_distinct(F.filter("blocked_by", lambda x: x.isNotNull()))).alias("blocking_pid"))
    out = _attach_query(blocked, rows, "blocking_pid", "blocking_query")
    return out.select(*SAMPLE, "blocked_pid", "blocking_pid", "wait_secs", "blocked_query", "blocking_query")


BLOCKING_BY_ARRAY_SQL = f"""
WITH s AS {DISTINCT_SESSIONS},
b AS (SELECT DISTINCT cluster_id, sample_ts, pid, query_start, query, unnest(blocked_by) AS blocking_pid
      FROM s WHERE len(blocked_by) > 0),
q AS (SELECT DISTINCT cluster_id, sample_ts, pid, query FROM s)
SELECT b.cluster_id, b.sample_ts, b.pid AS blocked_pid, b.blocking_pid,
       epoch_us(b.sample_ts - b.query_start) / 1e6 AS wait_secs, b.query AS blocked_query, q.query AS blocking_query
FROM b LEFT JOIN q ON q.cluster_id = b.cluster_id AND q.sample_ts = b.sample_ts AND q.pid = b.blocking_pid
WHERE b.blocking_pid IS NOT NULL
"""


def lock_wait_tree(locks: DataFrame, max_depth: int | None = 10,
                   checkpoint: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Every waiting session's blockers, direct and transitive, with the least depth.

    Breadth-first over the wait-for edges of each sample: level d+1 extends
    the pids first reached at level d by one edge, minus pids already reached
    from the same root, so every (root, pid) is found once, at its least
    depth, and cycles end by themselves. One job per level, at most
    ``max_depth`` (None: as many as the longest chain has); the loop stops early when a level adds nothing.
    ``checkpoint`` cuts the lineage of each level; by default the levels are
    checkpointed into the session's shared checkpoint folder when it has one.
    """
    if checkpoint is None:
        from fleetlens.session import lineage_cut

        checkpoint = lineage_cut(locks.sparkSession)
    edges = _lock_pairs(locks, True, "waiter", "holder")
    reached = edges.select(*SAMPLE, F.col("waiter").alias("root_pid"), F.col("holder").alias("pid"),
                           F.lit(1).alias("depth"))
    if checkpoint is not None:
        reached = checkpoint(reached)
    frontier = reached
    step = edges.select(*[F.col(c).alias(f"_e_{c}") for c in SAMPLE], "waiter", "holder")
    for depth in count(2) if max_depth is None else range(2, max_depth + 1):
        on = [F.col(c) == F.col(f"_e_{c}") for c in SAMPLE] + [F.col("pid") == F.col("waiter")]
        nxt = (frontier.join(step, on).select(*SAMPLE, "root_pid", F.col("holder").alias("pid"))
               .filter(F.col("pid") != F.col("root_pid")).distinct()
               .join(reached.select(*SAMPLE, "root_pid", "pid"), [*SAMPLE, "root_pid", "pid"], "left_anti")
               .withColumn("depth", F.lit(depth)))
        if checkpoint is not None:
            nxt = checkpoint(nxt)
        if nxt.isEmpty():
            break
        reached = reached.unionByName(nxt)
        frontier = nxt
    return reached.select(*SAMPLE, "root_pid", "pid", F.col("depth").cast("int").alias("depth"))


LOCK_WAIT_TREE_SQL = f"""
WITH RECURSIVE e AS (
  SELECT DISTINCT b.cluster_id, b.sample_ts, b.pid AS w, h.pid AS h
  FROM lock_samples b JOIN lock_samples h ON b.cluster_id = h.cluster_id AND b.sample_ts = h.sample_ts
    AND {_OBJ_EQ} AND b.pid <> h.pid WHERE NOT b.granted AND h.granted),
t(cluster_id, sample_ts, root_pid, pid, depth, path) AS (
  SELECT cluster_id, sample_ts, w, h, 1, [w, h] FROM e
  UNION ALL
  SELECT t.cluster_id, t.sample_ts, t.root_pid, e.h, t.depth + 1, list_append(t.path, e.h)
  FROM t JOIN e ON e.cluster_id = t.cluster_id AND e.sample_ts = t.sample_ts AND e.w = t.pid
  WHERE t.depth < 10 AND NOT list_contains(t.path, e.h))
SELECT cluster_id, sample_ts, root_pid, pid, min(depth)::INTEGER AS depth FROM t
GROUP BY cluster_id, sample_ts, root_pid, pid
"""


def blocking_chain_roots(locks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per sample, sessions that hold others up and wait for none, with how many wait for them directly and in all."""
    tree = lock_wait_tree(locks, max_depth=None)
    waiting = tree.select(*SAMPLE, F.col("root_pid").alias("pid")).distinct()
    heads = tree.join(waiting, [*SAMPLE, "pid"], "left_anti").groupBy(*SAMPLE, "pid").agg(
        F.count_if(F.col("depth") == 1).alias("held_directly"), F.count(F.lit(1)).alias("held_total"))
    queries = sessions.groupBy(*SAMPLE, "pid").agg(F.max("query").alias("query"))
    return heads.join(queries, [*SAMPLE, "pid"], "left")


BLOCKING_CHAIN_ROOTS_SQL = f"""
WITH RECURSIVE e AS (
  SELECT DISTINCT b.cluster_id, b.sample_ts, b.pid AS w, h.pid AS h
  FROM lock_samples b JOIN lock_samples h ON b.cluster_id = h.cluster_id AND b.sample_ts = h.sample_ts
    AND {_OBJ_EQ} AND b.pid <> h.pid WHERE NOT b.granted AND h.granted),
t(cluster_id, sample_ts, root, pid) AS (
  SELECT cluster_id, sample_ts, h, w FROM e
  WHERE NOT EXISTS (SELECT 1 FROM e x WHERE x.cluster_id = e.cluster_id AND x.sample_ts = e.sample_ts AND x.w = e.h)
  UNION
  SELECT t.cluster_id, t.sample_ts, t.root, e.w
  FROM t JOIN e ON e.cluster_id = t.cluster_id AND e.sample_ts = t.sample_ts AND e.h = t.pid)
SELECT t.cluster_id, t.sample_ts, t.root AS pid,
       (SELECT count(*) FROM e WHERE e.cluster_id = t.cluster_id AND e.sample_ts = t.sample_ts AND e.h = t.root)::BIGINT AS held_directly,
       count(*)::BIGINT AS held_total,
       (SELECT max(query) FROM session_samples s WHERE s.cluster_id = t.cluster_id AND s.sample_ts = t.sample_ts AND s.pid = t.root) AS query
FROM t GROUP BY t.cluster_id, t.sample_ts, t.root
"""


def locks_with_sessions(locks: DataFrame, sessions: DataFrame, tables: DataFrame) -> DataFrame:
    """Every lock of every sample, with its session and the name of its table where they are known."""
    owners = latest(sessions, [*SAMPLE, "pid"]).select(
        *SAMPLE, "pid", "usename", "application_name", "client_addr", "query_start", "query")
    names = latest(tables, ["cluster_id", "relid"]).select("cluster_id", F.col("relid").alias("relation"), "relname")
    rows = locks.join(owners, [*SAMPLE, "pid"], "left").join(names, ["cluster_id", "relation"], "left")
    return rows.select("lock_id", *SAMPLE, "pid", "locktype", "relation", "relname", "mode", "granted", "usename",
                       "application_name", "client_addr", "query_start", _age("query_start").alias("query_secs"), "query")


LOCKS_WITH_SESSIONS_SQL = f"""
SELECT l.lock_id, l.cluster_id, l.sample_ts, l.pid, l.locktype, l.relation, t.relname, l.mode, l.granted, s.usename,
       s.application_name, s.client_addr, s.query_start, epoch_us(l.sample_ts - s.query_start) / 1e6 AS query_secs, s.query
FROM lock_samples l
LEFT JOIN {latest_sql("session_samples", [*SAMPLE, "pid"])} s
  ON s.cluster_id = l.cluster_id AND s.sample_ts = l.sample_ts AND s.pid = l.pid
LEFT JOIN {latest_sql("table_samples", ["cluster_id", "relid"])} t ON t.cluster_id = l.cluster_id AND t.relid = l.relation
"""


def lock_contention(locks: DataFrame) -> DataFrame:
    """Per sample, relation and mode: relation locks, waiting and granted, where some wait."""
    g = F.col("granted")
    return (locks.filter(F.col("locktype") == "relation").groupBy(*SAMPLE, "relation", "mode")
            .agg(F.count(F.lit(1)).alias("locks"), F.count_if(~g).alias("waiting"), F.count_if(g).alias("granted"))
            .filter(F.col("waiting") > 0))


LOCK_CONTENTION_SQL = """
SELECT cluster_id, sample_ts, relation, mode, count(*)::BIGINT AS locks,
       count(*) FILTER (WHERE NOT granted)::BIGINT AS waiting, count(*) FILTER (WHERE granted)::BIGINT AS granted
FROM lock_samples WHERE locktype = 'relation' GROUP BY cluster_id, sample_ts, relation, mode
HAVING count(*) FILTER (WHERE NOT granted) > 0
"""


def _newest_locks(locks: DataFrame, now: DataFrame) -> DataFrame:
    """Lock rows of the samples in ``now`` (a semi-join on the per-cluster newest sample times)."""
    times = now.select(*SAMPLE).distinct()
    return locks.join(times, SAMPLE, "left_semi")


def longest_lock_holders(sessions: DataFrame, locks: DataFrame, as_of: AsOf = None, top: int = 20) -> DataFrame:
    """Per cluster, the oldest open transactions of the newest sample with the granted locks each holds.

    Granted locks are counted per (sample, pid) before the join.
    """
    now = sessions_now(sessions, as_of)
    held = (_newest_locks(locks, now).filter(F.col("granted")).groupBy(*SAMPLE, "pid")
            .agg(F.count(F.lit(1)).alias("locks_held")))
    rows = (now.filter(F.col("xact_start").isNotNull()).join(held, [*SAMPLE, "pid"], "left")
            .withColumn("txn_secs", _age("xact_start")))
    ranked = top_per(rows, ["cluster_id"], [F.col("txn_secs").desc(), F.col("pid").asc()], top)
    return ranked.select("cluster_id", "pid", "state", "txn_secs",
                         F.coalesce("locks_held", F.lit(0)).cast("bigint").alias("locks_held"))


LONGEST_LOCK_HOLDERS_SQL = f"""
WITH s AS {SESSIONS_NOW},
r AS (SELECT s.cluster_id, s.pid, s.state, epoch_us(s.sample_ts - s.xact_start) / 1e6 AS txn_secs,
             (SELECT count(*) FROM lock_samples l WHERE l.cluster_id = s.cluster_id AND l.sample_ts = s.sample_ts
                AND l.pid = s.pid AND l.granted)::BIGINT AS locks_held
      FROM s WHERE s.xact_start IS NOT NULL)
SELECT cluster_id, pid, state, txn_secs, locks_held FROM (
  SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY txn_secs DESC, pid) AS _r FROM r) WHERE _r <= 20
"""


def wait_event_counts(sessions: DataFrame) -> DataFrame:
    """Per cluster and sample, non-idle sessions by wait event type and event."""
    rows = sessions.dropDuplicates().filter(F.col("wait_event").isNotNull() & (F.col("state") != "idle"))
    return rows.groupBy(*SAMPLE, "wait_event_type", "wait_event").agg(F.count(F.lit(1)).alias("sessions"))


WAIT_EVENT_COUNTS_SQL = f"""
SELECT cluster_id, sample_ts, wait_event_type, wait_event, count(*)::BIGINT AS sessions
FROM {DISTINCT_SESSIONS} WHERE wait_event IS NOT NULL AND state <> 'idle'
GROUP BY cluster_id, sample_ts, wait_event_type, wait_event
"""


def table_write_activity(sessions: DataFrame, locks: DataFrame, tables: DataFrame, as_of: AsOf = None,
                         names: Sequence[str] = PIPELINE_NAMES) -> DataFrame:
    """Per cluster and table, active sessions of the newest sample holding locks on it, by statement kind.

    Sessions without a granted lock, locks on other tables and locks on
    objects with no table row are counted under 'OTHER'.
    """
    from fleetlens.operators.table_health import current_tables

    now = sessions_now(sessions, as_of).filter(F.col("state") == "active")
    held = _newest_locks(locks, now).filter(F.col("granted")).select(*SAMPLE, "pid", "relation")
    names_of = current_tables(tables, as_of).select("cluster_id", F.col("relid").alias("relation"),
                                                    F.col("relname"))
    rows = (now.select(*SAMPLE, "pid", "query").join(held, [*SAMPLE, "pid"], "left")
            .join(names_of, ["cluster_id", "relation"], "left"))
    table_name = F.when(F.col("relname").isin(*names), F.col("relname")).otherwise(F.lit("OTHER"))
    q = F.col("query")
    return (rows.groupBy("cluster_id", table_name.alias("table_name"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 *[F.count_if(q.rlike(f"(?i){word}")).alias(alias) for alias, word in WRITE_WORDS]))


_TABLES_NOW = ("(SELECT cluster_id, relid, relname FROM (SELECT *, row_number() OVER (PARTITION BY cluster_id, relid "
               "ORDER BY sample_ts DESC, schemaname DESC, relname DESC) AS _r FROM table_samples) WHERE _r = 1)")
_NAMES_SQL = ", ".join(f"'{n}'" for n in PIPELINE_NAMES)

TABLE_WRITE_ACTIVITY_SQL = f"""
WITH s AS (SELECT * FROM {SESSIONS_NOW} WHERE state = 'active'),
r AS (SELECT s.cluster_id, s.query, t.relname
      FROM s LEFT JOIN lock_samples l ON l.cluster_id = s.cluster_id AND l.sample_ts = s.sample_ts
                                      AND l.pid = s.pid AND l.granted
             LEFT JOIN {_TABLES_NOW} t ON t.cluster_id = s.cluster_id AND t.relid = l.relation)
SELECT cluster_id, CASE WHEN relname IN ({_NAMES_SQL}) THEN relname ELSE 'OTHER' END AS table_name,
       count(*)::BIGINT AS sessions,
       count(*) FILTER (WHERE regexp_matches(query, 'insert', 'i'))::BIGINT AS inserts,
       count(*) FILTER (WHERE regexp_matches(query, 'update', 'i'))::BIGINT AS updates,
       count(*) FILTER (WHERE regexp_matches(query, 'delete', 'i'))::BIGINT AS deletes,
       count(*) FILTER (WHERE regexp_matches(query, 'select', 'i'))::BIGINT AS selects
FROM r GROUP BY 1, 2
"""


def maintenance_sessions(sessions: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Sessions of the newest sample doing vacuum work, with their runtime."""
    rows = sessions_now(sessions, as_of).filter(F.col("query").contains("autovacuum"))
    return rows.select("cluster_id", "pid", "query", _age("query_start").alias("run_secs"))


MAINTENANCE_SESSIONS_SQL = f"""
SELECT cluster_id, pid, query, epoch_us(sample_ts - query_start) / 1e6 AS run_secs
FROM {SESSIONS_NOW} WHERE contains(query, 'autovacuum')
"""


def blocked_per_sample(sessions: DataFrame) -> DataFrame:
    """(cluster_id, sample_ts, blocked): samples with at least one session with a non-empty blocked_by."""
    return (sessions.filter(_blocked()).groupBy(*SAMPLE).agg(F.count(F.lit(1)).alias("blocked")))


def blocking_episodes(sessions: DataFrame, max_gap_hours: int = 13) -> DataFrame:
    """Runs of consecutive blocked samples per cluster, split where the gap exceeds ``max_gap_hours``.

    Gaps and islands: a window over the blocked samples of a cluster (one row
    per sample, not per session) marks each episode start; a running sum
    numbers the episodes.
    """
    per = blocked_per_sample(sessions)
    w = Window.partitionBy("cluster_id").orderBy("sample_ts")
    gap = F.timestamp_diff("MICROSECOND", F.lag("sample_ts").over(w), F.col("sample_ts"))
    starts = per.withColumn("_new", F.when(gap.isNull() | (gap > max_gap_hours * 3_600_000_000), 1).otherwise(0))
    numbered = starts.withColumn("_ep", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("cluster_id", "_ep")
            .agg(F.min("sample_ts").alias("episode_start"), F.max("sample_ts").alias("episode_end"),
                 F.count(F.lit(1)).alias("samples"), F.max("blocked").alias("peak_blocked"))
            .drop("_ep"))


BLOCKING_EPISODES_SQL = """
WITH p AS (SELECT cluster_id, sample_ts, count(*) AS blocked FROM session_samples
           WHERE len(blocked_by) > 0 GROUP BY cluster_id, sample_ts),
g AS (SELECT *, CASE WHEN lag(sample_ts) OVER (PARTITION BY cluster_id ORDER BY sample_ts) IS NULL
                       OR sample_ts - lag(sample_ts) OVER (PARTITION BY cluster_id ORDER BY sample_ts)
                          > INTERVAL 13 HOUR THEN 1 ELSE 0 END AS n FROM p),
e AS (SELECT *, sum(n) OVER (PARTITION BY cluster_id ORDER BY sample_ts) AS ep FROM g)
SELECT cluster_id, min(sample_ts) AS episode_start, max(sample_ts) AS episode_end, count(*)::BIGINT AS samples,
       max(blocked)::BIGINT AS peak_blocked FROM e GROUP BY cluster_id, ep
"""


def monitor_session_summary(sessions: DataFrame) -> DataFrame:
    """Per cluster: first and last sample, sample count, samples with blocking, WARNING/OK.

    Sessions are reduced to one row per sample (with a blocked flag) before
    the per-cluster aggregate.
    """
    per = sessions.groupBy(*SAMPLE).agg(F.max(_blocked().cast("int")).alias("_b"))
    out = per.groupBy("cluster_id").agg(F.min("sample_ts").alias("started"), F.max("sample_ts").alias("finished"),
                                        F.count(F.lit(1)).alias("samples"),
                                        F.sum("_b").cast("bigint").alias("lock_events"))
    return out.withColumn("verdict", F.when(F.col("lock_events") > 0, "WARNING").otherwise("OK"))


MONITOR_SESSION_SUMMARY_SQL = """
SELECT cluster_id, min(sample_ts) AS started, max(sample_ts) AS finished, count(DISTINCT sample_ts)::BIGINT AS samples,
       count(DISTINCT sample_ts) FILTER (WHERE len(blocked_by) > 0)::BIGINT AS lock_events,
       CASE WHEN count(DISTINCT sample_ts) FILTER (WHERE len(blocked_by) > 0) > 0 THEN 'WARNING' ELSE 'OK' END
         AS verdict
FROM session_samples GROUP BY cluster_id
"""


def blocked_sessions(sessions: DataFrame) -> DataFrame:
    """Per sample, sessions that wait on others (non-empty blocked_by), and their query."""
    rows = sessions.dropDuplicates().filter(_blocked())
    return rows.select(*SAMPLE, "pid", "usename", "blocked_by", "query")


BLOCKED_SESSIONS_SQL = f"""
SELECT cluster_id, sample_ts, pid, usename, blocked_by, query
FROM {DISTINCT_SESSIONS} WHERE len(blocked_by) > 0
"""


def waiting_locks(locks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per sample, ungranted relation locks with their session: user, statement start, wait so far, query."""
    waiting = locks.filter(F.col("relation").isNotNull() & ~F.col("granted"))
    owners = sessions.select(*SAMPLE, "pid", "usename", "query_start", "query").dropDuplicates()
    rows = waiting.join(owners, [*SAMPLE, "pid"])
    return rows.select(*SAMPLE, "locktype", "relation", "mode", "granted", "pid", "usename", "query_start",
                       _age("query_start").alias("lock_secs"), "query")


WAITING_LOCKS_SQL = """
WITH s AS (SELECT DISTINCT cluster_id, sample_ts, pid, usename, query_start, query FROM session_samples)
SELECT l.cluster_id, l.sample_ts, l.locktype, l.relation, l.mode, l.granted, l.pid, s.usename, s.query_start,
       epoch_us(s.sample_ts - s.query_start) / 1e6 AS lock_secs, s.query
FROM lock_samples l JOIN s ON l.cluster_id = s.cluster_id AND l.sample_ts = s.sample_ts AND l.pid = s.pid
WHERE l.relation IS NOT NULL AND NOT l.granted
"""


def open_transactions(sessions: DataFrame, as_of: AsOf = None, top: int = 20) -> DataFrame:
    """Per cluster, the ``top`` sessions of the newest sample holding a transaction id or snapshot, oldest first."""
    rows = sessions_now(sessions, as_of).filter(F.col("backend_xid").isNotNull() | F.col("backend_xmin").isNotNull())
    ranked = top_per(rows, ["cluster_id"], [F.col("query_start").asc_nulls_last(), F.col("pid").asc()], top)
    return ranked.select("cluster_id", "pid", "usename", "application_name", "state", "backend_xid", "backend_xmin",
                         "query_start", _age("query_start").alias("txn_age_secs"),
                         "query")


OPEN_TRANSACTIONS_SQL = f"""
SELECT cluster_id, pid, usename, application_name, state, backend_xid, backend_xmin, query_start,
       epoch_us(sample_ts - query_start) / 1e6 AS txn_age_secs, query
FROM (SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY query_start ASC NULLS LAST, pid) AS r
      FROM {SESSIONS_NOW} WHERE backend_xid IS NOT NULL OR backend_xmin IS NOT NULL)
WHERE r <= 20
"""


def long_transactions(sessions: DataFrame, min_secs: int = 300) -> DataFrame:
    """Per sample, sessions whose transaction is older than ``min_secs`` (they hold back vacuum)."""
    micros = F.timestamp_diff("MICROSECOND", F.col("xact_start"), F.col("sample_ts"))
    rows = sessions.dropDuplicates().filter(F.col("xact_start").isNotNull() & (micros > min_secs * 1_000_000))
    return rows.select(*SAMPLE, "pid", "usename", _age("xact_start").alias("xact_secs"),
                       _age("query_start").alias("query_secs"), "state", "query")


LONG_TRANSACTIONS_SQL = f"""
SELECT cluster_id, sample_ts, pid, usename, epoch_us(sample_ts - xact_start) / 1e6 AS xact_secs,
       epoch_us(sample_ts - query_start) / 1e6 AS query_secs, state, query
FROM {DISTINCT_SESSIONS} WHERE xact_start IS NOT NULL AND epoch_us(sample_ts - xact_start) > 300000000
"""


def session_uptime(sessions: DataFrame, as_of: AsOf = None, skip_type: str = "background writer") -> DataFrame:
    """Sessions of the newest sample (but one backend type; an unknown type is left out too) with uptime and query age."""
    rows = sessions_now(sessions, as_of).filter(F.col("backend_type") != skip_type)
    return rows.select("cluster_id", "pid", "usename", "application_name", "state", "backend_type",
                       _age("backend_start").alias("uptime_secs"), _age("query_start").alias("query_secs"))


SESSION_UPTIME_SQL = f"""
SELECT cluster_id, pid, usename, application_name, state, backend_type,
       epoch_us(sample_ts - backend_start) / 1e6 AS uptime_secs,
       epoch_us(sample_ts - query_start) / 1e6 AS query_secs
FROM {SESSIONS_NOW} WHERE backend_type <> 'background writer'
"""
