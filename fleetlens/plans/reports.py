"""The fleet health report set, run as of one time into a report store, once or as a stream.

``FLEET_REPORTS`` maps the name of every report over the snapshot tables to a
function of those tables and ``as_of``. ``run_reports`` writes every report to ``store/<name>``
partitioned by ``as_of`` (dynamic partition overwrite: re-running one as_of
replaces exactly its partition) and returns an index of what was written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators import indexes as ix
from fleetlens.operators import sessions as ss
from fleetlens.operators import settings as st
from fleetlens.operators import statements as sm
from fleetlens.operators import table_health as th
from fleetlens.session import store_dir
from fleetlens.sources.schemas import SNAPSHOT_TABLES
from fleetlens.sources.tables import AsOf, latest, latest_sample, read_table, upto
from fleetlens.streaming import jobs

Tables = Mapping[str, DataFrame]
S, T, I, SE, L, SET = ("statement_samples", "table_samples", "index_samples", "session_samples", "lock_samples",
                       "setting_samples")

# Reports on the current state of each object, or on the newest session sample of each cluster.
CURRENT_REPORTS: dict[str, Callable[[Tables, AsOf], DataFrame]] = {
    "statement_latest": lambda t, a: sm.statement_latest(t[S], a),
    "slowest_statements": lambda t, a: sm.slowest_statements(t[S], a),
    "statement_time_share": lambda t, a: sm.statement_time_share(t[S], a),
    "worst_cache_statements": lambda t, a: sm.worst_cache_statements(t[S], a),
    "temp_heavy_statements": lambda t, a: sm.temp_heavy_statements(t[S], a),
    "unstable_statements": lambda t, a: sm.unstable_statements(t[S], a),
    "memory_pressure_bands": lambda t, a: sm.memory_pressure_bands(t[S], a),
    "work_mem_advice": lambda t, a: sm.work_mem_advice(t[S], a),
    "call_frequency": lambda t, a: sm.call_frequency(t[S], a),
    "latency_bands": lambda t, a: sm.latency_bands(t[S], a),
    "row_volume_bands": lambda t, a: sm.row_volume_bands(t[S], a),
    "statements_touching_tables": lambda t, a: sm.statements_touching_tables(t[S], a),
    "statement_fleet_comparison": lambda t, a: sm.statement_fleet_comparison(t[S], a),
    "top_statement_seconds": lambda t, a: sm.top_statement_seconds(t[S], a),
    "bloat_summary": lambda t, a: th.bloat_summary(t[T], a),
    "top_bloated_tables": lambda t, a: th.top_bloated_tables(t[T], a),
    "effective_vacuum_options": lambda t, a: th.effective_vacuum_options(t[T], t[SET], a),
    "never_vacuumed_tables": lambda t, a: th.never_vacuumed_tables(t[T], a),
    "vacuum_overdue": lambda t, a: th.vacuum_overdue(t[T], a),
    "vacuum_priority": lambda t, a: th.vacuum_priority(t[T], a),
    "tuning_candidates": lambda t, a: th.tuning_candidates(t[T], a),
    "slowdown_estimate": lambda t, a: th.slowdown_estimate(t[T], a),
    "scan_ratio": lambda t, a: th.scan_ratio(t[T], a),
    "largest_tables": lambda t, a: th.largest_tables(t[T], a),
    "table_io_ratios": lambda t, a: th.table_io_ratios(t[T], a),
    "maintenance_history": lambda t, a: th.maintenance_history(t[T], a),
    "needs_vacuum_now": lambda t, a: th.needs_vacuum_now(t[T], a),
    "stats_staleness": lambda t, a: th.stats_staleness(t[T], a),
    "fragmentation_risk": lambda t, a: th.fragmentation_risk(t[T], a),
    "seqscan_suspects": lambda t, a: th.seqscan_suspects(t[T], a),
    "hot_update_share": lambda t, a: th.hot_update_share(t[T], a),
    "index_usage_pct": lambda t, a: th.index_usage_pct(t[T], a),
    "size_and_bloat": lambda t, a: th.size_and_bloat(t[T], a),
    "dead_rows_over": lambda t, a: th.dead_rows_over(t[T], a),
    "table_detail": lambda t, a: th.table_detail(t[T], a),
    "index_size_share": lambda t, a: ix.index_size_share(t[I], t[T], a),
    "unused_indexes": lambda t, a: ix.unused_indexes(t[I], a),
    "low_usage_indexes": lambda t, a: ix.low_usage_indexes(t[I], a),
    "redundant_index_pairs": lambda t, a: ix.redundant_index_pairs(t[I], a),
    "tables_without_secondary_index": lambda t, a: ix.tables_without_secondary_index(t[T], t[I], a),
    "large_indexes": lambda t, a: ix.large_indexes(t[I], a),
    "index_health_per_table": lambda t, a: ix.index_health_per_table(t[T], t[I], a),
    "active_sessions": lambda t, a: ss.active_sessions(t[SE], a),
    "long_running_queries": lambda t, a: ss.long_running_queries(t[SE], a),
    "idle_in_transaction": lambda t, a: ss.idle_in_transaction(t[SE], a),
    "sessions_by_user": lambda t, a: ss.sessions_by_user(t[SE], a),
    "longest_lock_holders": lambda t, a: ss.longest_lock_holders(t[SE], t[L], a),
    "table_write_activity": lambda t, a: ss.table_write_activity(t[SE], t[L], t[T], a),
    "maintenance_sessions": lambda t, a: ss.maintenance_sessions(t[SE], a),
    "open_transactions": lambda t, a: ss.open_transactions(t[SE], a),
    "session_uptime": lambda t, a: ss.session_uptime(t[SE], a),
    "settings_assessment": lambda t, a: st.settings_assessment(t[SET], a),
    "recommended_settings": lambda t, a: st.recommended_settings(t[SET], a),
    "settings_drift": lambda t, a: st.settings_drift(t[SET], a),
    "recommended_unique_indexes": lambda t, a: st.recommended_unique_indexes(t[I], a),
    "required_index_coverage": lambda t, a: st.required_index_coverage(t[I], a),
    "timeout_risk_checks": lambda t, a: st.timeout_risk_checks(t[SET], t[SE], a),
    "connection_pressure": lambda t, a: st.connection_pressure(t[SET], t[SE], a),
    "health_scorecard": lambda t, a: st.health_scorecard(t[SE], t[L], t[T], t[I], a),
    "unique_key_load": lambda t, a: st.unique_key_load(t[T], t[I], a),
    "settings_subset": lambda t, a: st.settings_subset(t[SET], a),
    "timeout_vs_bloat": lambda t, a: st.timeout_vs_bloat(t[SET], t[T], a),
    "settings_change_risk": lambda t, a: st.settings_change_risk(t[SET], t[SE], a),
    "index_column_list": lambda t, a: ix.index_column_list(t[I], a),
    "index_listing": lambda t, a: ix.index_listing(t[I], a),
    "partition_family_vacuum": lambda t, a: th.partition_family_vacuum(t[T], a),
    "bloat_levels": lambda t, a: th.bloat_levels(t[T], a),
    "custom_table_options": lambda t, a: th.custom_table_options(t[T], a),
}


def _past(t: Tables, a: AsOf, *names: str) -> list[DataFrame]:
    return [upto(t[name], "sample_ts", a) for name in names]


# Reports on every sample up to ``as_of``, each row stating what was known at its own ``sample_ts``.
SAMPLE_REPORTS: dict[str, Callable[[Tables, AsOf], DataFrame]] = {
    "statement_deltas": lambda t, a: sm.statement_deltas(t[S], a),
    "counter_deltas": lambda t, a: th.counter_deltas(t[T], a),
    "sessions_by_state": lambda t, a: ss.sessions_by_state(*_past(t, a, SE)),
    "connection_summary": lambda t, a: ss.connection_summary(*_past(t, a, SE, SET)),
    "wait_event_counts": lambda t, a: ss.wait_event_counts(*_past(t, a, SE)),
    "long_transactions": lambda t, a: ss.long_transactions(*_past(t, a, SE)),
    "blocked_sessions": lambda t, a: ss.blocked_sessions(*_past(t, a, SE)),
    "blocking_by_array": lambda t, a: ss.blocking_by_array(*_past(t, a, SE)),
    "blocking_pairs": lambda t, a: ss.blocking_pairs(*_past(t, a, L, SE)),
    "blocking_chain_roots": lambda t, a: ss.blocking_chain_roots(*_past(t, a, L, SE)),
    "lock_wait_tree": lambda t, a: ss.lock_wait_tree(*_past(t, a, L)),
    "lock_contention": lambda t, a: ss.lock_contention(*_past(t, a, L)),
    "waiting_locks": lambda t, a: ss.waiting_locks(*_past(t, a, L, SE)),
}

# Reports on all samples up to ``as_of`` together.
HISTORY_REPORTS: dict[str, Callable[[Tables, AsOf], DataFrame]] = {
    "statement_timeline": lambda t, a: sm.statement_timeline(t[S], a),
    "approx_statement_timeline": lambda t, a: sm.approx_statement_timeline(t[S], a),
    "statement_regressions": lambda t, a: sm.statement_regressions(t[S], a),
    "vacuum_effect": lambda t, a: th.vacuum_effect(t[T], a),
    "latency_percentiles": lambda t, a: sm.latency_percentiles(t[S], a),
    "monitor_session_summary": lambda t, a: ss.monitor_session_summary(*_past(t, a, SE)),
    "blocking_episodes": lambda t, a: ss.blocking_episodes(*_past(t, a, SE)),
    "locks_with_sessions": lambda t, a: ss.locks_with_sessions(*_past(t, a, L, SE, T)),
}

FLEET_REPORTS = CURRENT_REPORTS | SAMPLE_REPORTS | HISTORY_REPORTS


def newest_sample(tables: Tables) -> dt.datetime | None:
    """Greatest sample_ts over the snapshot tables (one scalar aggregate per table)."""
    times = [t.agg(F.max("sample_ts")).first()[0] for t in tables.values()]
    times = [x for x in times if x is not None]
    return max(times) if times else None


def _as_of_text(as_of: dt.datetime) -> str:
    return as_of.strftime("%Y-%m-%dT%H:%M:%S.%f")


# Object keys of the snapshot tables whose reports read only the newest row of each object.
OBJECT_KEYS = {S: ["cluster_id", "queryid"], T: ["cluster_id", "relid"], I: ["cluster_id", "indexrelid"],
               SET: ["cluster_id", "name"]}


def current_snapshot(tables: Tables, as_of: dt.datetime, parallel: int = 8) -> dict[str, DataFrame]:
    """The part of each snapshot history that ``CURRENT_REPORTS`` read, as of ``as_of``.

    Statement, table, index and setting reports read the newest row of each
    object; session and lock reports read the newest session sample of each
    cluster. Each history is reduced to exactly those rows once, so these
    reports scan each history once instead of once per report. The
    reduced tables (one row per object, or one sample per cluster) are
    checkpointed into the shared checkpoint folder, several at once from
    driver threads; without a checkpoint folder they are cached instead.
    """
    from concurrent.futures import ThreadPoolExecutor

    from fleetlens.session import lineage_cut

    out: dict[str, DataFrame] = {}
    for name, keys in OBJECT_KEYS.items():
        if name in tables:
            out[name] = latest(tables[name], keys, as_of=as_of)
    if SE in tables:
        out[SE] = latest_sample(tables[SE], as_of=as_of, distinct=False)
        if L in tables:
            times = out[SE].select("cluster_id", "sample_ts").distinct()
            out[L] = tables[L].join(times, ["cluster_id", "sample_ts"], "left_semi")
    cut = lineage_cut(next(iter(tables.values())).sparkSession) or (lambda df: df.cache())
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        done = list(pool.map(cut, out.values()))
    return dict(zip(out, done))


def run_reports(spark: SparkSession, tables: Tables, store: str, as_of: AsOf = None,
                reports: Mapping[str, Callable[[Tables, AsOf], DataFrame]] = FLEET_REPORTS,
                parallel: int = 8) -> DataFrame:
    """Write every report as of ``as_of`` (default: newest sample) and return (report, as_of, rows).

    The histories are first reduced to the rows that reports on the current
    state read (``current_snapshot``); ``HISTORY_REPORTS`` read them whole. Reports are independent, so up to ``parallel`` of
    them are submitted at once from driver threads; the scheduler interleaves
    their stages on the executors instead of leaving cores idle between small
    jobs.
    """
    from concurrent.futures import ThreadPoolExecutor

    if as_of is None:
        as_of = newest_sample(tables)
    elif isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    text = _as_of_text(as_of)
    current = {**tables, **current_snapshot(tables, as_of, parallel)}

    def write(item: tuple[str, Callable[[Tables, AsOf], DataFrame]]) -> tuple[str, str, int]:
        name, build = item
        written = Observation()
        df = build(current if name in CURRENT_REPORTS else tables, as_of).withColumn("as_of", F.lit(text)).observe(written, F.count(F.lit(1)).alias("rows"))
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(
            f"{store.rstrip('/')}/{name}")
        return name, text, written.get["rows"]

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        counts = list(pool.map(write, reports.items()))
    return spark.createDataFrame(counts, "report string, as_of string, rows bigint")


def snapshot_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base, name) for name in SNAPSHOT_TABLES}


def report_batch_run(spark: SparkSession, base: str) -> DataFrame:
    return run_reports(spark, snapshot_tables(spark, base), store_dir(spark, "reports", base))


REPORT_PERIOD_US = 5 * 60 * 1_000_000
INDEX_SCHEMA = "report string, as_of string, rows bigint, period bigint"
CLUSTER_BITS = 40
RUNS_TOGETHER = 200


class ReportRuns:
    """Snapshot tables as they stood at many report times at once, so that a report needs one plan for all of them.

    A cluster has a copy for each run, whose id holds the number of the run above CLUSTER_BITS bits of the cluster's own
    id. Reports treat copies as clusters of their own. A row counts from its sample until the next one of its object, so
    a history of current rows is about as long as the history itself.
    """

    def __init__(self, tables: Tables, times: Sequence[dt.datetime]) -> None:
        # Plans repeat these often, so each is one short expression however many runs there are.
        self.texts = F.split(F.lit(",".join(_as_of_text(t) for t in times)), ",")
        self.times = self.texts.cast("array<timestamp_ntz>")
        self.tables = {name: upto(t, "sample_ts", times[-1]) for name, t in tables.items()}
        self.as_of = F.get(self.times, self._run())
        self.current = {name: self._valid(latest(self.tables[name], [*keys, "sample_ts"]), keys) for name, keys in OBJECT_KEYS.items() if name in tables}
        if SE in tables:
            samples = self._valid(self.tables[SE].select("cluster_id", "sample_ts").distinct(), ["cluster_id"], copy=False)
            for name in {SE, L} & {*tables}:
                self.current[name] = self._copied(self.tables[name].join(samples, ["cluster_id", "sample_ts"]), self.tables[name].columns)

    @staticmethod
    def _run() -> Column:
        return F.shiftright("cluster_id", CLUSTER_BITS).cast("int")

    def _first(self, ts: Column) -> Column:
        """Number of the first run at or after a time."""
        return F.size(F.filter(self.times, lambda t: t < ts))

    def _copied(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """A copy of each row for every run from ``_first`` up to but not including ``_end``."""
        runs = F.explode(F.sequence("_first", F.col("_end") - 1)).alias("_run")
        own = F.when(F.col("cluster_id").between(0, (1 << CLUSTER_BITS) - 1), F.col("cluster_id")).otherwise(
            F.raise_error(F.lit("cluster ids must be below 2^40")).cast("long"))
        out = rows.where("_first < _end").select(*columns, runs).withColumn("cluster_id", F.shiftleft(F.col("_run").cast("long"), CLUSTER_BITS) + own)
        return out.select(*columns)

    def _valid(self, rows: DataFrame, keys: Sequence[str], copy: bool = True) -> DataFrame:
        """Rows of an object, each until the object's next one."""
        following = F.lead("sample_ts").over(Window.partitionBy(*keys).orderBy("sample_ts"))
        out = rows.withColumn("_next", following).withColumn("_first", self._first(F.col("sample_ts"))).withColumn(
            "_end", F.when(F.col("_next").isNull(), F.size(self.times)).otherwise(self._first(F.col("_next"))))
        return self._copied(out, rows.columns) if copy else out.drop("_next")

    def _since(self, rows: DataFrame) -> DataFrame:
        """Rows with a ``sample_ts``, each for every run from its time on."""
        return self._copied(rows.withColumn("_first", self._first(F.col("sample_ts"))).withColumn("_end", F.size(self.times)), rows.columns)

    def report(self, name: str, build: Callable[[Tables, AsOf], DataFrame]) -> DataFrame:
        """The report for all runs, with its report time as text in ``as_of``."""
        if name in SAMPLE_REPORTS:
            rows = self._since(build(self.tables, None))
        elif name in HISTORY_REPORTS:
            rows = build({n: self._since(t) for n, t in self.tables.items()}, self.as_of)
        else:
            rows = build(self.current, self.as_of)
        return rows.withColumns({"as_of": F.get(self.texts, self._run()), "cluster_id": F.col("cluster_id").bitwiseAND((1 << CLUSTER_BITS) - 1)})


def run_reports_at(spark: SparkSession, tables: Tables, store: str, times: Sequence[dt.datetime],
                   reports: Mapping[str, Callable[[Tables, AsOf], DataFrame]] = FLEET_REPORTS, parallel: int = 8) -> list[tuple[str, str, int]]:
    """Write every report as of each of ``times`` (ascending), as ``run_reports`` would one by one, with one plan for each report.

    Returns (report, as_of, rows) of every run, empty reports included.
    """
    from concurrent.futures import ThreadPoolExecutor

    from fleetlens.session import lineage_cut

    runs = ReportRuns(tables, times)
    cut = lineage_cut(spark) or (lambda df: df.cache())
    texts = [_as_of_text(t) for t in times]

    def write(item: tuple[str, Callable[[Tables, AsOf], DataFrame]]) -> list[tuple[str, str, int]]:
        name, build = item
        path = f"{store.rstrip('/')}/{name}"
        rows = runs.report(name, build)
        # One task writes a run, unless the run is large.
        rows.hint("rebalance", F.col("as_of")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(path)
        written = spark.read.schema(rows.schema).parquet(path).where(F.col("as_of").isin(texts)).groupBy("as_of").count()
        counts = {r["as_of"]: r["count"] for r in written.collect()}
        return [(name, text, counts.get(text, 0)) for text in texts]

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        runs.current = dict(zip(runs.current, pool.map(cut, runs.current.values())))
        return [row for rows in pool.map(write, reports.items()) for row in rows]


def run_report_stream(spark: SparkSession, base: str, store: str, checkpoint: str, once: bool = True,
                      reports: Mapping[str, Callable[[Tables, AsOf], DataFrame]] = FLEET_REPORTS) -> None:
    """Run the report set once for every five-minute period of event time that has samples.

    The stream is the union of the sample times of the snapshot tables as they
    arrive. Each period of a micro-batch that has no run yet gets one, as of
    the newest sample the batch has in it, over the tables as they are. All
    runs of a batch share their plans, RUNS_TOGETHER at a time. They end by
    writing their index to ``store/_index/period=<n>``, so a batch replayed
    after a failure goes on with the periods still missing.
    """
    from fleetlens.plans.streams import stream_of

    names = (S, T, I, SE, L)
    times = None
    for n in names:
        s = stream_of(spark, base, n).select("sample_ts")
        times = s if times is None else times.unionByName(s)
    done = f"{store.rstrip('/')}/_index"
    epoch = F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    period = F.floor(F.timestamp_diff("MICROSECOND", epoch, F.col("sample_ts")) / F.lit(REPORT_PERIOD_US))

    def periods_done() -> set[int]:
        try:
            return {r[0] for r in spark.read.schema(INDEX_SCHEMA).parquet(done).select("period").distinct().collect()}
        except AnalysisException:  # no run has ended yet
            return set()

    def handle(batch: DataFrame, batch_id: int) -> None:
        newest = (batch.filter(F.col("sample_ts").isNotNull()).groupBy(period.alias("period"))
                  .agg(F.max("sample_ts").alias("as_of")).collect())
        before = periods_done() if newest else set()
        missing = sorted(tuple(r) for r in newest if r[0] not in before)
        for start in range(0, len(missing), RUNS_TOGETHER):
            runs = missing[start:start + RUNS_TOGETHER]
            index = run_reports_at(spark, snapshot_tables(spark, base), store, [as_of for _, as_of in runs], reports)
            numbers = {_as_of_text(as_of): number for number, as_of in runs}
            rows = spark.createDataFrame([(*row, numbers[row[1]]) for row in index], INDEX_SCHEMA)
            rows.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(done)

    jobs.run_batches(times, handle, checkpoint, once=once).awaitTermination()


def full_report_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run the report stream over the tables under ``base``; return (report, as_of, rows) of every run.

    Each run writes its index beside the reports, so the result is read back
    from there instead of re-planning every report.
    """
    store = store_dir(spark, "period_reports", base)
    run_report_stream(spark, base, store, f"{store}/_checkpoint")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{store}/_index").select("report", "as_of", "rows")
