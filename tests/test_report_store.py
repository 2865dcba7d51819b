"""The report set written to a store reads back exactly as computed, and a re-run replaces rather than adds."""

from __future__ import annotations

import datetime as dt
import inspect
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from fleetlens.plans import indexes, reports, sessions, settings, statements, table_health

pytestmark = pytest.mark.data


def test_report_store_round_trip_and_rerun(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    store = tempfile.mkdtemp(prefix="report-store-")
    tables = reports.snapshot_tables(spark, base)
    first = sorted(tuple(r) for r in reports.run_reports(spark, tables, store).collect())
    assert {r[0] for r in first} == set(reports.FLEET_REPORTS)
    as_of = reports.newest_sample(tables)
    text = first[0][1]
    for name, build in reports.FLEET_REPORTS.items():
        direct = build(tables, as_of)
        schema = direct.withColumn("as_of", F.lit(text)).schema
        stored = (spark.read.schema(schema).parquet(f"{store}/{name}").filter(F.col("as_of") == text)
                  .select(*direct.columns))
        assert spark_rows(stored) == spark_rows(direct), name
    again = sorted(tuple(r) for r in reports.run_reports(spark, tables, store).collect())
    assert again == first


def test_report_set_has_every_report_over_the_snapshot_tables():
    jobs = {name for plan in (statements, table_health, indexes, sessions, settings) for name, job in vars(plan).items()
            if inspect.isfunction(job) and job.__module__ == plan.__name__ and not name.startswith("_")}
    assert set(reports.FLEET_REPORTS) == jobs


def deliver(spark, base, *times):
    """Append the rows of sf0.01 sampled in the five minutes from each of ``times`` to the tables under ``base``."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    for name, table in reports.snapshot_tables(spark, source).items():
        start = F.window("sample_ts", "5 minutes").start
        rows = table.withColumn("_start", start).filter(F.col("_start").isin(*times)).drop("_start")
        rows.coalesce(1).write.mode("append").parquet(f"{base}/{name}.parquet")


def sampled_periods(spark):
    """Starts of the five-minute periods in which sf0.01 has session samples, oldest first."""
    sessions = reports.snapshot_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))["session_samples"]
    return sorted(r[0] for r in sessions.select(F.window("sample_ts", "5 minutes").start).distinct().collect())


def test_runs_that_share_a_plan_equal_single_runs(spark):
    """Reports of every kind: on current rows, on ages, across clusters, per sample and on whole histories."""
    names = ("top_bloated_tables", "vacuum_overdue", "settings_drift", "connection_pressure", "active_sessions", "longest_lock_holders",
             "statement_deltas", "connection_summary", "latency_percentiles", "monitor_session_summary", "locks_with_sessions", "vacuum_effect",
             "statement_regressions")
    tables = reports.snapshot_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    store = tempfile.mkdtemp(prefix="report-runs-")
    sampled = sorted(r[0] for r in tables["session_samples"].select("sample_ts").distinct().collect())
    times = [sampled[3], sampled[len(sampled) // 2], sampled[-2]]
    counts = reports.run_reports_at(spark, tables, store, times, {n: reports.FLEET_REPORTS[n] for n in names})
    assert len(counts) == len(names) * len(times)
    for name, text, rows in counts:
        direct = reports.FLEET_REPORTS[name](tables, text)
        schema = direct.withColumn("as_of", F.lit(text)).schema
        stored = spark.read.schema(schema).parquet(f"{store}/{name}").filter(F.col("as_of") == text).select(*direct.columns)
        assert stored.count() == rows and spark_rows(stored) == spark_rows(direct), (name, text)


def test_plans_stay_short_with_many_runs(spark):
    times = [dt.datetime(2026, 10, 1) + dt.timedelta(minutes=5 * i, microseconds=i) for i in range(200)]
    runs = reports.ReportRuns({}, times)
    assert str(runs.times).upper().count("CAST(") == 1
    found = spark.range(1).select(runs.times.alias("times"), runs.texts.alias("texts")).first()
    assert found.times == times and found.texts == [reports._as_of_text(t) for t in times]


def test_report_stream_runs_once_for_every_period_with_samples(spark):
    base, store = tempfile.mkdtemp(prefix="periods-"), tempfile.mkdtemp(prefix="report-stream-")
    chosen = {n: reports.FLEET_REPORTS[n] for n in ("bloat_summary", "sessions_by_user")}
    first, late, second, third, last = sampled_periods(spark)[-5:]

    def runs():
        reports.run_report_stream(spark, base, store, f"{store}/_checkpoint", reports=chosen)
        rows = spark.read.parquet(f"{store}/_index").collect()
        assert len(rows) == len({(r.report, r.as_of) for r in rows})
        assert {r.report for r in rows} == set(chosen)
        return sorted({r.as_of for r in rows})

    deliver(spark, base, first, second, third)
    tables = reports.snapshot_tables(spark, base)
    found = runs()
    assert len(found) == 3
    assert found[-1] == reports._as_of_text(reports.newest_sample(tables))
    deliver(spark, base, late, last)
    again = runs()
    assert len(again) == 5 and set(found) < set(again)


def test_report_stream_index_matches_reports_and_resumes(spark):
    base = tempfile.mkdtemp(prefix="periods-")
    deliver(spark, base, *sampled_periods(spark)[-3:])
    spark.conf.set("spark.fleetlens.store.dir", tempfile.mkdtemp(prefix="report-stream-"))
    first = sorted(tuple(r) for r in reports.full_report_stream(spark, base).collect())
    times = sorted({r[1] for r in first})
    assert len(times) == 3
    assert {r[:2] for r in first} == {(name, t) for name in reports.FLEET_REPORTS for t in times}
    tables = reports.snapshot_tables(spark, base)
    as_of = reports.newest_sample(tables)
    counts = {name: build(tables, as_of).count() for name, build in reports.FLEET_REPORTS.items()}
    assert {r[0]: r[2] for r in first if r[1] == times[-1]} == counts
    assert sorted(tuple(r) for r in reports.full_report_stream(spark, base).collect()) == first
