"""Jobs over statement snapshot histories: ``job(spark, base) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import statements as s
from fleetlens.sources.tables import read_table


def _stmts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "statement_samples")


def statement_latest(spark: SparkSession, base: str) -> DataFrame:
    return s.statement_latest(_stmts(spark, base))


def slowest_statements(spark: SparkSession, base: str) -> DataFrame:
    return s.slowest_statements(_stmts(spark, base))


def statement_time_share(spark: SparkSession, base: str) -> DataFrame:
    return s.statement_time_share(_stmts(spark, base))


def worst_cache_statements(spark: SparkSession, base: str) -> DataFrame:
    return s.worst_cache_statements(_stmts(spark, base))


def temp_heavy_statements(spark: SparkSession, base: str) -> DataFrame:
    return s.temp_heavy_statements(_stmts(spark, base))


def unstable_statements(spark: SparkSession, base: str) -> DataFrame:
    return s.unstable_statements(_stmts(spark, base))


def memory_pressure_bands(spark: SparkSession, base: str) -> DataFrame:
    return s.memory_pressure_bands(_stmts(spark, base))


def work_mem_advice(spark: SparkSession, base: str) -> DataFrame:
    return s.work_mem_advice(_stmts(spark, base))


def call_frequency(spark: SparkSession, base: str) -> DataFrame:
    return s.call_frequency(_stmts(spark, base))


def latency_bands(spark: SparkSession, base: str) -> DataFrame:
    return s.latency_bands(_stmts(spark, base))


def row_volume_bands(spark: SparkSession, base: str) -> DataFrame:
    return s.row_volume_bands(_stmts(spark, base))


def statement_deltas(spark: SparkSession, base: str) -> DataFrame:
    return s.statement_deltas(_stmts(spark, base))


def statement_timeline(spark: SparkSession, base: str) -> DataFrame:
    return s.statement_timeline(_stmts(spark, base))


def approx_statement_timeline(spark: SparkSession, base: str) -> DataFrame:
    return s.approx_statement_timeline(_stmts(spark, base))


def statements_touching_tables(spark: SparkSession, base: str) -> DataFrame:
    return s.statements_touching_tables(_stmts(spark, base))


def latency_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return s.latency_percentiles(_stmts(spark, base))


def top_statement_seconds(spark: SparkSession, base: str) -> DataFrame:
    return s.top_statement_seconds(_stmts(spark, base))


def statement_regressions(spark: SparkSession, base: str) -> DataFrame:
    return s.statement_regressions(_stmts(spark, base))


def statement_fleet_comparison(spark: SparkSession, base: str) -> DataFrame:
    return s.statement_fleet_comparison(_stmts(spark, base))
