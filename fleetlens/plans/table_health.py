"""Jobs over table statistics snapshots: ``job(spark, base) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import table_health as t
from fleetlens.sources.tables import read_table


def _tables(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "table_samples")


def bloat_summary(spark: SparkSession, base: str) -> DataFrame:
    return t.bloat_summary(_tables(spark, base))


def top_bloated_tables(spark: SparkSession, base: str) -> DataFrame:
    return t.top_bloated_tables(_tables(spark, base))


def partition_family_vacuum(spark: SparkSession, base: str) -> DataFrame:
    return t.partition_family_vacuum(_tables(spark, base))


def never_vacuumed_tables(spark: SparkSession, base: str) -> DataFrame:
    return t.never_vacuumed_tables(_tables(spark, base))


def vacuum_overdue(spark: SparkSession, base: str) -> DataFrame:
    return t.vacuum_overdue(_tables(spark, base))


def vacuum_priority(spark: SparkSession, base: str) -> DataFrame:
    return t.vacuum_priority(_tables(spark, base))


def tuning_candidates(spark: SparkSession, base: str) -> DataFrame:
    return t.tuning_candidates(_tables(spark, base))


def slowdown_estimate(spark: SparkSession, base: str) -> DataFrame:
    return t.slowdown_estimate(_tables(spark, base))


def scan_ratio(spark: SparkSession, base: str) -> DataFrame:
    return t.scan_ratio(_tables(spark, base))


def largest_tables(spark: SparkSession, base: str) -> DataFrame:
    return t.largest_tables(_tables(spark, base))


def table_io_ratios(spark: SparkSession, base: str) -> DataFrame:
    return t.table_io_ratios(_tables(spark, base))


def maintenance_history(spark: SparkSession, base: str) -> DataFrame:
    return t.maintenance_history(_tables(spark, base))


def bloat_levels(spark: SparkSession, base: str) -> DataFrame:
    return t.bloat_levels(_tables(spark, base))


def needs_vacuum_now(spark: SparkSession, base: str) -> DataFrame:
    return t.needs_vacuum_now(_tables(spark, base))


def stats_staleness(spark: SparkSession, base: str) -> DataFrame:
    return t.stats_staleness(_tables(spark, base))


def fragmentation_risk(spark: SparkSession, base: str) -> DataFrame:
    return t.fragmentation_risk(_tables(spark, base))


def custom_table_options(spark: SparkSession, base: str) -> DataFrame:
    return t.custom_table_options(_tables(spark, base))


def seqscan_suspects(spark: SparkSession, base: str) -> DataFrame:
    return t.seqscan_suspects(_tables(spark, base))


def hot_update_share(spark: SparkSession, base: str) -> DataFrame:
    return t.hot_update_share(_tables(spark, base))


def counter_deltas(spark: SparkSession, base: str) -> DataFrame:
    return t.counter_deltas(_tables(spark, base))


def effective_vacuum_options(spark: SparkSession, base: str) -> DataFrame:
    return t.effective_vacuum_options(_tables(spark, base), read_table(spark, base, "setting_samples"))


def index_usage_pct(spark: SparkSession, base: str) -> DataFrame:
    return t.index_usage_pct(_tables(spark, base))


def size_and_bloat(spark: SparkSession, base: str) -> DataFrame:
    return t.size_and_bloat(_tables(spark, base))


def dead_rows_over(spark: SparkSession, base: str) -> DataFrame:
    return t.dead_rows_over(_tables(spark, base))


def table_detail(spark: SparkSession, base: str) -> DataFrame:
    return t.table_detail(_tables(spark, base))


def vacuum_effect(spark: SparkSession, base: str) -> DataFrame:
    return t.vacuum_effect(_tables(spark, base))
