"""Jobs over setting samples and rule checks: ``job(spark, base) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import settings as st
from fleetlens.sources.tables import read_table


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def recommended_unique_indexes(spark: SparkSession, base: str) -> DataFrame:
    return st.recommended_unique_indexes(_t(spark, base, "index_samples"))


def required_index_coverage(spark: SparkSession, base: str) -> DataFrame:
    return st.required_index_coverage(_t(spark, base, "index_samples"))


def recommended_settings(spark: SparkSession, base: str) -> DataFrame:
    return st.recommended_settings(_t(spark, base, "setting_samples"))


def unique_key_load(spark: SparkSession, base: str) -> DataFrame:
    return st.unique_key_load(_t(spark, base, "table_samples"), _t(spark, base, "index_samples"))


def settings_assessment(spark: SparkSession, base: str) -> DataFrame:
    return st.settings_assessment(_t(spark, base, "setting_samples"))


def settings_drift(spark: SparkSession, base: str) -> DataFrame:
    return st.settings_drift(_t(spark, base, "setting_samples"))


def timeout_risk_checks(spark: SparkSession, base: str) -> DataFrame:
    return st.timeout_risk_checks(_t(spark, base, "setting_samples"), _t(spark, base, "session_samples"))


def connection_pressure(spark: SparkSession, base: str) -> DataFrame:
    return st.connection_pressure(_t(spark, base, "setting_samples"), _t(spark, base, "session_samples"))


def health_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return st.health_scorecard(_t(spark, base, "session_samples"), _t(spark, base, "lock_samples"),
                               _t(spark, base, "table_samples"), _t(spark, base, "index_samples"))


def settings_subset(spark: SparkSession, base: str) -> DataFrame:
    return st.settings_subset(_t(spark, base, "setting_samples"))


def timeout_vs_bloat(spark: SparkSession, base: str) -> DataFrame:
    return st.timeout_vs_bloat(_t(spark, base, "setting_samples"), _t(spark, base, "table_samples"))


def settings_change_risk(spark: SparkSession, base: str) -> DataFrame:
    return st.settings_change_risk(_t(spark, base, "setting_samples"), _t(spark, base, "session_samples"))
