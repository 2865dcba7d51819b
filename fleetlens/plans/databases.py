"""Jobs over database and checkpoint samples: ``job(spark, base) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import databases as db
from fleetlens.sources.tables import read_table


def database_health(spark: SparkSession, base: str) -> DataFrame:
    return db.database_health(read_table(spark, base, "database_samples"))


def database_daily_load(spark: SparkSession, base: str) -> DataFrame:
    return db.database_daily_load(read_table(spark, base, "database_samples"))


def checkpoint_pressure(spark: SparkSession, base: str) -> DataFrame:
    return db.checkpoint_pressure(read_table(spark, base, "checkpoint_samples"))


def rollback_vs_bloat(spark: SparkSession, base: str) -> DataFrame:
    return db.rollback_vs_bloat(read_table(spark, base, "database_samples"), read_table(spark, base, "table_samples"))


def setting_change_effect(spark: SparkSession, base: str) -> DataFrame:
    return db.setting_change_effect(read_table(spark, base, "setting_samples"), read_table(spark, base, "database_samples"))
