"""Jobs over constraint samples: ``job(spark, base) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import constraints as cs
from fleetlens.sources.tables import read_table


def foreign_key_index_check(spark: SparkSession, base: str) -> DataFrame:
    return cs.foreign_key_index_check(read_table(spark, base, "constraint_samples"), read_table(spark, base, "index_samples"))


def low_write_constrained_tables(spark: SparkSession, base: str) -> DataFrame:
    return cs.low_write_constrained_tables(read_table(spark, base, "table_samples"), read_table(spark, base, "constraint_samples"))


def constraint_details(spark: SparkSession, base: str) -> DataFrame:
    return cs.constraint_details(read_table(spark, base, "constraint_samples"))


def constraint_reports(spark: SparkSession, base: str) -> DataFrame:
    return cs.constraint_reports(read_table(spark, base, "table_samples"), read_table(spark, base, "constraint_samples"),
                                 read_table(spark, base, "index_samples"))
