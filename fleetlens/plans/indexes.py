"""Jobs over index snapshot histories: ``job(spark, base) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import indexes as ix
from fleetlens.sources.tables import read_table


def _indexes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "index_samples")


def _tables(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "table_samples")


def index_size_share(spark: SparkSession, base: str) -> DataFrame:
    return ix.index_size_share(_indexes(spark, base), _tables(spark, base))


def unused_indexes(spark: SparkSession, base: str) -> DataFrame:
    return ix.unused_indexes(_indexes(spark, base))


def low_usage_indexes(spark: SparkSession, base: str) -> DataFrame:
    return ix.low_usage_indexes(_indexes(spark, base))


def redundant_index_pairs(spark: SparkSession, base: str) -> DataFrame:
    return ix.redundant_index_pairs(_indexes(spark, base))


def tables_without_secondary_index(spark: SparkSession, base: str) -> DataFrame:
    return ix.tables_without_secondary_index(_tables(spark, base), _indexes(spark, base))


def large_indexes(spark: SparkSession, base: str) -> DataFrame:
    return ix.large_indexes(_indexes(spark, base))


def index_health_per_table(spark: SparkSession, base: str) -> DataFrame:
    return ix.index_health_per_table(_tables(spark, base), _indexes(spark, base))


def index_column_list(spark: SparkSession, base: str) -> DataFrame:
    return ix.index_column_list(_indexes(spark, base))


def index_listing(spark: SparkSession, base: str) -> DataFrame:
    return ix.index_listing(_indexes(spark, base))
