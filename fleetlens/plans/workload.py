"""Jobs over the order-processing tables: ``job(spark, base) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import workload as w


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def buyers_per_nation(spark: SparkSession, base: str) -> DataFrame:
    return w.buyers_per_nation(_t(spark, base, "customer"), _t(spark, base, "orders"), _t(spark, base, "nation"))


def best_sellers(spark: SparkSession, base: str) -> DataFrame:
    return w.best_sellers(_t(spark, base, "part"), _t(spark, base, "lineitem"))


def top_spenders(spark: SparkSession, base: str) -> DataFrame:
    return w.top_spenders(_t(spark, base, "orders"), _t(spark, base, "customer"))
