"""Jobs over the messages of groups: ``job(spark, base) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import feeds
from fleetlens.sources.tables import read_table


def feed_silence(spark: SparkSession, base: str) -> DataFrame:
    return feeds.feed_silence(read_table(spark, base, "entities"), read_table(spark, base, "messages"))


def group_transcripts(spark: SparkSession, base: str) -> DataFrame:
    return feeds.group_transcripts(read_table(spark, base, "messages"), read_table(spark, base, "message_application_data"),
                                   read_table(spark, base, "entities"))
