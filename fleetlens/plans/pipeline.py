"""Jobs over the pipeline fact tables: ``job(spark, base) -> DataFrame``.

``base`` is the folder holding one ``<table>.parquet`` per input table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import quality as q
from fleetlens.operators import reach
from fleetlens.sources.schemas import PIPELINE_TABLES
from fleetlens.sources.tables import read_table


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def duplicate_entities(spark: SparkSession, base: str) -> DataFrame:
    return q.duplicate_entities(_t(spark, base, "entities"))


def duplicate_memberships(spark: SparkSession, base: str) -> DataFrame:
    return q.duplicate_memberships(_t(spark, base, "group_memberships"))


def duplicate_items(spark: SparkSession, base: str) -> DataFrame:
    return q.duplicate_items(_t(spark, base, "messages"))


def duplicate_images(spark: SparkSession, base: str) -> DataFrame:
    return q.duplicate_images(_t(spark, base, "entity_images"))


def duplicate_relations(spark: SparkSession, base: str) -> DataFrame:
    return q.duplicate_relations(_t(spark, base, "entity_relations"))


def duplicate_root_cause(spark: SparkSession, base: str) -> DataFrame:
    return q.duplicate_root_cause(_t(spark, base, "entities"), _t(spark, base, "group_memberships"),
                                  _t(spark, base, "messages"))


def entity_inserts_per_minute(spark: SparkSession, base: str) -> DataFrame:
    return q.entity_inserts_per_minute(_t(spark, base, "entities"))


def conflict_histogram(spark: SparkSession, base: str) -> DataFrame:
    return q.conflict_histogram(_t(spark, base, "entities"))


def closest_duplicate_entities(spark: SparkSession, base: str) -> DataFrame:
    return q.closest_duplicate_entities(_t(spark, base, "entities"))


def membership_churn(spark: SparkSession, base: str) -> DataFrame:
    return q.membership_churn(_t(spark, base, "group_memberships"), _t(spark, base, "entities"))


def membership_status_per_group(spark: SparkSession, base: str) -> DataFrame:
    return q.membership_status_per_group(_t(spark, base, "group_memberships"))


def message_rate_per_group(spark: SparkSession, base: str) -> DataFrame:
    return q.message_rate_per_group(_t(spark, base, "messages"))


def inheritance_reach(spark: SparkSession, base: str) -> DataFrame:
    return q.inheritance_reach(_t(spark, base, "group_memberships"), _t(spark, base, "entities"))


def group_size(spark: SparkSession, base: str) -> DataFrame:
    return q.group_size(_t(spark, base, "entities"), _t(spark, base, "group_memberships"))


def risk_distribution(spark: SparkSession, base: str) -> DataFrame:
    return q.risk_distribution(_t(spark, base, "entities"))


def classification_rate(spark: SparkSession, base: str) -> DataFrame:
    return q.classification_rate(_t(spark, base, "entities"))


def deleted_per_table(spark: SparkSession, base: str) -> DataFrame:
    return q.deleted_per_table({name: _t(spark, base, name) for name in PIPELINE_TABLES})


def deletions_per_hour(spark: SparkSession, base: str) -> DataFrame:
    return q.deletions_per_hour(_t(spark, base, "entities"))


def orphan_records(spark: SparkSession, base: str) -> DataFrame:
    return q.orphan_records(_t(spark, base, "group_memberships"), _t(spark, base, "messages"),
                            _t(spark, base, "entities"))


def orphan_memberships(spark: SparkSession, base: str) -> DataFrame:
    return q.orphan_memberships(_t(spark, base, "group_memberships"), _t(spark, base, "entities"))


def messages_per_group(spark: SparkSession, base: str) -> DataFrame:
    return q.messages_per_group(_t(spark, base, "messages"))


def appdata_coverage(spark: SparkSession, base: str) -> DataFrame:
    return q.appdata_coverage(_t(spark, base, "messages"), _t(spark, base, "message_application_data"))


def multi_child_records(spark: SparkSession, base: str) -> DataFrame:
    return q.multi_child_records(_t(spark, base, "message_application_data"), _t(spark, base, "entity_images"))


def self_relations(spark: SparkSession, base: str) -> DataFrame:
    return q.self_relations(_t(spark, base, "entity_relations"))


def problem_summary(spark: SparkSession, base: str) -> DataFrame:
    return q.problem_summary(_t(spark, base, "entities"), _t(spark, base, "group_memberships"),
                             _t(spark, base, "messages"), _t(spark, base, "table_samples"))


def member_activity(spark: SparkSession, base: str) -> DataFrame:
    return q.member_activity(_t(spark, base, "entities"), _t(spark, base, "group_memberships"),
                             _t(spark, base, "messages"))


def latest_items_per_group(spark: SparkSession, base: str) -> DataFrame:
    return q.latest_items_per_group(_t(spark, base, "messages"))


def items_with_body(spark: SparkSession, base: str, group: int = 1) -> DataFrame:
    return q.items_with_body(_t(spark, base, "messages"), _t(spark, base, "message_application_data"), group)


def entity_lookup(spark: SparkSession, base: str, scrapping_id: str | None = None,
                  type: str = "member", status: str = "1") -> DataFrame:
    """Point lookup; without a given key, the key of the largest live duplicate group is used."""
    entities = _t(spark, base, "entities")
    if scrapping_id is None:
        top = q.duplicate_entities(entities, top=1).select("scrapping_id").first()
        scrapping_id = top["scrapping_id"] if top else ""
    return q.entity_lookup(entities, scrapping_id, type, status)


def membership_lookup(spark: SparkSession, base: str, group: int = 1) -> DataFrame:
    return q.membership_lookup(_t(spark, base, "group_memberships"), group)


def risk_inheritance(spark: SparkSession, base: str) -> DataFrame:
    return q.risk_inheritance(_t(spark, base, "entities"), _t(spark, base, "group_memberships"))


def duplicate_root_cause_explained(spark: SparkSession, base: str) -> DataFrame:
    """Root-cause counts with their interpretation text."""
    counts = duplicate_root_cause(spark, base)
    return counts.join(F.broadcast(q.cause_text(spark)), "cause", "left")


def ingestion_delay(spark: SparkSession, base: str) -> DataFrame:
    return q.ingestion_delay(read_table(spark, base, "messages"))


def group_risk_reach(spark: SparkSession, base: str, group: int | None = None) -> DataFrame:
    return reach.group_risk_reach(_t(spark, base, "entities"), _t(spark, base, "group_memberships"), _t(spark, base, "entity_relations"), group)
