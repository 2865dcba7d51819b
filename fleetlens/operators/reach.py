"""Which entities a group's risk reaches through memberships and nested groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import live

ROUNDS_TOGETHER = 20


def member_edges(entities: DataFrame, memberships: DataFrame, relations: DataFrame) -> DataFrame:
    """(group, member) of every live membership and every live ``member_of`` relation between live entities."""
    joined = live(memberships).select(F.col("group_id").alias("group"), F.col("member_id").alias("member"))
    related = live(relations).where(F.lower("relation_type") == "member_of").select(F.col("to_entity").alias("group"), F.col("from_entity").alias("member"))
    nodes = live(entities).select("id", "type")
    edges = joined.union(related).where("group <> member").distinct()
    edges = edges.join(nodes.where("type = 'group'").select(F.col("id").alias("group")), "group", "left_semi")
    return edges.join(nodes.select(F.col("id").alias("member")), "member", "left_semi")


def group_risk_reach(entities: DataFrame, memberships: DataFrame, relations: DataFrame, group: int | None = None) -> DataFrame:
    """Every live entity that edges lead to from ``group``, with the least number of steps; the group itself is left out.

    By default the active group of least id. A search by breadth: each round joins only the entities reached in the
    round before to the edges, and ends when none is new, so circles and repeated edges do no harm. No rows if the
    group isn't a live entity of type ``group``.
    """
    from fleetlens.session import lineage_cut

    cut = lineage_cut(entities.sparkSession) or (lambda df: df.cache())
    if group is None:
        group = entities.where("type = 'group' and status = '1'").agg(F.min("id")).first()[0]
    edges = cut(member_edges(entities, memberships, relations))
    start = live(entities).where((F.col("type") == "group") & (F.col("id") == F.lit(group).cast("long")))
    newest = seen = cut(start.select("id", F.lit(0).alias("steps")).distinct())
    rounds = 0
    while not newest.isEmpty():
        rounds += 1
        reached = newest.select(F.col("id").alias("group")).join(edges, "group").select(F.col("member").alias("id")).distinct()
        newest = cut(reached.join(seen, "id", "left_anti").withColumn("steps", F.lit(rounds)))
        seen = seen.union(newest)
        if rounds % ROUNDS_TOGETHER == 0:
            seen = cut(seen)  # keeps the plan short for long chains of groups
    return live(entities).join(seen.where("steps > 0"), "id").select(F.col("id").alias("entity_id"), "type", "risk_score", "steps")
