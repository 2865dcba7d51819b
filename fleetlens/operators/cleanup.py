"""Cleaning the pipeline tables of duplicates, so that unique indexes on their natural keys can be built."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import live
from fleetlens.functions.columns import DELETED

CREATED = "system_creation_time"

# What makes two live rows of a table duplicates, entities first, and which columns name an entity.
DUPLICATE_KEYS = {"entities": ("scrapping_id", "type"), "group_memberships": ("group_id", "member_id"), "messages": ("scrapping_id",),
                  "entity_images": ("entity_id", "checksum"), "entity_relations": ("from_entity", "to_entity", "relation_type")}
REFERENCES = {"entities": (), "group_memberships": ("group_id", "member_id"), "messages": ("group_id", "sender_id"),
              "entity_images": ("entity_id",), "entity_relations": ("from_entity", "to_entity")}


def merged_rows(table: DataFrame, keys: tuple[str, ...], cut) -> DataFrame:
    """(removed_id, kept_id) of every live row that repeats the ``keys`` of an earlier one; NULL keys never do.

    Only keys that repeat are joined back. ``cut`` writes them, so that a key with very many rows can be split in the join.
    """
    rows = live(table).dropna(subset=list(keys)).select("id", CREATED, *keys)
    first = rows.groupBy(*keys).agg(F.min(F.struct(CREATED, "id")).alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    found = rows.join(cut(first), list(keys)).where("id <> _first.id")
    return found.select(F.col("id").alias("removed_id"), F.col("_first.id").alias("kept_id")).distinct()


def with_references(table: DataFrame, columns: tuple[str, ...], merged: DataFrame) -> DataFrame:
    """``table`` with every reference to a removed entity naming the one kept."""
    out = table
    for column in columns:
        names = merged.select(F.col("removed_id").alias("_old"), F.col("kept_id").alias("_new"))
        out = out.join(names, F.col(column) == F.col("_old"), "left").withColumn(column, F.coalesce("_new", column)).drop("_old", "_new")
    return out


def duplicate_cleanup(tables: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Write the five cleaned tables to ``target``; return (table_name, removed_id, kept_id) of every removed row.

    Of live rows with the same key the one created first stays (ties: least id). Entities are merged first, and
    references to those removed follow before the other tables are compared, deleted rows' references too. Rows of
    equal id are copies, of which one is written. A second run over the result removes nothing.

    ``target`` must be a new folder: tables in use stay as they are until their readers are pointed there. Its table
    ``removed`` is written last, so a folder that has it is whole.
    """
    from fleetlens.session import lineage_cut

    spark = tables["entities"].sparkSession
    cut = lineage_cut(spark) or (lambda df: df.cache())
    removed, entities = None, None
    for name, keys in DUPLICATE_KEYS.items():
        table = tables[name] if entities is None else with_references(tables[name], REFERENCES[name], entities)
        merged = cut(merged_rows(table, keys, cut))
        entities = merged if entities is None else entities
        gone = merged.select(F.col("removed_id").alias("id"))
        table.join(gone, "id", "left_anti").dropDuplicates(["id"]).select(*tables[name].columns).write.parquet(f"{target}/{name}.parquet")
        report = merged.select(F.lit(name).alias("table_name"), "removed_id", "kept_id")
        removed = report if removed is None else removed.union(report)
    removed.write.parquet(f"{target}/removed")
    return spark.read.schema(removed.schema).parquet(f"{target}/removed")


def _removed_sql(table: str) -> str:
    """DuckDB SQL of the removed rows of one table, given those of entities as ``gone``."""
    named = {c: f"coalesce((SELECT kept_id FROM gone WHERE removed_id = t.{c}), t.{c})" for c in REFERENCES[table]}
    keys = ", ".join(f"{named.get(c, f't.{c}')} AS {c}" for c in DUPLICATE_KEYS[table])
    known = " AND ".join(f"{c} IS NOT NULL" for c in DUPLICATE_KEYS[table])
    return (f"SELECT '{table}' AS table_name, id AS removed_id, kept_id FROM (SELECT id, first_value(id) OVER "
            f"(PARTITION BY {', '.join(DUPLICATE_KEYS[table])} ORDER BY {CREATED}, id) AS kept_id FROM "
            f"(SELECT DISTINCT id, {CREATED}, {keys} FROM {table} t WHERE status <> '5') WHERE {known}) WHERE id <> kept_id")


DUPLICATE_CLEANUP_SQL = f"""
WITH gone AS MATERIALIZED ({_removed_sql("entities")})
SELECT * FROM gone UNION ALL {" UNION ALL ".join(_removed_sql(t) for t in DUPLICATE_KEYS if t != "entities")}
"""


# What each record that depends on others names, in an order in which those others come first.
DEPENDENTS = {"messages": ("group_id",), "message_application_data": ("item_id",), "group_memberships": ("group_id", "member_id"),
              "entity_images": ("entity_id",), "entity_relations": ("from_entity", "to_entity")}


def orphans(table: DataFrame, row_id: str, references: tuple[str, ...], named: DataFrame) -> DataFrame:
    """(row_id, rows) of the live rows with a reference to no ``id`` of ``named``, or none at all."""
    rows = live(table).select(F.col(row_id).alias("row_id"), *references)
    found = None
    for column in references:
        rows = rows.join(named.select(F.col("id").alias(f"_{column}")), F.col(column) == F.col(f"_{column}"), "left")
        missing = F.col(f"_{column}").isNull()
        found = missing if found is None else found | missing
    return rows.where(found).groupBy("row_id").agg(F.count("*").alias("rows"))


def blacklist_cascade(tables: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Mark live records deleted whose entity or message is deleted or missing; return (table_name, row_id, rows) of them.

    The five dependent tables are written to ``target`` with the new status, all else unchanged. Messages come first, so
    what hangs on a message that falls here falls too. Orphans are found from ids alone; whole rows only meet the ids of
    orphans. A second run over the result finds none.

    ``target`` must be a new folder. Its table ``orphans`` is written last, so a folder that has it is whole.
    """
    from fleetlens.session import lineage_cut

    spark = tables["entities"].sparkSession
    cut = lineage_cut(spark) or (lambda df: df.cache())
    entities, report = live(tables["entities"]).select("id").distinct(), None
    for name, references in DEPENDENTS.items():
        of_message = name == "message_application_data"
        row_id = "item_id" if of_message else "id"
        found = cut(orphans(tables[name], row_id, references, messages if of_message else entities))
        if name == "messages":
            messages = live(tables[name]).select("id").distinct().join(found, F.col("id") == F.col("row_id"), "left_anti")
        fallen = found.select(F.col("row_id").alias("_orphan"))
        status = F.when((F.col("status") != DELETED) & F.col("_orphan").isNotNull(), DELETED).otherwise(F.col("status"))
        rows = tables[name].join(fallen, F.col(row_id) == F.col("_orphan"), "left").withColumn("status", status)
        rows.select(*tables[name].columns).write.parquet(f"{target}/{name}.parquet")
        part = found.select(F.lit(name).alias("table_name"), "row_id", "rows")
        report = part if report is None else report.union(part)
    report.write.parquet(f"{target}/orphans")
    return spark.read.schema(report.schema).parquet(f"{target}/orphans")


_LIVE_SQL = "IN (SELECT id FROM {} WHERE status <> '5')"


def _orphans_sql(table: str) -> str:
    """DuckDB SQL of the orphans of one table, given the messages that stay live as ``kept``."""
    of_message = table == "message_application_data"
    known = "IN (SELECT id FROM kept)" if of_message else _LIVE_SQL.format("entities")
    named = " AND ".join(f"coalesce({c} {known}, false)" for c in DEPENDENTS[table])
    return (f"SELECT '{table}' AS table_name, {'item_id' if of_message else 'id'} AS row_id, count(*)::BIGINT AS rows FROM {table} "
            f"WHERE status <> '5' AND NOT ({named}) GROUP BY 2")


BLACKLIST_CASCADE_SQL = f"""
WITH kept AS (SELECT id FROM messages WHERE status <> '5' AND group_id {_LIVE_SQL.format("entities")})
{" UNION ALL ".join(map(_orphans_sql, DEPENDENTS))}
"""
