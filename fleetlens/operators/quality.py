"""Data quality of the ingestion pipeline's fact tables.

Duplicates by natural key, their root cause (race, retry or duplicate
source), orphans, membership churn, insertion and update rates, and coverage of
child records. Soft delete is the central rule: ``status <> '5'`` is live, and
a NULL status is neither live nor deleted.

Each report is ``f(DataFrames, *, parameters) -> DataFrame``. A ``*_SQL``
constant next to a report states the same result in DuckDB SQL over views
named like the input tables; the test suite compares the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import DELETED, live, pct, secs_between, top_global, top_per
from fleetlens.operators.pairs import closest_pairs, count_pair_classes
from fleetlens.sources.tables import AsOf, latest, latest_sql, with_as_of

CT = "system_creation_time"
UT = "system_update_time"


def _asc(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_last() for n in names]


def _renamed(df: DataFrame, keys: Sequence[str], prefix: str = "_r_") -> DataFrame:
    return df.select(*[F.col(k).alias(prefix + k) for k in keys],
                     *[c for c in df.columns if c not in keys])


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str = "_r_") -> Column:
    """Null-safe equality of ``keys`` with the ``prefix``-renamed keys of ``right``."""
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[prefix + k])
        cond = term if cond is None else cond & term
    return cond


def dup_groups(rows: DataFrame, keys: Sequence[str], *, id_col: str = "id", ts_col: str | None = CT,
               extra: dict[str, str] | None = None, min_count: int = 2,
               top: int | None = 50) -> DataFrame:
    """Groups of rows sharing ``keys`` (NULL a value) with at least ``min_count`` rows.

    Counts come from a partially aggregated count per key; the ordered id lists
    are only gathered for the ``top`` groups kept, which are broadcast back (at
    most ``top`` rows) to pick their rows. Output: keys, copies, ids (ascending),
    one array per ``extra`` column (in id order, named by its value), and
    first/last ``ts_col``.
    """
    extra = extra or {}
    aggs = [F.count(F.lit(1)).alias("copies")]
    if ts_col:
        aggs += [F.min(ts_col).alias("first_seen"), F.max(ts_col).alias("last_seen")]
    counts = rows.groupBy(*keys).agg(*aggs).filter(F.col("copies") >= min_count)
    order = [F.col("copies").desc(), *_asc(*keys)]
    chosen = counts if top is None else top_global(counts, order, top)
    picked = _renamed(chosen.select(*keys), keys)
    if top is not None:
        picked = F.broadcast(picked)
    members = rows.join(picked, _key_match(rows, picked, keys), "left_semi")
    packed = F.sort_array(F.collect_list(F.struct(F.col(id_col).alias("id"), *[F.col(c) for c in extra])))
    lists = _renamed(members.groupBy(*keys).agg(packed.alias("_items")), keys)
    out = chosen.join(lists, _key_match(chosen, lists, keys)).select(
        *[chosen[k] for k in keys], "copies",
        F.col("_items")["id"].alias("ids"),
        *[F.col("_items")[c].alias(name) for c, name in extra.items()],
        *(["first_seen", "last_seen"] if ts_col else []))
    return out.orderBy(*order)


def duplicate_entities(entities: DataFrame, top: int = 50, min_count: int = 2) -> DataFrame:
    """Live entities sharing (scrapping_id, type): largest groups with ids and statuses."""
    return dup_groups(live(entities), ["scrapping_id", "type"], extra={"status": "statuses"}, min_count=min_count,
                      top=top).select("scrapping_id", "type", "copies", "ids", "statuses",
                                      "first_seen", "last_seen")


DUPLICATE_ENTITIES_SQL = """
SELECT scrapping_id, type, count(*)::BIGINT AS copies,
       list(id ORDER BY id) AS ids, list(status ORDER BY id) AS statuses,
       min(system_creation_time) AS first_seen, max(system_creation_time) AS last_seen
FROM entities WHERE status <> '5'
GROUP BY scrapping_id, type HAVING count(*) > 1
ORDER BY copies DESC, scrapping_id ASC NULLS LAST, type ASC NULLS LAST LIMIT 50
"""


def duplicate_memberships(memberships: DataFrame, top: int = 50, min_count: int = 2) -> DataFrame:
    """Live memberships repeating (group_id, member_id); NULL member_id is a key value."""
    return dup_groups(live(memberships), ["group_id", "member_id"], min_count=min_count, top=top)


DUPLICATE_MEMBERSHIPS_SQL = """
SELECT group_id, member_id, count(*)::BIGINT AS copies, list(id ORDER BY id) AS ids,
       min(system_creation_time) AS first_seen, max(system_creation_time) AS last_seen
FROM group_memberships WHERE status <> '5'
GROUP BY group_id, member_id HAVING count(*) > 1
ORDER BY copies DESC, group_id ASC NULLS LAST, member_id ASC NULLS LAST LIMIT 50
"""


def distinct_items(messages: DataFrame, *columns: str) -> DataFrame:
    """The id and ``columns`` of each message, replayed copies once.

    Rows of equal id are copies, so the other columns need neither be read nor shuffled.
    """
    return messages.select("id", *columns).distinct()


def duplicate_items(messages: DataFrame, top: int = 50, min_count: int = 2) -> DataFrame:
    """Live messages repeating (scrapping_id, group_id), replays counted once."""
    rows = distinct_items(live(messages), "scrapping_id", "group_id").filter(
        F.col("scrapping_id").isNotNull() & F.col("group_id").isNotNull())
    return dup_groups(rows, ["scrapping_id", "group_id"], ts_col=None, min_count=min_count, top=top)


DUPLICATE_ITEMS_SQL = """
SELECT scrapping_id, group_id, count(*)::BIGINT AS copies, list(DISTINCT id ORDER BY id) AS ids
FROM (SELECT DISTINCT * FROM messages WHERE status <> '5'
      AND scrapping_id IS NOT NULL AND group_id IS NOT NULL)
GROUP BY scrapping_id, group_id HAVING count(*) > 1
ORDER BY copies DESC, scrapping_id, group_id LIMIT 50
"""


def duplicate_images(images: DataFrame, top: int = 50, min_count: int = 2) -> DataFrame:
    """Live images repeating (entity_id, checksum), non-NULL checksum."""
    rows = live(images).filter(F.col("checksum").isNotNull())
    return dup_groups(rows, ["entity_id", "checksum"], ts_col=None, min_count=min_count, top=top)


DUPLICATE_IMAGES_SQL = """
SELECT entity_id, checksum, count(*)::BIGINT AS copies, list(id ORDER BY id) AS ids
FROM entity_images WHERE status <> '5' AND checksum IS NOT NULL
GROUP BY entity_id, checksum HAVING count(*) > 1
ORDER BY copies DESC, entity_id, checksum LIMIT 50
"""


def duplicate_relations(relations: DataFrame, top: int = 50, min_count: int = 2) -> DataFrame:
    """Live relations repeating (from_entity, to_entity, relation_type), NULLs as values."""
    return dup_groups(live(relations), ["from_entity", "to_entity", "relation_type"], ts_col=None,
                      min_count=min_count, top=top)


DUPLICATE_RELATIONS_SQL = """
SELECT from_entity, to_entity, relation_type, count(*)::BIGINT AS copies, list(id ORDER BY id) AS ids
FROM entity_relations WHERE status <> '5'
GROUP BY from_entity, to_entity, relation_type HAVING count(*) > 1
ORDER BY copies DESC, from_entity ASC NULLS LAST, to_entity ASC NULLS LAST,
         relation_type ASC NULLS LAST LIMIT 50
"""

# Root-cause labels and their reading, as the duplicate reports print them.
RACE = "Race condition (< 1 sec)"
RETRY = "Retry logic (1-60 sec)"
SOURCE = "Duplicate source (> 60 sec)"
CAUSE_TEXT = {
    RACE: "Concurrent inserts of the same key; a unique index with ON CONFLICT prevents them",
    RETRY: "A failed or slow request was retried and inserted again",
    SOURCE: "The source delivered the same record again later; deduplicate on the natural key",
}


def _cause_rows(counts: DataFrame, table_name: str, race_us: int, retry_us: int) -> DataFrame:
    race, retry = f"lt_{race_us}", f"lt_{retry_us}"
    return counts.select(F.explode(F.array(
        F.struct(F.lit(RACE).alias("cause"), F.col(race).alias("pairs")),
        F.struct(F.lit(RETRY).alias("cause"), (F.col(retry) - F.col(race)).alias("pairs")),
        F.struct(F.lit(SOURCE).alias("cause"), (F.col("pairs") - F.col(retry)).alias("pairs")),
    )).alias("c")).select(F.lit(table_name).alias("table_name"), "c.cause", "c.pairs")


def duplicate_root_cause(entities: DataFrame, memberships: DataFrame, messages: DataFrame,
                         race_secs: int = 1, retry_secs: int = 60) -> DataFrame:
    """Duplicate pairs (id1 < id2, equal key, both live) by seconds between creations.

    s = creation of the higher id minus creation of the lower id; s < 1 is a race
    (negative s included), s < 60 a retry, else a duplicate source. Pairs are
    counted per class without being formed (see ``fleetlens.operators.pairs``).
    """
    bounds = [race_secs * 1_000_000, retry_secs * 1_000_000]
    parts = [
        ("entities", live(entities), ["scrapping_id", "type"]),
        ("group_memberships", live(memberships), ["group_id", "member_id"]),
        ("messages", distinct_items(live(messages), "scrapping_id", CT), ["scrapping_id"]),
    ]
    out = None
    for name, rows, keys in parts:
        counts = count_pair_classes(rows, keys, "id", CT, bounds)
        part = _cause_rows(counts, name, *bounds)
        out = part if out is None else out.unionByName(part)
    return out.filter(F.col("pairs") > 0).orderBy("table_name", "cause")


DUPLICATE_ROOT_CAUSE_SQL = """
WITH p AS (
  SELECT 'entities' AS table_name,
         (epoch_us(b.system_creation_time) - epoch_us(a.system_creation_time)) / 1e6 AS s
  FROM entities a JOIN entities b ON a.scrapping_id = b.scrapping_id AND a.type = b.type AND a.id < b.id
  WHERE a.status <> '5' AND b.status <> '5'
  UNION ALL
  SELECT 'group_memberships',
         (epoch_us(b.system_creation_time) - epoch_us(a.system_creation_time)) / 1e6
  FROM group_memberships a JOIN group_memberships b
    ON a.group_id = b.group_id AND a.member_id = b.member_id AND a.id < b.id
  WHERE a.status <> '5' AND b.status <> '5'
  UNION ALL
  SELECT 'messages', (epoch_us(b.system_creation_time) - epoch_us(a.system_creation_time)) / 1e6
  FROM (SELECT DISTINCT * FROM messages WHERE status <> '5') a
  JOIN (SELECT DISTINCT * FROM messages WHERE status <> '5') b
    ON a.scrapping_id = b.scrapping_id AND a.id < b.id)
SELECT table_name,
       CASE WHEN s < 1 THEN 'Race condition (< 1 sec)' WHEN s < 60 THEN 'Retry logic (1-60 sec)'
            ELSE 'Duplicate source (> 60 sec)' END AS cause,
       count(*)::BIGINT AS pairs
FROM p GROUP BY ALL
"""


def cause_text(spark) -> DataFrame:
    """Lookup of root-cause label to its interpretation (three rows)."""
    return spark.createDataFrame(list(CAUSE_TEXT.items()), "cause string, interpretation string")


def entity_inserts_per_minute(entities: DataFrame, as_of: AsOf = None, hours: int = 1) -> DataFrame:
    """Entity rows created per minute in the last ``hours`` before as_of, all statuses."""
    rows = with_as_of(entities, entities, CT, as_of).filter(
        F.col(CT) > F.col("as_of") - F.make_dt_interval(F.lit(0), F.lit(hours)))
    return (rows.groupBy(F.date_trunc("minute", CT).cast("timestamp_ntz").alias("minute"))
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("type").alias("distinct_types"),
                 F.count_if(F.col("type") == "group").alias("groups"),
                 F.count_if(F.col("type") == "member").alias("members"))
            .orderBy("minute"))


ENTITY_INSERTS_PER_MINUTE_SQL = """
SELECT date_trunc('minute', system_creation_time) AS minute, count(*)::BIGINT AS rows,
       count(DISTINCT type)::BIGINT AS distinct_types,
       count(*) FILTER (WHERE type = 'group')::BIGINT AS groups,
       count(*) FILTER (WHERE type = 'member')::BIGINT AS members
FROM entities
WHERE system_creation_time > (SELECT max(system_creation_time) FROM entities) - INTERVAL 1 HOUR
GROUP BY 1
"""


def conflict_histogram(entities: DataFrame, as_of: AsOf = None, hours: int = 24) -> DataFrame:
    """Keys inserted more than once in the last ``hours``: keys per attempt count, mean span."""
    rows = with_as_of(entities, entities, CT, as_of).filter(
        F.col(CT) > F.col("as_of") - F.make_dt_interval(F.lit(0), F.lit(hours)))
    per_key = (rows.groupBy("scrapping_id", "type")
               .agg(F.count(F.lit(1)).alias("attempts"), F.min(CT).alias("t0"), F.max(CT).alias("t1"))
               .filter(F.col("attempts") > 1))
    return (per_key.groupBy("attempts")
            .agg(F.count(F.lit(1)).alias("keys"), F.avg(secs_between("t1", "t0")).alias("avg_secs"))
            .orderBy("attempts"))


CONFLICT_HISTOGRAM_SQL = """
SELECT attempts, count(*)::BIGINT AS keys, avg(secs) AS avg_secs FROM (
  SELECT count(*)::BIGINT AS attempts,
         (epoch_us(max(system_creation_time)) - epoch_us(min(system_creation_time))) / 1e6 AS secs
  FROM entities
  WHERE system_creation_time > (SELECT max(system_creation_time) FROM entities) - INTERVAL 24 HOUR
  GROUP BY scrapping_id, type HAVING count(*) > 1)
GROUP BY attempts
"""


def closest_duplicate_entities(entities: DataFrame, as_of: AsOf = None, hours: int = 24,
                               top: int = 20) -> DataFrame:
    """The ``top`` live pairs with equal (scrapping_id, type) created closest together.

    The lower-id row must be created within ``hours`` before as_of; the
    difference (higher id minus lower id) may be negative. NULL type never matches.
    """
    rows = with_as_of(live(entities), entities, CT, as_of)
    since = F.col("as_of") - F.make_dt_interval(F.lit(0), F.lit(hours))
    pairs = closest_pairs(rows, ["scrapping_id", "type"], "id", CT, top, first_from=since)
    return pairs.select("id1", "id2", "scrapping_id", "type",
                        (F.col("micros_apart") / F.lit(1_000_000.0)).alias("seconds_apart"))


CLOSEST_DUPLICATE_ENTITIES_SQL = """
SELECT a.id AS id1, b.id AS id2, a.scrapping_id, a.type,
       (epoch_us(b.system_creation_time) - epoch_us(a.system_creation_time)) / 1e6 AS seconds_apart
FROM entities a JOIN entities b ON a.scrapping_id = b.scrapping_id AND a.type = b.type AND a.id < b.id
WHERE a.status <> '5' AND b.status <> '5'
  AND a.system_creation_time > (SELECT max(system_creation_time) FROM entities) - INTERVAL 24 HOUR
ORDER BY seconds_apart, id1, id2 LIMIT 20
"""


def membership_churn(memberships: DataFrame, entities: DataFrame, min_count: int = 3,
                     top: int = 30) -> DataFrame:
    """Members with at least ``min_count`` membership rows in one group, by row status.

    Memberships count only when member_id is an entity id; entity ids are
    unique, so the inner join is a semi-join, applied after aggregation.
    """
    per_pair = (memberships.groupBy("group_id", "member_id")
                .agg(F.count(F.lit(1)).alias("records"),
                     F.count_if(F.col("status") == "1").alias("active"),
                     F.count_if(F.col("status") == "2").alias("past"),
                     F.count_if(F.col("status") == DELETED).alias("deleted"))
                .filter(F.col("records") >= min_count))
    known = per_pair.join(entities.select(F.col("id").alias("member_id")), "member_id", "left_semi")
    return top_global(known, [F.col("records").desc(), *_asc("group_id", "member_id")], top).select(
        "group_id", "member_id", "records", "active", "past", "deleted")


MEMBERSHIP_CHURN_SQL = """
SELECT g.group_id, g.member_id, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE g.status = '1')::BIGINT AS active,
       count(*) FILTER (WHERE g.status = '2')::BIGINT AS past,
       count(*) FILTER (WHERE g.status = '5')::BIGINT AS deleted
FROM group_memberships g JOIN entities e ON g.member_id = e.id
GROUP BY g.group_id, g.member_id HAVING count(*) > 2
ORDER BY records DESC, group_id, member_id LIMIT 30
"""


def membership_status_per_group(memberships: DataFrame, top: int = 20) -> DataFrame:
    """Per group, live memberships by membership_status, with the last update."""
    per_group = (live(memberships).groupBy("group_id")
                 .agg(F.count(F.lit(1)).alias("total"),
                      F.count_if(F.col("membership_status") == "1").alias("active"),
                      F.count_if(F.col("membership_status") == "2").alias("past"),
                      F.max(UT).alias("last_update")))
    return top_global(per_group, [F.col("total").desc(), *_asc("group_id")], top)


MEMBERSHIP_STATUS_PER_GROUP_SQL = """
SELECT group_id, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE membership_status = '1')::BIGINT AS active,
       count(*) FILTER (WHERE membership_status = '2')::BIGINT AS past,
       max(system_update_time) AS last_update
FROM group_memberships WHERE status <> '5'
GROUP BY group_id ORDER BY total DESC, group_id ASC NULLS LAST LIMIT 20
"""


def message_rate_per_group(messages: DataFrame, as_of: int | None = None, window_secs: int = 86400,
                           top: int = 20) -> DataFrame:
    """Per group, messages of the last ``window_secs`` of source time (epoch seconds)."""
    if as_of is None:
        rows = messages.withColumn("as_of", messages.agg(F.max("timestamp")).scalar())
    else:
        rows = messages.withColumn("as_of", F.lit(as_of).cast("bigint"))
    recent = distinct_items(
        rows.filter(F.col("timestamp") > F.col("as_of") - F.lit(window_secs)), "group_id", "timestamp", "sender_id")
    per_group = (recent.groupBy("group_id")
                 .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_ts"),
                      F.max("timestamp").alias("last_ts"), F.countDistinct("sender_id").alias("senders")))
    return top_global(per_group, [F.col("messages").desc(), *_asc("group_id")], top)


MESSAGE_RATE_PER_GROUP_SQL = """
SELECT group_id, count(*)::BIGINT AS messages, min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       count(DISTINCT sender_id)::BIGINT AS senders
FROM (SELECT DISTINCT * FROM messages
      WHERE timestamp > (SELECT max(timestamp) FROM messages) - 86400)
GROUP BY group_id ORDER BY messages DESC, group_id ASC NULLS LAST LIMIT 20
"""


def _live_ids(entities: DataFrame, entity_type: str | None = None) -> DataFrame:
    rows = live(entities)
    if entity_type is not None:
        rows = rows.filter(F.col("type") == entity_type)
    return rows.select("id")


def inheritance_reach(memberships: DataFrame, entities: DataFrame) -> DataFrame:
    """Live memberships whose member_id is a live entity of type 'member'."""
    members = _live_ids(entities, "member").withColumnRenamed("id", "member_id")
    touched = live(memberships).join(members, "member_id", "left_semi")
    return touched.agg(F.count(F.lit(1)).alias("memberships"))


INHERITANCE_REACH_SQL = """
SELECT count(*)::BIGINT AS memberships FROM group_memberships g
WHERE g.status <> '5' AND EXISTS (SELECT 1 FROM entities e
  WHERE e.id = g.member_id AND e.type = 'member' AND e.status <> '5')
"""


def group_size(entities: DataFrame, memberships: DataFrame, top: int = 20) -> DataFrame:
    """Members and admins per live group. Memberships are aggregated per group before the join."""
    groups = live(entities).filter(F.col("type") == "group").select(F.col("id").alias("group_id"), "name")
    sizes = (live(memberships).groupBy("group_id")
             .agg(F.count(F.lit(1)).alias("members"), F.count_if(F.col("is_admin")).alias("admins")))
    joined = groups.join(sizes, "group_id", "left").select(
        "group_id", "name", F.coalesce("members", F.lit(0)).alias("members"),
        F.coalesce("admins", F.lit(0)).alias("admins"))
    return top_global(joined, [F.col("members").desc(), F.col("group_id").asc()], top)


GROUP_SIZE_SQL = """
SELECT e.id AS group_id, e.name, count(g.id)::BIGINT AS members,
       count(g.id) FILTER (WHERE g.is_admin)::BIGINT AS admins
FROM entities e LEFT JOIN group_memberships g ON g.group_id = e.id AND g.status <> '5'
WHERE e.type = 'group' AND e.status <> '5'
GROUP BY e.id, e.name ORDER BY members DESC, group_id LIMIT 20
"""


def risk_distribution(entities: DataFrame) -> DataFrame:
    """Entity counts per risk score (NULL first), split into groups and members."""
    return (entities.groupBy("risk_score")
            .agg(F.count(F.lit(1)).alias("entities"),
                 F.count_if(F.col("type") == "group").alias("groups"),
                 F.count_if(F.col("type") == "member").alias("members"))
            .orderBy(F.col("risk_score").asc_nulls_first()))


RISK_DISTRIBUTION_SQL = """
SELECT risk_score, count(*)::BIGINT AS entities,
       count(*) FILTER (WHERE type = 'group')::BIGINT AS groups,
       count(*) FILTER (WHERE type = 'member')::BIGINT AS members
FROM entities GROUP BY risk_score
"""


def classification_rate(entities: DataFrame, as_of: AsOf = None, hours: int = 24) -> DataFrame:
    """Entities updated per hour in the last ``hours``, with classification coverage."""
    rows = with_as_of(entities, entities, UT, as_of).filter(
        F.col(UT) > F.col("as_of") - F.make_dt_interval(F.lit(0), F.lit(hours)))
    return (rows.groupBy(F.date_trunc("hour", UT).cast("timestamp_ntz").alias("hour"))
            .agg(F.count(F.lit(1)).alias("updated"),
                 F.count("classifications").alias("with_classifications"),
                 F.count("sub_classifications").alias("with_sub_classifications"))
            .orderBy("hour"))


CLASSIFICATION_RATE_SQL = """
SELECT date_trunc('hour', system_update_time) AS hour, count(*)::BIGINT AS updated,
       count(classifications)::BIGINT AS with_classifications,
       count(sub_classifications)::BIGINT AS with_sub_classifications
FROM entities
WHERE system_update_time > (SELECT max(system_update_time) FROM entities) - INTERVAL 24 HOUR
GROUP BY 1
"""


def deleted_per_table(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, soft-deleted rows and live rows of each named table (repeats included)."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                      F.count_if(F.col("status") == DELETED).alias("deleted"),
                      F.count_if(F.col("status") != DELETED).alias("live"))
        out = part if out is None else out.unionByName(part)
    return out


DELETED_PER_TABLE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS rows, "
    f"count(*) FILTER (WHERE status = '5')::BIGINT AS deleted, "
    f"count(*) FILTER (WHERE status <> '5')::BIGINT AS live FROM {t}"
    for t in ("entities", "group_memberships", "messages", "message_application_data",
              "entity_images", "entity_relations"))


def deletions_per_hour(entities: DataFrame, as_of: AsOf = None, hours: int = 24) -> DataFrame:
    """Deleted versus active entities per hour of last update in the last ``hours``."""
    rows = with_as_of(entities, entities, UT, as_of).filter(
        F.col(UT) > F.col("as_of") - F.make_dt_interval(F.lit(0), F.lit(hours)))
    return (rows.groupBy(F.date_trunc("hour", UT).cast("timestamp_ntz").alias("hour"))
            .agg(F.count_if(F.col("status") == DELETED).alias("deleted"),
                 F.count_if(F.col("status") == "1").alias("active"))
            .orderBy("hour"))


DELETIONS_PER_HOUR_SQL = """
SELECT date_trunc('hour', system_update_time) AS hour,
       count(*) FILTER (WHERE status = '5')::BIGINT AS deleted,
       count(*) FILTER (WHERE status = '1')::BIGINT AS active
FROM entities
WHERE system_update_time > (SELECT max(system_update_time) FROM entities) - INTERVAL 24 HOUR
GROUP BY 1
"""


def orphan_records(memberships: DataFrame, messages: DataFrame, entities: DataFrame) -> DataFrame:
    """Live memberships without a live member / group, live messages without a live group.

    Anti-joins against live entity ids; a NULL foreign key matches nothing and
    so counts as an orphan.
    """
    ids = _live_ids(entities)
    m = live(memberships)
    parts = [
        ("membership_member", m.join(ids.withColumnRenamed("id", "member_id"), "member_id", "left_anti")),
        ("membership_group", m.join(ids.withColumnRenamed("id", "group_id"), "group_id", "left_anti")),
        ("item_group", distinct_items(live(messages), "group_id").join(
            ids.withColumnRenamed("id", "group_id"), "group_id", "left_anti")),
    ]
    out = None
    for kind, rows in parts:
        part = rows.agg(F.lit(kind).alias("kind"), F.count(F.lit(1)).alias("orphans"))
        out = part if out is None else out.unionByName(part)
    return out


ORPHAN_RECORDS_SQL = """
WITH ids AS (SELECT id FROM entities WHERE status <> '5')
SELECT 'membership_member' AS kind, count(*)::BIGINT AS orphans FROM group_memberships g
WHERE g.status <> '5' AND NOT EXISTS (SELECT 1 FROM ids WHERE ids.id = g.member_id)
UNION ALL
SELECT 'membership_group', count(*)::BIGINT FROM group_memberships g
WHERE g.status <> '5' AND NOT EXISTS (SELECT 1 FROM ids WHERE ids.id = g.group_id)
UNION ALL
SELECT 'item_group', count(*)::BIGINT FROM (SELECT DISTINCT * FROM messages WHERE status <> '5') m
WHERE NOT EXISTS (SELECT 1 FROM ids WHERE ids.id = m.group_id)
"""


def orphan_memberships(memberships: DataFrame, entities: DataFrame) -> DataFrame:
    """Live memberships missing their member or their group, each counted once.

    Two flag joins (entity ids are unique, so neither multiplies rows) and one OR.
    """
    ids = _live_ids(entities)
    flagged = (live(memberships)
               .join(ids.select(F.col("id").alias("member_id"), F.lit(True).alias("_m")), "member_id", "left")
               .join(ids.select(F.col("id").alias("group_id"), F.lit(True).alias("_g")), "group_id", "left"))
    return flagged.agg(F.count_if(F.col("_m").isNull() | F.col("_g").isNull()).alias("orphans"))


ORPHAN_MEMBERSHIPS_SQL = """
WITH ids AS (SELECT id FROM entities WHERE status <> '5')
SELECT count(*)::BIGINT AS orphans FROM group_memberships g
WHERE g.status <> '5' AND (NOT EXISTS (SELECT 1 FROM ids WHERE ids.id = g.member_id)
                           OR NOT EXISTS (SELECT 1 FROM ids WHERE ids.id = g.group_id))
"""


def messages_per_group(messages: DataFrame, top: int = 20) -> DataFrame:
    """Per group, live messages (replays once), those with media, and distinct senders."""
    rows = distinct_items(live(messages), "group_id", "media_url", "sender_id")
    with_media = F.col("media_url").isNotNull() & (F.col("media_url") != "")
    per_group = (rows.groupBy("group_id")
                 .agg(F.count(F.lit(1)).alias("messages"), F.count_if(with_media).alias("with_media"),
                      F.countDistinct("sender_id").alias("senders")))
    return top_global(per_group, [F.col("messages").desc(), *_asc("group_id")], top)


MESSAGES_PER_GROUP_SQL = """
SELECT group_id, count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE media_url IS NOT NULL AND media_url <> '')::BIGINT AS with_media,
       count(DISTINCT sender_id)::BIGINT AS senders
FROM (SELECT DISTINCT * FROM messages WHERE status <> '5')
GROUP BY group_id ORDER BY messages DESC, group_id ASC NULLS LAST LIMIT 20
"""


def appdata_coverage(messages: DataFrame, appdata: DataFrame) -> DataFrame:
    """Distinct message ids with and without at least one live application-data row."""
    ids = messages.select("id").distinct()
    having = live(appdata).select(F.col("item_id").alias("id"), F.lit(True).alias("_has")).distinct()
    flagged = ids.join(having, "id", "left")
    return flagged.agg(F.count_if(F.col("_has").isNotNull()).alias("with_data"),
                       F.count_if(F.col("_has").isNull()).alias("without_data"))


APPDATA_COVERAGE_SQL = """
WITH ids AS (SELECT DISTINCT id FROM messages),
     d AS (SELECT DISTINCT item_id FROM message_application_data WHERE status <> '5')
SELECT count(*) FILTER (WHERE d.item_id IS NOT NULL)::BIGINT AS with_data,
       count(*) FILTER (WHERE d.item_id IS NULL)::BIGINT AS without_data
FROM ids LEFT JOIN d ON d.item_id = ids.id
"""


def multi_child(df: DataFrame, parent: str, distinct_of: str | None = None, min_children: int = 2,
                top: int | None = 20, kind: str | None = None) -> DataFrame:
    """Parents with at least ``min_children`` live children (or distinct non-NULL values)."""
    rows = live(df)
    measure = F.count(F.lit(1)) if distinct_of is None else F.countDistinct(distinct_of)
    per_parent = (rows.groupBy(F.col(parent).alias("parent_id")).agg(measure.alias("children"))
                  .filter(F.col("children") >= min_children))
    order = [F.col("children").desc(), F.col("parent_id").asc_nulls_last()]
    out = per_parent.orderBy(*order) if top is None else top_global(per_parent, order, top)
    return out if kind is None else out.select(F.lit(kind).alias("kind"), "parent_id", "children")


def multi_child_records(appdata: DataFrame, images: DataFrame, top: int = 20) -> DataFrame:
    """Messages with several app-data rows; entities with several distinct image checksums."""
    return (multi_child(appdata, "item_id", top=top, kind="appdata")
            .unionByName(multi_child(images, "entity_id", "checksum", top=top, kind="images")))


MULTI_CHILD_RECORDS_SQL = """
(SELECT 'appdata' AS kind, item_id AS parent_id, count(*)::BIGINT AS children
 FROM message_application_data WHERE status <> '5' GROUP BY item_id HAVING count(*) > 1
 ORDER BY children DESC, parent_id ASC NULLS LAST LIMIT 20)
UNION ALL
(SELECT 'images', entity_id, count(DISTINCT checksum)::BIGINT AS children
 FROM entity_images WHERE status <> '5' GROUP BY entity_id HAVING count(DISTINCT checksum) > 1
 ORDER BY children DESC, entity_id ASC NULLS LAST LIMIT 20)
"""


def self_relations(relations: DataFrame) -> DataFrame:
    """Live relations from an entity to itself."""
    return (live(relations).filter(F.col("from_entity") == F.col("to_entity"))
            .select("id", "from_entity", "relation_type").orderBy("id"))


SELF_RELATIONS_SQL = """
SELECT id, from_entity, relation_type FROM entity_relations
WHERE status <> '5' AND from_entity = to_entity
"""


def problem_summary(entities: DataFrame, memberships: DataFrame, messages: DataFrame,
                    tables: DataFrame, as_of: AsOf = None, bloat_pct: int = 20) -> DataFrame:
    """One-page data-quality summary: duplicate group counts, orphans, bloat and scan problems."""

    def groups(rows: DataFrame, keys: list[str]) -> DataFrame:
        return rows.groupBy(*keys).count().filter(F.col("count") > 1)

    items = distinct_items(live(messages), "scrapping_id", "group_id").filter(
        F.col("scrapping_id").isNotNull() & F.col("group_id").isNotNull())
    current = latest(tables, ["cluster_id", "relid"], as_of=as_of)
    dead_pct = pct("n_dead_tup", F.col("n_live_tup") + F.col("n_dead_tup"), scale=0)
    parts = [
        ("duplicate_entities", groups(live(entities), ["scrapping_id", "type"]).agg(F.count(F.lit(1)))),
        ("duplicate_memberships", groups(live(memberships), ["group_id", "member_id"]).agg(F.count(F.lit(1)))),
        ("duplicate_items", groups(items, ["scrapping_id", "group_id"]).agg(F.count(F.lit(1)))),
        ("orphan_memberships", orphan_memberships(memberships, entities)),
        ("bloated_tables", current.agg(F.count_if(dead_pct > bloat_pct))),
        ("seq_over_idx_tables", current.agg(F.count_if(F.col("seq_scan") > F.col("idx_scan")))),
    ]
    out = None
    for problem, agg in parts:
        part = agg.select(F.lit(problem).alias("problem"), F.col(agg.columns[0]).cast("bigint").alias("value"))
        out = part if out is None else out.unionByName(part)
    return out


PROBLEM_SUMMARY_SQL = f"""
WITH cur AS {latest_sql("table_samples", ["cluster_id", "relid"])}
SELECT 'duplicate_entities' AS problem, count(*)::BIGINT AS value
FROM (SELECT 1 FROM entities WHERE status <> '5' GROUP BY scrapping_id, type HAVING count(*) > 1)
UNION ALL
SELECT 'duplicate_memberships', count(*)::BIGINT
FROM (SELECT 1 FROM group_memberships WHERE status <> '5' GROUP BY group_id, member_id HAVING count(*) > 1)
UNION ALL
SELECT 'duplicate_items', count(*)::BIGINT
FROM (SELECT 1 FROM (SELECT DISTINCT * FROM messages WHERE status <> '5'
                     AND scrapping_id IS NOT NULL AND group_id IS NOT NULL)
      GROUP BY scrapping_id, group_id HAVING count(*) > 1)
UNION ALL
SELECT 'orphan_memberships', count(*)::BIGINT FROM group_memberships g
WHERE g.status <> '5'
  AND (NOT EXISTS (SELECT 1 FROM entities e WHERE e.status <> '5' AND e.id = g.member_id)
       OR NOT EXISTS (SELECT 1 FROM entities e WHERE e.status <> '5' AND e.id = g.group_id))
UNION ALL
SELECT 'bloated_tables',
       count(*) FILTER (WHERE round(100 * n_dead_tup::DECIMAL(38,0)
                                / nullif(n_live_tup + n_dead_tup, 0)::DECIMAL(38,0), 0) > 20)::BIGINT
FROM cur
UNION ALL
SELECT 'seq_over_idx_tables', count(*) FILTER (WHERE seq_scan > idx_scan)::BIGINT FROM cur
"""


def member_activity(entities: DataFrame, memberships: DataFrame, messages: DataFrame,
                    top: int = 50) -> DataFrame:
    """Members in most groups, with distinct groups joined and distinct messages sent.

    Each side is aggregated per member before the joins, so a member's
    memberships and messages are never multiplied together.
    """
    members = entities.filter(F.col("type") == "member").select(F.col("id").alias("member_id"))
    joined = (memberships.groupBy("member_id").agg(F.countDistinct("group_id").alias("groups")))
    sent = (messages.groupBy(F.col("sender_id").alias("member_id"))
            .agg(F.countDistinct("id").alias("messages")))
    out = (members.join(joined, "member_id", "left").join(sent, "member_id", "left")
           .select("member_id", F.coalesce("groups", F.lit(0)).alias("groups"),
                   F.coalesce("messages", F.lit(0)).alias("messages")))
    return top_global(out, [F.col("groups").desc(), F.col("messages").desc(), F.col("member_id").asc()], top)


MEMBER_ACTIVITY_SQL = """
SELECT e.id AS member_id, coalesce(g.groups, 0)::BIGINT AS groups, coalesce(m.messages, 0)::BIGINT AS messages
FROM entities e
LEFT JOIN (SELECT member_id, count(DISTINCT group_id) AS groups FROM group_memberships GROUP BY 1) g
  ON g.member_id = e.id
LEFT JOIN (SELECT sender_id, count(DISTINCT id) AS messages FROM messages GROUP BY 1) m
  ON m.sender_id = e.id
WHERE e.type = 'member'
ORDER BY groups DESC, messages DESC, member_id LIMIT 50
"""


def latest_items_per_group(messages: DataFrame, per_group: int = 100) -> DataFrame:
    """For every group, its newest live messages by source time (ties: greater id first)."""
    rows = distinct_items(live(messages), "group_id", "timestamp").filter(F.col("group_id").isNotNull()).select(
        "group_id", "id", "timestamp")
    ranked = top_per(rows, ["group_id"], [F.col("timestamp").desc(), F.col("id").desc()], per_group,
                     rank_col="rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


LATEST_ITEMS_PER_GROUP_SQL = """
SELECT group_id, id, timestamp, rank::INTEGER AS rank FROM (
  SELECT group_id, id, timestamp,
         row_number() OVER (PARTITION BY group_id ORDER BY timestamp DESC, id DESC) AS rank
  FROM (SELECT DISTINCT * FROM messages WHERE status <> '5' AND group_id IS NOT NULL))
WHERE rank <= 100
"""


def ingestion_delay(messages: DataFrame) -> DataFrame:
    """Per day of source time, exact percentiles of the seconds from the source to the table.

    Delays are counted by whole seconds first. Those counts tell in which second a percentile lies, and only the
    delays of those seconds are ranked, so a day with most of the rows isn't sorted in one task.
    """
    shares = {"median_secs": 0.5, "p95_secs": 0.95, "p99_secs": 0.99}
    micros = F.unix_micros(F.col(CT).cast("timestamp")) - F.col("timestamp") * 1_000_000
    rows = distinct_items(messages, "timestamp", CT).select(
        F.to_date(F.timestamp_seconds("timestamp")).alias("day"), micros.alias("delay"),
        F.floor(micros / 1_000_000).alias("second"))
    counts = rows.groupBy("day", "second").agg(F.count(F.lit(1)).alias("n"), F.max("delay").alias("most"))
    days = counts.groupBy("day").agg(F.sum("n").alias("messages"), F.max("most").alias("most"))
    in_order = Window.partitionBy("day").orderBy("second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.withColumn("upto", F.sum("n").over(in_order)).join(days.select("day", "messages"), "day")
    # A percentile lies between the rows at the two whole places around share * (messages - 1).
    place = {name: F.lit(share) * (F.col("messages") - 1) for name, share in shares.items()}
    wanted = [edge(p) for p in place.values() for edge in (F.floor, F.ceil)]
    before = F.col("upto") - F.col("n")
    holds = F.exists(F.array(*wanted), lambda at: (at >= before) & (at < F.col("upto")))
    seconds = placed.filter(holds).select("day", "second", before.alias("before"), "messages")
    nth = F.row_number().over(Window.partitionBy("day", "second").orderBy("delay")) - 1
    ranked = rows.join(seconds, ["day", "second"]).withColumn("at", F.col("before") + nth)

    def percentile(at: Column) -> Column:
        low, high = (F.max(F.when(F.col("at") == edge(at), F.col("delay"))) for edge in (F.floor, F.ceil))
        part = F.max(at - F.floor(at))
        return (low + (high - low) * part) / 1_000_000

    found = ranked.groupBy("day").agg(*[percentile(at).alias(name) for name, at in place.items()])
    return days.join(found, "day").select("day", "messages", *shares, (F.col("most") / 1_000_000).alias("max_secs"))


INGESTION_DELAY_SQL = """
WITH d AS (SELECT DISTINCT id, timestamp, (epoch_us(system_creation_time) - timestamp * 1000000)::DOUBLE AS delay FROM messages)
SELECT make_timestamp(timestamp * 1000000)::DATE AS day, count(*)::BIGINT AS messages,
       quantile_cont(delay, 0.5) / 1e6 AS median_secs, quantile_cont(delay, 0.95) / 1e6 AS p95_secs,
       quantile_cont(delay, 0.99) / 1e6 AS p99_secs, max(delay) / 1e6 AS max_secs
FROM d GROUP BY 1
"""


def items_with_body(messages: DataFrame, appdata: DataFrame, group: int = 1) -> DataFrame:
    """Messages of one group left-joined to their live bodies (one row per match)."""
    items = distinct_items(messages.filter(F.col("group_id") == F.lit(group)), "timestamp")
    bodies = live(appdata).select(F.col("item_id").alias("id"), "text_body")
    return items.join(bodies, "id", "left").select("id", "timestamp", "text_body")


ITEMS_WITH_BODY_SQL = """
SELECT m.id, m.timestamp, d.text_body
FROM (SELECT DISTINCT * FROM messages WHERE group_id = 1) m
LEFT JOIN message_application_data d ON d.item_id = m.id AND d.status <> '5'
"""


def entity_lookup(entities: DataFrame, scrapping_id: str, type: str = "member",
                  status: str = "1") -> DataFrame:
    """Entities with exactly this (scrapping_id, type, status); the filters reach the parquet scan."""
    return (entities.filter((F.col("scrapping_id") == scrapping_id) & (F.col("type") == type)
                            & (F.col("status") == status))
            .select("id", "scrapping_id", "type", "status", CT))


def membership_lookup(memberships: DataFrame, group: int = 1) -> DataFrame:
    """Live memberships of one group: the access pattern of the (group_id, status) index; pushed to the scan."""
    return (live(memberships).filter(F.col("group_id") == F.lit(group))
            .select("id", "member_id", "membership_status"))


MEMBERSHIP_LOOKUP_SQL = """
SELECT id, member_id, membership_status FROM group_memberships WHERE group_id = 1 AND status <> '5'
"""


ENTITY_LOOKUP_SQL = """
WITH k AS (SELECT scrapping_id FROM entities WHERE status <> '5' GROUP BY scrapping_id, type
           HAVING count(*) > 1
           ORDER BY count(*) DESC, scrapping_id ASC NULLS LAST, type ASC NULLS LAST LIMIT 1)
SELECT id, scrapping_id, type, status, system_creation_time FROM entities
WHERE scrapping_id = (SELECT scrapping_id FROM k) AND type = 'member' AND status = '1'
"""


def risk_inheritance(entities: DataFrame, memberships: DataFrame, max_rounds: int | None = None,
                     checkpoint=None) -> DataFrame:
    """Propagate risk scores from groups to their members until nothing changes.

    effective risk = max(own risk, effective risk of every live group the entity
    is a live member of). Groups that are themselves members of other groups
    pass risk on, so the step repeats; each round is one join and one
    aggregation over the membership edges, repeated until no score rises.
    Scores only rise and take values from a finite set, so this always ends,
    after at most as many rounds as the longest chain of nested groups;
    ``max_rounds`` optionally bounds it further. ``checkpoint`` (a function
    DataFrame -> DataFrame) cuts the lineage after each round; by default the
    rounds are checkpointed into the session's shared checkpoint folder when
    it has one.
    """
    if checkpoint is None:
        from fleetlens.session import lineage_cut

        checkpoint = lineage_cut(entities.sparkSession)
    nodes = live(entities).select("id", "type", F.col("risk_score"))
    edges = (live(memberships).filter(F.col("member_id").isNotNull())
             .select("group_id", "member_id").distinct())
    score = nodes.select("id", F.col("risk_score").alias("effective"))
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        rounds += 1
        pushed = (edges.join(score.withColumnRenamed("id", "group_id"), "group_id")
                  .groupBy(F.col("member_id").alias("id")).agg(F.max("effective").alias("incoming")))
        nxt = (score.join(pushed, "id", "left")
               .select("id", F.greatest("effective", "incoming").alias("effective"),
                       (F.col("incoming") > F.coalesce("effective", F.lit(-2147483648))).alias("_up")))
        if checkpoint is not None:
            nxt = checkpoint(nxt)
        changed = nxt.filter(F.col("_up")).limit(1).count()
        score = nxt.drop("_up")
        if changed == 0:
            break
    return (nodes.join(score, "id")
            .select(F.col("id").alias("entity_id"), "type", "risk_score",
                    F.col("effective").alias("effective_risk"),
                    (F.coalesce(F.col("effective"), F.lit(-1)) != F.coalesce(F.col("risk_score"), F.lit(-1)))
                    .alias("inherited"),
                    F.lit(rounds).alias("rounds")))
