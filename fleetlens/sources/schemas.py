"""Declared schemas of the inputs.

Files are always read with these schemas (no inference), so a changed file
layout fails at the scan instead of silently changing a report. Timestamps
carry no zone (timestamp_ntz, microseconds).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(spec: str) -> StructType:
    kinds = {
        "bigint": LongType(), "int": IntegerType(), "string": StringType(), "double": DoubleType(),
        "bool": BooleanType(), "ts": TimestampNTZType(), "strings": ArrayType(StringType()),
        "ints": ArrayType(IntegerType()),
    }
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {
    # Pipeline fact tables.
    "entities": _schema(
        "id bigint, identifier string, name string, type string, app_type string, scrapping_id string,"
        " risk_score int, status string, classifications string, sub_classifications string,"
        " group_count int, system_creation_time ts, system_update_time ts"),
    "group_memberships": _schema(
        "id bigint, group_id bigint, member_id bigint, membership_status string, is_admin bool,"
        " status string, system_creation_time ts, system_update_time ts"),
    "messages": _schema(
        "id bigint, group_id bigint, sender_id bigint, scrapping_id string, timestamp bigint,"
        " media_url string, risk_score int, classifications string, status string,"
        " system_creation_time ts, system_update_time ts"),
    "message_application_data": _schema("item_id bigint, text_body string, status string"),
    "entity_images": _schema(
        "id bigint, entity_id bigint, checksum string, status string, system_creation_time ts"),
    "entity_relations": _schema(
        "id bigint, from_entity bigint, to_entity bigint, relation_type string, status string,"
        " system_creation_time ts"),
    # Statistics snapshot histories, one row per object per sample.
    "statement_samples": _schema(
        "cluster_id bigint, sample_ts ts, queryid bigint, datname string, usename string, query string,"
        " calls bigint, total_exec_time double, mean_exec_time double, min_exec_time double,"
        " max_exec_time double, stddev_exec_time double, rows bigint, shared_blks_hit bigint,"
        " shared_blks_read bigint, shared_blks_dirtied bigint, shared_blks_written bigint,"
        " temp_blks_read bigint, temp_blks_written bigint"),
    "table_samples": _schema(
        "cluster_id bigint, sample_ts ts, relid bigint, schemaname string, relname string,"
        " n_live_tup bigint, n_dead_tup bigint, n_tup_ins bigint, n_tup_upd bigint, n_tup_del bigint,"
        " n_tup_hot_upd bigint, n_mod_since_analyze bigint, seq_scan bigint, seq_tup_read bigint,"
        " idx_scan bigint, idx_tup_fetch bigint, last_vacuum ts, last_autovacuum ts, last_analyze ts,"
        " last_autoanalyze ts, vacuum_count bigint, autovacuum_count bigint, total_bytes bigint,"
        " heap_bytes bigint, heap_blks_read bigint, heap_blks_hit bigint, idx_blks_read bigint,"
        " idx_blks_hit bigint, reloptions strings"),
    "index_samples": _schema(
        "cluster_id bigint, sample_ts ts, relid bigint, indexrelid bigint, schemaname string,"
        " relname string, indexrelname string, index_def string, is_unique bool, is_primary bool,"
        " idx_scan bigint, idx_tup_read bigint, idx_tup_fetch bigint, index_bytes bigint"),
    "session_samples": _schema(
        "cluster_id bigint, sample_ts ts, pid int, datname string, usename string,"
        " application_name string, client_addr string, backend_type string, state string,"
        " wait_event_type string, wait_event string, backend_start ts, xact_start ts, query_start ts,"
        " state_change ts, backend_xid bigint, backend_xmin bigint, query string, blocked_by ints"),
    "lock_samples": _schema(
        "lock_id bigint, cluster_id bigint, sample_ts ts, pid int, locktype string, database bigint,"
        " relation bigint, page bigint, tuple int, virtualxid string, transactionid bigint,"
        " mode string, granted bool"),
    "setting_samples": _schema(
        "cluster_id bigint, sample_ts ts, name string, setting string, unit string, category string,"
        " source string, boot_val string, reset_val string"),
    "database_samples": _schema(
        "cluster_id bigint, sample_ts ts, datname string, numbackends int, xact_commit bigint, xact_rollback bigint,"
        " blks_read bigint, blks_hit bigint, tup_returned bigint, tup_fetched bigint, tup_inserted bigint,"
        " tup_updated bigint, tup_deleted bigint, conflicts bigint, deadlocks bigint, temp_files bigint,"
        " temp_bytes bigint, size_bytes bigint"),
    "checkpoint_samples": _schema(
        "cluster_id bigint, sample_ts ts, num_timed bigint, num_requested bigint, write_time double, sync_time double,"
        " buffers_written bigint"),
    "constraint_samples": _schema(
        "cluster_id bigint, sample_ts ts, relid bigint, schemaname string, relname string, conname string,"
        " contype string, key_columns strings, ref_relname string, definition string"),
}

# Object key of each snapshot table (besides cluster_id and sample_ts).
SNAPSHOT_KEYS: dict[str, str] = {
    "statement_samples": "queryid",
    "table_samples": "relid",
    "index_samples": "indexrelid",
    "session_samples": "pid",
    "lock_samples": "lock_id",
    "setting_samples": "name",
}

# Cumulative counters of each snapshot table: never negative in a valid sample.
COUNTERS: dict[str, tuple[str, ...]] = {
    "statement_samples": ("calls", "total_exec_time", "rows", "shared_blks_hit", "shared_blks_read",
                          "shared_blks_dirtied", "shared_blks_written", "temp_blks_read",
                          "temp_blks_written"),
    "table_samples": ("n_tup_ins", "n_tup_upd", "n_tup_del", "n_tup_hot_upd", "seq_scan",
                      "seq_tup_read", "idx_scan", "idx_tup_fetch", "vacuum_count", "autovacuum_count",
                      "heap_blks_read", "heap_blks_hit", "idx_blks_read", "idx_blks_hit"),
    "index_samples": ("idx_scan", "idx_tup_read", "idx_tup_fetch"),
    "session_samples": (),
    "lock_samples": (),
    "setting_samples": (),
}

PIPELINE_TABLES = ("entities", "group_memberships", "messages", "message_application_data",
                   "entity_images", "entity_relations")
SNAPSHOT_TABLES = tuple(SNAPSHOT_KEYS)
