"""Jobs over session and lock samples: ``job(spark, base) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import sessions as ss
from fleetlens.sources.tables import read_table


def _s(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "session_samples")


def _l(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "lock_samples")


def active_sessions(spark: SparkSession, base: str) -> DataFrame:
    return ss.active_sessions(_s(spark, base))


def long_running_queries(spark: SparkSession, base: str) -> DataFrame:
    return ss.long_running_queries(_s(spark, base))


def idle_in_transaction(spark: SparkSession, base: str) -> DataFrame:
    return ss.idle_in_transaction(_s(spark, base))


def sessions_by_state(spark: SparkSession, base: str) -> DataFrame:
    return ss.sessions_by_state(_s(spark, base))


def sessions_by_user(spark: SparkSession, base: str) -> DataFrame:
    return ss.sessions_by_user(_s(spark, base))


def connection_summary(spark: SparkSession, base: str) -> DataFrame:
    return ss.connection_summary(_s(spark, base), read_table(spark, base, "setting_samples"))


def blocking_pairs(spark: SparkSession, base: str) -> DataFrame:
    return ss.blocking_pairs(_l(spark, base), _s(spark, base))


def blocking_by_array(spark: SparkSession, base: str) -> DataFrame:
    return ss.blocking_by_array(_s(spark, base))


def lock_wait_tree(spark: SparkSession, base: str) -> DataFrame:
    return ss.lock_wait_tree(_l(spark, base))


def lock_contention(spark: SparkSession, base: str) -> DataFrame:
    return ss.lock_contention(_l(spark, base))


def longest_lock_holders(spark: SparkSession, base: str) -> DataFrame:
    return ss.longest_lock_holders(_s(spark, base), _l(spark, base))


def wait_event_counts(spark: SparkSession, base: str) -> DataFrame:
    return ss.wait_event_counts(_s(spark, base))


def table_write_activity(spark: SparkSession, base: str) -> DataFrame:
    return ss.table_write_activity(_s(spark, base), _l(spark, base), read_table(spark, base, "table_samples"))


def maintenance_sessions(spark: SparkSession, base: str) -> DataFrame:
    return ss.maintenance_sessions(_s(spark, base))


def blocking_episodes(spark: SparkSession, base: str) -> DataFrame:
    return ss.blocking_episodes(_s(spark, base))


def monitor_session_summary(spark: SparkSession, base: str) -> DataFrame:
    return ss.monitor_session_summary(_s(spark, base))


def blocked_sessions(spark: SparkSession, base: str) -> DataFrame:
    return ss.blocked_sessions(_s(spark, base))


def waiting_locks(spark: SparkSession, base: str) -> DataFrame:
    return ss.waiting_locks(_l(spark, base), _s(spark, base))


def open_transactions(spark: SparkSession, base: str) -> DataFrame:
    return ss.open_transactions(_s(spark, base))


def long_transactions(spark: SparkSession, base: str) -> DataFrame:
    return ss.long_transactions(_s(spark, base))


def session_uptime(spark: SparkSession, base: str) -> DataFrame:
    return ss.session_uptime(_s(spark, base))


def blocking_chain_roots(spark: SparkSession, base: str) -> DataFrame:
    return ss.blocking_chain_roots(read_table(spark, base, "lock_samples"), read_table(spark, base, "session_samples"))


def locks_with_sessions(spark: SparkSession, base: str) -> DataFrame:
    return ss.locks_with_sessions(read_table(spark, base, "lock_samples"), read_table(spark, base, "session_samples"),
                                  read_table(spark, base, "table_samples"))
