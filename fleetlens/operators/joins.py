"""Join helpers that keep a join's small side bounded before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a key-only side that may be broadcast to every executor.
MAX_BROADCAST_KEYS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` for a shuffle join.

    The size is measured (a count of at most ``max_rows + 1`` rows), not
    guessed from statistics; above it the planner's shuffle join with AQE skew
    splitting takes over.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def keys_present(rows: DataFrame, key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Distinct values of ``rows[key]`` that occur as ``dim[dim_key]``, as a one-column frame named ``key``.

    Both sides are reduced to distinct keys first (partial aggregation before
    the shuffle), so a hot key costs one row, not its share of ``rows``.
    """
    mine = rows.select(key).filter(F.col(key).isNotNull()).distinct()
    theirs = dim.select(F.col(dim_key).alias(key)).distinct()
    return mine.join(theirs, key, "left_semi")
