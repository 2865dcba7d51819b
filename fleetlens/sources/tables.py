"""Reading inputs and the two access paths every report starts from.

* ``read_table``: one parquet table under a base path, with its declared schema.
* ``latest``: the current state of each object of a snapshot history.
* ``latest_sample``: the newest sample of each cluster (for session and lock reports).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.schemas import SCHEMAS

# A column gives each row, or each cluster, a report time of its own.
AsOf = dt.datetime | str | Column | None


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` under ``base`` with its declared schema.

    Parquet is the store format; csv and json readers take the same schema.
    """
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if fmt == "parquet":
        return reader.parquet(table_path(base, name))
    return reader.format(fmt).option("header", "true").load(f"{base.rstrip('/')}/{name}.{fmt}")


def as_of_literal(as_of: AsOf):
    if as_of is None or isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return F.lit(as_of).cast("timestamp_ntz")


def upto(df: DataFrame, ts: str, as_of: AsOf) -> DataFrame:
    """Rows at or before ``as_of``; no filter at all for the default (newest) as_of."""
    lit = as_of_literal(as_of)
    return df if lit is None else df.filter(F.col(ts) <= lit)


def with_as_of(df: DataFrame, source: DataFrame, ts: str, as_of: AsOf, name: str = "as_of") -> DataFrame:
    """Attach the report time as column ``name``.

    Given: a literal. Default: the greatest ``ts`` of ``source``, as a scalar
    subquery: a global aggregate with map-side partial maxima, evaluated once
    and used as a constant by every task (no join).
    """
    lit = as_of_literal(as_of)
    if lit is not None:
        return df.withColumn(name, lit)
    return df.withColumn(name, source.agg(F.max(ts)).scalar())


def latest(df: DataFrame, keys: Sequence[str], ts: str = "sample_ts", as_of: AsOf = None) -> DataFrame:
    """Newest row per object at or before ``as_of``.

    Among rows tied at the newest ``ts``, the one greatest by its columns in
    table order wins (NULL below any value). Written as ``max(struct(ts, *cols))``
    per key: an aggregate with map-side partial aggregation, so each map task
    ships one row per object, however many samples an object has.
    """
    cols = df.columns
    packed = F.struct(F.col(ts).alias("_latest_ts"), *[F.col(c) for c in cols])
    out = upto(df, ts, as_of).groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(
        F.max(packed).alias("_r"))
    return out.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def latest_sample(df: DataFrame, ts: str = "sample_ts", as_of: AsOf = None,
                  by: Sequence[str] = ("cluster_id",), distinct: bool = True) -> DataFrame:
    """All rows of the newest sample per cluster at or before ``as_of``.

    The per-cluster newest time is a small aggregate (one row per cluster);
    the join back to the rows is left to the planner, which broadcasts it
    when its measured size allows. ``distinct`` drops exact repeated rows.
    """
    rows = upto(df, ts, as_of)
    newest = rows.groupBy(*by).agg(F.max(ts).alias("_newest"))
    out = rows.join(newest, list(by)).filter(F.col(ts) == F.col("_newest")).drop("_newest")
    return out.dropDuplicates() if distinct else out


def latest_sql(table: str, keys: Sequence[str], ts: str = "sample_ts") -> str:
    """DuckDB SQL of ``latest(table, keys)`` at the default as_of: a derived table.

    Ties at the newest ``ts`` go to the row greatest by its columns in table
    order, NULL below any value, as in ``latest``.
    """
    cols = [f.name for f in SCHEMAS[table].fields]
    order = ", ".join(f'"{c}" DESC NULLS LAST' for c in cols)
    part = ", ".join(keys)
    return (f"(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {part} "
            f"ORDER BY {ts} DESC, {order}) AS _rn FROM {table}) WHERE _rn = 1)")
