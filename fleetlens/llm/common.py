"""Helpers shared by the corpus operators: per-row Python over whole texts, stored intermediates, bounded samples."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.words import batches as ranges
from fleetlens.session import store_dir

SLICE_CHARS = 4_000_000
FIELD_BLOCK = 1 << 16


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under the folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps read the files, so a lost executor costs no recomputation of
    what came before. The files stay until the shared folder is cleared, since
    the returned frame is read lazily.
    """
    path = store_dir(df.sparkSession, f"steps/{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def named(df: DataFrame, column: str) -> Column:
    """The column of that exact name, dots and spaces included."""
    return df[f"`{column}`"]


def fresh(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def slices(batch: pa.RecordBatch, text: int) -> Iterable[pa.RecordBatch]:
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
    return (batch.slice(start, end - start) for start, end in (ranges(sizes, SLICE_CHARS) if sizes else [(0, 0)]))


def per_text(df: DataFrame, keep: Sequence[str], text: str, fields: Sequence[T.StructField],
             work: Callable[[list[str | None]], Iterable[Sequence]]) -> DataFrame:
    """The columns ``keep`` of every row, and the columns ``fields`` that ``work`` makes of its text.

    ``work`` gets some of the texts (None where null) and returns one sequence for each field. It gets about SLICE_CHARS
    at a time, so what a worker holds doesn't depend on the number of rows in an Arrow batch.
    """
    at = [*keep].index(text) if text in keep and dict(df.dtypes)[text] == "string" else len(keep)
    rows = df.select(*(named(df, c) for c in keep), *([named(df, text).cast("string").alias("_text_")] if at == len(keep) else []))
    schema = T.StructType([*rows.schema.fields[:len(keep)], *fields])

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(schema)
        for batch in (part for whole in batches for part in slices(whole, at)):
            kept = batch.columns[:len(keep)]
            made = work(batch.columns[at].to_pylist())
            arrays = [*kept, *(pa.array(v, type=f.type) for v, f in zip(made, list(types)[len(kept):], strict=True))]
            yield pa.RecordBatch.from_arrays(arrays, names=[f.name for f in types])

    return rows.mapInArrow(run, schema)


class BitField:
    """Which hashes a long column may hold, as a field of 16 bits or more for each.

    It spares a shuffle of what can't match; some of what passes doesn't match either, so an exact join or count
    follows. The field never grows beyond 128 MB. With more than 67 million hashes it lets more through, which costs
    time but changes no result.
    """

    def __init__(self, df: DataFrame, column: str) -> None:
        self.bits = 1 << min(30, max(24, (16 * df.count()).bit_length()))
        # Hashes chosen for being small have equal high bits, so the low ones give the place.
        slots = df.where(F.col(column).isNotNull()).select(F.pmod(F.col(column), F.lit(self.bits)).alias("slot")).distinct()

        def block(group: pa.Table):
            bits = np.zeros(FIELD_BLOCK, np.uint8)
            slot = group.column("slot").to_numpy()
            bits[slot % FIELD_BLOCK] = 1
            return [pa.RecordBatch.from_arrays([pa.array(slot[:1] // FIELD_BLOCK), pa.array([np.packbits(bits, bitorder="little").tobytes()])], names=["block", "part"])]

        parts = per_group(slots.withColumn("block", F.expr(f"slot div {FIELD_BLOCK}")), "block",
                          T.StructType([T.StructField("block", T.LongType()), T.StructField("part", T.BinaryType())]), block)
        field = np.zeros((self.bits // FIELD_BLOCK, FIELD_BLOCK // 8), np.uint8)
        for row in parts.toLocalIterator():
            field[row.block] = np.frombuffer(row.part, np.uint8)
        self._shared = df.sparkSession.sparkContext.broadcast(field.ravel())

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes.view(np.int64) % self.bits
        return (self._shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Queries run inside hand rows to Python about a megabyte at a time, unless the session sets a limit of its own.

    By default a batch has 10,000 rows however long they are, and an executor holds it outside its heap.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is not None:
        yield
        return
    spark.conf.set(limit, "1m")
    try:
        yield
    finally:
        spark.conf.unset(limit)


def share(key: Column, fraction: float) -> Column:
    """True for about that fraction of keys, the same ones in every run."""
    return F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(fraction * 1_000_000)


def per_group(df: DataFrame, key: str, schema: T.StructType, work: Callable[[pa.Table], Iterable[pa.Table | pa.RecordBatch]]) -> DataFrame:
    """``work`` applied to the rows of each value of the long column ``key``, one group in memory at a time.

    Groups stream out of sorted partitions, which for many small groups is far cheaper than a call from Spark for
    each. The caller keeps groups small.
    """

    def run(batches):
        waiting: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for start, end in zip(cuts, cuts[1:]):
                if waiting and keys[start] != last:
                    yield from work(pa.Table.from_batches(waiting))
                    waiting = []
                waiting.append(batch.slice(start, end - start))
                last = keys[start]
        if waiting:
            yield from work(pa.Table.from_batches(waiting))

    def as_batches(batches):
        for made in run(batches):
            yield from made.to_batches() if isinstance(made, pa.Table) else [made]

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(as_batches, schema)
