"""Removal of passages that occur more than once in a corpus, byte for byte.

Every string of LENGTH bytes has an anchor: the smallest hash of GRAM bytes in
it. Equal strings have equal anchors at equal places, so only texts around equal
anchors are compared. Lined up at their anchors, those pieces are sorted column
by column from the right: each round puts one symbol before every suffix, which
updates their order (the Burrows-Wheeler order of the collection) and the
common prefixes of neighbours. A common prefix of LENGTH is a repeated string.
Anchors in very many different surroundings go another, equally exact way:
their strings are counted by hash.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.common import BitField, named, per_group, slices, stored, table
from fleetlens.llm.words import batches, mix, prefix_hashes

LENGTH = 200
GRAM = 32
REACH = LENGTH - GRAM
SORTED_ROWS = 20_000

_DATA = T.BinaryType()


def _hash(total: np.ndarray, down: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((total[end] - total[start]) * down[start])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def anchored(texts: list[bytes]):
    """Runs of strings with the same anchor.

    Returns the joined bytes and, per run: text, first string's start in the text and in the joined bytes, number of
    strings, the anchor's distance, its hash and a hash of the whole run.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
    if len(data) < LENGTH:
        return data, tuple(np.zeros(0, np.int64) for _ in range(7))
    total, down = prefix_hashes(data)
    grams = mix((total[GRAM:] - total[:-GRAM]) * down[:len(data) - GRAM + 1])
    # The place in the low bits makes the leftmost of equal hashes the smallest. Up to 16 MB their number doesn't depend
    # on what else is in the batch, so equal strings get equal anchors.
    low = np.uint64((1 << max(24, len(data).bit_length())) - 1)
    anchor = (_sliding_min(grams & ~low | np.arange(len(grams), dtype=np.uint64), REACH + 1) & low).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    inside = np.flatnonzero(text[:len(anchor)] == text[LENGTH - 1:])
    if not len(inside):
        return data, tuple(np.zeros(0, np.int64) for _ in range(7))
    new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor[inside]) != 0) | (np.diff(inside) != 1)]))
    start, count = inside[new], np.diff(np.append(new, len(inside)))
    at = anchor[start]
    around = _hash(total, down, start, start + count - 1 + LENGTH)
    around = mix(around + ((at - start) * 1000 + count).astype(np.uint64))
    return data, (text[start], start - bounds[text[start]], start, count, at - start, grams[at].view(np.int64), around.view(np.int64))


def _batches(parts, text: int):
    for part in (piece for whole in parts for piece in slices(whole, text)):
        texts = [(t or "").encode("utf-8", "replace") for t in part.column(text).to_pylist()]
        for start, end in batches([*map(len, texts)]):
            yield part.slice(start, end - start), anchored(texts[start:end])


def repeated_columns(pieces: np.ndarray, first: np.ndarray, count: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """Which strings of aligned pieces occur more than once: one row per piece, one column per start.

    ``pieces`` holds one column per row of the array; a piece has strings at ``count`` starts from ``first`` on.
    """
    rows = pieces.shape[1]
    order, common = np.arange(rows), np.zeros(rows + 1, np.int32)
    out = np.zeros((rows, REACH + 1), bool)
    for column in reversed(range(len(pieces))):
        symbols = pieces[column][order]
        moved = np.argsort(symbols, kind="stable")
        # Between two neighbours with the same new symbol the old common prefixes reach as far as the least of them.
        ranges = np.stack([moved[:-1] + 1, moved[1:] + 1], axis=1).ravel()
        new = np.zeros(rows + 1, np.int32)
        if rows > 1:
            same = symbols[moved[1:]] == symbols[moved[:-1]]
            ranges = ranges.reshape(-1, 2)[same].ravel()
            if len(ranges):
                new[1:-1][same] = np.minimum.reduceat(common, ranges)[::2] + 1
        order, common = order[moved], new
        if column <= REACH:
            run = np.cumsum(common[:-1] < LENGTH) - 1
            has = (first[order] <= column) & (column < first[order] + count[order])
            often = np.bincount(run, copies[order] * has)[run] > 1
            out[order[often & has], column] = True
    return out


def _sort_pieces(group: pa.Table) -> pa.RecordBatch:
    first = REACH - group.column("distance").to_numpy()
    pieces = np.zeros((REACH + LENGTH, len(first)), np.uint8)
    for i, (at, piece) in enumerate(zip(first.tolist(), group.column("piece").to_pylist(), strict=True)):
        pieces[at:at + len(piece), i] = np.frombuffer(piece, np.uint8)
    found = repeated_columns(pieces, first, group.column("count").to_numpy(), group.column("copies").to_numpy())
    starts = [(np.flatnonzero(row) - at).astype(np.int16) for row, at in zip(found, first, strict=True)]
    return pa.RecordBatch.from_arrays([group.column("around").combine_chunks(), pa.array(starts, pa.list_(pa.int16()))], names=["around", "starts"])


def _count_strings(pieces: DataFrame) -> DataFrame:
    """The same answer for pieces of any number, by the hash of every string in them."""
    schema = T.StructType([T.StructField("string", T.LongType()), T.StructField("around", T.LongType()),
                           T.StructField("start", T.ShortType()), T.StructField("copies", T.LongType())])

    def strings(parts):
        for part in parts:
            for around, count, piece, copies in zip(*(part.column(c).to_pylist() for c in ("around", "count", "piece", "copies")), strict=True):
                total, down = prefix_hashes(np.frombuffer(piece, np.uint8))
                start = np.arange(count)
                yield pa.RecordBatch.from_arrays([pa.array(_hash(total, down, start, start + LENGTH).view(np.int64)), pa.array(np.full(count, around)),
                                                  pa.array(start.astype(np.int16)), pa.array(np.full(count, copies))], names=schema.names)

    found = stored(pieces.select("around", "count", "piece", "copies").mapInArrow(strings, schema))
    often = found.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1").select("string")
    return found.join(often, "string").groupBy("around").agg(F.collect_set("start").alias("starts"))


def _anchors(texts: DataFrame) -> DataFrame:
    """Anchors that occur more than once, and whether always in the same surroundings."""
    schema = T.StructType([T.StructField("anchor", T.LongType()), T.StructField("around", T.LongType())])

    def run(parts):
        for _, (_, (*_, anchor, around)) in _batches(parts, 0):
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(around)], names=schema.names)

    found = texts.select("text").mapInArrow(run, schema).groupBy("anchor").agg(
        F.count("*").alias("n"), F.min("around").alias("low"), F.max("around").alias("high"))
    return stored(found.where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed")))


def _places(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    """Where the repeated anchors stand; one row of a kind carries the bytes around it."""
    known, mixed = BitField(anchors, "anchor"), BitField(anchors.where("mixed"), "anchor")
    longs = ("start", "count", "distance", "anchor", "around")
    schema = T.StructType([texts.schema["id"], texts.schema["text_hash"], *(T.StructField(n, T.LongType()) for n in longs), T.StructField("piece", _DATA)])

    def run(parts):
        for part, (data, (text, start, at, count, distance, anchor, around)) in _batches(parts, 2):
            keep = np.flatnonzero(known.may_hold(anchor))
            if not len(keep):
                continue
            pieces = np.full(len(keep), None, object)
            _, shown = np.unique(around[keep], return_index=True)
            for i in shown[mixed.may_hold(anchor[keep[shown]])].tolist():
                k = keep[i]
                pieces[i] = data[at[k]:at[k] + count[k] - 1 + LENGTH].tobytes()
            rows = part.select(["id", "text_hash"]).take(pa.array(text[keep]))
            yield pa.RecordBatch.from_arrays([*rows.columns, *(pa.array(v[keep]) for v in (start, count, distance, anchor, around)),
                                              pa.array(pieces, pa.binary())], names=schema.names)

    return stored(texts.mapInArrow(run, schema).join(anchors, "anchor"))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Removed is every byte within a string of LENGTH bytes that starts anywhere else too, in the same text or another,
    as the corpus was given: all occurrences go. Null texts count as empty; texts under LENGTH bytes stay whole; all
    of a longer text that has an exact copy goes. Rows with null or repeated keys are texts like others.
    """
    texts = docs.select(named(docs, key).alias("id"), F.xxhash64(named(docs, text)).alias("text_hash"), named(docs, text).cast("string").alias("text"))
    anchors = _anchors(texts)
    places = _places(texts, anchors)
    pieces = places.where("mixed").groupBy("around").agg(
        F.first("anchor").alias("anchor"), F.first("distance").alias("distance"), F.first("count").alias("count"),
        F.first("piece", ignorenulls=True).alias("piece"), F.count("*").alias("copies"))
    pieces = stored(pieces)
    groups = max(1, math.ceil(pieces.count() / SORTED_ROWS))
    crowded = stored(pieces.groupBy("anchor").count().where(F.col("count") > SORTED_ROWS).select("anchor"))
    schema = T.StructType([T.StructField("around", T.LongType()), T.StructField("starts", T.ArrayType(T.ShortType()))])
    few = pieces.join(crowded, "anchor", "left_anti").withColumn("group", F.pmod(F.xxhash64("anchor"), F.lit(groups)))
    found = stored(per_group(few, "group", schema, lambda group: [_sort_pieces(group)]).union(
        _count_strings(pieces.join(crowded, "anchor", "left_semi"))).where(F.size("starts") > 0))
    # All strings of an anchor that always stands in the same surroundings are repeated.
    place = F.struct("start", "count", F.col("starts"))
    spans = places.where("not mixed").withColumn("starts", F.lit(None).cast("array<smallint>")).select("id", "text_hash", place.alias("span")).union(
        places.where("mixed").join(found, "around").select("id", "text_hash", place.alias("span")))
    spans = spans.groupBy("id", "text_hash").agg(F.collect_list("span").alias("spans"))
    both = texts.join(spans, texts["id"].eqNullSafe(spans["id"]) & (texts["text_hash"] == spans["text_hash"]), "left").select(texts["id"], "text", "spans")
    return both.mapInArrow(_cut, T.StructType([T.StructField(key, texts.schema["id"].dataType), T.StructField("kept", _DATA), *(
        T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans"))])).withColumnRenamed("id", key)


def _cut(parts):
    for part in (piece for whole in parts for piece in slices(whole, 1)):
        out = []
        for text, spans in zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True):
            data = (text or "").encode("utf-8", "replace")
            if not spans:
                out.append((data, len(data), 0, 0))
                continue
            change = np.zeros(len(data) + 1, np.int32)
            for span in spans:
                starts = np.array([0, span["count"] - 1] if span["starts"] is None else span["starts"]) + span["start"]
                if span["starts"] is None:
                    change[starts[0]] += 1
                    change[starts[1] + LENGTH] -= 1
                else:
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + LENGTH, -1)
            gone = np.cumsum(change[:-1]) > 0
            out.append((np.frombuffer(data, np.uint8)[~gone].tobytes(), len(data), int(gone.sum()), int((gone & ~np.append(False, gone[:-1])).sum())))
        columns = [[row[i] for row in out] for i in range(4)]
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(columns[0], pa.binary()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                                         names=["id", "kept", "n_bytes", "n_removed", "n_spans"])


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document once repeated passages of 200 bytes are removed."""
    found = without_repeats(table(spark, base, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
