"""Phrases whose words stand together far more often than their numbers explain, for each language.

Most phrases of a large corpus are rare, so they are ruled out before any of them is shuffled by itself. Hashes are
first counted by slots, which many share: a slot with too few occurrences holds no frequent phrase. What is left is
counted exactly. Slots are filled for one length after the other, as a phrase can only be frequent if both phrases of
one word less in it are. Words and phrases are compared by 64-bit hashes of their words.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.common import BitField, named, per_group, slices, small_batches, stored, table
from fleetlens.llm.words import batches as ranges
from fleetlens.llm.words import mix, ngrams, prefix_hashes

MOST_WORDS = 5
SHARD_WORDS = 1_000_000
BLOCKS = 1024  # of slots, each counted by itself
PACKED = 2_000_000  # slots that are sorted together
HELD_COUNTS = 600_000  # of phrases, summed before they are shuffled

# In decimals, as the products may pass 64 bits.
SCORE = ("cast(1000 as decimal(38,0)) * cast(n as decimal(38,0)) * cast(total as decimal(38,0)) div "
         "(cast(l as decimal(38,0)) * cast(r as decimal(38,0)))")

_BREAK = np.zeros(1, np.uint64)
# Byte -> 0 between words, 1 between pieces, else the lower-cased byte.
_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[0x41:0x5B] += 32
_CLASS[[0x20, 0x09]] = 0
_CLASS[[*b".,;:!?", *range(0x0A, 0x0E)]] = 1


def _words(texts: list[str | None], lang: str):
    """The joined bytes, and hash, start, end and piece of every word. Equal words of two languages differ in hash."""
    raw = b"\n".join((t or "").encode("utf-8", "replace") for t in texts) + b"\n"
    source = np.frombuffer(raw, np.uint8)
    data = _CLASS[source]
    # Control bytes 0 and 1 are letters of a word like any other.
    inside = np.concatenate([[False], (data > 1) | (source < 2)])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    total, down = prefix_hashes(data)
    own = np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little"))
    hashes = mix(mix((total[ends] - total[starts]) * down[starts]) ^ own)
    hashes[hashes == 0] = 1
    return data, hashes, starts, ends, np.cumsum((data == 1) & (source > 1))[starts]


def _by_language(batches):
    """Language and texts, about a megabyte at a time."""
    for part in (piece for whole in batches for piece in slices(whole, 1)):
        groups = defaultdict(list)
        for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
            groups[lang].append(text)
        for lang, texts in groups.items():
            for start, end in ranges([len(t or "") for t in texts]):
                yield lang, texts[start:end]


class Slots(NamedTuple):
    """A bit for each slot with enough occurrences; a hash modulo their number gives its slot."""

    shared: Broadcast

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        field = self.shared.value
        at = (hashes % np.uint64(8 * field.size)).view(np.int64)
        return (field[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def slot_number(texts: DataFrame, least: int) -> int:
    """So many slots that rare phrases hardly ever add up to ``least`` in one; at most 128 MB of bits."""
    size = texts.agg(F.sum(F.octet_length("text")).alias("size")).first()["size"] or 0
    return min(1 << 30, max(1 << 20, -(-4 * size // (least * 8 * BLOCKS)) * 8 * BLOCKS))


def frequent_slots(rows: DataFrame, hashes: Callable[[Iterable[pa.RecordBatch]], Iterable[np.ndarray]], slots: int, least: int) -> np.ndarray:
    """Packed bits of the slots that ``least`` or more of the hashes fall into, which ``hashes`` makes of the rows.

    Sorted slots are shuffled as compressed gaps, about a byte for each occurrence.
    """
    width = slots // BLOCKS

    def pack(batches):
        for at in _together((found % np.uint64(slots)).astype(np.uint32) for found in hashes(batches)):
            at.sort()
            cuts = np.searchsorted(at, np.arange(BLOCKS, dtype=np.uint32) * np.uint32(width)).tolist() + [len(at)]
            at %= np.uint32(width)
            blocks = [b for b in range(BLOCKS) if cuts[b] < cuts[b + 1]]
            gaps = [np.diff(at[cuts[b]:cuts[b + 1]], prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes() for b in blocks]
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), pa.array([len(g) for g in gaps], pa.int64()),
                                              pa.array([pa.compress(g, "zstd", asbytes=True) for g in gaps], pa.binary())], names=["block", "size", "gaps"])

    def count(group):
        n = np.zeros(width, np.int64)
        for size, gaps in zip(group.column("size").to_pylist(), group.column("gaps").to_pylist(), strict=True):
            planes = np.frombuffer(pa.decompress(gaps, size, "zstd"), np.uint8).reshape(4, -1)
            np.add.at(n, np.cumsum(np.ascontiguousarray(planes.T).view(np.uint32).ravel(), dtype=np.int64), 1)
        if (n >= least).any():
            bits = pa.compress(np.packbits(n >= least, bitorder="little"), "zstd", asbytes=True)
            yield pa.RecordBatch.from_arrays([group.column("block").combine_chunks()[:1], pa.array([bits])], names=["block", "bits"])

    packed = rows.mapInArrow(pack, "block long, size long, gaps binary")
    field = np.zeros((BLOCKS, width // 8), np.uint8)
    for row in per_group(packed, "block", T.StructType().add("block", "long").add("bits", "binary"), count).collect():
        field[row.block] = np.frombuffer(pa.decompress(row.bits, width // 8, "zstd"), np.uint8)
    return field.ravel()


def _together(arrays):
    """The arrays joined to about PACKED values."""
    held, size = [], 0
    for values in arrays:
        held.append(values)
        size += len(values)
        if size >= PACKED:
            yield np.concatenate(held)
            held, size = [], 0
    if size:
        yield np.concatenate(held)


def _sequences(texts: DataFrame, frequent: Slots) -> DataFrame:
    """Frequent words in order, 0 wherever a phrase can't go on; ``words`` counts all words.

    A task spells each word once: the hashes in ``spelled`` have the texts in ``as``.
    """

    def run(batches):
        known: set[int] = set()
        for lang, texts in _by_language(batches):
            data, hashes, starts, ends, piece = _words(texts, lang)
            if not len(hashes):
                continue
            common = frequent.may_hold(hashes)
            found, first = np.unique(hashes[common], return_index=True)
            new = [i for i, h in enumerate(found.tolist()) if h not in known]
            known.update(found[new].tolist())
            at = np.flatnonzero(common)[first[new]]
            spelled = [data[s:e].tobytes().decode("utf-8", "replace") for s, e in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
            breaks = np.flatnonzero(np.diff(piece)) + 1
            kept = np.insert(np.where(common, hashes, np.uint64(0)), breaks, np.uint64(0))
            # Of several breaks in a row one is enough.
            kept = kept[(kept != 0) | np.concatenate([[True], kept != 0])[:-1]]
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([len(hashes)]), pa.array([len(kept)]),
                                              pa.array([pa.compress(kept, "zstd", asbytes=True)]), pa.array([found[new].view(np.int64)], pa.list_(pa.int64())), pa.array([spelled], pa.list_(pa.string()))],
                                             names=["lang", "words", "size", "sequence", "spelled", "as"])

    return texts.mapInArrow(run, "lang string, words long, size long, sequence binary, spelled array<long>, as array<string>")


def _shards(batches):
    """Language and sequence of its words: one shard at a time."""
    held, held_words = defaultdict(list), 0
    for batch in batches:
        for i in range(batch.num_rows):
            lang, size, sequence = (batch.column(c)[i].as_py() for c in ("lang", "size", "sequence"))
            held[lang].append(pa.decompress(sequence, 8 * size, "zstd"))
            held_words += size
            if held_words >= SHARD_WORDS:
                yield from _joined(held)
                held, held_words = defaultdict(list), 0
    yield from _joined(held)


def _joined(held):
    for lang, parts in held.items():
        yield lang, np.concatenate([piece for s in parts for piece in (np.frombuffer(s, np.uint64), _BREAK)])


def _phrases(sequence: np.ndarray, size: int, frequent: Slots) -> tuple[np.ndarray, np.ndarray]:
    """Place and hash of each phrase of ``size`` words that may be frequent by what is known of shorter ones."""
    if len(sequence) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    breaks = np.concatenate([[0], np.cumsum(sequence == 0)])
    fits = breaks[size:] == breaks[:-size]
    if size > 2:  # a sequence has no other than frequent words
        parts = frequent.may_hold(ngrams(sequence, size - 1))
        fits &= parts[:-1] & parts[1:]
    at = np.flatnonzero(fits)
    return at, ngrams(sequence, size)[at]


def frequent_phrases(texts: DataFrame, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """Every phrase of 2 to MOST_WORDS words that occurs ``least`` times or more, its words, and the sequences of frequent words.

    ``texts`` has the columns lang and text. Phrases have lang, size, key (packed hashes of their words) and n.
    """
    share = texts.sparkSession.sparkContext.broadcast
    slots = slot_number(texts, least)
    field = frequent_slots(texts, lambda batches: (_words(part, lang)[1] for lang, part in _by_language(batches)), slots, least)
    frequent = Slots(share(field))
    written = stored(_sequences(texts, frequent))
    sequences = written.select("lang", "size", "sequence")
    for size in range(2, MOST_WORDS + 1):

        def hashes(batches, size=size, frequent=frequent):
            return (_phrases(sequence, size, frequent)[1] for _, sequence in _shards(batches))

        field = field | frequent_slots(sequences, hashes, slots, least)
        frequent.shared.unpersist()
        frequent = Slots(share(field))

    def phrases(sequence):
        for size in range(2, MOST_WORDS + 1):
            at, hashes = _phrases(sequence, size, frequent)
            held = frequent.may_hold(hashes)
            yield size, at[held], hashes[held]

    def words(sequence):
        at = np.flatnonzero(sequence)
        at = at[inside.may_hold(sequence[at])]
        yield 1, at, sequence[at]

    longer = stored(_counted(sequences, phrases, least))
    inside = BitField(_by_word(longer).select("hash").distinct(), "hash")
    return stored(longer.union(_counted(sequences, words, least))), written


def _by_word(phrases: DataFrame) -> DataFrame:
    """A row for each word of a phrase, with its place ``nth`` and its ``hash``."""
    each = phrases.withColumn("nth", F.explode(F.expr("sequence(1, size)")))
    return each.withColumn("hash", F.expr("cast(conv(hex(substring(key, 8 * nth - 7, 8)), 16, -10) as long)"))


def _counted(sequences: DataFrame, places: Callable[[np.ndarray], Iterable[tuple[int, np.ndarray, np.ndarray]]], least: int) -> DataFrame:
    """What occurs ``least`` times or more of the phrases for which ``places`` gives size, places and hashes."""

    def found(batches):
        for lang, sequence in _shards(batches):
            swapped = sequence.byteswap()  # as Spark writes a long in hexadecimal
            for size, at, hashes in places(sequence):
                _, first, n = np.unique(hashes, return_index=True, return_counts=True)
                keys = [swapped[i:i + size].tobytes() for i in at[first].tolist()]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(keys, pa.binary()), pa.array(n, pa.int64())], names=["lang", "key", "n"])

    def count(batches):
        held, rows = [], 0
        for batch in found(batches):
            held.append(batch)
            rows += batch.num_rows
            if rows >= HELD_COUNTS:
                held = _summed(held)
                rows = sum(b.num_rows for b in held)
                if 2 * rows >= HELD_COUNTS:
                    yield from held
                    held, rows = [], 0
        if held:
            yield from _summed(held)

    # Each task sends every common phrase once, so no more tasks than run at once: else the counts to sum grow with the
    # number of phrases times that of files.
    tasks = sequences.coalesce(sequences.sparkSession.sparkContext.defaultParallelism)
    counts = tasks.mapInArrow(count, "lang string, key binary, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least).select("lang", F.expr("cast(length(key) div 8 as int)").alias("size"), "key", "n")


def _summed(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """One row for each phrase, sorted so that equal first words compress well."""
    summed = pa.Table.from_batches(batches).group_by(["lang", "key"], use_threads=False).aggregate([("n", "sum")]).sort_by("key")
    return summed.select(["lang", "key", "n_sum"]).rename_columns(["lang", "key", "n"]).to_batches()


def _spelled(written: DataFrame, hashes: DataFrame) -> DataFrame:
    """The text of each word whose hash is in the column ``hash``, and of a few more."""
    wanted = BitField(hashes, "hash")

    def run(batches):
        for batch in batches:
            spelled, texts = (batch.column(c).flatten() for c in ("spelled", "as"))
            asked = pa.array(wanted.may_hold(spelled.to_numpy(zero_copy_only=False)))
            yield pa.RecordBatch.from_arrays([spelled.filter(asked), texts.filter(asked)], names=["hash", "word"])

    return written.select("spelled", "as").mapInArrow(run, "hash long, word string").distinct()


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, lang: str = "lang", text: str = "text", cover: int = 100) -> DataFrame:
    """The ``top`` phrases of 2 to 5 words of each language whose words belong together most.

    Columns: lang, rank, phrase, a (its occurrences), l and r (those of its two parts), n (words of the language) and
    score: 1000 * a * n / (l * r), rounded down, for the cut where that is least. A phrase within a longer one that has
    ``cover`` percent of its occurrences or more is left out.

    A null language counts as ``und``, a null text as empty. Repeated rows count each time. Texts without a phrase that
    occurs ``least`` times give no rows.
    """
    texts = docs.select(F.coalesce(named(docs, lang).cast("string"), F.lit("und")).alias("lang"), named(docs, text).cast("string").alias("text"))
    with small_batches(docs.sparkSession):
        found, written = frequent_phrases(texts, least)
    totals = written.groupBy("lang").agg(F.sum("words").alias("total"))
    wide = lambda c: F.col(c).cast("decimal(38,0)")
    phrases = found.where("size > 1")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"left": F.expr("substring(key, 1, 8 * cut)"), "right": F.expr("substring(key, 8 * cut + 1)")})
    part = lambda name, n: found.select(F.col("key").alias(name), F.col("n").alias(n))
    cuts = cuts.join(part("left", "l"), "left").join(part("right", "r"), "right").join(totals, "lang")
    lowest = F.min(F.struct(F.expr(SCORE).alias("score"), "cut", "l", "r")).alias("lowest")
    scored = cuts.groupBy("lang", "key", "size", "n", "total").agg(lowest).select("lang", "key", "size", "n", "total", "lowest.*")
    # Where a much longer phrase covers one, a phrase longer by one word does too.
    longer = phrases.where("size > 2").select("n", F.explode(F.array(F.expr("substring(key, 1, 8 * (size - 1))"), F.expr("substring(key, 9)"))).alias("key"))
    longer = longer.groupBy("key").agg(F.max("n").alias("longer"))
    open_ = scored.join(longer, "key", "left").where(F.col("longer").isNull() | (wide("longer") * 100 < wide("n") * cover))
    order = [F.desc("score"), F.desc("n")]
    first = stored(open_.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= top))
    spelled = _by_word(first)
    spelled = spelled.join(_spelled(written, spelled.select("hash").distinct()), "hash").groupBy(*first.columns).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("nth", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return spelled.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score")


def document_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents."""
    return collocations(table(spark, base, "documents"))
