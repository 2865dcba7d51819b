"""Token ids on disk as wavelet matrices, one per shard.

A shard keeps the ids of its documents bit-plane by bit-plane, each plane
sorted by the bits above it. That takes as many bits per token as the ids need,
and the same file answers which token stands at a place, how often a token
occurs before it and where its occurrences are, without unpacking the rest.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.byte_pairs import PATTERN, vocabulary_file
from fleetlens.llm.common import slices, named, stored, table

SHARD_TOKENS = 1 << 20
_BLOCK = 64  # bytes of a plane for each stored rank


class WaveletMatrix(NamedTuple):
    """Bit-planes from the highest bit down: packed bits, ones before each block, and number of zeros."""

    size: int
    planes: tuple[np.ndarray, ...]
    ranks: tuple[np.ndarray, ...]
    zeros: tuple[int, ...]

    @staticmethod
    def build(ids: np.ndarray) -> WaveletMatrix:
        planes, ranks, zeros = [], [], []
        ids = ids.astype(np.uint16 if ids.max(initial=0) < 1 << 16 else np.uint32)
        for bit in reversed(range(int(ids.max(initial=0)).bit_length())):
            ones = (ids >> ids.dtype.type(bit)) & ids.dtype.type(1) == 1
            packed = np.packbits(ones)
            counts = np.bitwise_count(np.pad(packed, (0, -len(packed) % _BLOCK))).reshape(-1, _BLOCK).sum(axis=1, dtype=np.uint32)
            planes.append(packed)
            ranks.append(np.concatenate([np.zeros(1, np.uint32), np.cumsum(counts, dtype=np.uint32)]))
            ids = np.concatenate([np.compress(~ones, ids), np.compress(ones, ids)])
            zeros.append(len(ones) - int(np.count_nonzero(ones)))
        return WaveletMatrix(len(ids), tuple(planes), tuple(ranks), tuple(zeros))

    def _ones(self, level: int, at: int) -> int:
        """Ones of a plane before a place."""
        block, plane = at // (8 * _BLOCK), self.planes[level]
        rest = plane[block * _BLOCK:at // 8]
        last = int(plane[at // 8]) >> (8 - at % 8) if at % 8 else 0
        return int(self.ranks[level][block]) + int(np.bitwise_count(rest).sum()) + last.bit_count()

    def access(self, at: int) -> int:
        """The token at a place."""
        token = 0
        for level, zeros in enumerate(self.zeros):
            bit = int(self.planes[level][at // 8]) >> (7 - at % 8) & 1
            ones = self._ones(level, at)
            at = zeros + ones if bit else at - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a token before ``end`` stand below the last plane."""
        start = 0
        if token >> len(self.zeros):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            low, high = self._ones(level, start), self._ones(level, end)
            one = token >> (len(self.zeros) - 1 - level) & 1
            start, end = (zeros + low, zeros + high) if one else (start - low, end - high)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often a token occurs before ``end``, in the whole shard by default."""
        start, end = self._range(token, self.size if end is None else end)
        return end - start

    def find(self, token: int) -> np.ndarray:
        """All places of a token, in order."""
        places = np.arange(*self._range(token, self.size))
        for plane, zeros in zip(reversed(self.planes), reversed(self.zeros)):
            if not len(places):
                break
            ones = np.unpackbits(plane, count=self.size) == 1
            high = places >= zeros
            places = np.flatnonzero(ones)[places - zeros] if high.all() else np.flatnonzero(~ones)[places]
        return np.sort(places)

    def tokens(self) -> np.ndarray:
        """All tokens in order."""
        out = np.zeros(self.size, np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.size) == 1
            out[zeros:] |= out.dtype.type(1 << bit)
            above = np.empty_like(out)
            above[np.concatenate([np.flatnonzero(~ones), np.flatnonzero(ones)])] = out
            out = above
        return out


# Characters but the line feed that every version of Unicode classes alike: visible ASCII and common letters.
_KNOWN = "!-~À-ÖØ-öø-ɏΑ-ΡΣ-ώА-яぁ-ゖァ-ヺ一-龥가-힣"
_SETTLED = re.compile(f"[\n{_KNOWN}]*")
# A space before one of them always starts a new word.
_CUT, _OTHER_SPACE = re.compile(f" (?=[{_KNOWN}])"), re.compile(f" (?![{_KNOWN}])")
_POINTS = "!\"#$%&()*+,-./:;<=>?@[]^_`{|}~"


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if visible, else one from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PieceIds(dict):
    """Packed token ids of each piece of text that follows a space, worked out when it is first asked for.

    Words of settled characters go straight to the tokenizer's merge rules, which spares most of the cost of a call;
    others take the whole way through the tokenizer. Of more than ``most`` pieces those not met lately are forgotten.
    """

    def __init__(self, definition: str, most: int = 300_000) -> None:
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.merge, self.most, self.older, self.letters = self.tokenizer.model.tokenize, most, {}, byte_letters()
        first = json.loads(definition)
        split = first["pre_tokenizer"] or {}
        self.direct = first["normalizer"] is None and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
        self.words, self.points = regex.compile(PATTERN).findall, lru_cache(10_000)(self.merged)

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def merged(self, word: str) -> bytes:
        return array("I", [token.id for token in self.merge(word.encode().decode("latin-1").translate(self.letters))]).tobytes()

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            if self.direct and _SETTLED.fullmatch(piece):
                word = piece.rstrip(_POINTS)
                if not word.isalpha():
                    ids = b"".join(map(self.merged, self.words(" " + piece)))
                elif word == piece:
                    ids = self.merged(" " + piece)
                else:
                    ids = self[word] + self.points(piece[len(word):])
            else:
                ids = self.whole(" " + piece)
        self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a text; null counts as empty."""
        if not text:
            return b""
        if len(self) > self.most:
            self.older = dict(self)
            self.clear()
        first, *rest = _CUT.split(text) if _OTHER_SPACE.search(text) else text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, rest))


@cache
def _pieces(definition: str) -> PieceIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceIds(definition)


def write_shards(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text", end_id: int = 0,
                 shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode whole texts and write their ids in key order; return the shards as read back from the files.

    ``definition`` is the content of a byte-level tokenizer file; ``end_id`` follows every document, so a null or
    empty text is that id alone. A shard holds whole documents of about ``shard_tokens`` ids, and a longer document
    by itself. Null keys come first; rows of equal key stand together, in order of their texts. ``part`` and
    ``part_start`` place a shard: ids before it in its part, and parts follow each other.
    """
    rows = docs.select(named(docs, key).alias("key"), named(docs, text).cast("string").alias("text"))
    # The number of parts is fixed here, as adaptive execution would otherwise be free to merge some.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(parts, "key").sortWithinPartitions("key", "text")
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    binaries = T.ArrayType(T.BinaryType())
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("part_start", T.LongType()), T.StructField("keys", T.ArrayType(rows.schema["key"].dataType)),
        T.StructField("lengths", T.ArrayType(T.IntegerType())), T.StructField("planes", binaries), T.StructField("ranks", binaries),
        T.StructField("zeros", T.ArrayType(T.IntegerType()))])

    def pack(batches):
        part, start, keys, found, waiting = TaskContext.get().partitionId(), 0, [], [], 0
        end = array("I", [end_id]).tobytes()

        def shard():
            ids = np.frombuffer(b"".join(found), np.uint32)
            made = WaveletMatrix.build(ids)
            row = {"part": part, "part_start": start, "keys": keys, "lengths": [len(f) // 4 for f in found],
                   "planes": [p.tobytes() for p in made.planes], "ranks": [r.tobytes() for r in made.ranks], "zeros": made.zeros}
            return pa.RecordBatch.from_arrays([pa.array([row[f.name]], type=f.type) for f in arrow], names=schema.names)

        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = list(to_arrow_schema(schema))
        for batch in (piece for whole in batches for piece in slices(whole, 1)):
            for name, ids in zip(batch.column(0).to_pylist(), map(_pieces(shared.value).encode, batch.column(1).to_pylist()), strict=True):
                if found and waiting + len(ids) // 4 + 1 > shard_tokens:
                    yield shard()
                    start, keys, found, waiting = start + waiting, [], [], 0
                keys.append(name)
                found.append(ids + end)
                waiting += len(ids) // 4 + 1
        if found:
            yield shard()

    return stored(rows.mapInArrow(pack, schema))


def matrix(planes: list[bytes], ranks: list[bytes], zeros: list[int], size: int) -> WaveletMatrix:
    """The wavelet matrix of a shard's columns."""
    return WaveletMatrix(size, tuple(np.frombuffer(p, np.uint8) for p in planes), tuple(np.frombuffer(r, np.uint32) for r in ranks), tuple(zeros))


def read_shards(shards: DataFrame) -> DataFrame:
    """One row per document: ``key``, ``start`` (ids of all documents before it) and ``ids``, packed as unsigned 32-bit integers."""
    # One number for each part of the write, however large the corpus.
    totals = {r["part"]: r["n"] for r in shards.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n")).collect()}
    before, at = {}, 0
    for part in sorted(totals):
        before[part], at = at, at + totals[part]
    schema = T.StructType([T.StructField("key", shards.schema["keys"].dataType.elementType), T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType())])

    def unpack(batches):
        from pyspark.sql.pandas.types import to_arrow_type

        key_type = to_arrow_type(schema["key"].dataType)
        for shard in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
            ends = np.cumsum(shard["lengths"])
            ids = matrix(shard["planes"], shard["ranks"], shard["zeros"], int(ends[-1])).tokens().astype("<u4")
            starts = np.concatenate([[0], ends[:-1]])
            yield pa.RecordBatch.from_arrays([
                pa.array(shard["keys"], key_type), pa.array(before[shard["part"]] + shard["part_start"] + starts, pa.int64()),
                pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())], names=schema.names)

    return shards.mapInArrow(unpack, schema)


def document_token_files(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's ids, as read back from the token files."""
    definition = vocabulary_file("byte_bpe_50k.json", tokenizer_dir).decode()
    found = read_shards(write_shards(table(spark, base, "documents"), definition))
    return found.select(F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.crc32("ids").alias("ids_crc32"))
