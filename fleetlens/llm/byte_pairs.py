"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

For every prefix of a byte string there is exactly one token that its encoding
ends with. Storing that token per prefix gives the encoding of every prefix at
once: appending bytes continues the table, and after an edit only what follows
it is worked out again, with the same result as encoding afresh.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import islice, repeat

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.common import fresh, per_text, table
from fleetlens.llm.pieces import PieceCache
from fleetlens.llm.words import mix, prefix_hashes

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabulary:
    """Tokens with their merge ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, ranks))
        self._edges: dict[tuple[int, int], list | bool] = {}

    @staticmethod
    def read(lines: Iterable[bytes]) -> Vocabulary:
        """From lines of a base64 token and its rank."""
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token})

    def merged(self, data: bytes, least: int = 1) -> list[bytes]:
        """Encoding by the definition: join the neighbours of lowest rank until none can be joined or ``least`` parts are left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > least:
            ranks = [*map(self.ranks.get, map(bytes.__add__, parts, parts[1:]), repeat(len(self.tokens)))]
            rank = min(ranks)
            if rank == len(self.tokens):
                break
            i = ranks.index(rank)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def edge(self, token: int, side: int) -> list[tuple[bytes, int]] | None:
        """The parts that stand at one end of a token while it is put together, each with the rank of the merge that ends it.

        None if encoding the token's bytes doesn't give the token.
        """
        known = self._edges.get((token, side))
        if known is None:
            known, data, until = [], self.tokens[token], len(self.tokens)
            if self.merged(data) != [data]:
                known = False
            while known is not False:
                known.append((data, until))
                if len(data) == 1:
                    break
                until = self.ranks[data]
                data = self.merged(data, 2)[side]
            self._edges[token, side] = known
        return known or None

    def fits(self, before: int, token: int) -> bool:
        """Whether ``token`` stays as it is after ``before`` (-1: at the start).

        It does unless some part at the end of one and the start of the other would be joined while both stand. Of
        equal merges the left one comes first.
        """
        right = self.edge(token, 0)
        if before < 0 or right is None:
            return right is not None
        left = self.edge(before, -1)
        if left is None:
            return False
        for a, a_until in left:
            for b, b_until in right:
                rank = self.ranks.get(a + b)
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True


class Prefixes:
    """The last token of every prefix of a byte string that can grow and be edited."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"") -> None:
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def append(self, data: bytes) -> None:
        ranks, fits, last, longest = self.vocabulary.ranks, self.vocabulary.fits, self.last, self.vocabulary.longest
        start, self.data = len(self.data), self.data + data
        text = self.data
        for end in range(start + 1, len(text) + 1):
            for begin in range(max(0, end - longest), end):
                token = ranks.get(text[begin:end])
                if token is not None and fits(last[begin], token):
                    last.append(token)
                    break
            else:
                raise ValueError(f"no token ends at byte {end}")

    def replace(self, start: int, end: int, data: bytes) -> None:
        """Replace the bytes from start to end; prefixes up to start are kept."""
        rest = self.data[end:]
        self.data, self.last = self.data[:start], self.last[:start + 1]
        self.append(data + rest)

    def tokens(self, end: int | None = None) -> list[int]:
        """Encoding of the first ``end`` bytes, the whole string by default."""
        at, out = len(self.data) if end is None else end, []
        while at:
            out.append(self.last[at])
            at -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class PrefixTables:
    """The tables of many short byte strings at once, as array operations.

    Every substring that is a token is looked up by hash first; then the tables grow by one byte a step, all strings
    together. What is known of pairs of tokens is kept in an array of fixed size.
    """

    LONGEST = 40
    _SLOTS = 1 << 18
    _PAIRS = 1 << 21

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.sizes = np.array([*map(len, vocabulary.tokens), 0])
        short = [(t, r) for t, r in vocabulary.ranks.items() if len(t) <= self.LONGEST]
        data = np.frombuffer(b"".join(t for t, _ in short), np.uint8)
        ends = np.cumsum([len(t) for t, _ in short])
        total, down = prefix_hashes(data)
        starts = np.concatenate([[0], ends[:-1]])
        hashes = mix((total[ends] - total[starts]) * down[starts])
        order = np.argsort(hashes)
        self.hashes, self.ids = np.append(hashes[order], np.uint64(0)), np.array([r for _, r in short])[order]
        # First hash of each slot, and how many hashes the fullest slot has.
        slots = (self.hashes[:-1] >> np.uint64(46)).astype(np.int64)
        self.first = np.searchsorted(slots, np.arange(self._SLOTS))
        self.deepest = int(np.bincount(slots).max())
        self.pairs, self.fitting = np.full(self._PAIRS, -1), np.zeros(self._PAIRS, bool)

    def _fits(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        pair = ((before + 1) << 32) | token
        slot = (mix(pair.view(np.uint64)) >> np.uint64(43)).astype(np.int64)
        out = self.fitting[slot]
        new = np.flatnonzero(self.pairs[slot] != pair)
        if len(new):
            unknown, back = np.unique(pair[new], return_inverse=True)
            fits = np.array([self.vocabulary.fits((p >> 32) - 1, p & 0xFFFFFFFF) for p in unknown.tolist()])
            out[new] = fits[back]
            slot = (mix(unknown.view(np.uint64)) >> np.uint64(43)).astype(np.int64)
            self.pairs[slot] = unknown
            # Of two new pairs in one slot the later stays, in both arrays.
            self.fitting[slot] = fits
        return out

    def encode(self, strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all strings one after another, and the number of ids of each."""
        if not strings:
            return np.zeros(0, "<u4"), np.zeros(0, np.int64)
        sizes = np.array([*map(len, strings)])
        data = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
        ends = np.cumsum(sizes + 1) - 1
        starts = ends - sizes
        total, down = prefix_hashes(data)
        place = np.arange(len(data)) - np.repeat(starts, sizes + 1)
        left = np.repeat(sizes, sizes + 1) - place
        begins, tokens, at = [], [], np.arange(len(data))
        for length in range(1, int(sizes.max(initial=0)) + 1):
            at = at[left[at] >= length]
            hashes = mix((total[at + length] - total[at]) * down[at])
            nth = self.first[(hashes >> np.uint64(46)).astype(np.int64)]
            for _ in range(self.deepest):
                same = np.flatnonzero(self.hashes[nth] == hashes)
                begins.append(at[same])
                tokens.append(self.ids[nth[same]])
                nth = np.minimum(nth + 1, len(self.ids))
        begin, token = np.concatenate(begins or [at]), np.concatenate(tokens or [at])
        step = place[begin] + self.sizes[token]
        order = np.argsort(step, kind="stable")
        begin, token = begin[order], token[order]
        cuts = np.searchsorted(step[order], np.arange(1, int(sizes.max(initial=0)) + 2))
        last = np.full(len(data), -1)
        for lo, hi in zip(cuts, cuts[1:]):
            b, t = begin[lo:hi], token[lo:hi]
            fits = self._fits(last[b], t)
            last[b[fits] + self.sizes[t[fits]]] = t[fits]
        # Walk back from each end; ids come out by string and place.
        found, where, at = [], [], ends[sizes > 0]
        while len(at):
            found.append(last[at])
            at = at - self.sizes[found[-1]]
            where.append(at)
            at = at[place[at] > 0]
        where, found = np.concatenate(where or [ends[:0]]), np.concatenate(found or [ends[:0]])
        order = np.argsort(where)
        return found[order].astype("<u4"), np.diff(np.searchsorted(where[order], np.append(starts, len(data))))


class Encoder:
    """Texts to token ids and back; each match of the split pattern is encoded by itself."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = PATTERN) -> None:
        self.vocabulary, self._split = vocabulary, regex.compile(pattern)
        self._tables = PrefixTables(vocabulary)
        self._whole = {token: rank.to_bytes(4, "little") for token, rank in vocabulary.ranks.items()}
        self.encode = PieceCache(self._encode)
        """Packed little-endian unsigned 32-bit ids of each text; none for a null text."""

    def _encode(self, texts: list[str]) -> list[bytes]:
        words, counts = [], []
        for text in texts:
            if text[1:].isalpha() and text[0] == " " or text.isalpha():
                words.append(text)
                counts.append(1)
            else:
                found = self._split.findall(text)
                words += found
                counts.append(len(found))
        strings = [word.encode("utf-8", "replace") for word in words]
        ids = [*map(self._whole.get, strings)]
        rest = [i for i, known in enumerate(ids) if known is None]
        short = [i for i in rest if len(strings[i]) <= PrefixTables.LONGEST]
        found, sizes = self._tables.encode([strings[i] for i in short])
        packed, start = found.tobytes(), 0
        for i, end in zip(short, (4 * np.cumsum(sizes)).tolist(), strict=True):
            ids[i] = packed[start:end]
            start = end
        for i in rest if len(short) < len(rest) else ():
            if ids[i] is None:
                ids[i] = np.array(Prefixes(self.vocabulary, strings[i]).tokens(), "<u4").tobytes()
        ids = iter(ids)
        return [next(ids) if count == 1 else b"".join(islice(ids, count)) for count in counts]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def _encoder(lines: bytes) -> Encoder:
    return Encoder(Vocabulary.read(lines.splitlines()))


def vocabulary_file(name: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None) -> bytes:
    """Bytes of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: bytes, keep: Sequence[str], text: str = "text", ids: str = "token_ids",
                 decoded: str | None = None) -> DataFrame:
    """The columns ``keep``, and the token ids of each whole text as packed little-endian unsigned 32-bit integers.

    ``ranks`` is the content of a rank file, of a fixed size whatever the corpus. With ``decoded``, that column holds
    the bytes decoded from the ids again. Null and empty texts have no ids; equal texts have equal ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    fields = [T.StructField(name, T.BinaryType()) for name in (ids, decoded) if name]

    def work(texts):
        encoder = _encoder(shared.value)
        packed = [*encoder.encode(texts)]
        return [packed, [*map(encoder.decode, packed)]] if decoded else [packed]

    return per_text(docs, keep, text, fields, work)


def document_tokens(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text decoded from them."""
    docs = table(spark, base, "documents")
    ids, decoded = fresh(docs, "ids"), fresh(docs, "decoded")
    coded = encode_texts(docs, vocabulary_file(folder=tokenizer_dir), ["doc_id"], ids=ids, decoded=decoded)
    return coded.select("doc_id", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"),
                        F.sha2(ids, 256).alias("ids_sha256"), F.sha2(decoded, 256).alias("decoded_sha256"))
