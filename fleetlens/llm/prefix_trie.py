"""What conversations have in common: the trie of their turn sequences.

Each task inserts its conversations into a z-fast trie. That trie is compacted: it has nodes only where conversations
part or end. A hash table finds a node by the prefix at its handle, the two-fattest depth of its edge, so a binary
search over depths leads to the node where a conversation leaves the trie. Edges are then expanded to one row for each
prefix, and Spark adds up the rows of all tasks. A beginning that very many conversations share is therefore one row
for each task, not one for each conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import named, stored
from fleetlens.llm.words import prefix_hashes

WIDTH = 16  # bytes of the key of a prefix
TRIE_BYTES = 64_000_000
IDS_TOGETHER = 1024


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that the largest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class ZFastTrie:
    """A compacted trie of paths. A path is the keys of all prefixes of a sequence, packed, the empty prefix first.

    Node i covers the depths (low[i], high[i]] of the path paths[path[i]]; node 0 is the root.
    """

    def __init__(self) -> None:
        self.low, self.high, self.parent, self.path = [0], [0], [0], [0]
        self.paths: list[bytes] = []
        self.origins: list[int] = []
        self.handles: dict[bytes, int] = {}
        self.first: dict[bytes, int] = {}  # key at the depth where a node's edge begins -> node

    def _key(self, node: int, depth: int) -> bytes:
        return self.paths[self.path[node]][WIDTH * depth: WIDTH * (depth + 1)]

    def locate(self, keys: bytes) -> tuple[int, int | None]:
        """The deepest node that is a prefix of the path, and the node below it in whose edge the path ends or leaves."""
        node, low, size = 0, 0, len(keys) // WIDTH - 1
        high = size
        while low < high:
            at = two_fattest(low, high)
            found = self.handles.get(keys[WIDTH * at: WIDTH * (at + 1)])
            if found is None:
                high = at - 1
                continue
            end = self.high[found]
            if end > size or self._key(found, end) != keys[WIDTH * end: WIDTH * (end + 1)]:
                return self.parent[found], found
            node, low = found, end
        return node, self.first.get(keys[WIDTH * (low + 1): WIDTH * (low + 2)]) if low < size else None

    def _add(self, low: int, high: int, parent: int, path: int) -> int:
        node = len(self.low)
        for values, value in ((self.low, low), (self.high, high), (self.parent, parent), (self.path, path)):
            values.append(value)
        self._enter(node)
        return node

    def _enter(self, node: int) -> None:
        low = self.low[node]
        self.handles[self._key(node, two_fattest(low, self.high[node]))] = node
        self.first[self._key(node, low + 1)] = node

    def insert(self, keys: bytes, origin: int) -> int:
        """Add a path and return the node at which it ends. ``origin`` is kept for paths that get nodes of their own."""
        size = len(keys) // WIDTH - 1
        node, below = self.locate(keys)
        if self.high[node] == size:
            return node
        if below is not None:
            low, same, differs = self.low[below], self.low[below] + 1, min(size, self.high[below]) + 1
            while differs - same > 1:
                middle = (same + differs) // 2
                if self._key(below, middle) == keys[WIDTH * middle: WIDTH * (middle + 1)]:
                    same = middle
                else:
                    differs = middle
            del self.handles[self._key(below, two_fattest(low, self.high[below]))]
            node = self._add(low, same, node, self.path[below])
            self.low[below], self.parent[below] = same, node
            self._enter(below)
            if same == size:
                return node
        self.paths.append(keys)
        self.origins.append(origin)
        return self._add(self.high[node], size, node, len(self.paths) - 1)

    def edges(self, ends: Sequence[int], values: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For every depth of every node: its path, the depth, and sums of ``values`` and minimum of ``least`` over
        the inserted paths that run through it. ``ends`` says where each of them ends."""
        total = np.zeros((len(self.low), values.shape[1]), np.int64)
        smallest = np.full(len(self.low), np.iinfo(np.int64).max)
        np.add.at(total, ends, values)
        np.minimum.at(smallest, ends, least)
        high, parent = np.array(self.high), np.array(self.parent)
        for node in np.argsort(-high, kind="stable")[:-1].tolist():
            up = parent[node]
            total[up] += total[node]
            smallest[up] = min(smallest[up], smallest[node])
        length = np.maximum(high - np.array(self.low), 1)  # the root has one row, of depth 0
        node = np.repeat(np.arange(len(high)), length)
        depth = high[node] - (np.arange(len(node)) - np.repeat(np.cumsum(length) - length, length))
        return np.array(self.path)[node], depth, total[node], smallest[node]


def _packed(rows: np.ndarray) -> pa.Array:
    """A binary array of the rows of a two-dimensional array."""
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(width)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def turn_paths(turns: DataFrame, ids: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn", role: str = "role",
               text: str = "text") -> DataFrame:
    """One row for each conversation: conv_id, path (keys of its prefixes), words (of each turn) and the key of its end.

    Turns are ordered by ``turn`` (null first), equal ones by their contents. ``ids`` may name conversations without
    turns. Only hashes of the texts are moved.
    """
    said = [F.coalesce(named(turns, c).cast("string"), F.lit("")) for c in (role, text)]
    one = F.struct(named(turns, turn).alias("turn"), F.xxhash64(F.lit(1), *said).alias("a"), F.xxhash64(F.lit(2), *said).alias("b"),
                   F.regexp_count(said[1], F.lit("[^\\x20\\x09-\\x0D]+")).alias("words"))
    rows = turns.select(named(turns, conv).cast("long").alias("conv_id"), one.alias("one"))
    if ids is not None:
        rows = rows.union(ids.select(named(ids, conv).cast("long"), F.lit(None).cast(rows.schema["one"].dataType)))
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("turns"))

    def run(batches):
        for batch in batches:
            turns = batch.column("turns")
            sizes = np.diff(turns.offsets.to_numpy())
            flat = turns.flatten()
            starts = np.cumsum(sizes) - sizes
            # One entry more for each conversation, for its empty prefix.
            conversation = np.repeat(np.arange(len(sizes)), sizes + 1)
            till = np.arange(len(conversation)) - conversation
            keys = np.zeros((len(conversation), 2), np.uint64)
            for lane, name in enumerate("ab"):
                total, down = prefix_hashes(flat.field(name).to_numpy(zero_copy_only=False).view(np.uint64))
                since = starts[conversation]
                keys[:, lane] = (total[till] - total[since]) * down[since]
            words = np.zeros(len(conversation), np.int64)
            words[np.arange(len(flat)) + np.repeat(np.arange(len(sizes)), sizes) + 1] = flat.field("words").to_numpy(zero_copy_only=False)
            offsets = np.concatenate([[0], np.cumsum(sizes + 1)])
            cut = lambda data, width: pa.Array.from_buffers(pa.large_binary(), len(sizes), [
                None, pa.py_buffer(offsets.astype(np.int64) * width), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), cut(keys, WIDTH), cut(words, 8), _packed(keys[offsets[1:] - 1])],
                                             ["conv_id", "path", "words", "end"])

    return whole.mapInArrow(run, "conv_id long, path binary, words binary, end binary")


def prefix_totals(paths: DataFrame, values: Sequence[str]) -> DataFrame:
    """One row for each prefix (node) of the paths: node, parent, depth, words of its last turn, the sums of ``values``
    over the conversations that begin with it, and the smallest conv_id among them."""

    def rows(trie, words, ends, sums, ids):
        path, depth, total, least = trie.edges(ends, np.array(sums, np.int64).reshape(len(ids), -1), np.array(ids, np.int64))
        sizes = np.array([len(p) // WIDTH for p in trie.paths] or [0])
        keys = np.frombuffer(b"".join(trie.paths) or bytes(WIDTH), np.uint64).reshape(-1, 2)
        at = (np.cumsum(sizes) - sizes)[path] + depth
        said = np.frombuffer(b"".join(words[i] for i in trie.origins) or bytes(8), np.int64)
        return pa.RecordBatch.from_arrays([_packed(keys[at]), _packed(keys[at - (depth > 0)]), pa.array(depth, pa.int64()), pa.array(said[at]),
                                           pa.array(least), *(pa.array(column) for column in total.T)], names)

    names = ["node", "parent", "depth", "words", "conv_id", *values]

    def run(batches):
        trie, words, ends, sums, ids, held = ZFastTrie(), [], [], [], [], 0
        for batch in batches:
            for id_, path, said, *value in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "words", *values)), strict=True):
                ends.append(trie.insert(path, len(words)))
                held += 100
                # Words are kept only for paths whose nodes need them.
                if trie.origins and trie.origins[-1] == len(words):
                    words.append(said)
                    held += 500 + len(path) + len(said)
                ids.append(id_)
                sums.append(value)
                if held > TRIE_BYTES:
                    yield rows(trie, words, ends, sums, ids)
                    trie, words, ends, sums, ids, held = ZFastTrie(), [], [], [], [], 0
        if ids:
            yield rows(trie, words, ends, sums, ids)

    schema = "node binary, parent binary, depth long, words long, conv_id long" + "".join(f", {v} long" for v in values)
    made = paths.select("conv_id", "path", "words", *values).mapInArrow(run, schema)
    return made.groupBy("node", "parent", "depth", "words").agg(F.min("conv_id").alias("conv_id"), *(F.sum(v).alias(v) for v in values))


def prefix_trie(paths: DataFrame) -> DataFrame:
    """Every node of the trie of ``paths`` (of ``turn_paths``), the empty root included.

    Columns: node and parent (keys), depth, conv_id (the smallest conversation that begins with it; with the depth it
    names the node), parent_conv_id (null for the root), n_convs, n_children, n_leaves (childless nodes at or below it)
    and saved_tokens: the words that conversations at or below it repeat after others. No conversations give no nodes.

    Sums over subtrees need no walk through the levels. The nodes that a conversation is the smallest of are the end of
    its path, so each conversation hands the total of those nodes to all its prefixes, and a node takes off what lies
    above it on its own conversation's path.
    """
    nodes = stored(prefix_totals(paths.withColumn("n_convs", F.lit(1)), ["n_convs"]))
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    own = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    saved = (F.col("n_convs") - 1) * F.col("words")
    own = stored(own.withColumns({"saved": saved, "above": F.coalesce(F.sum(saved).over(above), F.lit(0))}))
    totals = own.groupBy("conv_id").agg(F.sum("saved").alias("saved_tokens"), F.sum((F.col("n_children") == 0).cast("long")).alias("n_leaves"))
    below = prefix_totals(paths.join(totals, "conv_id"), ["saved_tokens", "n_leaves"]).select("node", "saved_tokens", "n_leaves")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (own.join(below, "node").join(parents, "parent", "left")
            .select("node", "parent", "depth", "conv_id", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", (F.col("saved_tokens") - F.col("above")).alias("saved_tokens")))


def end_digests(paths: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids in ascending order, joined by commas.

    Ids are first joined to runs in many tasks. One task then reads the runs of a node in order, one at a time.
    """
    runs = paths.groupBy("end", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("run")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def run(batches):
        last = digest = None
        for batch in batches:
            made = []
            for end, ids in zip(batch.column("end").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if end == last:
                    digest.update(b",")
                else:
                    made += [(last, digest.hexdigest())] if last is not None else []
                    last, digest = end, hashlib.sha256()
                digest.update(ids.encode())
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made)], ["node", "ends_sha256"])
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    return runs.repartition("end").sortWithinPartitions("end", "run").mapInArrow(run, "node binary, ends_sha256 string")


def shared_beginnings(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The trie of the conversations in ``turns`` and ``ids``, with a digest of the conversations that end at each node."""
    paths = stored(turn_paths(turns, ids))
    return (prefix_trie(paths).join(end_digests(paths), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
