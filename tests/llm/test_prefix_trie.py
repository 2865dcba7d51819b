"""The trie of conversations against all prefixes held in a dictionary, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from fleetlens.llm import prefix_trie
from fleetlens.llm.prefix_trie import WIDTH, ZFastTrie, shared_beginnings, two_fattest

COLUMNS = "conv_id long, turn int, role string, text string, node string, words string"


def reference(rows, ids=()):
    turns = defaultdict(list, {c: [] for c in ids if c is not None})
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(v)) for c, v in turns.items()}
    members, children = defaultdict(list), defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, out = {}, {}, set()
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * len(re.findall("[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = own + sum(saved[c] for c in children[path])
        ends = ",".join(str(c) for c in sorted(members[path]) if len(paths[c]) == len(path))
        out.add((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]), len(children[path]),
                 leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def check(spark, rows, ids=None):
    known = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    found = [tuple(r) for r in shared_beginnings(spark.createDataFrame(rows, COLUMNS), known).collect()]
    assert len(found) == len(set(found)) and set(found) == reference(rows, ids or ())


@pytest.mark.parametrize("trie_bytes", [64_000_000, 3000])
def test_equals_all_prefixes(spark, monkeypatch, trie_bytes):
    monkeypatch.setattr(prefix_trie, "TRIE_BYTES", trie_bytes)  # small: each task makes many tries
    monkeypatch.setattr(prefix_trie, "IDS_TOGETHER", 7)
    rng = random.Random(3)
    rows = [(c, t, "user", rng.choice(("a b", "c", "d e f")), "x", "y") for c in range(300) for t in range(rng.randrange(1, 7))]
    rows += [(c, t, "bot", f"same {t}", "x", "y") for c in range(1000, 1400) for t in range(3)]
    check(spark, rows, [*range(0, 320), None, 5])


def test_odd_rows(spark):
    long = "word " * 200_000
    check(spark, [(1, 0, "user", None, "", ""), (1, None, None, "first", "", ""), (2, None, "", "first", "", ""), (2, 1, "user", "", "", ""),
                  (3, 0, "ab", "c", "", ""), (4, 0, "a", "bc", "", ""), (5, 0, "u", long, "", ""), (6, 0, "u", long, "", ""), (6, 0, "u", long, "", ""),
                  (None, 0, "u", "lost", "", ""), (-7, 0, "u", " \t\n", "", "")])
    check(spark, [(1, t, "u", str(t), "", "") for t in range(3000)] + [(2, t, "u", str(t), "", "") for t in range(2999)])


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], COLUMNS)
    assert shared_beginnings(nothing).count() == 0
    assert [tuple(r)[:7] for r in shared_beginnings(nothing, spark.createDataFrame([(4,)], "conv_id long")).collect()] == [(4, 0, None, 1, 0, 1, 0)]


def test_two_fattest():
    for high in range(1, 70):
        for low in range(high):
            assert two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)


def test_located_where_paths_part():
    rng, trie = random.Random(5), ZFastTrie()
    text = lambda: "".join(rng.choice("ab") for _ in range(rng.randrange(12)))
    packed = lambda s: b"".join(hashlib.md5(s[:i].encode()).digest() for i in range(len(s) + 1))
    known = {""}
    for word in (text() for _ in range(400)):
        node, below = trie.locate(packed(word))
        shared = max(i for i in range(len(word) + 1) if any(w.startswith(word[:i]) for w in known))
        assert trie.high[node] <= shared <= (trie.high[node] if below is None else trie.high[below])
        end = trie.insert(packed(word), 0)
        known.add(word)
        assert trie.high[end] == len(word) and (not word or trie._key(end, len(word)) == packed(word)[-WIDTH:])
    parts = {w[:i] for w in known for i in range(len(w)) if len({v[i:i + 1] for v in known if v.startswith(w[:i])}) > 1}
    assert len(trie.low) == len(known | parts)
