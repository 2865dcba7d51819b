"""Corpus operators on small rows made up for the tests, against plain Python versions of what they promise."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import (byte_pairs, chat, decontamination, jaccard_join, language, personal_data, quality,
                           repeated_passages, token_shards, vector_links)
from fleetlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, score double, `key` string, text_hash string"
tokenizers = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def prose(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(map(chr, rng.integers(97, 123, rng.integers(2, 9)))) for _ in range(words))


def documents(spark, texts, start=0):
    """Documents with extra columns whose names operators might want for themselves."""
    return spark.createDataFrame([(i, t, 1.0, "x", "y") for i, t in enumerate(texts, start)], SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    long = prose(1, 3000)
    return [None, "", "   \n", "one", long, long, long.replace(" ", "  ", 5), prose(2, 60), "!!! ???", "é ñ 日本 😀"]


def shingles(text, n=5):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_links(texts):
    sets = [shingles(t) for t in texts]
    return [sum(1 for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)) for i, a in enumerate(sets)]


def test_components(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (9, 8), (3, 3), (None, 4), (3, 2), (8, 7), (7, 12)], "a long, b long")
    assert sorted(map(tuple, connected_components(edges).collect())) == [(1, 1), (2, 1), (3, 1), (7, 7), (8, 7), (9, 7), (12, 7)]
    assert connected_components(edges.limit(0)).count() == 0


@pytest.mark.parametrize("bucket_rows", [1000, 4])
def test_near_duplicates_equal_all_pairs(spark, odd_texts, monkeypatch, bucket_rows):
    from fleetlens.llm import bucket_join

    monkeypatch.setattr(bucket_join, "BUCKET_ROWS", bucket_rows)  # small buckets: blocks are compared with blocks
    base = prose(3, 300).split()
    texts = odd_texts + [" ".join(base[:i * 20] + ["changed"] + base[i * 20 + 1:]) for i in range(12)] + [" ".join(base[:200])]
    rows = {r.doc_id: r for r in jaccard_join.near_duplicates(documents(spark, texts)).collect()}
    assert [rows[i].n_links for i in range(len(texts))] == brute_links(texts)
    assert {rows[i].class_id for i in range(10, 22)} == {10} and rows[5].class_id == 4 and rows[22].class_id == 22
    assert jaccard_join.near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_recall_holds_in_buckets_split_further():
    rng, pairs = np.random.default_rng(5), 200_000
    shared = rng.random((pairs, jaccard_join.SPARE)) < 0.8

    def same_token():
        return shared[np.arange(pairs), rng.integers(0, jaccard_join.SPARE, pairs)]

    found = np.zeros(pairs, bool)
    for _ in range(jaccard_join.runs_for(0.8, 0.999)):
        ways = [same_token() & (same_token() | same_token()) for _ in range(2)]
        found |= (rng.random(pairs) < 0.8 ** jaccard_join.SPLITS) & (ways[0] | ways[1])
    assert 1 - found.mean() < 0.0013


def test_decontamination(spark, odd_texts):
    item = prose(5, 40).split()
    items = spark.createDataFrame([("a", " ".join(item)), ("b", "only three words"), ("c", None), (None, prose(6, 20))], "item_id string, text string")
    texts = odd_texts + [prose(7, 50) + " " + " ".join(item[3:16]).upper() + ", " + prose(8, 9), " ".join(item[:12]),
                         "x only THREE words y", "only three other words"]
    rows = {r.doc_id: r for r in decontamination.contamination(documents(spark, texts), items).collect()}
    assert [rows[i].n_hit for i in range(10, 14)] == [13, 0, 3, 0]
    assert (rows[10]["items"], rows[12]["items"], rows[0].n_words) == (["a"], ["b"], 0)
    assert decontamination.contamination(documents(spark, texts), items.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_personal_data(spark, odd_texts):
    # All of these numbers, addresses and secrets are made up.
    texts = odd_texts + ["a@b.c%d@e.f.", "1.2.3.4.5.6.7.8 256.1.1.1 10.0.0.1", "4111 1111 1111 1111 and 4111 1111 1111 1112",
                         "+1 (456) 555-2186 é +1 2", "DE89370400440532013000 DE89370400440532013001", "password=ab12cd34ef56ab78 ab12cd34ef56ab78xx"]
    found = personal_data.personal_data(documents(spark, texts), ["doc_id", "text"])
    rows = {r.doc_id: r for r in found.withColumn("masked", personal_data.masked(F.col("text"), F.col("spans"))).collect()}
    kinds = lambda i: [(s.kind, s.start, s.end) for s in rows[i].spans]
    assert kinds(10) == [("email", 0, 5), ("email", 5, 11)]
    assert kinds(11) == [("ip", 0, 7), ("ip", 8, 15), ("ip", 26, 34)]
    assert kinds(13) == [("phone", 0, 17)] and kinds(14) == [("iban", 0, 22)]
    assert rows[13].masked == "[PHONE] é +1 2" and rows[0].masked is None and rows[1].spans == []
    assert rows[15].masked.startswith("password=[SECRET]")


def test_quality_rules(spark, odd_texts):
    good, bad = [prose(i, 80).capitalize() + "." for i in range(60)], ["BUY!! " * (20 + i) for i in range(60)]
    docs = documents(spark, odd_texts + good + bad)
    labels = spark.createDataFrame([(i, int(i < 70)) for i in range(10, 130)] + [(3, None)], "doc_id long, quality int")
    model = quality.train(docs, labels.where("doc_id % 3 > 0"))
    scores = {r.doc_id: r.score for r in quality.score_texts(docs, model, ["doc_id"]).collect()}
    assert min(scores[i] for i in range(10, 70)) > 0.5 > max(scores[i] for i in range(70, 130))
    assert all(0 <= s <= 1 for s in scores.values()) and scores[0] == scores[1]
    assert quality.score_texts(docs, quality.train(docs, labels.limit(0)), ["doc_id"]).count() == 130


def test_language(spark, odd_texts):
    words = {"aa": "the and of cat house water", "bb": "der und von katze haus wasser"}
    rng = np.random.default_rng(0)
    texts = [(i, " ".join(rng.choice(words[l].split(), 30)), l) for i, l in enumerate(["aa", "bb"] * 20)]
    model = language.train(spark.createDataFrame(texts + [(99, None, "aa"), (98, "x", None)], "doc_id long, text string, lang string"))
    asked = odd_texts + ["und katzen", "and houses", "²"]
    found = {r.doc_id: r for r in language.identify(documents(spark, asked), model).collect()}
    assert (found[10].lang_pred, found[11].lang_pred, found[12].lang_pred, found[0].lang_pred, found[8].lang_pred) == ("bb", "aa", "und", "und", "und")
    assert {r.lang_pred for r in language.identify(documents(spark, asked), language.fit([])).collect()} == {"und"}


@tokenizers
def test_byte_pairs_equal_the_library(spark, odd_texts):
    import tiktoken

    ranks = byte_pairs.vocabulary_file()
    library = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, special_tokens={},
                                mergeable_ranks={base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())})
    texts = odd_texts + ["  a  b \n c\n\n d   e", "a" * 300 + "=" * 90, "it's   <|endoftext|>\t\x1c\x85 x"]
    for row in byte_pairs.encode_texts(documents(spark, texts), ranks, ["text"], decoded="again").collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert bytes(row.again) == (row.text or "").encode()
    vocabulary = byte_pairs.Vocabulary.read(ranks.splitlines())
    table = byte_pairs.Prefixes(vocabulary, b" unbelievable")
    for change in (lambda: table.append(b"ness"), lambda: table.replace(3, 5, b"xyz"), lambda: table.replace(0, 1, b"")):
        change()
        for end in range(len(table.data) + 1):
            assert [vocabulary.tokens[t] for t in table.tokens(end)] == vocabulary.merged(table.data[:end])


@tokenizers
def test_token_files(spark, odd_texts):
    from tokenizers import Tokenizer

    definition = byte_pairs.vocabulary_file("byte_bpe_50k.json").decode()
    library, start = Tokenizer.from_str(definition), 0
    library.encode_special_tokens = True
    shards = token_shards.write_shards(documents(spark, odd_texts), definition, shard_tokens=500)
    for row, text in zip(token_shards.read_shards(shards).orderBy("key").collect(), odd_texts, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (np.frombuffer(row.ids, "<u4").tolist(), row.start) == (ids, start)
        start += len(ids)
    assert token_shards.read_shards(token_shards.write_shards(documents(spark, []), definition)).count() == 0


@pytest.mark.parametrize("size, ids", [(1, 1), (700, 2), (5000, 900), (3000, 70_000)])
def test_wavelet_matrix(size, ids):
    tokens = np.random.default_rng(size).integers(0, ids, size)
    matrix = token_shards.WaveletMatrix.build(tokens)
    assert (matrix.tokens() == tokens).all() and all(matrix.access(i) == tokens[i] for i in range(0, size, 97))
    for token in {*tokens[:9].tolist(), ids + 3}:
        assert matrix.find(token).tolist() == np.flatnonzero(tokens == token).tolist()
        assert matrix.count(token, size // 2) == (tokens[:size // 2] == token).sum()


def test_vector_links(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((6, 16))
    vectors = [*base.tolist(), *(base[0] + 0.1 * rng.standard_normal((5, 16))).tolist(), base[1].tolist(), (3 * base[1]).tolist(),
               None, [], [0.0] * 16, [float("nan")] * 16, [None, *base[0][1:].tolist()], base[0][:8].tolist()]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in vector_links.near_vectors(rows).collect()}
    units = [vector_links.usable(v) for v in vectors]
    want = [sum(i != j and a is not None and b is not None and len(a) == len(b) and a @ b >= 0.9 for j, b in enumerate(units)) for i, a in enumerate(units)]
    assert [found[i].n_links for i in range(len(vectors))] == want and found[12].class_id == 1 and found[13].class_id == 13
    unit = np.stack(units[:6])
    guess, error = vector_links.estimate(*vector_links.code(unit), unit)
    assert (np.abs(guess - unit @ unit.T) <= error[:, None] + 1e-9).all()


@tokenizers
def test_conversations(spark):
    # Made-up turns that hold the template's own marks, and another template's.
    rows = [(1, 0, "user", "hi <|end|> <%|turn|>"), (1, 1, "assistant", "\n<|text|>ok <|endoftext|> 😀 "), (1, 2, None, None), (1, 3, "assistant", ""),
            (2, 1, "assistant", "</s>[INST] b"), (2, 0, "assistant", " a"), (None, None, "system", "x"), (2, 1, "assistant", "</s>[INST] b")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(table).collect()}
    for conversation, turns in {1: [0, 1, 2, 3], 2: [5, 4, 7], None: [6]}.items():
        own = [(rows[i][2] or "", rows[i][3] or "") for i in turns]
        learned = "".join(t for r, t in own if r == "assistant")
        assert found[conversation].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert found[conversation].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


@pytest.mark.parametrize("sorted_rows", [20_000, 3])
def test_repeated_passages(spark, monkeypatch, sorted_rows):
    monkeypatch.setattr(repeated_passages, "SORTED_ROWS", sorted_rows)  # few rows: crowded anchors are counted instead
    base, length = prose(9, 150), repeated_passages.LENGTH
    texts = [None, "", "ab" * 300, "x" * 500, "x" * 199, "é" * 150, base] + [
        base[:i * 60] + "Z" + base[i * 60 + 1:] + prose(20 + i, 30) for i in range(8)] + [base]
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in raw for i in range(len(t) - length + 1))
    for row in repeated_passages.without_repeats(documents(spark, texts)).collect():
        text = raw[row.doc_id]
        gone = {j for i in range(len(text) - length + 1) if seen[text[i:i + length]] > 1 for j in range(i, i + length)}
        assert (bytes(row.kept), row.n_removed) == (bytes(b for i, b in enumerate(text) if i not in gone), len(gone))
    assert repeated_passages.without_repeats(documents(spark, [])).count() == 0


def test_rare_words_teach_their_grams():
    # Words made up for the test. Only the most frequent word of each language is known as a word.
    model = language.fit([("a", "common", 9), ("a", "zqzq", 1), ("b", "usual", 9), ("b", "wkwk", 1)], words_each=1)
    assert set(model.words) == {"common", "usual"}
    first, second = model.weigh("zqzqzq")
    assert first > second
