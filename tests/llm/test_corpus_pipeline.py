"""The corpus pipeline over odd rows: every stage keeps the columns, and its decisions take effect."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def test_stages(spark, tmp_path):
    rng = np.random.default_rng(0)
    text = lambda n: " ".join("".join(map(chr, rng.integers(97, 123, 6))) for _ in range(n))
    item, copy = text(30), text(90)
    texts = [text(60) for _ in range(40)] + [None, "", copy, copy, copy + " more", item, "write to ann@example.com " + text(40)] + ["BUY!! " * 40] * 40
    rows = [(i, t, "en", "s", 0, "x", "y") for i, t in enumerate(texts)] + [(42, copy, "en", "s", 0, "x", "y"), (None, text(50), None, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, row string, score string"
    docs = spark.createDataFrame(rows, schema)
    labels = spark.createDataFrame([(i, int(i < 47)) for i in range(len(texts)) if i not in (40, 41)], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns, name
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
        path = f"{tmp_path}/{name.replace(' ', '_')}"
        found.write.parquet(path)
        docs = spark.read.parquet(path)
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(range(40)) | {42, 46, None} <= set(kept) and not set(kept) & {43, 44, 45, *range(47, 87)} and docs.where("doc_id = 42").count() == 1
    assert kept[46].text.startswith("write to [EMAIL] ") and kept[46].n_chars == len(kept[46].text)
    assert corpus_pipeline.encode(spark, docs, str(tmp_path)).where("n_tokens > 0").count() >= 43
