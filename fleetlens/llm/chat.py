"""Conversations as training texts, with masks that say which tokens to learn.

A conversation is rendered whole and encoded once, with the character offsets of
its tokens. The spans of assistant texts and the token offsets are both sorted,
so a binary search per span finds the tokens to learn.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.common import named, stored

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_MARKS = re.compile(r"<(%*)\|")
_ESCAPED = re.compile(r"<%(%*)\|")
_TURNS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    """Make what begins like a mark ordinary text: one per cent sign is put in, and one more where there are some."""
    return _MARKS.sub(r"<%\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


class Rendered(NamedTuple):
    text: str
    learned: list[tuple[int, int]]


def render(turns: list[tuple[str, str]], learn: str = "assistant") -> Rendered:
    """The conversation as one text, and the spans of the texts to learn."""
    parts, learned, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == learn:
            learned.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return Rendered("".join(parts), learned)


def parse(text: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation."""
    return [(unescape(role), unescape(body)) for role, body in _TURNS.findall(text)]


def mask(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """True for tokens that share a character with a span; tokens and spans are in order."""
    out = np.zeros(len(starts), bool)
    for start, end in spans:
        if end > start:
            out[np.searchsorted(ends, start, "right"):np.searchsorted(starts, end, "left")] = True
    return out


def learned_texts(text: str, starts: np.ndarray, ends: np.ndarray, learn: np.ndarray) -> list[str]:
    """The runs of text under the mask, unescaped."""
    runs: list[list[int]] = []
    for start, end in zip(starts[learn].tolist(), ends[learn].tolist(), strict=True):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(end, runs[-1][1])
        else:
            runs.append([start, end])
    return [unescape(text[start:end]) for start, end in runs]


@cache
def _tokenizer(definition: str):
    from tokenizers import AddedToken, Tokenizer, processors

    tokenizer = Tokenizer.from_str(definition)
    # As tokens of their own the marks keep every text apart from what stands around it.
    tokenizer.add_special_tokens([AddedToken(m, special=True, normalized=False) for m in (TURN, TEXT, END)])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def format_conversations(rows: DataFrame, definition: str, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted``, ``token_ids``, ``token_starts``, ``token_ends`` and ``loss_mask``.

    ``definition`` is the content of a byte-level tokenizer file. Turns are ordered by number, null first, then by
    role and text; repeated rows are repeated turns. Null roles and texts count as empty. Rows with a null
    conversation id make one conversation. A conversation is one training text, so it is put together whole.
    """
    shared = rows.sparkSession.sparkContext.broadcast(definition)
    turns = rows.groupBy(named(rows, conversation).alias("id")).agg(F.array_sort(F.collect_list(F.struct(
        named(rows, turn).alias("turn"), F.coalesce(named(rows, role), F.lit("")).alias("role"),
        F.coalesce(named(rows, text), F.lit("")).alias("text")))).alias("turns"))
    ints = T.ArrayType(T.IntegerType())
    schema = T.StructType([T.StructField(conversation, turns.schema["id"].dataType), T.StructField("formatted", T.StringType()),
                           T.StructField("token_ids", ints), T.StructField("token_starts", ints), T.StructField("token_ends", ints),
                           T.StructField("loss_mask", T.ArrayType(T.BooleanType()))])

    def work(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = _tokenizer(shared.value)
        for batch in (b.slice(i, 200) for b in batches for i in range(0, b.num_rows, 200)):
            rendered = [render([(t["role"], t["text"]) for t in turns]) for turns in batch.column("turns").to_pylist()]
            coded = tokenizer.encode_batch([r.text for r in rendered], add_special_tokens=False)
            offsets = [np.array(c.offsets, np.int32).reshape(-1, 2) for c in coded]
            masks = [mask(o[:, 0], o[:, 1], r.learned) for o, r in zip(offsets, rendered, strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array([r.text for r in rendered]), pa.array([c.ids for c in coded], pa.list_(pa.int32())),
                pa.array([o[:, 0] for o in offsets], pa.list_(pa.int32())), pa.array([o[:, 1] for o in offsets], pa.list_(pa.int32())),
                pa.array(masks, pa.list_(pa.bool_()))], names=schema.names)

    return turns.mapInArrow(work, schema)


def conversation_digests(rows: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations, write them, and describe what the files hold: turns, and the text under the loss mask."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        formatted = stored(format_conversations(rows, file.read()))
    names = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
    schema = T.StructType([formatted.schema["conv_id"], *(T.StructField(n, T.StringType() if "sha" in n else T.LongType()) for n in names)])

    def work(batches):
        digest = lambda text: hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()
        for batch in batches:
            out = []
            for row in batch.select(["formatted", "token_starts", "token_ends", "loss_mask"]).to_pylist():
                turns = parse(row["formatted"])
                learned = "".join(learned_texts(row["formatted"], *(np.array(row[n], kind) for n, kind in (
                    ("token_starts", np.int32), ("token_ends", np.int32), ("loss_mask", bool)))))
                out.append((len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)), len(learned), digest(learned), len(row["formatted"])))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *(pa.array([r[i] for r in out], pa.string() if "sha" in n else pa.int64())
                                                                         for i, n in enumerate(names))], names=schema.names)

    return formatted.mapInArrow(work, schema)
