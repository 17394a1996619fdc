r"""Render conversations as training text with a loss mask over the assistant's words.

Every turn is written as::

    ### role
    text
    </turn>

Inside roles and texts a backslash goes before backslashes, ``###`` and
``</turn>``, and ``\&`` stands for nothing: it parts a text from the line break
beside it when the text is empty or has white space there. No token then covers
both a mark and a text, so the mask holds every assistant text exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

TURNS_TOGETHER = 64
LEARNED_ROLE = "assistant"
CONTROL = re.compile(r"\\|###|</turn>")
ROLE_CONTROL = re.compile(r"\\|###|</turn>|\n")
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
TURN = re.compile(r"### ((?:[^\\\n]+|\\.)*)\n((?:[^\\<]+|\\.|<(?!/turn>))*)\n</turn>\n", re.DOTALL)
NOTHING = r"\&"


@lru_cache(maxsize=2)
def offset_tokenizer(definition: str):
    """The tokenizer, treating its special tokens' names as ordinary text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


def escape(text: str) -> str:
    text = CONTROL.sub(lambda m: "\\" + m[0], text)
    return NOTHING * (not text or text[0].isspace()) + text + NOTHING * (text[-1:].isspace())


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: "" if m[1] == "&" else m[1], text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of some turns (role, text), and where the assistant's texts stand in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = "### " + ROLE_CONTROL.sub(lambda m: "\\" + m[0], role) + "\n"
        body = escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "\n</turn>\n"]
        at += len(head) + len(body) + len("\n</turn>\n")
    return "".join(parts), spans


def loss_mask(tokens: list[tuple[int, int]], spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in one of the spans; both are sorted, so each span is found by binary search."""
    starts, ends = np.array(tokens, np.int64).reshape(-1, 2).T
    mask = np.zeros(len(tokens), bool)
    for start, end in spans:
        mask[np.searchsorted(ends, start, side="right") : np.searchsorted(starts, end, side="left")] = True
    return mask


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Neighbouring rows with the same first ``keys`` values."""
    key, held = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if held and row[:keys] != key:
                yield key, held
                held = []
            key = row[:keys]
            held.append(row[keys:])
    if held:
        yield key, held


def format_conversations(turns: DataFrame, definition: str) -> DataFrame:
    """Training text of every conversation: conv_id, part, text, ids and loss (one flag for each id).

    ``turns`` has conv_id, turn, role and text; null roles and texts are empty. A conversation is written in
    parts of ``TURNS_TOGETHER`` turn numbers, which follow each other by ``part``; a part ends between two
    tokens, so its ids are those that the whole conversation would have there. Turns without a number come
    first; turns with the same number follow by role and text, repeated rows included. Rows without conv_id
    form one conversation. Other columns are left out.
    """
    part = F.coalesce(F.floor(F.col("turn") / TURNS_TOGETHER), F.lit(-1 - 2**62)).cast("long").alias("part")
    rows = turns.select("conv_id", part, "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    kind = turns.schema["conv_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = offset_tokenizer(definition)
        for (conv_id, number), held in _groups(batches, 2):
            text, spans = render([(role, said) for _, role, said in held])
            encoded = tokenizer.encode(text, add_special_tokens=False)
            yield pa.record_batch({"conv_id": pa.array([conv_id], _arrow(kind)), "part": pa.array([number], pa.int64()),
                                   "text": [text], "ids": pa.array([encoded.ids], pa.list_(pa.int32())),
                                   "loss": pa.array([loss_mask(encoded.offsets, spans)], pa.list_(pa.bool_()))})

    return (rows.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "turn", "role", "text")
            .mapInArrow(run, f"conv_id {kind.simpleString()}, part long, text string, ids array<int>, loss array<boolean>"))


def _arrow(kind) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def read_back(formatted: DataFrame, definition: str) -> DataFrame:
    """What the formatted text says, one row per conversation, as counts and digests.

    Turns are parsed from the text; the words under the loss mask are decoded from the ids. Each
    conversation is hashed part by part as it streams by, so its length does not matter for memory.
    """
    kind = formatted.schema["conv_id"].dataType
    columns = ("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = offset_tokenizer(definition)
        now, state = None, None

        def done() -> pa.RecordBatch:
            n, said, chars, learned, size = state
            return pa.record_batch({
                "conv_id": pa.array([now], _arrow(kind)), "n_turns": [n], "turns_sha256": [said.hexdigest()],
                "loss_chars": [chars], "loss_sha256": [learned.hexdigest()], "formatted_chars": [size]})

        for (conv_id, _), parts in _groups(batches, 2):
            if state is None or conv_id != now:
                if state is not None:
                    yield done()
                now, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for text, ids, loss in parts:
                for role, body in TURN.findall(text):
                    state[0] += 1
                    state[1].update(f"{unescape(role)}\n{unescape(body)}\n".encode())
                words = unescape(tokenizer.decode([i for i, m in zip(ids, loss) if m], skip_special_tokens=False))
                state[2] += len(words)
                state[3].update(words.encode())
                state[4] += len(text)
        if state is not None:
            yield done()

    return (formatted.select("conv_id", "part", "text", "ids", "loss").repartition("conv_id")
            .sortWithinPartitions("conv_id", "part")
            .mapInArrow(run, f"conv_id {kind.simpleString()}, {columns}"))
