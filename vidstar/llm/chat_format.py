"""Renders conversations for training and marks the tokens that count for the loss.

A turn becomes ``<|turn|>role<|text|>text<|end|>``. Control strings are tokens of
their own, so no token spans a turn's border. Inside roles and texts ``<|`` is
written ``<\\|``, and one backslash more where there are some already, which can
be undone. A conversation is encoded once, with offsets; the tokens of each
assistant text are found by binary search among the sorted offsets.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: list[dict]) -> tuple[str, list[int], list[int]]:
    """The conversation's text, and where its assistant texts start and end."""
    parts, starts, ends, size = [], [], [], 0
    for turn in turns:
        head, text = f"{TURN}{escape(turn['role'] or '')}{TEXT}", escape(turn["text"] or "")
        if turn["role"] == "assistant":
            starts.append(size + len(head))
            ends.append(size + len(head) + len(text))
        parts += [head, text, END]
        size += len(head) + len(text) + len(END)
    return "".join(parts), starts, ends


def format_conversations(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """conv_id, formatted, ids, token_starts, token_ends and loss of every conversation.

    ``turns`` has conv_id, turn, role and text; rows are ordered by turn (NULL first), then role and text, and
    repeated rows are turns of their own. NULL roles and texts count as empty. Offsets are in code points.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = turns.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(spec.value)
        tokenizer.add_special_tokens([AddedToken(t, special=True, normalized=False) for t in (TURN, TEXT, END)])
        for batch in batches:
            for low in range(0, len(batch), 64):
                part = batch.slice(low, 64)
                rendered = [render(turns) for turns in part.column(1).to_pylist()]
                rows = []
                for (_, starts, ends), encoded in zip(
                        rendered, tokenizer.encode_batch([r[0] for r in rendered], add_special_tokens=False), strict=True):
                    offsets = np.array(encoded.offsets, np.int64).reshape(-1, 2)
                    marks = np.zeros(len(offsets) + 1, np.int64)
                    np.add.at(marks, np.searchsorted(offsets[:, 0], starts), 1)
                    np.add.at(marks, np.searchsorted(offsets[:, 0], ends), -1)
                    rows.append((encoded.ids, offsets[:, 0], offsets[:, 1], np.cumsum(marks)[:-1] > 0))
                ids, first, last, loss = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([r[0] for r in rendered], pa.string()), pa.array(ids, pa.list_(pa.int32())),
                     pa.array(first, pa.list_(pa.int32())), pa.array(last, pa.list_(pa.int32())), pa.array(loss, pa.list_(pa.bool_()))],
                    ["conv_id", "formatted", "ids", "token_starts", "token_ends", "loss"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return whole.mapInArrow(
        encode, f"conv_id {kind}, formatted string, ids array<int>, token_starts array<int>, token_ends array<int>, loss array<boolean>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a rendered conversation."""
    turns = [turn.split(TEXT) for turn in formatted.removeprefix(TURN).removesuffix(END).split(END + TURN)]
    return [(unescape(role), unescape(text)) for role, text in turns] if formatted else []


def read_loss(formatted: str, starts: np.ndarray, ends: np.ndarray, loss: np.ndarray) -> str:
    """The text under the loss mask."""
    starts, ends, texts = starts[loss], ends[loss], []
    breaks = np.flatnonzero(starts[1:] > ends[:-1]) + 1
    if len(starts):
        for a, b in zip(starts[np.append(0, breaks)].tolist(), ends[np.append(breaks - 1, len(ends) - 1)].tolist(), strict=True):
            texts.append(unescape(formatted[a:b]))
    return "".join(texts)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for batch in batches:
        rows = []
        for formatted, *marks in zip(*(batch.column(i) for i in range(1, 5)), strict=True):
            formatted = formatted.as_py()
            turns = read_turns(formatted)
            loss = read_loss(formatted, *(np.array(m.values.to_numpy(zero_copy_only=False)) for m in marks))
            rows.append((len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), sha(loss), len(formatted)))
        names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows, strict=True))], ["conv_id", *names]) if rows else batch.slice(0, 0)


def digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from them: turns and the text that counts for the loss."""
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "token_starts", "token_ends", "loss").mapInArrow(
        _digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
