"""Token counts of whole texts, as a tokenizer file gives them.

Arrow batches are cut into parts of equal bytes. In each part, texts are split
where the tokenizer itself parts them, which is always safe, every distinct
piece is encoded once in a batch, and only lengths come back. A worker keeps
the lengths of the pieces it has met, up to a fixed number.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vidstar.llm import textbytes as tb
from vidstar.llm.pretokens import piece_starts

MAX_KNOWN_PIECES = 600_000


class TokenCounter:
    """Counts tokens without begin, end or added special tokens.

    Special strings inside a text are found as the tokenizer does by default. Tokenizers other than plain
    byte-level ones encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        spec = json.loads(tokenizer_json)
        split = spec.get("pre_tokenizer") or {}
        self._in_pieces = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
            and not spec.get("normalizer") and not spec["model"].get("dropout")
        )
        self._special = [t["content"].encode() for t in spec.get("added_tokens", [])]
        self._known: dict[int, int] = {}

    def _encoded(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: tb.Texts) -> np.ndarray:
        data, offsets = texts.data, texts.offsets
        raw = data.tobytes()
        whole = range(len(offsets) - 1)
        counts = np.zeros(len(offsets) - 1, np.int64)
        if self._in_pieces:
            starts = piece_starts(data, offsets)
            ends = np.append(starts[1:], len(data))
            hashes = tb.span_hashes(data, starts, ends)
            pieces, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            if len(self._known) > MAX_KNOWN_PIECES:
                self._known.clear()
            known = [self._known.get(h, 0) for h in pieces.tolist()]
            new = [i for i, n in enumerate(known) if not n]
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            for i, n in zip(new, self._encoded([raw[a:b].decode() for a, b in spans]), strict=True):
                known[i] = self._known[int(pieces[i])] = n
            per_piece = np.array(known, np.int64)[which] if len(which) else np.zeros(0, np.int64)
            total = np.append(0, np.cumsum(per_piece))
            at = np.searchsorted(starts, offsets)
            counts = total[at[1:]] - total[at[:-1]]
            whole = [i for i in whole if any(s in raw[offsets[i] : offsets[i + 1]] for s in self._special)] if any(
                s in raw for s in self._special) else []
        if len(whole):
            counts[whole] = self._encoded([raw[offsets[i] : offsets[i + 1]].decode() for i in whole])
        return counts


def count_tokens(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The id, n_bytes (UTF-8) and n_tokens of every row; NULL texts count as empty, repeated rows stay."""
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(spec.value)
        for batch in batches:
            parts = list(tb.texts_of(batch.column(1)))
            if parts:
                sizes = np.concatenate([np.diff(p.offsets) for p in parts])
                tokens = np.concatenate([counter.count(p) for p in parts])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(tokens)], [id_column, "n_bytes", "n_tokens"])

    kind = docs.schema[id_column].dataType.simpleString()
    source = docs.select(id_column, F.col(text).cast("string"))
    return source.mapInArrow(count, f"`{id_column}` {kind}, n_bytes long, n_tokens long")


_COUNTERS: dict[int, TokenCounter] = {}


def _counter(tokenizer_json: str) -> TokenCounter:
    """One counter for each tokenizer and Python worker, kept from task to task."""
    key = hash(tokenizer_json)
    if key not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[key] = TokenCounter(tokenizer_json)
    return _COUNTERS[key]
