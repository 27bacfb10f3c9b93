"""Finds passages of benchmark items in documents, allowing for edits.

An item may differ from its copy by one edit in 20 characters. Split into one
piece more than that, it has a piece that no edit touches, so every copy shows
up as an exact hit of a piece. Hits are looked up by hash at every byte of
every text; the surroundings of a hit are then compared with the whole item by
Myers' bit-parallel edit distance. A-Z and a-z count as equal, as do all white
space characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidstar.llm import textbytes as tb

#: Characters of an item for each edit allowed.
CHARACTERS_PER_EDIT = 20
#: Bytes of a piece that are looked up: the most that fit, and all of a piece that is shorter still.
LOOKUP_BYTES = (16, 10)
#: Items are searched in blocks of so many bytes, which bounds what is sent to the executors.
_BLOCK_BYTES = 8 << 20
_FILTER_BITS = 20

_NORMAL = tb.LOWER.copy()
_NORMAL[tb.SPACES] = 0x20
_VALUES = tb.BYTE_VALUES[_NORMAL]


class Pieces(NamedTuple):
    """Pieces looked up by their first ``width`` bytes, in order of hash."""

    width: int
    hashes: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    bits: np.ndarray


def _normal(text: bytes) -> str:
    return _NORMAL[np.frombuffer(text, np.uint8)].tobytes().decode(errors="ignore")


def allowed_edits(item: str) -> int:
    return len(item) // CHARACTERS_PER_EDIT


def index_items(items: list[str]) -> list[Pieces]:
    """The pieces of all items, by the width of their lookup."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    for number, item in enumerate(items):
        edits = allowed_edits(item)
        cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            piece = item[low:high].encode()
            if piece:
                width = next((w for w in LOOKUP_BYTES if w <= len(piece)), len(piece))
                data = np.frombuffer(piece[:width], np.uint8)
                value = tb.SpanHashes(data, _VALUES).of(np.array([0]), np.array([width]))[0]
                found.setdefault(width, []).append((int(value), number, len(item[:low].encode())))
    index = []
    for width, pieces in found.items():
        values, numbers, starts = zip(*sorted(pieces), strict=True)
        hashes = np.array(values, np.uint64)
        bits = np.zeros(1 << _FILTER_BITS, bool)
        bits[(hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
        index.append(Pieces(width, hashes, np.array(numbers), np.array(starts), bits))
    return index


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to any part of ``text``, and where the first such part ends."""
    size = len(pattern)
    ones, top = (1 << size) - 1, 1 << (size - 1)
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    up, down, score, best, end = ones, 0, size, size, 0
    for i, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        raised = down | ~(horizontal | up) & ones
        lowered = up & horizontal
        score += bool(raised & top) - bool(lowered & top)
        raised, lowered = raised << 1 & ones, lowered << 1 & ones
        up, down = lowered | ~(vertical | raised) & ones, raised & vertical
        if score < best:
            best, end = score, i
    return best, end


def _hits(texts: tb.Texts, index: list[Pieces]) -> Iterator[tuple[int, int, int]]:
    """Row, item and byte where the item would start, for each hit of a piece, in order."""
    hashes = tb.SpanHashes(texts.data, _VALUES)
    found = []
    for pieces in index:
        at = np.arange(max(0, len(texts.data) - pieces.width + 1))
        values = hashes.of(at, at + pieces.width)
        at = np.flatnonzero(pieces.bits[(values >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
        low, high = (np.searchsorted(pieces.hashes, values[at], side) for side in ("left", "right"))
        which = np.repeat(np.arange(len(at)), high - low)
        piece = np.arange(len(which)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[which]
        at = at[which]
        rows = tb.rows_of(at, texts.offsets)
        inside = at + pieces.width <= texts.offsets[rows + 1]
        found.append(np.stack([rows, pieces.items[piece], at - pieces.starts[piece]], 1)[inside])
    hits = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    return map(tuple, hits[np.lexsort(hits.T[::-1])].tolist())


def _matches(texts: tb.Texts, items: list[str], index: list[Pieces]) -> list[tuple[int, int, int, int]]:
    """Row, item, edits and end (byte in its text) of every passage found."""
    matches: list[tuple[int, int, int, int]] = []
    region: list[int] = []  # row, item, first and last start

    def verify() -> None:
        row, number, low, high = region
        item, first, last = items[number], int(texts.offsets[row]), int(texts.offsets[row + 1])
        slack = 4 * (allowed_edits(item) + 1)
        low = max(first, low - slack)
        text = _normal(texts.data[low : min(last, high + len(item.encode()) + slack)].tobytes())
        edits, end = best_match(item, text)
        if edits <= allowed_edits(item):
            matches.append((row + texts.first, number, edits, low - first + len(text[:end].encode())))

    for row, number, start in _hits(texts, index):
        if region and region[:2] == [row, number] and start - region[3] <= len(items[number]) // 2:
            region[3] = start
            continue
        if region:
            verify()
        region = [row, number, start, start]
    if region:
        verify()
    return matches


def _blocks(items: DataFrame) -> Iterator[tuple[list, list[str]]]:
    ids, texts, size = [], [], 0
    for number, text in items.toLocalIterator():
        if size > _BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(number)
        texts.append(_normal(text.encode()))
        size += len(text)
    yield ids, texts


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, edits and end_byte of the passages of ``benchmark`` (item_id, text) in documents.

    NULL or blank items match nothing, NULL texts hold nothing. Nearby hits of one item are one passage; repeated
    rows are reported as often as they stand.
    """
    kinds = [t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, edits long, end_byte long"
    source = docs.select("doc_id", F.col("text").cast("string"))
    found = None
    for ids, texts in _blocks(benchmark.select("item_id", "text").where("trim(text) != ''")):
        sent = docs.sparkSession.sparkContext.broadcast((pa.array(ids, None if ids else pa.int64()), texts, index_items(texts)))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            numbers, items, index = sent.value
            for batch in batches:
                if rows := [m for part in tb.texts_of(batch.column(1)) for m in _matches(part, items, index)]:
                    row, item, edits, end = (pa.array(x, pa.int64()) for x in zip(*rows, strict=True))
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(row), numbers.take(item), edits, end], ["doc_id", "item_id", "edits", "end_byte"])

        part = source.mapInArrow(search, schema)
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of ``benchmark``, with all their columns."""
    found = benchmark_passages(docs, benchmark).select(F.col("doc_id").alias("__found")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["__found"]), "left_anti")
