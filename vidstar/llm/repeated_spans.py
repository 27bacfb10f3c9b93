"""Removes byte strings of a fixed length that occur more than once anywhere.

Every 200-byte string has an anchor: the 48 bytes in it whose hash is smallest.
Equal strings have equal anchors, so only the surroundings of anchors that
occur again, which are the strings with this anchor, can hold a repeat. Occurrences with the same surroundings are
repeats of each other. Of surroundings that differ, one of each kind goes to a
shard by anchor, where a suffix array built by induced sorting and the common
prefixes of its neighbours show which strings occur again. Anchors with very
many different surroundings are resolved by counting string hashes instead,
which needs no group in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidstar.llm import textbytes as tb
from vidstar.llm.store import settled
from vidstar.llm.suffix_arrays import suffix_array

LENGTH = 200
_ANCHOR = 48
_WINDOW = LENGTH - _ANCHOR + 1
_SHARD_BYTES = 1 << 20
#: Different surroundings of one anchor that a suffix array takes (about 4 MB of text).
SHARD_CONTEXTS = 10_000


def _window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` consecutive values."""
    n = len(values)
    padded = np.full(-(-n // size) * size, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[: n - size + 1], ahead[size - 1 : n])


def _anchored(texts: tb.Texts) -> list[np.ndarray]:
    """Row, anchor hash, hash of the surroundings, and where these start and end, of every anchor."""
    offsets = texts.offsets
    none = np.zeros(0, np.int64)
    if len(texts.data) < LENGTH:
        return [none] * 5
    hashes = tb.SpanHashes(texts.data)
    at = np.arange(len(texts.data) - _ANCHOR + 1)
    anchors = hashes.of(at, at + _ANCHOR)
    ranked = (anchors >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)  # the leftmost of equal ones
    low = _window_minimum(ranked, _WINDOW)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(low)]
    at = np.flatnonzero(np.arange(len(low)) + LENGTH <= offsets[rows + 1])
    if not len(at):
        return [none] * 5
    chosen = (low[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
    last = np.append(first[1:], len(at)) - 1
    chosen, starts, ends = chosen[first], at[first], at[last] + LENGTH  # all strings with this anchor
    rows = tb.rows_of(chosen, offsets)
    around = tb.joined(hashes.of(starts, ends), chosen - starts)
    first = offsets[rows]
    return [rows + texts.first, anchors[chosen].view(np.int64), around.view(np.int64), starts - first, ends - first]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in tb.texts_of(batch.column(1)):
            rows, *values = _anchored(part)
            if len(rows):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), *map(pa.array, values)], ["doc", "anchor", "around", "start", "end"])


def _covers(docs: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """Spans covered by strings that start at ``starts``, ordered within each document."""
    new = np.append(True, (docs[1:] != docs[:-1]) | (starts[1:] != starts[:-1] + 1))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(docs[first]), pa.array(starts[first]), pa.array(starts[last] + LENGTH)], ["doc", "start", "end"])


def _string_starts(contexts: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context, document and start in the document of every whole string, by position in the joined contexts."""
    sizes = np.asarray(contexts.column("size"))
    ends = np.cumsum(sizes)
    context = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.arange(ends[-1]) - (ends - sizes)[context]
    return context, np.asarray(contexts.column("doc"))[context], np.asarray(contexts.column("start"))[context] + inside


def _repeats_in_shard(contexts: pa.Table) -> pa.RecordBatch | None:
    """Spans of the contexts whose strings occur at two places at least."""
    texts = next(tb.texts_of(contexts.column("bytes"), 1 << 62))
    order = suffix_array(texts.data, LENGTH)
    context, docs, starts = _string_starts(contexts)
    room = texts.offsets[1:][context] - np.arange(len(context)) >= LENGTH
    order = order[room[order]]
    if len(order) < 2:
        return None
    # Whether a suffix shares LENGTH bytes with its neighbour in order.
    prefixes = tb.SpanHashes(texts.data).of(order, order + LENGTH)
    groups = np.flatnonzero(np.append(True, prefixes[1:] != prefixes[:-1]))
    places = tb.joined(docs[order].view(np.uint64), starts[order])
    several = np.minimum.reduceat(places, groups) != np.maximum.reduceat(places, groups)
    found = np.sort(order[np.repeat(several, np.diff(np.append(groups, len(order))))])
    if not len(found):
        return None
    return _covers(docs[found], starts[found])


def _search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gathers whole anchors into shards; the rows come in order of anchor."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        anchors = np.asarray(batch.column("anchor"))
        cuts = np.append(np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])), len(anchors)) if len(anchors) else [0]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            if size >= _SHARD_BYTES and held[-1].column("anchor")[-1].as_py() != anchors[low]:
                if (found := _repeats_in_shard(pa.Table.from_batches(held))) is not None:
                    yield found
                held, size = [], 0
            held.append(batch.slice(low, high - low))
            size += int(np.asarray(held[-1].column("size")).sum())
    if held and (found := _repeats_in_shard(pa.Table.from_batches(held))) is not None:
        yield found


def _string_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, len(batch), 1000):
            part = batch.slice(low, 1000)
            texts = next(tb.texts_of(part.column("bytes"), 1 << 62))
            context, docs, starts = _string_starts(part)
            at = np.flatnonzero(texts.offsets[1:][context] - np.arange(len(context)) >= LENGTH)
            strings = tb.SpanHashes(texts.data).of(at, at + LENGTH).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(strings), pa.array(docs[at]), pa.array(starts[at])], ["string", "doc", "start"])


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``doc``, ``start`` and ``end`` of byte spans that together cover every repeated string; they may overlap.

    ``texts`` has a unique integer ``doc`` and a binary ``body``.
    """
    span = "doc long, start long, end long"
    anchors = settled(texts.mapInArrow(_anchors, "doc long, anchor long, around long, start long, end long"), "anchors")
    again = anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    found = settled(anchors.join(again, "anchor"), "repeated-anchors")
    kinds = found.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min(F.struct("doc", "start", "end")).alias("first"))
    kinds = settled(kinds, "anchor-contexts")
    whole = found.join(kinds.where("n > 1").select("anchor", "around"), ["anchor", "around"]).select("doc", "start", "end")

    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = kinds.join(several, "anchor").select("anchor", "kinds", "first.*")
    wanted = wanted.groupBy("doc").agg(F.collect_list(F.struct("anchor", "kinds", "start", "end")).alias("spans"))
    cut = "transform(spans, s -> struct(s.anchor, s.kinds, s.start, s.end - s.start AS size, substring(body, int(s.start + 1), int(s.end - s.start)) AS bytes))"
    contexts = settled(texts.join(wanted, "doc").select("doc", F.inline(F.expr(cut))), "anchor-texts")
    shards = contexts.where(F.col("kinds") <= SHARD_CONTEXTS).repartition("anchor").sortWithinPartitions("anchor", "doc", "start")
    spans = whole.union(shards.mapInArrow(_search_shards, span))

    strings = contexts.where(F.col("kinds") > SHARD_CONTEXTS).mapInArrow(_string_hashes, "string long, doc long, start long")
    place = F.xxhash64("doc", "start")
    common = strings.groupBy("string").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low != high")
    return spans.union(strings.join(common.select("string"), "string").select("doc", "start", F.col("start") + LENGTH))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bodies, removed, counts = [], [], []
        spans = batch.column(2)
        for row, body in enumerate(batch.column(1)):
            data = np.frombuffer(body.as_buffer(), np.uint8) if body.is_valid and len(body.as_buffer()) else np.zeros(0, np.uint8)
            cut = spans[row]
            if not cut.is_valid:
                bodies.append(data.tobytes())
                removed.append(0)
                counts.append(0)
                continue
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, np.asarray(cut.values.field("start")), 1)
            np.add.at(depth, np.asarray(cut.values.field("end")), -1)
            gone = np.cumsum(depth)[:-1] > 0
            bodies.append(data[~gone].tobytes())
            removed.append(int(gone.sum()))
            counts.append(int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(b) + r for b, r in zip(bodies, removed, strict=True)], pa.int64()), pa.array(removed, pa.int64()),
             pa.array(counts, pa.int64()), pa.array(bodies, pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_spans(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The id, n_bytes, n_removed, n_spans and the ``kept`` bytes of every document.

    Texts are UTF-8 bytes, NULL is empty, and all occurrences of a repeated string go, the first included. Rows
    with equal id and text count as one document.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    keyed = docs.select(F.col(id_column).alias("id"), body.alias("body")).withColumn("doc", F.xxhash64("id", "body"))
    spans = repeated_spans(keyed.select("doc", "body").where(F.octet_length("body") >= LENGTH))
    spans = spans.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    cut = keyed.join(spans, "doc", "left").select("id", "body", "spans")
    schema = T.StructType([T.StructField("id", docs.schema[id_column].dataType)])
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema.add(name, "long")
    return cut.mapInArrow(_cut, schema.add("kept", "binary")).withColumnRenamed("id", id_column)
