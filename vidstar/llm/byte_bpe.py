"""Byte-level BPE encoding with one global dictionary of distinct pieces, and decoding.

Documents are dealt into blocks of bounded size. Each block names its distinct
pieces; a shuffle by piece brings equal pieces of all blocks together, so that
each distinct piece of the corpus is encoded once; its ids return to the blocks
that hold it, where every text is put together again in order. Texts travel
compressed, as they are the bulk of what is shuffled. Decoding looks
ids up in the table of token bytes, whose size is the vocabulary's.
"""

from __future__ import annotations

import base64
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidstar.llm import textbytes as tb
from vidstar.llm.pretokens import PATTERN, piece_starts

BLOCK_BYTES = 16 << 20
#: Pieces spelled out at a time.
_PIECES = 1 << 15


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 text and one number a line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


def _token_bytes(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens by id as a packed list; ids without a token have none."""
    tokens: list[bytes] = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return np.frombuffer(b"".join(tokens), np.uint8), np.append(0, np.cumsum([len(t) for t in tokens], dtype=np.int64))


def _taken(values: np.ndarray, ends: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenates entries ``which`` of a packed list; entry i is ``values[ends[i]:ends[i + 1]]``. Also the new ends."""
    sizes = np.diff(ends)[which]
    new_ends = np.append(0, np.cumsum(sizes))
    at = np.arange(new_ends[-1]) + np.repeat(ends[which] - new_ends[:-1], sizes)
    return values[at], new_ends


def _packed(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


def _pieces(texts: tb.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts = piece_starts(texts.data, texts.offsets)
    ends = np.append(starts[1:], len(texts.data))
    return starts, ends, tb.span_hashes(texts.data, starts, ends)


def _hashes(pieces: pa.Array) -> np.ndarray:
    parts = [tb.span_hashes(p.data, p.offsets[:-1], p.offsets[1:]) for p in tb.texts_of(pieces)]
    return np.concatenate([np.empty(0, np.uint64), *parts])


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [zlib.compress(t.as_buffer(), 6) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary()), batch.column(2)], ["id", "text", "block"])


def _texts(column: pa.ChunkedArray) -> Iterator[tb.Texts]:
    """Parts of a column of compressed texts."""
    for low in range(0, len(column), 256):
        yield from tb.texts_of(pa.array([zlib.decompress(t.as_buffer()) for t in column.slice(low, 256)], pa.large_binary()))


def _distinct_pieces(block: pa.Table) -> pa.Table:
    """The distinct pieces of a block's texts."""
    seen, found = np.empty(0, np.uint64), []
    for texts in _texts(block.column("text")):
        starts, ends, hashes = _pieces(texts)
        hashes, first = np.unique(hashes, return_index=True)
        at = np.searchsorted(seen, hashes)
        new = np.ones(len(hashes), bool)
        new[at < len(seen)] = seen[at[at < len(seen)]] != hashes[at < len(seen)]
        seen = np.insert(seen, at[new], hashes[new])
        first = first[new]
        bounds = np.stack([starts[first], ends[first]], 1).ravel()
        data, packed = _taken(texts.data, np.append(bounds, len(texts.data)), np.arange(0, len(bounds), 2))
        found.append(_packed(data, packed))
    pieces = pa.chunked_array(found, pa.large_binary()).combine_chunks().cast(pa.binary())
    number = block.column("block")[0].as_py()
    return pa.table({"block": pa.array(np.full(len(pieces), number), pa.int64()), "piece": pieces})


def _assembled(texts: pa.Table, coded: pa.Table, kind: str, tokens: tuple[np.ndarray, np.ndarray]) -> pa.Table:
    """The block's rows with the ids of their pieces in order.

    The ids arrive without their pieces: the bytes of a piece's tokens are the piece.
    """
    joined = lambda name, of: np.frombuffer(b"".join(coded.column(name).to_pylist()), of)
    values, ends = joined("ids", kind), np.append(0, np.cumsum(joined("sizes", "<u4").astype(np.int64)))
    known = [np.empty(0, np.uint64)]
    for low in range(0, len(ends) - 1, _PIECES):
        some = ends[low : low + _PIECES + 1]
        data, bounds = _taken(*tokens, values[some[0] : some[-1]])
        known.append(_hashes(_packed(data, bounds[some - some[0]])))
    known = np.concatenate(known)
    order = np.argsort(known)
    known = known[order]
    values, ends = _taken(values, ends, order)
    ids = []
    for part in _texts(texts.column("text")):
        starts, _, hashes = _pieces(part)
        tokens, bounds = _taken(values, ends, np.searchsorted(known, hashes))
        ids.append(_packed(tokens.astype("<u4").view(np.uint8), 4 * bounds[np.searchsorted(starts, part.offsets)]).cast(pa.binary()))
    packed = pa.chunked_array(ids, pa.binary())
    return texts.select(["id"]).append_column("ids", packed)


def encode(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The id and ``ids`` of every row: its token ids as little-endian unsigned 32-bit integers, without special tokens.

    NULL and empty texts have no ids; repeated rows stay.
    """
    spark = docs.sparkSession
    table = spark.sparkContext.broadcast(ranks)
    source = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    total = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    kind = docs.schema[id_column].dataType.simpleString()
    blocks = source.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(max(1, math.ceil(total / BLOCK_BYTES)))))
    blocks = blocks.mapInArrow(_compress, f"id {kind}, text binary, block long")
    narrow = "<u2" if max(ranks.values(), default=0) < 1 << 16 else "<u4"  # ids on their way back to the blocks

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table.value, special_tokens={})
        for batch in batches:
            if not len(batch):
                continue
            ids = [encoding.encode_ordinary(p.decode()) for p in batch.column(0).to_pylist()]
            ends = np.append(0, np.cumsum([len(i) for i in ids]))
            ids = np.array([x for i in ids for x in i], narrow)
            blocks = batch.column(1)
            which = np.repeat(np.arange(len(batch)), np.diff(np.asarray(blocks.offsets)))
            number = np.asarray(blocks.flatten())
            order = np.argsort(number, kind="stable")
            cuts = np.flatnonzero(np.diff(number[order])) + 1
            rows = []
            for part in np.split(order, cuts):
                packed, packed_ends = _taken(ids, ends, which[part])
                rows.append((int(number[part[0]]), np.diff(packed_ends).astype("<u4").tobytes(), packed.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["block", "sizes", "ids"])

    coded = (
        blocks.groupBy("block").applyInArrow(_distinct_pieces, "block long, piece binary")
        .groupBy("piece").agg(F.collect_list("block").alias("blocks"))
        .mapInArrow(encode_pieces, "block long, sizes binary, ids binary")
    )
    tokens = spark.sparkContext.broadcast(_token_bytes(ranks))
    assemble = lambda texts, coded: _assembled(texts, coded, narrow, tokens.value)
    return (
        blocks.groupBy("block").cogroup(coded.groupBy("block")).applyInArrow(assemble, f"id {kind}, ids binary")
        .withColumnRenamed("id", id_column)
    )


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes its packed token ids stand for (NULL: empty)."""
    table = encoded.sparkSession.sparkContext.broadcast(_token_bytes(ranks))
    at = encoded.columns.index(ids)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, ends = table.value
        for batch in batches:
            decoded = []
            for part in tb.texts_of(batch.column(at), 4 * tb.CHUNK_BYTES):
                data, bounds = _taken(values, ends, part.data.view("<u4"))
                decoded.append(_packed(data, bounds[part.offsets // 4]))
            if decoded:
                column = pa.chunked_array(decoded).combine_chunks().cast(pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(look_up, T.StructType([*encoded.schema, T.StructField("decoded", T.BinaryType())]))
