"""Removes lines that repeat an earlier line of the corpus, exactly or nearly.

A line is the set of its words (A-Z lower-cased). Two lines match if the
Jaccard similarity of their sets is 0.9 or more. Most lines are like no other,
so they are set aside first: words are dealt into more parts than two matching
sets can differ in words, so such sets agree on a whole part, and a set that
shares no part with another matches none.

The rest is joined. Words are put in one global order, rarest first; matching
lines must then share a word among their first few (prefix filter), at places
(positional filter) and with sizes (length filter) that still allow the
overlap. A bit for each word, 192 in all, bounds the words one line has and the
other lacks. What passes is verified on the full sets.

Equal sets are reduced to one before any comparison. Lines that share a prefix
word are first checked against the earliest of them; only lines left after that
are compared with each other. So a line with thousands of variants costs one
comparison for each, not one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidstar.llm import textbytes as tb
from vidstar.llm.store import settled

SIMILARITY_PERCENT = 90
#: Words are counted in so many cells, which fixes the size of the table of frequencies.
_CELLS = 1 << 16
#: Text handled at a time; its arrays stay in a core's cache.
_CHUNK_BYTES = 1 << 17
_BITS = ("bits0", "bits1", "bits2")
#: Numbers of parts in use. Few steps keep most sets at one number for all partners' sizes.
_PARTS = np.array([2, 3, *(n << i for i in range(24) for n in (4, 6))])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cells = np.zeros(_CELLS, np.int64)
    for batch in batches:
        for part in tb.texts_of(batch.column(0), _CHUNK_BYTES):
            starts, ends = tb.runs(tb.WORD_BYTES[part.data], part.offsets)
            words = tb.word_hashes(part.data, starts, ends)
            cells += np.bincount((words & np.uint64(_CELLS - 1)).astype(np.int64), minlength=_CELLS)
    used = np.flatnonzero(cells)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(cells[used])], ["cell", "n"])


def word_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of each cell of words by frequency over all texts, the rarest first."""
    cells = docs.select("text").mapInArrow(_count_words, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    counts = np.zeros(_CELLS, np.int64)
    for cell, n in cells.collect():
        counts[cell] = n
    ranks = np.empty(_CELLS, np.uint64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(_CELLS, dtype=np.uint64)
    return ranks


def _line_sets(texts: tb.Texts, ranks: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, number in its text, end in ``words`` and id of the set of every line with a word; their words in order."""
    data, offsets = texts.data, texts.offsets
    starts, ends = tb.runs(tb.WORD_BYTES[data], offsets)
    words = tb.word_hashes(data, starts, ends)
    words = ranks[(words & np.uint64(_CELLS - 1)).astype(np.int64)] << np.uint64(48) | words >> np.uint64(16)
    feeds = np.flatnonzero(data == 10)
    rows = tb.rows_of(starts, offsets)
    lines = np.searchsorted(feeds, starts) + rows  # a new number after every line feed and text
    lines = (lines - (lines[0] if len(lines) else 0)).astype(np.uint64)
    if len(lines) and lines[-1] >> np.uint64(16):
        order = np.lexsort((words, lines))
    else:
        order = np.argsort(lines << np.uint64(48) | words >> np.uint64(16))
    words, lines, rows, starts = words[order], lines[order], rows[order], starts[order]
    new = np.ones(len(words), bool)
    new[1:] = (lines[1:] != lines[:-1]) | (words[1:] != words[:-1])
    words, lines, rows, starts = words[new], lines[new], rows[new], starts[new]
    first = np.flatnonzero(np.append(True, lines[1:] != lines[:-1])) if len(lines) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(first, len(words)))
    total = np.append(np.uint64(0), np.cumsum(tb.mixed(words)))
    ids = tb.joined(total[first + sizes] - total[first], sizes)
    numbers = np.searchsorted(feeds, starts[first]) - np.searchsorted(feeds, offsets[rows[first]])
    return rows[first] + texts.first, numbers, first, sizes, ids.view(np.int64), words.view(np.int64)


def _prefix_size(sizes: np.ndarray) -> np.ndarray:
    return sizes + (-sizes * SIMILARITY_PERCENT) // 100 + 1


def _spans(first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all entries of spans, and the ends of the spans among them."""
    ends = np.append(0, np.cumsum(sizes))
    return np.arange(ends[-1]) + np.repeat(first - ends[:-1], sizes), ends


def _parts(words: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Hashes of the parts of each set; sets that match have one in common.

    Sets of sizes n <= m that match differ in 2m(1 - t) / (1 + t) words at most, t being the similarity. Each set
    is split for its own size and for that of its largest partner. Sets of up to eight words match none but equals.
    """
    t = SIMILARITY_PERCENT
    own, most = (_PARTS[np.searchsorted(_PARTS, 2 * (100 - t) * n // (100 + t) + 1)] for n in (sizes, 100 * sizes // t))
    large = sizes > 8
    which = np.concatenate([np.flatnonzero(large), np.flatnonzero(large & (own != most))])
    counts = np.concatenate([own[large], most[large & (own != most)]])
    order = np.argsort(which, kind="stable")
    which, counts = which[order], counts[order]
    ends = np.append(0, np.cumsum(counts))
    at, _ = _spans(first[which], sizes[which])
    inside = words[at].view(np.uint64)
    sums = np.zeros(ends[-1], np.uint64)
    part = (inside & np.uint64(0xFFFFFFFF)).astype(np.int64) % np.repeat(counts, sizes[which])
    np.add.at(sums, np.repeat(ends[:-1], sizes[which]) + part, tb.mixed(inside))
    number = np.arange(ends[-1]) - np.repeat(ends[:-1], counts)
    hashes = tb.joined(sums, np.repeat(counts, counts) << 32 | number).view(np.int64)
    of_set = np.bincount(which, counts, len(sizes)).astype(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(of_set)), pa.int32()), pa.array(hashes))


def _lines(docs: DataFrame, ranks) -> DataFrame:
    """Every line with a word: its place, the id of its set and the set's parts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tb.texts_of(batch.column(1), _CHUNK_BYTES):
                rows, numbers, first, sizes, ids, words = _line_sets(part, ranks.value)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(numbers), pa.array(ids), _parts(words, first, sizes)],
                    ["doc", "line", "id", "parts"])

    doc = docs.schema["doc"].dataType.simpleString()
    return docs.select("doc", "text").mapInArrow(find, f"doc {doc}, line long, id long, parts array<long>")


def _full_sets(docs: DataFrame, sets: DataFrame, ranks) -> DataFrame:
    """The given sets (id, doc, line) with their size, bits, prefix and packed words, read from the texts."""
    wanted = sets.groupBy("doc").agg(F.collect_list("line").alias("lines"))
    names = ["id", "size", *_BITS, "prefix", "words"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = (text.as_py().split("\n") for text in batch.column(0))
            chosen = [parts[i] for parts, lines in zip(split, batch.column(1).to_pylist(), strict=True) for i in lines]
            for part in tb.texts_of(pa.array(chosen, pa.large_string()), _CHUNK_BYTES):
                _, _, first, sizes, ids, words = _line_sets(part, ranks.value)
                at, ends = _spans(first, _prefix_size(sizes))
                every, every_end = _spans(first, sizes)
                cells = (words[every] & 0xFFFF) % (64 * len(_BITS))
                bits = [np.where(cells // 64 == i, np.int64(1) << (cells & 63), 0) for i in range(len(_BITS))]
                bits = [np.bitwise_or.reduceat(b, every_end[:-1]) if len(first) else first for b in bits]
                prefix = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words[at]))
                packed = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(8 * every_end), pa.py_buffer(words[every])])
                yield pa.RecordBatch.from_arrays([*map(pa.array, (ids, sizes, *bits)), prefix, packed.cast(pa.binary())], names)

    schema = f"id long, size long, {' long, '.join(_BITS)} long, prefix array<long>, words binary"
    found = docs.join(wanted, "doc").select("text", "lines").mapInArrow(read, schema)
    return sets.join(found.dropDuplicates(["id"]), "id")  # repeated rows of a document are read alike


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of the later lines of the pairs that match."""
    for batch in batches:
        found = []
        for later, a, b in zip(batch.column(0), batch.column(1), batch.column(2), strict=True):
            a, b = np.frombuffer(a.as_buffer(), np.int64), np.frombuffer(b.as_buffer(), np.int64)
            common = len(np.intersect1d(a, b, assume_unique=True))
            if 100 * common >= SIMILARITY_PERCENT * (len(a) + len(b) - common):
                found.append(later.as_py())
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["id"])


def _may_match() -> Column:
    """Length, positional and bit filters for two lines that share a word."""
    t = SIMILARITY_PERCENT
    overlap = f"({t} * (size + other_size) / (100 + {t}) - 1e-6)"
    alone = " + ".join(f"bit_count({b} & ~other_{b})" for b in _BITS)
    other_alone = " + ".join(f"bit_count(other_{b} & ~{b})" for b in _BITS)
    return F.expr(
        f"100 * least(size, other_size) >= {t} * greatest(size, other_size)"
        f" AND least(size - place, other_size - other_place) + least(place, other_place) >= {overlap}"
        f" AND size - ({alone}) >= {overlap} AND other_size - ({other_alone}) >= {overlap}")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc`` and ``line`` of the lines to remove; ``docs`` has doc, doc_id and text.

    Every removed line matches an earlier one (by doc_id, then place in the text), and no two lines that
    stay match. Lines without a word stay.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(word_ranks(docs))
    lines = settled(_lines(docs, ranks), "lines")
    parts = lines.select("id", F.explode("parts").alias("part"))
    shared = parts.groupBy("part").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high")
    near = parts.join(shared, "part", "left_semi").select("id", F.lit(True).alias("near"))
    equal = lines.groupBy("id").count().where("count > 1").select("id", F.lit(False).alias("near"))
    alike = near.union(equal).groupBy("id").agg(F.max("near").alias("near"))
    lines = settled(lines.drop("parts").join(alike, "id"), "alike-lines")
    place = F.struct("doc", "line")
    sets = settled(lines.groupBy("id", "near").agg(F.min(place).alias("first")), "alike-sets")

    full = settled(_full_sets(docs, sets.where("near").select("id", "first.*"), ranks), "line-words")
    words = full.select("id", "doc", "line", "size", *_BITS, F.posexplode("prefix").alias("place", "word"))
    full = full.select("id", "words")

    def matching(pairs: DataFrame) -> DataFrame:
        """Ids of later lines among the pairs (later, earlier) that match."""
        pairs = pairs.select("id", "other").distinct()
        both = pairs.join(full, "id").join(full.select(F.col("id").alias("other"), F.col("words").alias("other_words")), "other")
        return settled(both.select("id", "words", "other_words").mapInArrow(_similar, "id long").distinct(), "matching-lines")

    other = [F.col(f"first.{c}").alias(n) for c, n in (("id", "other"), ("size", "other_size"), *((b, f"other_{b}") for b in _BITS), ("place", "other_place"))]
    firsts = words.groupBy("word").agg(F.min(F.struct("doc", "line", "id", "size", *_BITS, "place")).alias("first")).select("word", *other)
    gone = matching(words.join(firsts, "word").where("id != other").where(_may_match()))

    left = words.join(gone, "id", "left_anti")
    earlier = left.select("word", *(F.col(c).alias(f"other_{c}") for c in ("doc", "line", "size", *_BITS, "place")), F.col("id").alias("other"))
    pairs = left.join(earlier, "word").where("struct(other_doc, other_line) < struct(doc, line)")
    gone = gone.union(matching(pairs.where(_may_match())))

    repeats = lines.join(sets.select("id", "first"), "id").where(place != F.col("first"))
    return repeats.select("doc", "line").union(lines.join(gone, "id", "left_semi").select("doc", "line")).distinct()


def _without(texts: pd.Series, lines: pd.Series) -> pd.Series:
    def clean(text: str | None, gone: np.ndarray | None) -> str | None:
        if text is None or gone is None:
            return None
        gone = set(gone.tolist())
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([clean(*x) for x in zip(texts, lines, strict=True)], dtype=object)


def clean_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with cleaned texts and the line numbers taken out of them in ``__removed`` (NULL: none).

    NULL and empty texts stay as they are. Rows equal in doc_id and text are one document and cleaned alike.
    """
    key = F.struct("doc_id", F.xxhash64(F.col("text").cast("string")).alias("hash"))
    keyed = docs.select("doc_id", F.col("text").cast("string").alias("text"), key.alias("doc"))
    removed = repeated_lines(keyed).groupBy("doc").agg(F.collect_set("line").alias("__removed"))
    removed = removed.withColumnRenamed("doc", "__doc")
    without = F.pandas_udf(_without, "string")
    cut = F.when(F.col("__removed").isNotNull(), docs["text"])
    found = docs.join(removed, key == removed["__doc"], "left")
    columns = [F.coalesce(without(cut, "__removed"), docs["text"]).alias("text") if c == "text" else docs[c] for c in docs.columns]
    return found.select(*columns, removed["__removed"])


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without repeated lines, in the columns of ``docs``; those with no word left go."""
    cleaned = clean_documents(docs)
    return cleaned.where("__removed IS NULL OR text RLIKE '[^ \\\\t-\\\\r]'").drop("__removed")
