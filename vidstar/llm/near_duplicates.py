"""Near-duplicate documents by SuperMinHash signatures, banding, verification and union-find.

A document's set holds its distinct five-word shingles, with A-Z lower-cased.
SuperMinHash gives each shingle a random permutation of the signature's
components and ranks that grow along it. As a component keeps its smallest
rank, work on a document ends once no later rank can win, and the correlated
ranks give estimates of lower variance than independent hash functions.

Equal sets are reduced to one representative. Documents that agree on a band of
their signatures are candidates. Each is checked on full shingle sets against
the first document of its bucket, which brings most near copies into one
component by one comparison each. Documents that this leaves unlinked are
compared with all candidates of the same first document, in blocks: one matrix
product gives a block's exact overlaps, and only a forest of its links leaves
it. So pairs are never written out, and a large group is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidstar.llm import textbytes as tb
from vidstar.llm.components import Forest, components
from vidstar.llm.store import settled

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
#: At a similarity of 0.75 a link escapes all 32 bands of 4 components with probability 5e-6.
BANDS, BAND_SIZE = 32, 4
_SIZE = BANDS * BAND_SIZE
_RANK_BITS = 25
#: Documents of a block that are compared at once, and shingles of a step of that.
_BLOCK_DOCS, _COLUMNS = 256, 4096


def shingles(texts: tb.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct shingle, in order of row and hash."""
    starts, ends = tb.runs(tb.WORD_BYTES[texts.data], texts.offsets)
    rows = tb.rows_of(starts, texts.offsets)
    words = tb.word_hashes(texts.data, starts, ends)
    hashes = tb.window_hashes(words, SHINGLE_WORDS)
    whole = rows[: len(hashes)] == rows[len(rows) - len(hashes) :]
    rows_out, hashes = rows[: len(hashes)][whole], hashes[whole]
    counts = np.bincount(rows, minlength=len(texts.offsets) - 1)
    firsts = np.append(0, np.cumsum(counts))
    for n in range(1, SHINGLE_WORDS):  # texts shorter than a shingle are one
        short = np.flatnonzero(counts == n)
        if len(short):
            key = np.full(len(short), n, np.uint64)
            for i in range(n):
                key = tb.joined(key, words[firsts[short] + i])
            rows_out, hashes = np.append(rows_out, short), np.append(hashes, key)
    order = np.lexsort((hashes, rows_out))
    rows_out, hashes = rows_out[order], hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = (rows_out[1:] != rows_out[:-1]) | (hashes[1:] != hashes[:-1])
    return rows_out[new], hashes[new]


def signatures(rows: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    """SuperMinHash signatures of ``count`` sets."""
    found = np.full(count * _SIZE, np.iinfo(np.uint32).max, np.uint32)
    seeds = tb.mixed(hashes)
    base, scale = rows * _SIZE, np.uint64(_SIZE - 1)
    for step in range(_SIZE):
        # A permutation of the components for each shingle: two affine steps around a bit mix.
        at = (np.uint64(step) * (seeds | np.uint64(1)) + (seeds >> np.uint64(7))) & scale
        at ^= at >> np.uint64(3)
        at = (at * ((seeds >> np.uint64(14)) | np.uint64(1)) + (seeds >> np.uint64(21))) & scale
        rank = tb.mixed(seeds + np.uint64(step)) >> np.uint64(64 - _RANK_BITS)
        np.minimum.at(found, base + at.astype(np.int64), (rank + np.uint64(step << _RANK_BITS)).astype(np.uint32))
        open_sets = found.reshape(count, _SIZE).max(1) >= (step + 1) << _RANK_BITS
        more = open_sets[base // _SIZE]
        if not more.any():
            break
        if not more.all():
            seeds, base = seeds[more], base[more]
    return found.reshape(count, _SIZE)


def _signed(texts: tb.Texts) -> list[np.ndarray]:
    count = len(texts.offsets) - 1
    rows, hashes = shingles(texts)
    sizes = np.bincount(rows, minlength=count)
    digests = []
    for salt in (1, 2):  # of the whole set
        total = np.append(np.uint64(0), np.cumsum(tb.mixed(hashes * np.uint64(2 * salt + 1) + np.uint64(salt))))
        ends = np.append(0, np.cumsum(sizes))
        digests.append(total[ends[1:]] - total[ends[:-1]])
    signed = signatures(rows, hashes, count).astype(np.uint64).reshape(count, BANDS, BAND_SIZE)
    bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (count, BANDS)).copy()
    for i in range(BAND_SIZE):
        bands = tb.joined(bands, signed[:, :, i])
    return [sizes, digests[0].view(np.int64), digests[1].view(np.int64), bands.view(np.int64)]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [_signed(part) for part in tb.texts_of(batch.column(1))]
        if parts:
            sizes, low, high, bands = (np.concatenate(x) for x in zip(*parts, strict=True))
            ends = pa.array(np.arange(0, bands.size + 1, BANDS), pa.int32())
            bands = pa.ListArray.from_arrays(ends, pa.array(bands.ravel()))
            arrays = [batch.column(0), pa.array(sizes), pa.array(low), pa.array(high), bands]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_shingles", "low", "high", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = []
        for part in tb.texts_of(batch.column(1)):
            rows, hashes = shingles(part)
            ends = np.searchsorted(rows, np.arange(len(part.offsets)))
            sets += [hashes[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc", "shingles"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of a leader and a document, and whether their full sets are similar enough."""
    for batch in batches:
        linked = []
        for one, two in zip(batch.column(2), batch.column(3), strict=True):
            one, two = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(two.as_buffer(), np.uint64)
            at = np.searchsorted(one, two)
            common = np.count_nonzero(one[np.minimum(at, len(one) - 1)] == two)
            linked.append(100 * common >= SIMILARITY_PERCENT * (len(one) + len(two) - common))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(linked, pa.bool_())], ["leader", "doc", "linked"])


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every left with every right set."""
    sets = left + right
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    keep = shared[columns]
    rows, columns = rows[keep], (np.cumsum(shared) - 1)[columns[keep]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    total = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, int(shared.sum()), _COLUMNS):
        part = slice(*np.searchsorted(columns, [low, low + _COLUMNS]))
        members = np.zeros((len(sets), _COLUMNS), np.float32)
        members[rows[part], columns[part] - low] = 1
        total += members[: len(left)] @ members[len(left) :].T
    return total


def _block_links(block: pa.Table) -> pa.Table:
    """A forest of the links between the unlinked documents of one block and all documents of another."""
    docs = np.asarray(block.column("doc"))
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in block.column("shingles")]
    sizes = np.array([len(s) for s in sets])
    unlinked = np.asarray(block.column("searches").combine_chunks().cast(pa.int8())) > 0
    left, right = np.flatnonzero(unlinked), np.flatnonzero(~unlinked)
    forest = Forest()
    if len(left) and len(right):
        common = _overlaps([sets[i] for i in left], [sets[i] for i in right])
        similar = 100 * common >= SIMILARITY_PERCENT * (sizes[left][:, None] + sizes[right] - common)
        a, b = np.nonzero(similar)
        forest.add(zip(docs[left[a]].tolist(), docs[right[b]].tolist(), strict=True))
    return pa.Table.from_batches([forest.stars(["a", "b"])])


def _links(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Links that connect what is similar among the candidates; ``members`` has the leader and doc of each."""
    pairs = settled(members.where("doc != leader").select("leader", "doc").distinct(), "near-duplicate-pairs")
    ids = pairs.select(F.col("leader").alias("doc_id")).union(pairs.select("doc")).distinct()
    # Either side grows with the corpus, so neither is ever broadcast.
    sets = docs.select("doc_id", "text").join(ids.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = settled(sets.mapInArrow(_sets, "doc long, shingles binary"), "near-duplicate-sets")
    leaders = sets.select(F.col("doc").alias("leader"), F.col("shingles").alias("leader_shingles"))
    both = pairs.join(sets, "doc").join(leaders, "leader").select("leader", "doc", "leader_shingles", "shingles")
    compared = settled(both.mapInArrow(_compared, "leader long, doc long, linked boolean"), "near-duplicate-checks")

    groups = compared.groupBy("leader").agg(F.count("*").alias("size"), F.count_if(~F.col("linked")).alias("open"))
    groups = groups.where("size > 1 AND open > 0").select("leader", F.ceil(F.col("size") / _BLOCK_DOCS).alias("blocks"))
    placed = compared.join(groups, "leader").withColumn("block", F.pmod(F.xxhash64("doc"), "blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    searching = placed.where("NOT linked").select("leader", F.col("block").alias("i"), every.alias("j"), "doc", F.lit(True).alias("searches"))
    searched = placed.select("leader", every.alias("i"), F.col("block").alias("j"), "doc", F.lit(False).alias("searches"))
    blocks = searching.union(searched).join(sets, "doc").groupBy("leader", "i", "j")
    found = blocks.applyInArrow(_block_links, "a long, b long")
    return compared.where("linked").select("leader", "doc").union(found)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    ``component_id`` is the smallest doc_id reachable over links, and ``kept`` marks the document that has it.
    NULL texts and texts without words have no shingles and are linked with nothing; so are rows whose doc_id is
    NULL, which are kept. Rows repeated under one doc_id share their result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    signed = settled(docs.mapInArrow(_sign, "doc_id long, n_shingles long, low long, high long, bands array<long>"), "signatures")
    same = ["low", "high", "n_shingles"]
    groups = signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(
        F.min("doc_id").alias("first"), F.any_value("bands").alias("bands"))
    groups = settled(groups, "distinct-sets")

    members = groups.select(F.explode("bands").alias("bucket"), F.col("first").alias("doc"))
    leaders = members.groupBy("bucket").agg(F.min("doc").alias("leader"), F.count("*").alias("size")).where("size > 1")
    found = components(_links(members.join(leaders, "bucket"), docs))

    firsts = groups.select(*same, "first").join(found.withColumnRenamed("node", "first"), "first", "left").select(
        *same, F.coalesce("component", "first").alias("component_id"))
    return signed.drop("bands").join(firsts, same, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, one of each group, with all their columns."""
    gone = near_duplicate_groups(docs).where("NOT kept").select(F.col("doc_id").alias("__gone")).distinct()
    return docs.join(gone, docs["doc_id"].cast("long") == gone["__gone"], "left_anti")
