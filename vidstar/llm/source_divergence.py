"""How the sources of each language differ in their words.

Every source of a language is compared with every other one over all words of
that language. The comparisons form a cube: (sources, sources, words). It is
cut into cells, each with a block of sources on either side and a block of
words; a cell gets the counts of its blocks, computes its part of every
divergence, and the parts are added up along the words. So neither a language
with many words nor one with many sources ends up in one task.

All arithmetic is exact: frequencies are integers in steps of a billionth.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidstar.llm.store import settled

MIN_DOCUMENTS = 3
STEPS = 1_000_000_000
TOP_TERMS = 200
#: Sides of a cell of the cube: sources on each side, and about so many words.
CELL_SOURCES, CELL_TERMS = 32, 16_384

#: Distinct words that a task holds before it passes their counts on.
HELD_TERMS = 200_000
PART_BYTES = 1 << 20

#: Lower-cases A-Z; every other ASCII character that isn't a letter becomes a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def _words(text: bytes) -> Iterator[list[bytes]]:
    """Words of a text, part by part, so that a long one isn't split all at once."""
    text, start = text.translate(_LETTERS), 0
    while start < len(text):
        end = text.find(b" ", start + PART_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each word by language and source; a row without a word for each of these groups."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, documents) in counts.items():
            size = len(times)
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * (size + 1)), pa.array([source] * (size + 1)),
                pa.array([None, *times], pa.binary()).cast(pa.string()),
                pa.array([0, *times.values()], pa.int64()),
                pa.array([0, *map(documents.__getitem__, times)], pa.int64()),
            ], ["lang", "source", "term", "times", "documents"])
        counts.clear()

    for batch in batches:
        for text, lang, source in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            times, documents = counts.setdefault((lang, source), (Counter(), Counter()))
            seen = set()
            for words in _words(text.as_buffer().to_pybytes() if len(text.as_buffer() or b"") else b""):
                times.update(words)
                seen.update(words)
            documents.update(seen)
        if sum(len(times) for times, _ in counts.values()) > HELD_TERMS:
            yield from flush()
    yield from flush()


def term_counts(df: DataFrame) -> DataFrame:
    """``times`` and ``documents`` of every ``term`` by ``lang`` and ``source``, plus a row with NULL as term for each group."""
    texts = df.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counted = texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        _count, "lang string, source string, term string, times long, documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("documents").alias("documents"))


def _frequency(times: str, total: str) -> Column:
    """Smoothed share of a word in all words, in billionths plus one; decimals keep it exact for any count."""
    return F.expr(f"1 + CAST(({STEPS} * CAST({times} + 1 AS DECIMAL(19, 0))) DIV CAST({total} AS DECIMAL(19, 0)) AS LONG)")


def _distance(own: str, other: str) -> Column:
    return F.expr(f"(({own} - {other}) * ({own} - {other})) DIV {other}")


def _cell(cell: pd.DataFrame) -> pd.DataFrame:
    """Parts of the divergences between the sources of one cell, and how many words it has seen.

    Rows without a word give the frequency that the source's missing words have.
    """
    missing = cell[cell.term_no.isna()].drop_duplicates("number").sort_values("number")
    numbers, blocks = missing.number.to_numpy(), missing.block.to_numpy()
    present = cell[cell.term_no.notna()]
    _, at = np.unique(present.term_no.to_numpy(np.int64), return_inverse=True)
    terms = int(at.max()) + 1 if len(at) else 0
    shares = np.repeat(missing.share.to_numpy()[:, None], terms, axis=1)
    shares[np.searchsorted(numbers, present.number.to_numpy()), at] = present.share.to_numpy()
    one, two = cell.one.iloc[0], cell.two.iloc[0]
    left, right = np.flatnonzero(blocks == one), np.flatnonzero(blocks == two)
    found = []
    for i in left:
        for j in right:
            if i != j:
                apart = (shares[i] - shares[j]) ** 2
                found.append((numbers[i], numbers[j], (apart // shares[j]).sum(), terms))
                if one != two:
                    found.append((numbers[j], numbers[i], (apart // shares[i]).sum(), terms))
    out = pd.DataFrame(found, columns=["number", "other", "part", "terms"]).astype("int64")
    return out.assign(lang=cell.lang.iloc[0])


def _pairs(shares: DataFrame, groups: DataFrame, term_blocks: int) -> DataFrame:
    """Divergence of every source from every other source of its language."""
    blocks = groups.groupBy("lang").agg(F.max("block").alias("last"))
    missing = groups.select(
        "lang", "number", "block", F.lit(None).cast("long").alias("term_no"), F.col("missing").alias("share"),
        F.explode(F.sequence(F.lit(0), F.lit(term_blocks - 1))).alias("terms"))
    present = shares.select("lang", "number", "block", "term_no", "share", F.expr(f"CAST(pmod(xxhash64(term_no), {term_blocks}) AS INT)").alias("terms"))
    sliced = present.unionByName(missing).join(blocks, "lang")
    # A slice goes to every cell that has its block of sources on one side.
    cells = sliced.withColumn("beside", F.explode(F.sequence(F.lit(0), F.col("last")))).select(
        "lang", F.least("block", "beside").alias("one"), F.greatest("block", "beside").alias("two"), "terms", "number", "block", "term_no", "share")
    parts = cells.groupBy("lang", "one", "two", "terms").applyInPandas(_cell, "number long, other long, part long, terms long, lang string")
    sums = parts.groupBy("lang", "number", "other").agg(F.sum("part").alias("part"), F.sum("terms").alias("seen"))
    own = groups.select("lang", "number", "source", "missing", "kept")
    others = groups.select("lang", F.col("number").alias("other"), F.col("source").alias("item"), F.col("missing").alias("other_missing"))
    # Words that neither side of a cell uses all differ by the same amount.
    value = F.col("part") + (F.col("kept") - F.col("seen")) * _distance("missing", "other_missing")
    return sums.join(own, ["lang", "number"]).join(others, ["lang", "other"]).select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value"))


def audit(df: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """Divergences between the sources of each language, and the words that set a source apart.

    ``df`` has ``text``, ``lang`` and ``source``; NULL counts as ``''`` in each.
    Words are runs of letters and non-ASCII characters, with A-Z lower-cased. A
    language keeps the words that stand in at least three of its documents.

    Rows with ``part = 'pair'``: ``item`` is another source of the language and
    ``value`` the divergence from it, over all kept words. Rows with ``part =
    'term'``: ``item`` is a word more frequent in the source than in the
    language, ``value`` its share of the divergence, down to rank ``top_terms``.
    ``rank`` counts from 1 by falling value, equal values by item.

    Repeated rows count as documents of their own. A language without kept
    words has pairs of value 0; a language with one source has no pairs; an
    empty table gives an empty result. Other columns are ignored.
    """
    counts = settled(term_counts(df), "term-counts")
    terms = counts.where("term IS NOT NULL").groupBy("lang", "term").agg(
        F.sum("times").alias("lang_times"), F.sum("documents").alias("documents")).where(F.col("documents") >= MIN_DOCUMENTS)
    terms = settled(terms.select("lang", "term", "lang_times", F.monotonically_increasing_id().alias("term_no")), "kept-terms")
    used = settled(counts.join(terms, ["lang", "term"]).select("lang", "source", "term", "term_no", "times", "lang_times"), "used-terms")

    totals = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_times").alias("lang_total"))
    sizes = used.groupBy("lang", "source").agg(F.sum("times").alias("total"))
    groups = counts.where("term IS NULL").select("lang", "source").join(sizes, ["lang", "source"], "left").join(totals, "lang", "left")
    groups = groups.na.fill(0, ["total", "kept", "lang_total"]).select(
        "lang", "source", "kept", (F.col("total") + F.col("kept")).alias("total"), (F.col("lang_total") + F.col("kept")).alias("lang_total"),
        (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).cast("long").alias("number"))
    groups = settled(groups.select(
        "*", F.expr(f"CAST(number DIV {CELL_SOURCES} AS INT)").alias("block"),
        F.when(F.col("total") > 0, _frequency("0", "greatest(total, 1)")).otherwise(1).alias("missing")), "groups")

    most = groups.agg(F.max("kept")).first()[0] or 0
    shares = used.join(groups, ["lang", "source"]).withColumn("share", _frequency("times", "total"))
    pairs = _pairs(shares, groups, most // CELL_TERMS + 1)
    apart = shares.withColumn("usual", _frequency("lang_times", "lang_total")).where("share > usual").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance("share", "usual").alias("value"))
    by_value = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), F.asc("item"))
    top = apart.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(by_value)).unionByName(top)
