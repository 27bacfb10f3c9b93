"""Quality rules whose cutoff is learned under a bound on wrongly rejected documents.

A text's score says how far it exceeds its worst rule. The labelled documents
are the holdout: for every stratum (language), a cutoff of the score is
admitted only if the exact (Clopper-Pearson) upper bound of its false rejection
rate, the share of good documents it would reject, stays below the allowed
rate. The error probability is divided among all strata (Bonferroni), so the
bound holds for all of them at once with the stated confidence. A stratum whose
labels certify no cutoff is judged by the base rules only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidstar.llm import textbytes as tb
from vidstar.llm.store import settled

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_upper long"
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), range(65, 91))
_REPEAT_WORDS = 8


def _measures(texts: tb.Texts) -> dict[str, np.ndarray]:
    data, offsets, n = texts.data, texts.offsets, len(texts.offsets) - 1
    in_word = tb.WORD_BYTES[data]
    starts, ends = tb.runs(in_word, offsets)
    rows = tb.rows_of(starts, offsets)

    # Lines that hold a word, and how many of them repeat an earlier one of their text.
    line_starts, line_ends = tb.runs(data != 10, offsets)
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    line_rows = tb.rows_of(line_starts, offsets)
    keys = tb.joined(tb.SpanHashes(data).of(line_starts, line_ends), line_rows)
    _, group, sizes = np.unique(keys, return_inverse=True, return_counts=True)
    # Different long lines can be built to share this hash, so lines that look equal are told apart by another one.
    alike = np.flatnonzero(sizes[group] > 1)
    own, stops = tb.gathered(data, line_starts[alike], line_ends[alike])
    keys[alike] = tb.joined(keys[alike], tb.span_hashes(own, stops - (line_ends - line_starts)[alike], stops))
    _, first = np.unique(keys, return_index=True)
    dup_lines = np.bincount(line_rows, minlength=n) - np.bincount(line_rows[first], minlength=n)

    # Words inside windows that occur at least twice in their text.
    covered = np.zeros(len(starts) + 1, np.int64)
    windows = tb.window_hashes(tb.word_hashes(data, starts, ends, tb.SAME), _REPEAT_WORDS)
    at = np.flatnonzero(rows[: len(windows)] == rows[len(rows) - len(windows) :])
    keys = tb.joined(windows[at], rows[at])
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(at), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    np.add.at(covered, at[again], 1)
    np.add.at(covered, at[again] + _REPEAT_WORDS, -1)
    repeated = np.cumsum(covered)[: len(starts)] > 0

    return {
        "n_words": np.bincount(rows, minlength=n),
        "word_chars": tb.sums_by_row(in_word & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": tb.sums_by_row(_SYMBOLS[data], offsets),
        "n_dup_lines": dup_lines,
        "n_repeat_words": np.bincount(rows[repeated], minlength=n),
        "n_lines": np.bincount(line_rows, minlength=n),
        "n_upper": tb.sums_by_row(_UPPER[data], offsets),
    }


def measure_texts(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` and the counts of ``MEASURES`` for every whole text; NULL counts as empty.

    Words are runs of characters other than ASCII white space.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_measures(part) for part in tb.texts_of(batch.column("__text"))]
            if not parts:
                continue
            kept = [batch.column(i) for i in range(len(keep))]
            counts = [pa.array(np.concatenate([p[name] for p in parts]), pa.int64()) for name in parts[0]]
            yield pa.RecordBatch.from_arrays(kept + counts, [*keep, *parts[0]])

    source = docs.select(*(F.col(f"`{c}`") for c in keep), F.col(text).cast("string").alias("__text"))
    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return source.mapInArrow(measure, f"{fields}, {MEASURES}")


def base_failed() -> Column:
    """Too short to judge, or more than 30 % of the words in repeated passages."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def upper_bound(errors: int, trials: int, delta: float) -> float:
    """Exact upper confidence bound of a rate: the largest p with P(X <= errors) >= delta."""
    if errors >= trials:
        return 1.0
    logs = [math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1) for k in range(errors + 1)]
    low, high = errors / trials, 1.0
    for _ in range(50):
        p = (low + high) / 2
        tail = sum(math.exp(c + k * math.log(p) + (trials - k) * math.log1p(-p)) for k, c in enumerate(logs))
        low, high = (p, high) if tail > delta else (low, p)
    return high


#: Cutoffs of the score, from the most lenient to the strictest.
CUTOFFS = (16.0, 8.0, 4.0, 2.8, 2.0, 1.4, 1.0, 0.7, 0.5)


def score() -> Column:
    """How far a text exceeds its worst rule; 1 is the customary limit of that rule.

    The rules: symbols per word (0.1), share of repeated lines (0.3), of words in
    repeated passages (0.3) and of capitals (0.3), and mean word length (10).
    """
    return F.expr(
        "greatest(10 * n_symbols / greatest(n_words, 1), n_dup_lines / (0.3 * greatest(n_lines, 1)),"
        " n_repeat_words / (0.3 * greatest(n_words, 1)), n_upper / (0.3 * greatest(word_chars, 1)),"
        " word_chars / (10 * greatest(n_words, 1)))"
    )


def certified(good: int, bad: int, rejected: list[tuple[int, int]], risk: float, delta: float) -> float | None:
    """The cutoff that best parts bad from good documents, of those whose false rejections are bounded by ``risk``.

    ``rejected`` has the good and bad documents beyond each of ``CUTOFFS``. Cutoffs are tested from the most
    lenient on and the first failure ends the sequence, so the tests share one error probability. None: no
    cutoff can be certified.
    """
    best, gain = None, -1.0
    for cutoff, (wrong, right) in zip(CUTOFFS, rejected, strict=True):
        if not good or upper_bound(wrong, good, delta) > risk:
            break
        if (now := right / max(bad, 1) - wrong / good) > gain:
            best, gain = cutoff, now
    return best


def learn_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = 0.02, confidence: float = 0.95) -> DataFrame:
    """Cutoffs that reject at most ``risk`` of the good documents of each stratum, with ``confidence`` for all at once.

    ``measured`` has doc_id, stratum and the measures; ``labels`` has doc_id and quality (1: good, 0: bad; NULL is
    skipped, and an id labelled both ways counts as bad). The result has ``of_stratum`` and ``cutoff`` of the strata
    with a certified cutoff; documents without a stratum are one of their own.
    """
    marks = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("good"))
    rejected = [F.array(*(F.count_if(kind & (F.col("score") > cutoff)) for cutoff in (-1.0, *CUTOFFS)))  # first, all of them
                for kind in (F.col("good") == 1, F.col("good") != 1)]
    held = measured.where(~base_failed()).select("doc_id", "stratum", score().alias("score")).join(marks, "doc_id")
    counts = settled(held.groupBy("stratum").agg(rejected[0].alias("good"), rejected[1].alias("bad")), "quality-counts")
    delta = (1 - confidence) / max(counts.count(), 1)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [certified(good[0], bad[0], list(zip(good[1:], bad[1:], strict=True)), risk, delta)
                     for good, bad in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], ["of_stratum", "cutoff"])

    return settled(counts.mapInArrow(choose, "of_stratum string, cutoff double").where("cutoff IS NOT NULL"), "quality-cutoffs")


def _with_cutoff(measured: DataFrame, cutoffs: DataFrame, stratum: Column) -> DataFrame:
    """``measured`` with the cutoff of each document's stratum; without a certified one it is infinite."""
    found = measured.join(cutoffs, stratum.eqNullSafe(F.col("of_stratum")), "left")
    return found.withColumn("cutoff", F.coalesce("cutoff", F.lit(math.inf))).drop("of_stratum")


def judge_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """doc_id, the measures, base_failed and kept for every document.

    NULL and empty texts have no words and fail the base rules. Repeated rows are judged alike.
    """
    texts = docs.select("doc_id", F.col(stratum).cast("string").alias("stratum"), "text")
    measured = settled(measure_texts(texts, ["doc_id", "stratum"]), "quality-measures")
    cutoffs = learn_cutoffs(measured, labels)
    return _with_cutoff(measured, cutoffs, F.col("stratum")).withColumn("base_failed", base_failed()).withColumn(
        "kept", ~base_failed() & (score() <= F.col("cutoff"))
    ).drop("cutoff")


def keep_good_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The documents that pass the base rules and the learned cutoffs, with all their columns.

    Texts are measured twice, once for the cutoffs and once as they pass, so that none has to be shuffled.
    """
    texts = docs.select("doc_id", F.col(stratum).cast("string").alias("stratum"), "text")
    cutoffs = learn_cutoffs(settled(measure_texts(texts, ["doc_id", "stratum"]), "quality-measures"), labels)
    names = {c: f"__{i}" for i, c in enumerate(docs.columns)}  # apart from the names of the measures
    measured = measure_texts(docs.toDF(*names.values()), list(names.values()), names["text"])
    kept = _with_cutoff(measured.where(~base_failed()), cutoffs, F.col(names[stratum]).cast("string")).where(score() <= F.col("cutoff"))
    return kept.select(*(F.col(name).alias(c) for c, name in names.items()))
