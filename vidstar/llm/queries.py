"""The text operators applied to the tables of a data folder.

Each function takes (spark, data_dir) and reads ``<data_dir>/<table>.parquet``.
Tokenizer files are looked up in the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidstar.llm import (
    byte_bpe,
    decontamination,
    licence_scan,
    line_dedup,
    near_duplicates,
    page_text,
    personal_data,
    quality_rules,
    repeated_spans,
    source_divergence,
    token_counts,
    whitening,
)

CONTEXT_TOKENS = 1024


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    counts = token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    judged = quality_rules.judge_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "n_lines", "n_upper", quality_rules.score().alias("score"))


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    decoded = byte_bpe.decode(byte_bpe.encode(table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document and which document of each group stays."""
    return near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents"))


def document_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document when 200-byte strings that occur more than once are removed."""
    cut = repeated_spans.remove_repeated_spans(table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line, and the numbers of those lines."""
    cleaned = line_dedup.clean_documents(table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", F.coalesce(F.size("__removed"), F.lit(0)).alias("n_removed"), F.col("__removed").alias("removed_lines"), "text")


def document_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of benchmark items in documents, with the edits between item and passage."""
    return decontamination.benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    return page_text.extract_pages(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licence_scan.scan_licences(table(spark, data_dir, "documents"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding vector in up to eight uncorrelated components of variance one."""
    return whitening.whiten(table(spark, data_dir, "embeddings"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: how many finds of each strict kind, and where all finds stand."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(number, personal_data.STRICT), F.sha2(written("strict"), 256).alias("base_sha256"),
        written(F.concat("strict", "learned")).alias("spans"))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the document sources of each language differ, and the words that set each one apart."""
    return source_divergence.audit(table(spark, data_dir, "documents"))
