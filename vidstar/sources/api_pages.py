"""Saved API response pages as a Spark source.

The crawler saves each response page as one JSON document in a ``body``
column. Bodies are parsed once into Spark's VARIANT type; good pages are
exploded into one row per item, and bad pages (unparsable text, API error
documents, documents without an ``items`` array) are reported instead of
failing the read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidstar.schemas import API_PAGES_SCHEMA

PAGE_COLUMNS = ("page_id", "resource", "request_key", "page_no")


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Scan saved pages (Parquet with the crawler's page schema)."""
    return spark.read.schema(API_PAGES_SCHEMA).parquet(path)


def read_json_pages(spark: SparkSession, path: str) -> DataFrame:
    """Saved pages kept as JSON-lines files: one page document per line.

    Each line becomes a page whose ``body`` is the line's text, with
    ``page_id`` made from the file and line position, so the same parsing
    and quarantine rules apply as for the Parquet form.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("body"),
        F.col("_metadata.file_path").alias("request_key"),
    )
    return lines.select(
        F.monotonically_increasing_id().alias("page_id"),
        F.lit(None).cast("string").alias("resource"),
        "request_key",
        F.lit(0).alias("page_no"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        "body",
    )


REPEATED_MEMBERS = "spark.sql.variant.allowDuplicateKeys"


def _parsed(pages: DataFrame, text: Column, name: str) -> DataFrame:
    """Add ``text`` parsed as JSON; of a repeated member name the last one counts.

    An exploded array of one element keeps the optimizer from copying the
    parse into every expression that uses it. The setting for repeated
    names is fixed when the column is added, so the session keeps its own.
    """
    conf = pages.sparkSession.conf
    before = conf.get(REPEATED_MEMBERS)
    conf.set(REPEATED_MEMBERS, "true")
    try:
        return pages.select("*", F.explode(F.array(F.try_parse_json(text))).alias(name))
    finally:
        conf.set(REPEATED_MEMBERS, before)


def with_document(pages: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body) and ``reason`` (NULL for a good page).

    Reasons are checked in order: ``unparsable`` (not one JSON object),
    ``error`` (an ``error`` member), ``no_items`` (no ``items`` array).
    """
    # The parser stops after the first value. As an array's first element,
    # followed by a hash of the body, a body with anything behind its object fails.
    end = F.xxhash64("body")
    parsed = _parsed(pages, F.concat(F.lit("["), "body", F.lit(","), end.cast("string"), F.lit("]")), "_whole")
    whole = (F.try_variant_get("_whole", "$[1]", "bigint") == end) & F.col("body").rlike(r"^[ \t\r\n]*\{")
    doc = F.when(whole, F.try_variant_get("_whole", "$[0]", "variant"))
    parsed = parsed.select(*pages.columns, F.explode(F.array(doc)).alias("doc"))
    reason = (
        F.when(F.col("doc").isNull(), F.lit("unparsable"))
        .when(F.try_variant_get("doc", "$.error", "variant").isNotNull(), F.lit("error"))
        .when(
            F.try_variant_get("doc", "$.items", "array<variant>").isNull(),
            F.lit("no_items"),
        )
    )
    return parsed.withColumn("reason", reason)


def quarantine_failed_pages(pages: DataFrame) -> DataFrame:
    """Pages that are skipped, with why; every other page is good."""
    checked = with_document(pages)
    is_error = F.col("reason") == "error"
    return checked.where(F.col("reason").isNotNull()).select(
        "page_id",
        "resource",
        "request_key",
        "reason",
        F.when(is_error, F.try_variant_get("doc", "$.error.code", "int")).alias("error_code"),
        F.when(is_error, F.try_variant_get("doc", "$.error.message", "string")).alias(
            "error_message"
        ),
    )


def page_items(pages: DataFrame, resource: str | None = None) -> DataFrame:
    """One row per item of every good page, with the item as a VARIANT.

    Columns: the page columns, ``fetched_at``, ``next_page_token``,
    ``item_pos`` (0-based) and ``item``. A page saved twice gives its items
    twice; an empty ``items`` array gives no rows.
    """
    if resource is not None:
        pages = pages.where(F.col("resource") == resource)
    good = with_document(pages).where(F.col("reason").isNull())
    return good.select(
        *PAGE_COLUMNS,
        "fetched_at",
        F.try_variant_get("doc", "$.nextPageToken", "string").alias("next_page_token"),
        F.posexplode(F.try_variant_get("doc", "$.items", "array<variant>")).alias(
            "item_pos", "item"
        ),
    )


def read_api_pages(pages: DataFrame) -> DataFrame:
    """Items of every good page in page order, with kind and string id."""
    items = page_items(pages)
    item_id = F.variant_get("item", "$.id", "variant")
    return items.select(
        *PAGE_COLUMNS,
        F.col("item_pos").cast("int").alias("item_pos"),
        F.try_variant_get("item", "$.kind", "string").alias("item_kind"),
        F.when(
            F.schema_of_variant(item_id) == "STRING",
            F.try_variant_get("item", "$.id", "string"),
        ).alias("item_id"),
        "next_page_token",
    )
