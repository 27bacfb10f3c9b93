"""Data tests on the star schema and key checks on landed batches.

Each check returns its violations as rows; no rows means it passes. The
report form returns one row per test with a failure count, so a run can be
logged and alerted on as a table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KeyCheck:
    """A key column of a named table."""

    table_name: str
    frame: DataFrame
    column: str


@dataclass(frozen=True)
class Relationship:
    """A fact column that must point to a dimension column."""

    table_name: str
    fact: DataFrame
    column: str
    dimension: DataFrame
    dimension_column: str


def _as_text(col: str):
    return F.col(col).cast("string")


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_unique(checks: Sequence[KeyCheck]) -> DataFrame:
    """Non-NULL key values occurring in two or more rows."""
    parts = []
    for c in checks:
        counts = (
            c.frame.where(F.col(c.column).isNotNull())
            .groupBy(c.column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
        )
        parts.append(counts.select(
            F.lit(c.table_name).alias("table_name"),
            F.lit(c.column).alias("column_name"),
            _as_text(c.column).alias("key_value"),
            F.col("occurrences").cast("bigint"),
        ))
    return _union(parts)


def check_not_null(checks: Sequence[KeyCheck]) -> DataFrame:
    """Per checked key, the number of rows with a NULL key (only when some)."""
    parts = []
    for c in checks:
        nulls = c.frame.where(F.col(c.column).isNull()).agg(
            F.count(F.lit(1)).alias("null_rows")
        )
        parts.append(nulls.where(F.col("null_rows") > 0).select(
            F.lit(c.table_name).alias("table_name"),
            F.lit(c.column).alias("column_name"),
            F.col("null_rows").cast("bigint"),
        ))
    return _union(parts)


def _orphans(r: Relationship) -> DataFrame:
    """Fact keys that the dimension lacks, with their ``fact_rows``.

    Fact rows are counted per key before the join, so it sees each key once.
    """
    keys = r.dimension.select(F.col(r.dimension_column).alias(r.column)).distinct()
    counted = r.fact.where(F.col(r.column).isNotNull()).groupBy(r.column).agg(
        F.count(F.lit(1)).alias("fact_rows"))
    return counted.join(keys, r.column, "left_anti")


def check_relationships(relationships: Sequence[Relationship]) -> DataFrame:
    """Non-NULL fact keys without a matching dimension row, with their row counts."""
    parts = []
    for r in relationships:
        parts.append(_orphans(r).select(
            F.lit(r.table_name).alias("table_name"),
            F.lit(r.column).alias("column_name"),
            _as_text(r.column).alias("key_value"),
            F.col("fact_rows").cast("bigint"),
        ))
    return _union(parts)


def check_primary_key(batches: Sequence[KeyCheck], batch_col: str = "source_file") -> DataFrame:
    """NULL or repeated keys inside each batch (by default each landed file).

    One row per (table, batch, key value) occurring twice or more, or with
    a NULL key (``key_value`` NULL). Rows are counted per (batch, key) with
    map-side partial aggregation, so one large file is never held whole.
    """
    parts = []
    for c in batches:
        counts = c.frame.groupBy(batch_col, c.column).agg(
            F.count(F.lit(1)).alias("occurrences")
        )
        bad = counts.where((F.col("occurrences") > 1) | F.col(c.column).isNull())
        parts.append(bad.select(
            F.lit(c.table_name).alias("table_name"),
            F.col(batch_col).alias("source_file"),
            _as_text(c.column).alias("key_value"),
            F.col("occurrences").cast("bigint"),
        ))
    return _union(parts)


def _report_row(table: str, test: Column, column: str, failures: DataFrame) -> DataFrame:
    return failures.select(
        F.lit(table).alias("table_name"),
        test.alias("test"),
        F.lit(column).alias("column_name"),
        F.col("failures").cast("bigint"),
        (F.col("failures") == 0).alias("passed"),
    )


def quality_report(keys: Sequence[KeyCheck], relationships: Sequence[Relationship]) -> DataFrame:
    """One row per data test: ``unique`` and ``not_null`` on each key, and
    ``relationships`` on each fact key, with the failure count.

    unique counts distinct non-NULL values that repeat; not_null counts NULL
    rows; relationships counts fact rows whose key is missing from the
    dimension.
    """
    rows = []
    for c in keys:
        # Both tests of a key come from one count of its rows by value.
        counted = c.frame.groupBy(c.column).agg(F.count(F.lit(1)).alias("n"))
        missing = F.col(c.column).isNull()
        both = counted.agg(
            F.count_if(~missing & (F.col("n") > 1)).alias("unique"),
            F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("not_null"))
        tests = both.select(F.inline(F.array(*[
            F.struct(F.lit(t).alias("test"), F.col(t).cast("bigint").alias("failures"))
            for t in ("unique", "not_null")])))
        rows.append(_report_row(c.table_name, F.col("test"), c.column, tests))
    for r in relationships:
        missing = _orphans(r).agg(F.coalesce(F.sum("fact_rows"), F.lit(0)).alias("failures"))
        rows.append(_report_row(r.table_name, F.lit("relationships"), r.column, missing))
    return _union(rows)
