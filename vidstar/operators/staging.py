"""From landed rows to the staging form.

Landed rows are entity columns plus ``source_file`` and ``file_modified``.
Staging keeps every entity value as text, adds the file's export date and a
row hash, and reduces a key to its last row according to the entity's load
strategy.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidstar.functions import export_date_from_path, row_hash
from vidstar.schemas import ENTITIES, Entity


def with_export_date(landed: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Add ``export_date`` (``yyyyMMdd`` text) taken from the landing path."""
    return landed.withColumn("export_date", export_date_from_path(path_col))


def dated(landed: DataFrame) -> DataFrame:
    """Rows of dated landing files, with their ``export_date``.

    Rows of undated files (such as a backfill without a date in its name)
    are not loaded by date-keyed strategies.
    """
    if "export_date" not in landed.columns:
        landed = with_export_date(landed)
    return landed.where(F.col("export_date").isNotNull())


def order_columns(entity: Entity | None = None, crawled: bool = False) -> list[Column]:
    """Load order, last first: export date, file time, then tie breaks.

    With ``crawled`` the rows carry ``fetched_at``, the crawl time of each
    row. It ranks before the file time, as the part files of one crawl are
    written in any order; rows without it come before all crawled ones.
    """
    order = [F.col("export_date").desc_nulls_last()]
    if crawled:
        order.append(F.col("fetched_at").desc_nulls_last())
    order.append(F.col("file_modified").desc_nulls_last())
    for name, descending in (entity.tie_break if entity else ()):
        order.append(F.col(name).desc_nulls_last() if descending else F.col(name).asc_nulls_last())
    return order


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order`` (so pass it last-first).

    Written as ``row_number() = 1``: Spark adds a partial group limit before
    the shuffle, so each task sends at most one row per key and a key with
    a large share of the rows is reduced before it is exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def stage(rows: DataFrame, entity: Entity, export_date: Column | None = None,
          keep: Sequence[str] = ()) -> DataFrame:
    """Conform rows to staging: entity columns as text, export date, row hash.

    ``export_date`` defaults to the date in ``source_file``; pass a literal to
    load a file whose path carries no date. ``keep`` names extra columns
    (such as ``file_modified``) carried after the hash for ordering.
    """
    if export_date is None:
        export_date = (
            F.col("export_date") if "export_date" in rows.columns
            else export_date_from_path("source_file")
        )
    cols = [F.col(c).cast("string").alias(c) for c in entity.columns]
    cols.append(export_date.cast("string").alias("export_date"))
    cols += [F.col(c) for c in keep]
    staged = rows.select(*cols)
    hashed = staged.withColumn("row_hash", row_hash(*entity.columns, "export_date"))
    return hashed.select(*entity.columns, "export_date", "row_hash", *keep)


def _with_file_time(df: DataFrame) -> DataFrame:
    if "file_modified" in df.columns:
        return df
    return df.withColumn("file_modified", F.lit(None).cast("timestamp"))


def staged_snapshot(landed: DataFrame, entity: Entity) -> DataFrame:
    """Snapshot staging of dated files: one row per key and export date.

    For a repeated key the row of the latest file wins. Keeps landing
    columns so callers can still order or filter by them. A staging table
    (already one row per key and date) passes through unchanged.
    """
    rows = _with_file_time(dated(landed))
    order = order_columns(entity, "fetched_at" in rows.columns)
    return latest_per_key(rows, [*entity.keys, "export_date"], order)


def staged_upsert(landed: DataFrame, entity: Entity) -> DataFrame:
    """Upsert staging of dated files: the last row per key over all files."""
    rows = _with_file_time(dated(landed))
    return latest_per_key(rows, entity.keys, order_columns(entity, "fetched_at" in rows.columns))


def staged_digest(tables: dict[str, DataFrame]) -> DataFrame:
    """One row for each row of several staging tables: its table, id, export day and hash.

    ``tables`` is keyed by entity name; the id is the entity's first column.
    Two runs left the same staging behind when their digests are equal.
    """
    parts = [
        table.select(F.lit(name).alias("table_name"), F.col(ENTITIES[name].columns[0]).alias("key_value"),
                     "export_date", "row_hash")
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
