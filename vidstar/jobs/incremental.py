"""The incremental load job: new landed files into a staging table.

One run: read the file mark of the table, keep landed files modified
strictly after it, stage them, merge them into the staging table by the
entity's strategy, write the table, and only then save as the new mark the
greatest file time that was read. A crash before the mark is saved makes
the next run load the same files again, which every strategy absorbs:
upsert, snapshot and type-2 merges are idempotent and appends replace their
files' partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidstar.jobs.staging_tables import (
    KEY_BUCKET,
    LOAD_ORDER,
    LOAD_ORDER_TYPES,
    appended_elsewhere,
    finish_replacement,
    key_bucket,
    load_order,
    ordered_schema,
    read_buckets,
    read_parquet,
    read_staging,
    replace_partitions,
    scd2_schema,
    table_buckets,
    write_append,
)
from vidstar.operators.loads import (
    load_scd2,
    load_snapshot,
    load_upsert,
    reject_if_repeated,
)
from vidstar.operators.staging import dated, stage
from vidstar.schemas import STRATEGIES, Entity
from vidstar.sources.landing import whole_units
from vidstar.sources.marks import MarkStore


class UnknownStrategy(ValueError):
    """The requested load strategy does not exist; nothing was loaded."""


@dataclass
class LoadResult:
    """What one incremental run did."""

    table: DataFrame
    files_loaded: int
    old_mark: object
    new_mark: object
    # Export days replaced in a snapshot table (None for other strategies).
    days: list[str] | None = None
    # Rows a type-2 load left out because they are older than the active
    # version (None for other strategies).
    skipped: DataFrame | None = None


def new_rows(landed: DataFrame, mark) -> DataFrame:
    """Landed rows of files modified strictly after the mark (all when none)."""
    if mark is None:
        return landed
    return landed.where(F.col("file_modified") > F.lit(mark).cast("timestamp"))


def stage_landed(rows: DataFrame, entity: Entity) -> DataFrame:
    """Landed rows in staging form, with ``source_file`` and their load order."""
    told = [c for c in LOAD_ORDER_TYPES if c in rows.columns]
    staged = stage(rows, entity, keep=["source_file", *told])
    return staged.select(*entity.columns, "export_date", "row_hash", "source_file", load_order(told))


def _last_first(entity: Entity) -> list[Column]:
    """The row that replaces all others first: newest export day, then load order, then tie breaks."""
    ties = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_last()
            for c, descending in entity.tie_break]
    return [F.col("export_date").desc_nulls_last(), F.col(LOAD_ORDER).desc_nulls_last(), *ties]


def merge_snapshot_days(spark: SparkSession, batch: DataFrame, entity: Entity, path: str) -> list[str]:
    """Merge a staged batch into a snapshot table, touching only its days.

    The batch's export days (a list bounded by the calendar, not by the
    data) filter the target on its partition column, so other days are
    neither read nor written.
    """
    finish_replacement(spark, path, "export_date")
    days = sorted(r[0] for r in batch.select("export_date").distinct().collect())
    if not days:
        return days
    schema = ordered_schema(entity)
    touched = read_parquet(spark, path, schema).where(F.col("export_date").isin(days))
    merged = load_snapshot(touched.select(*schema.names), batch.select(*schema.names), entity.keys,
                           _last_first(entity), batch_wins=False)
    replace_partitions(spark, merged, path, "export_date", touched)
    return days


def merge_buckets(spark: SparkSession, batch: DataFrame, entity: Entity, path: str,
                  strategy: str = "upsert",
                  tracked: tuple[str, ...] | None = None) -> DataFrame | None:
    """Merge a staged batch into a key-bucketed table, touching only its buckets.

    Used for upsert and type-2 tables. Only the buckets that the batch's keys
    fall into are read (a partition filter), merged and written back. Returns
    the rows that a type-2 load skipped, None for an upsert.
    """
    finish_replacement(spark, path, KEY_BUCKET)
    buckets = table_buckets(spark, path, batch)
    keyed = batch.withColumn(KEY_BUCKET, key_bucket(entity.keys, buckets))
    touched = [r[0] for r in keyed.select(KEY_BUCKET).distinct().collect()]
    skipped = None
    if strategy == "scd2":
        tracked = tracked or tuple(c for c in entity.columns if c not in entity.keys)
        target = read_buckets(spark, path, entity, touched, scd2_schema(entity, tracked))
        merged, late = load_scd2(target.drop(KEY_BUCKET), batch, entity.keys, tracked,
                                 F.to_date(F.col("export_date"), "yyyyMMdd"), [LOAD_ORDER])
        # Written before the table changes, as it is computed from the old versions.
        report = f"{path.rstrip('/')}_skipped"
        late.write.mode("overwrite").parquet(report)
        skipped = spark.read.schema(late.schema).parquet(report)
    else:
        schema = ordered_schema(entity)
        target = read_buckets(spark, path, entity, touched, schema)
        merged = load_upsert(target.select(*schema.names), batch.select(*schema.names), entity.keys,
                             _last_first(entity), batch_wins=False)
    if touched:
        replace_partitions(spark, merged.withColumn(KEY_BUCKET, key_bucket(entity.keys, buckets)),
                           path, KEY_BUCKET, target)
    return skipped


def incremental_load(spark: SparkSession, landed: DataFrame, entity: Entity, staging_path: str,
                     marks: MarkStore, strategy: str | None = None,
                     tracked: tuple[str, ...] | None = None,
                     check_keys: bool = False) -> LoadResult:
    """Load landed files newer than the table's file mark, then advance the mark.

    ``landed`` is the landing area as rows with ``source_file`` and
    ``file_modified``, optionally also ``export_date``, and for crawled rows
    ``fetched_at``, ``page_id`` and ``item_pos``: of several rows with one
    key the last by these wins. Rows of undated files are not loaded. An
    unknown strategy is rejected before anything is read, and the mark does
    not move.

    With ``check_keys`` the batch is rejected as a whole
    (:class:`~vidstar.operators.loads.BatchRejected`, mark and table
    unchanged) when a key is NULL or repeats within a landed file. An append
    table takes each key once: there, keys that repeat anywhere in the batch
    or that the table already has reject the batch as well.
    """
    strategy = strategy or entity.strategy
    if strategy not in STRATEGIES:
        raise UnknownStrategy(f"unknown load strategy {strategy!r}; use one of {STRATEGIES}")
    old_mark = marks.get(entity.name, "file")
    fresh = new_rows(landed, old_mark)
    # An append table replaces whole landing locations, so a new part file brings its neighbours along.
    loaded = whole_units(landed, fresh) if strategy == "append" else fresh
    batch = stage_landed(dated(loaded), entity)
    if check_keys:
        if strategy == "append":
            kept = appended_elsewhere(spark, staging_path, entity, batch)
            reject_if_repeated(kept, batch, entity.keys)
        else:
            reject_if_repeated(batch.limit(0), batch, [*entity.keys, "source_file"])

    days = skipped = None
    if strategy == "append":
        write_append(batch.drop(LOAD_ORDER), staging_path)
    elif strategy == "snapshot":
        days = merge_snapshot_days(spark, batch, entity, staging_path)
    else:
        skipped = merge_buckets(spark, batch, entity, staging_path, strategy, tracked)

    # The mark is the greatest file time read, saved only after the write.
    stats = fresh.agg(
        F.max("file_modified").alias("m"),
        F.count_distinct("source_file").alias("files"),
    ).collect()[0]
    new_mark = stats["m"] if stats["m"] is not None else old_mark
    if new_mark is not None and new_mark != old_mark:
        marks.save(entity.name, "file", new_mark)
    table = read_staging(spark, staging_path, entity, strategy, tracked)
    return LoadResult(table, stats["files"], old_mark, new_mark, days, skipped)
