"""Landed files as restartable file streams.

A file stream remembers in its checkpoint which files it has committed, so
a restart neither repeats nor skips a file; each micro-batch is merged with
an idempotent step, so a batch replayed after a crash (written but not yet
committed) changes nothing. ``trigger(availableNow=True)`` makes a run end
once no file is left, which suits a scheduled job.

Part files that were written together are one landed file, even when they
arrive in different micro-batches. Where a step needs a landed file as a
whole, the stream only tells which ones have news; their rows are read
again from the landing area.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidstar.functions import parse_utc_timestamp
from vidstar.jobs.incremental import merge_buckets, merge_snapshot_days, stage_landed
from vidstar.jobs.staging_tables import LOAD_ORDER, read_parquet, write_append
from vidstar.operators.incremental import UPDATED_AT
from vidstar.schemas import LANDING_COLUMNS, Entity
from vidstar.sources.landing import landing_export_date, load_unit
from vidstar.sources.marks import MarkStore


def _with_source(files: DataFrame) -> DataFrame:
    """Landed rows with where and when they landed.

    Files may carry ``source_file`` and ``file_modified`` of the file they
    were landed as; without them, the scan's own path and time are used.
    """
    path = F.col("_metadata.file_path")
    return files.select(
        *[c for c in files.columns if c not in LANDING_COLUMNS],
        F.coalesce("source_file", path).alias("source_file"),
        F.coalesce("file_modified", "_metadata.file_modification_time").alias("file_modified"),
        load_unit(path).alias("_unit"),
    )


def _reader(reader, schema: T.StructType):
    return (reader.schema(schema).option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet"))


def _run(spark: SparkSession, landing_dir: str, schema: T.StructType, checkpoint: str,
         files_per_batch: int | None, step: Callable[[DataFrame, int], None]) -> None:
    """Hand every new landed file to ``step``, batch by batch, until none is left."""
    reader = _reader(spark.readStream, schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        _with_source(reader.parquet(landing_dir)).writeStream.foreachBatch(step)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _units(batch: DataFrame) -> list[str]:
    """The landing locations with new files (at most one for each new file)."""
    return [r[0] for r in batch.select("_unit").distinct().collect()]


def _whole(spark: SparkSession, landing_dir: str, schema: T.StructType, units: Iterable[str]) -> DataFrame:
    """All rows that the given landing locations hold now."""
    files = _reader(spark.read, schema).parquet(landing_dir)
    return _with_source(files.where(load_unit(F.col("_metadata.file_path")).isin(list(units))))


def _merge(spark: SparkSession, landed: DataFrame, entity: Entity, staging_path: str,
           whole: Callable[[list[str]], DataFrame]) -> None:
    """Merge landed rows into the entity's staging table by its strategy."""
    if entity.strategy == "append":
        units = _units(landed)
        if not units:
            return
        landed = whole(units)
    rows = landed.withColumn("export_date", landing_export_date(F.col("source_file")))
    staged = stage_landed(rows.where(F.col("export_date").isNotNull()), entity)
    if entity.strategy == "append":
        write_append(staged.drop(LOAD_ORDER), staging_path)
    elif entity.strategy == "snapshot":
        merge_snapshot_days(spark, staged, entity, staging_path)
    else:
        merge_buckets(spark, staged, entity, staging_path, entity.strategy)


def stream_landing_to_staging(spark: SparkSession, landing_dir: str, entity: Entity,
                              staging_path: str, checkpoint: str,
                              files_per_batch: int | None = None) -> None:
    """Load every landed file of ``landing_dir`` into staging, as a stream.

    Works for every load strategy; the result is the same for any
    ``files_per_batch`` and any restart. Runs until no file is left.
    """
    schema = entity.landed_schema()
    _run(spark, landing_dir, schema, checkpoint, files_per_batch,
         lambda batch, _epoch: _merge(spark, batch, entity, staging_path,
                                      lambda units: _whole(spark, landing_dir, schema, units)))


def stream_lake_to_staging(spark: SparkSession, landing_dir: str, entities: Iterable[Entity],
                           staging_path: Callable[[str], str], checkpoint: str,
                           files_per_batch: int | None = None) -> None:
    """Keep the staging tables of several entities up to date from one stream.

    ``landing_dir`` has a folder for each entity, ``staging_path`` gives the
    table of an entity's name. The stream reads the columns of all entities
    (a file leaves those of others NULL) and deals its batches to the tables
    by folder, each with its own load strategy. All of them share one
    checkpoint, so progress is the same for every table.
    """
    entities = list(entities)
    fields = {f.name: f for e in entities for f in e.landed_schema()}
    schema = T.StructType([fields[c] for c in sorted(fields, key=lambda c: c in LANDING_COLUMNS)])
    folder = F.regexp_extract("_unit", rf"^.*/({'|'.join(e.name for e in entities)})(/|$)", 1)

    def step(batch: DataFrame, _epoch: int) -> None:
        arrived = {r[0] for r in batch.select(folder).distinct().collect()}
        for entity in entities:
            if entity.name in arrived:
                own = batch.where(folder == entity.name).select(*entity.columns, *LANDING_COLUMNS, "_unit")
                _merge(spark, own, entity, staging_path(entity.name),
                       lambda units, e=entity: _whole(spark, f"{landing_dir}/{e.name}", e.landed_schema(), units))

    _run(spark, landing_dir, schema, checkpoint, files_per_batch, step)


def running_marks(files: DataFrame) -> DataFrame:
    """``mark`` of every landed file: the newest update time in all files that landed before it.

    ``files`` has one row for each landed file (``unit``, ``landed``,
    ``newest``), so the window over all of them stays small.
    """
    earlier = Window.orderBy("landed", "unit").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("unit", F.max("newest").over(earlier).alias("mark"))


def after_running_mark(time_text: str) -> Column:
    """Whether a row with a ``mark`` is newer than it, or has none to pass."""
    return F.col("mark").isNull() | F.coalesce(parse_utc_timestamp(time_text) > F.col("mark"), F.lit(False))


def stream_comment_increments(spark: SparkSession, landing_dir: str, entity: Entity,
                              output_path: str, report_path: str, marks: MarkStore,
                              checkpoint: str, mark_name: str = "video_comments_stream",
                              files_per_batch: int = 1000) -> None:
    """Append comments (or replies) from a file stream, dropping rows at or before the mark.

    The mark of a landed file is the greatest update time over all rows of
    files that landed before it; rows of one file are not compared with each
    other. The stream keeps a ledger with one row for each landed file, saved
    after each appended batch (see :class:`FileLedger`). When a file arrives
    out of order, or a further part of one, the files whose mark it changes
    are filtered again. So the result depends neither on ``files_per_batch``
    nor on the order of arrival.

    Kept rows are written into their file's partition of ``output_path`` (so
    a replayed batch replaces, never adds), and the number of late rows per
    file to ``report_path``. Use one ``mark_name`` per stream checkpoint.
    """
    schema, time_col = entity.landed_schema(), UPDATED_AT[entity.name]
    ledger = FileLedger(spark, f"{marks.path}_streams/{mark_name}")

    def append(batch: DataFrame, epoch: int) -> None:
        units = _units(batch)
        if not units:
            return
        known = ledger.files(before=epoch)
        rows = _whole(spark, landing_dir, schema, units)
        ledger.save(epoch, rows.groupBy(F.col("_unit").alias("unit")).agg(
            F.max("file_modified").alias("landed"), F.max(parse_utc_timestamp(time_col)).alias("newest")))
        now, before = running_marks(ledger.files(before=epoch + 1)), running_marks(known)
        changed = now.join(before.withColumnRenamed("mark", "old"), "unit").where(~F.col("mark").eqNullSafe(F.col("old")))
        again = {r.unit for r in changed.select("unit").collect()}.union(units)
        marked = _whole(spark, landing_dir, schema, again).join(now.withColumnRenamed("unit", "_unit"), "_unit")
        keep = after_running_mark(time_col)
        # A row without values for each file, so that one without kept rows replaces its old partition too.
        late = marked.groupBy(load_unit(F.col("source_file")).alias("source_file")).agg(
            F.sum(F.when(keep, 0).otherwise(1)).alias("late_rows"))
        write_append(
            marked.where(keep).select(*entity.columns, *LANDING_COLUMNS, F.lit(True).alias("kept")).unionByName(
                late.select("source_file", F.lit(False).alias("kept")), allowMissingColumns=True),
            output_path, keep_source=True)
        write_append(late.where("late_rows > 0"), report_path, keep_source=True)

    _run(spark, landing_dir, schema, checkpoint, files_per_batch, append)


class FileLedger:
    """The landed files that one stream has seen: ``unit``, ``landed`` (time) and ``newest`` (update time).

    Batch ``n`` saves the files it brought under ``batch=<n>`` and compares
    with batches before it only, so a replayed batch finds what it found the
    first time and rewrites its own entry.
    """

    SCHEMA = "unit string, landed timestamp, newest timestamp, batch long"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def save(self, epoch: int, files: DataFrame) -> None:
        """Save the files that batch ``epoch`` brought, as they are now."""
        files.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/batch={epoch:012d}")

    def files(self, before: int | None = None) -> DataFrame:
        """One row for each file seen (before batch ``before`` when given), as last saved."""
        log = read_parquet(self.spark, self.root, T.StructType.fromDDL(self.SCHEMA))
        if before is not None:
            log = log.where(F.col("batch") < before)
        last = F.max_by(F.struct("landed", "newest"), "batch").alias("last")
        return log.groupBy("unit").agg(last).select("unit", "last.landed", "last.newest")


def stream_mark(spark: SparkSession, marks: MarkStore,
                mark_name: str = "video_comments_stream"):
    """The running event-time mark after the last appended batch."""
    return FileLedger(spark, f"{marks.path}_streams/{mark_name}").files().agg(F.max("newest")).first()[0]


def read_increments(spark: SparkSession, output_path: str, entity: Entity) -> DataFrame:
    """Rows appended by :func:`stream_comment_increments`."""
    schema = entity.landed_schema()
    full = T.StructType([*schema.fields, T.StructField("kept", T.BooleanType())])
    return spark.read.schema(full).parquet(output_path).where("kept").drop("kept")
