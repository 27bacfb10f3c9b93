"""The landing area: dated Parquet files, one location per entity and day.

Layout written here: ``<root>/<entity>/year=YYYY/month=MM/day=DD/*.parquet``
(zero-padded). The crawler's older layout, ``<entity>/year=YYYY/month=MM/
<entity>YYYYMMDD.parquet``, is read as well. Landed rows are returned with
``source_file`` and ``file_modified`` taken from the scan's file metadata,
which is the form every loader in this library consumes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidstar.functions import export_date_from_path, partition_stamp

# A file written by write_landing: .../year=YYYY/month=MM/day=DD/[<sub>/]<part file>.
DAY_FOLDER_PATTERN = r"/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/(?:[^/]+/)*[^/]*$"


def landing_export_date(path: Column) -> Column:
    """Export date of a landed file in either layout, as ``yyyyMMdd`` text."""
    from_folders = F.concat(
        F.regexp_extract(path, DAY_FOLDER_PATTERN, 1),
        F.regexp_extract(path, DAY_FOLDER_PATTERN, 2),
        F.regexp_extract(path, DAY_FOLDER_PATTERN, 3),
    )
    return F.coalesce(export_date_from_path(path), F.nullif(from_folders, F.lit("")))


def load_unit(source_file: Column) -> Column:
    """The landing location a row came from: its file, or for files Spark
    wrote (``part-...``) the folder they were written to together."""
    return F.regexp_replace(source_file, r"/part-[^/]*$", "")


def whole_units(landed: DataFrame, fresh: DataFrame) -> DataFrame:
    """The landed rows of every landing location that has a row in ``fresh``.

    The locations, one row for each, go to the landed rows: a location can
    hold most of them, so they aren't brought together by it.
    """
    units = fresh.select(load_unit(F.col("source_file")).alias("__unit")).distinct()
    return landed.join(F.broadcast(units), load_unit(landed["source_file"]) == units["__unit"], "left_semi")


def write_landing(batch: DataFrame, root: str, entity: str,
                  run_date: dt.date | str | None = None, date_col: str | None = None,
                  sub_location: str | None = None) -> None:
    """Land a batch under the entity's dated folders, replacing those days only.

    Either ``run_date`` (one day; an empty batch still writes its schema) or
    ``date_col`` (a date column; every day present is replaced) names the
    day. ``sub_location`` (with ``run_date``) lands the batch in a folder of
    its own inside the day, replacing only that folder, so several
    incremental batches of one day sit side by side. The
    Rows are rebalanced by day before the write: adaptive execution
    splits a large day over several tasks and merges small days, so files
    come out near the advisory size rather than one per task and day.
    """
    target = f"{root.rstrip('/')}/{entity}"
    if run_date is not None:
        day = dt.date.fromisoformat(str(run_date)) if not isinstance(run_date, dt.date) else run_date
        path = f"{target}/year={day:%Y}/month={day:%m}/day={day:%d}"
        if sub_location:
            path = f"{path}/{sub_location}"
        batch.write.mode("overwrite").parquet(path)
        return
    if date_col is None:
        raise ValueError("write_landing needs run_date or date_col")
    stamped = batch.select("*", *partition_stamp(F.col(date_col)))
    (stamped.drop(date_col)
     .hint("rebalance", "year", "month", "day")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month", "day")
     .parquet(target))


def _utc_text(mark: dt.datetime) -> str:
    if mark.tzinfo is not None:
        mark = mark.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return mark.replace(microsecond=0).isoformat()


def read_landing_files(spark: SparkSession, root: str, entity: str,
                       schema: T.StructType,
                       modified_after: dt.datetime | None = None,
                       skip_corrupt_files: bool = False) -> DataFrame:
    """Landed rows of an entity with ``source_file``, ``file_modified`` and
    ``export_date`` from each file's location.

    ``schema`` lists the entity columns; the scan reads only those, and an
    empty or missing landing area gives an empty frame with that schema.
    With ``modified_after`` (UTC when naive), files last modified at or
    before that second are skipped while listing. ``skip_corrupt_files``
    reads past files Spark cannot open, such as zero-column files some
    writers leave for an empty batch; it is off by default because it also
    hides real damage.
    """
    cols = [f for f in schema.fields if f.name not in ("source_file", "file_modified")]
    data_schema = T.StructType(cols)
    path = f"{root.rstrip('/')}/{entity}"
    reader = (
        spark.read.schema(data_schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
    )
    if modified_after is not None:
        reader = reader.option("modifiedAfter", _utc_text(modified_after)).option(
            "timeZone", "UTC")
    if skip_corrupt_files:
        reader = reader.option("ignoreCorruptFiles", "true")
    scan = reader.parquet(path)
    rows = scan.select(
        *[c.name for c in cols],
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
    )
    return rows.withColumn("export_date", landing_export_date(F.col("source_file")))


def new_files(landed: DataFrame, mark: dt.datetime | None = None,
              default_mark: dt.datetime = dt.datetime(2000, 1, 1)) -> DataFrame:
    """Landed Parquet files modified strictly after the mark, with row counts.

    ``landed`` is landed rows (with ``source_file`` and ``file_modified``).
    The comparison keeps microseconds: a file equal to the mark is not new.
    """
    m = mark if mark is not None else default_mark
    files = landed.where(
        F.col("source_file").endswith(".parquet") & (F.col("file_modified") > F.lit(m))
    )
    return files.groupBy("source_file", "file_modified").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count")
    )


def scan_new_landing(spark: SparkSession, root: str, entity: str, schema: T.StructType,
                     mark: dt.datetime | None) -> DataFrame:
    """Landed rows of the locations with a file modified strictly after ``mark`` (all when none).

    The listing skips older files by modification time (``modifiedAfter``,
    whole seconds) and the exact, microsecond comparison is applied to the
    file metadata. Part files written together are one location: when one
    is new, the rows of all are returned. The locations found, at most one
    for each landing since the mark, then select the files to read.
    """
    if mark is None:
        return read_landing_files(spark, root, entity, schema)
    recent = read_landing_files(spark, root, entity, schema, modified_after=mark)
    recent = recent.where(F.col("file_modified") > F.lit(mark).cast("timestamp"))
    units = [r[0] for r in recent.select(load_unit(F.col("source_file"))).distinct().collect()]
    return read_landing_files(spark, root, entity, schema).where(load_unit(F.col("source_file")).isin(units))
