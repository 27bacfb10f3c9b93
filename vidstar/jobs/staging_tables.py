"""Staging tables on storage, one layout per load strategy.

* ``append`` tables are partitioned by landing file (a hash of its path) and
  written with dynamic partition overwrite: each file's rows live in their
  own replaceable partition, so replaying a batch after a crash replaces
  its rows instead of adding them again.
* ``snapshot`` tables are partitioned by ``export_date``: a load reads only
  the days its batch touches (a filter on the partition column), merges them,
  writes the result beside the table and replaces just those days, so a
  daily load costs one day, not the whole history.
* ``upsert`` and ``scd2`` tables are partitioned into hash buckets of the
  key (every version of a key lives in its key's bucket): a load reads and
  replaces only the buckets its batch's keys fall into, the same way, so a
  small batch does not rewrite the whole table. The number of buckets is
  chosen from the first load and kept with the table.

Snapshot and upsert tables also store where each row came from in
``load_order``. Later loads compare with it, so the newest row wins in
whatever order files are loaded.
"""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidstar.schemas import Entity, staged_schema
from vidstar.sources.landing import load_unit

FILE_PARTITION = "load_file"
KEY_BUCKET = "key_bucket"
LOAD_ORDER = "load_order"
# A table has at least so many hash buckets, and more when its first load
# brings more rows than so many for each.
DEFAULT_BUCKETS = 16
BUCKET_ROWS = 2_000_000
# Row hashes are hexadecimal text, which takes half the space this way.
COMPRESSION = "zstd"

# Where a row came from, in the order in which rows replace each other:
# landed history has no fetch time and comes before crawled rows.
LOAD_ORDER_TYPES = {"fetched_at": T.TimestampType(), "page_id": T.LongType(),
                    "item_pos": T.IntegerType(), "file_modified": T.TimestampType()}


def load_order(columns: list[str]) -> Column:
    """The ordering value of a row from those of its columns that tell it."""
    return F.struct(*[
        (F.col(c) if c in columns else F.lit(None)).cast(t).alias(c)
        for c, t in LOAD_ORDER_TYPES.items()
    ]).alias(LOAD_ORDER)


def key_bucket(keys: tuple[str, ...] | list[str], buckets: int = DEFAULT_BUCKETS):
    """Bucket of a row's key: a stable hash of the key columns modulo ``buckets``."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def scd2_schema(entity: Entity, tracked: tuple[str, ...] | None = None) -> T.StructType:
    """Type-2 table: key, tracked values as text and the validity interval."""
    cols = [*entity.keys, *(tracked or [c for c in entity.columns if c not in entity.keys])]
    fields = [T.StructField(c, T.StringType(), True) for c in cols]
    fields += [
        T.StructField("start_date", T.DateType(), True),
        T.StructField("end_date", T.DateType(), True),
        T.StructField("is_active", T.BooleanType(), True),
    ]
    return T.StructType(fields)


def ordered_schema(entity: Entity) -> T.StructType:
    """Staging columns and the load order, as snapshot and upsert tables store them."""
    order = T.StructType([T.StructField(c, t) for c, t in LOAD_ORDER_TYPES.items()])
    return T.StructType([*staged_schema(entity).fields, T.StructField(LOAD_ORDER, order)])


def file_partition(source_file: str = "source_file"):
    """Partition value naming one landing location (a file, or the folder
    of the part files Spark wrote together)."""
    return F.substring(F.sha2(load_unit(F.col(source_file)), 256), 1, 20)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table, or an empty one with its schema when it isn't there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_append(batch: DataFrame, path: str, keep_source: bool = False) -> None:
    """Write staged rows into their files' partitions, replacing those only.

    ``batch`` carries ``source_file`` for the partition value; it is stored
    as a column too when ``keep_source`` is set. Rows are rebalanced by
    file partition, so one very large landing file is split over several
    tasks and small ones share a task.
    """
    finish_replacement(batch.sparkSession, path, FILE_PARTITION)
    rows = batch.withColumn(FILE_PARTITION, file_partition())
    _overwrite(rows.drop(*([] if keep_source else ["source_file"])), path, FILE_PARTITION)


def _with_file_partition(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(FILE_PARTITION, T.StringType())])


def read_append(spark: SparkSession, path: str, entity: Entity) -> DataFrame:
    """All rows of an append table (empty, with its schema, when missing)."""
    schema = staged_schema(entity)
    return read_parquet(spark, path, _with_file_partition(schema)).select(*schema.names)


def appended_elsewhere(spark: SparkSession, path: str, entity: Entity, batch: DataFrame) -> DataFrame:
    """Rows of an append table that loading ``batch`` (with ``source_file``) would leave in place."""
    table = read_parquet(spark, path, _with_file_partition(staged_schema(entity)))
    replaced = batch.select(file_partition().alias(FILE_PARTITION)).distinct()
    return table.join(replaced, FILE_PARTITION, "left_anti")


def read_snapshot(spark: SparkSession, path: str, entity: Entity) -> DataFrame:
    """All days of a snapshot table (empty, with its schema, when missing)."""
    schema = staged_schema(entity)
    return read_parquet(spark, path, schema).select(*schema.names)


def _overwrite(rows: DataFrame, path: str, column: str) -> None:
    _write_partitions(rows.hint("rebalance", column), path, column)


def _write_partitions(rows: DataFrame, path: str, column: str) -> None:
    (rows.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("compression", COMPRESSION)
     .partitionBy(column)
     .parquet(path))


def _write_copy(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)


def finish_replacement(spark: SparkSession, path: str, column: str, grouped: bool = False) -> None:
    """Repeat the table's last replacement if it was stopped midway.

    Every merge calls this before it reads the table. Once the new content
    is in the table its copy is emptied, so loads leave no copies behind.
    ``grouped`` is that of :func:`replace_partitions`.
    """
    pending = f"{path.rstrip('/')}_replacements"
    if read_parquet(spark, f"{pending}/ready", _READY).isEmpty():
        return
    rows = spark.read.parquet(f"{pending}/data")
    (_write_partitions if grouped else _overwrite)(rows, path, column)
    _write_copy(spark.createDataFrame([], _READY), f"{pending}/ready")
    _write_copy(spark.createDataFrame([], rows.schema), f"{pending}/data")


_READY = T.StructType([T.StructField("ready", T.BooleanType())])


def replace_partitions(spark: SparkSession, rows: DataFrame, path: str, column: str,
                       replaced: DataFrame, grouped: bool = False) -> None:
    """Replace the table's partitions (days or key buckets) present in ``rows``.

    Overwriting a partition deletes its old files before the new ones are in
    place. The new content is therefore first written beside the table and
    marked as ready, where a later run finds it if this one stops in between.
    That also lets ``rows`` be computed from the partitions it replaces.
    When those (``replaced``) hold no rows yet, as on a new day, nothing can
    be lost and the rows are written at once.

    With ``grouped`` the rows still lie together as the table's files hold
    them, and are written without being shuffled by partition.
    """
    if replaced.isEmpty():
        _overwrite(rows, path, column)
        return
    pending = f"{path.rstrip('/')}_replacements"
    _write_copy(rows, f"{pending}/data")
    _write_copy(spark.range(1).select(F.lit(True).alias("ready")).coalesce(1), f"{pending}/ready")
    finish_replacement(spark, path, column, grouped)


def table_buckets(spark: SparkSession, path: str, batch: DataFrame) -> int:
    """Number of key buckets of a table; chosen and stored when ``batch`` is its first load."""
    schema = T.StructType([T.StructField("buckets", T.IntegerType())])
    layout = f"{path.rstrip('/')}_layout"
    stored = read_parquet(spark, layout, schema).first()
    if stored:
        return stored.buckets
    is_new = read_parquet(spark, path, T.StructType([T.StructField(KEY_BUCKET, T.IntegerType())])).isEmpty()
    buckets = max(DEFAULT_BUCKETS, math.ceil(batch.count() / BUCKET_ROWS)) if is_new else DEFAULT_BUCKETS
    spark.createDataFrame([(buckets,)], schema).coalesce(1).write.mode("overwrite").parquet(layout)
    return buckets


def read_buckets(spark: SparkSession, path: str, entity: Entity,
                 buckets: list[int] | None = None,
                 schema: T.StructType | None = None) -> DataFrame:
    """A bucketed table (or only some of its buckets), with its bucket column."""
    schema = schema or staged_schema(entity)
    rows = read_parquet(spark, path,
                        T.StructType([*schema.fields, T.StructField(KEY_BUCKET, T.IntegerType())]))
    if buckets is not None:
        rows = rows.where(F.col(KEY_BUCKET).isin(buckets))
    return rows


def read_staging(spark: SparkSession, path: str, entity: Entity, strategy: str,
                 tracked: tuple[str, ...] | None = None) -> DataFrame:
    """The current staging table of an entity under the given strategy."""
    if strategy == "append":
        return read_append(spark, path, entity)
    if strategy == "snapshot":
        return read_snapshot(spark, path, entity)
    if strategy == "upsert":
        return read_buckets(spark, path, entity).drop(KEY_BUCKET)
    if strategy == "scd2":
        return read_buckets(spark, path, entity,
                            schema=scd2_schema(entity, tracked)).drop(KEY_BUCKET)
    raise ValueError(f"unknown load strategy {strategy!r}")
