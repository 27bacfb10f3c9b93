"""Transform job: the star schema, its data tests and a daily run of everything.

The five models only read staging inputs, so they are independent. The
three dimensions (one row per channel, day or video) are written as a new
version of their table on every build. The two facts are partitioned by
day: a full build writes every day, and a build given the days a run
loaded rewrites only those, so a daily build does not grow with history.
The ten data tests run on the written tables, after all five exist.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidstar.jobs import ingest
from vidstar.jobs.concurrency import run_side_by_side
from vidstar.jobs.ingest import History
from vidstar.operators import star
from vidstar.operators.measures import DateLike, dashboard
from vidstar.operators.staging import dated
from vidstar.operators.quality import KeyCheck, Relationship, quality_report
from vidstar.sources.marks import MarkStore
from vidstar.sources.tables import current_version, read_table, write_table

def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_S, _D, _L, _I = T.StringType(), T.DateType(), T.LongType(), T.IntegerType()

# Column names and types of the five warehouse tables.
MODEL_SCHEMAS = {
    "dim_channel": _schema(("channel_id", _S), ("channel_name", _S), ("description", _S),
                           ("published_at", _D), ("country", _S)),
    "dim_date": _schema(("d_date", _D), ("week", _I), ("month", _I), ("year", _I)),
    "dim_video": _schema(("video_id", _S), ("video_published_at", _D), ("video_title", _S),
                         ("video_description", _S), ("video_duration", _L),
                         ("playlist_id", _S), ("playlist_title", _S)),
    "fact_channel_overview": _schema(("channel_id", _S), ("d_date", _D), ("view_count", _L),
                                     ("subscriber_count", _L), ("video_count", _L)),
    "fact_video_detail": _schema(("video_id", _S), ("d_date", _D), ("video_view_count", _L),
                                 ("video_like_count", _L), ("video_comment_count", _L)),
}


def model_schema(name: str) -> T.StructType:
    """Schema of a warehouse table."""
    return MODEL_SCHEMAS[name]


@dataclass(frozen=True)
class Sources:
    """Staging inputs of the models (landed rows or staging tables)."""

    channel_overview: DataFrame
    all_videos: DataFrame
    video_details: DataFrame
    playlist: DataFrame
    video_playlists: DataFrame


FACTS = ("fact_channel_overview", "fact_video_detail")


def _on_days(rows: DataFrame, days: list[str] | None) -> DataFrame:
    """Rows of the given export days only (all rows when ``days`` is None)."""
    if days is None:
        return rows
    return dated(rows).where(F.col("export_date").isin(list(days)))


def build_models(src: Sources, days: list[str] | None = None) -> dict[str, DataFrame]:
    """The three dimensions and two facts as lazy DataFrames.

    With ``days`` (``yyyyMMdd`` export days) the facts cover those days only.
    """
    return {
        "dim_channel": star.dim_channel(src.channel_overview),
        "dim_date": star.dim_date(src.channel_overview),
        "dim_video": star.dim_video(src.all_videos, src.video_playlists, src.playlist,
                                    src.video_details),
        "fact_channel_overview": star.fact_channel_overview(_on_days(src.channel_overview, days)),
        "fact_video_detail": star.fact_video_detail(_on_days(src.video_details, days)),
    }


def tests_for(models: dict[str, DataFrame]) -> tuple[list[KeyCheck], list[Relationship]]:
    """The ten data tests: keys of the dimensions, keys of the facts."""
    keys = [
        KeyCheck("dim_channel", models["dim_channel"], "channel_id"),
        KeyCheck("dim_date", models["dim_date"], "d_date"),
        KeyCheck("dim_video", models["dim_video"], "video_id"),
    ]
    rels = [
        Relationship("fact_channel_overview", models["fact_channel_overview"], "channel_id",
                     models["dim_channel"], "channel_id"),
        Relationship("fact_channel_overview", models["fact_channel_overview"], "d_date",
                     models["dim_date"], "d_date"),
        Relationship("fact_video_detail", models["fact_video_detail"], "video_id",
                     models["dim_video"], "video_id"),
        Relationship("fact_video_detail", models["fact_video_detail"], "d_date",
                     models["dim_date"], "d_date"),
    ]
    return keys, rels


def write_fact_days(df: DataFrame, path: str) -> None:
    """Replace the fact table's partitions of the days present in ``df``."""
    (df.hint("rebalance", "d_date")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("d_date")
     .parquet(path))


def read_fact(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every day of a fact table (empty, with its schema, when missing)."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_models(spark: SparkSession, models: dict[str, DataFrame], warehouse: str) -> None:
    """Write every model to its warehouse table, the five side by side."""
    def writer(name: str, df: DataFrame):
        if name in FACTS:
            return lambda: write_fact_days(df, f"{warehouse}/{name}")
        return lambda: write_table(spark, df, f"{warehouse}/{name}")

    run_side_by_side({name: writer(name, df) for name, df in models.items()})


def read_models(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """The current content of each warehouse table (versions looked up side by side)."""
    def reader(name: str):
        read = read_fact if name in FACTS else read_table
        return lambda: read(spark, f"{warehouse}/{name}", model_schema(name))

    return run_side_by_side({name: reader(name) for name in MODEL_SCHEMAS})


def model_location(spark: SparkSession, warehouse: str, name: str) -> str:
    """Where the current content of a warehouse table lies."""
    if name in FACTS:
        return f"{warehouse}/{name}"
    version = current_version(spark, f"{warehouse}/{name}")
    return f"{warehouse}/{name}/data/v={version}"


def register_models(spark: SparkSession, warehouse: str, schema: str) -> None:
    """Expose the written tables in the session catalog as ``<schema>.<table>``.

    Entries are external tables over the current locations (re-pointed on
    every build); dropping an entry never touches the data.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
    for name in MODEL_SCHEMAS:
        table = f"{schema}.{name}"
        location = model_location(spark, warehouse, name)
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        if name in FACTS:
            cols = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                             for f in model_schema(name).fields)
            spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet PARTITIONED BY (d_date) "
                      f"LOCATION '{location}'")
            spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        else:
            spark.catalog.createTable(table, path=location, source="parquet",
                                      schema=model_schema(name))


def build_star_schema(spark: SparkSession, src: Sources, warehouse: str,
                      days: list[str] | None = None,
                      catalog_schema: str | None = None) -> DataFrame:
    """Build and write the five models, then run the ten tests on the written tables.

    ``days`` limits the fact rebuild to those export days. With
    ``catalog_schema`` the tables are also registered in the session catalog
    (``spark.table("<schema>.dim_video")``). Returns the test report: one
    row per test with its failure count.
    """
    write_models(spark, build_models(src, days), warehouse)
    if catalog_schema:
        register_models(spark, warehouse, catalog_schema)
    keys, rels = tests_for(read_models(spark, warehouse))
    return quality_report(keys, rels)


DASHBOARD_TABLE = "dashboard"
DASHBOARD_SCHEMA = _schema(("measure", _S), ("channel_id", _S), ("d_date", _D), ("duration_group", _S),
                           ("value", T.DoubleType()))


def refresh_dashboard(spark: SparkSession, models: dict[str, DataFrame], durations: DataFrame,
                      video_channels: DataFrame, warehouse: str, lo: DateLike = None, hi: DateLike = None,
                      channels: Sequence[str] | None = None) -> DataFrame:
    """Compute all dashboard measures and replace the ``dashboard`` table of the warehouse.

    The new content becomes current only once it is complete, so readers
    never see a half-written dashboard. Returns the table.
    """
    path = f"{warehouse}/{DASHBOARD_TABLE}"
    write_table(spark, dashboard(models["fact_channel_overview"], models["fact_video_detail"], models["dim_date"],
                                 durations, video_channels, lo, hi, channels), path)
    return read_table(spark, path, DASHBOARD_SCHEMA)


def daily_channel_run(spark: SparkSession, pages: DataFrame, history: History,
                      ws: ingest.Workspace, run_date: dt.date, lo: DateLike = None, hi: DateLike = None,
                      channels: Sequence[str] | None = None) -> DataFrame:
    """One run date end to end: ingest in dependency order, models, tests.

    Order follows the data: channels give the uploads playlists, uploads
    give the videos whose details and comments are read; playlists give the
    playlist entries. Then the dashboard table is refreshed for the selected
    dates and channels (all by default). Returns the data-test report of the
    rebuilt schema.
    """
    marks = MarkStore(spark, ws.marks)
    marks.create()
    done = ingest.ingest_crawl(spark, pages, history, ws, marks, run_date)
    src = Sources(*(done[name].table for name in (
        "channel_overview", "all_videos", "video_details", "playlist", "video_playlists")))
    days = sorted(set(done["channel_overview"].days or []) | set(done["video_details"].days or []))
    report = build_star_schema(spark, src, ws.warehouse, days)
    refresh_dashboard(spark, read_models(spark, ws.warehouse), star.video_duration_groups(src.video_details),
                      star.channel_videos(src.channel_overview, src.all_videos), ws.warehouse, lo, hi, channels)
    return report.withColumn("run_date", F.lit(run_date))
