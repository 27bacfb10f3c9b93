"""Queries that apply one parsing rule to every distinct value in the tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidstar import functions as fn
from vidstar.operators import star
from vidstar.operators.staging import stage, with_export_date
from vidstar.plans.io import table
from vidstar.schemas import ENTITIES, VIDEO_DETAILS

LANDED_TABLES = ("channel_overview", "all_videos", "video_details", "playlist",
                 "video_playlists", "video_comments", "video_replies")


def _distinct_texts(frames: list[DataFrame], name: str) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames).distinct().withColumnRenamed("t", name)


def export_date_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct landing path of the seven tables with its export date."""
    paths = _distinct_texts(
        [table(spark, data_dir, t).select(F.col("source_file").alias("t")) for t in LANDED_TABLES],
        "source_file",
    )
    return paths.select("source_file", fn.export_date_from_path("source_file").alias("export_date"))


def parse_utc_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct comment and reply time text, parsed as a UTC instant."""
    c = table(spark, data_dir, "video_comments")
    r = table(spark, data_dir, "video_replies")
    texts = _distinct_texts(
        [c.select(F.col("comment_published_at").alias("t")),
         c.select(F.col("comment_updated_at").alias("t")),
         r.select(F.col("reply_published_at").alias("t")),
         r.select(F.col("reply_updated_at").alias("t"))],
        "ts_text",
    )
    return texts.where(F.col("ts_text").isNotNull()).select(
        "ts_text", fn.parse_utc_timestamp("ts_text").alias("ts"))


def to_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct publish-time text and export date, as a calendar date."""
    ch = table(spark, data_dir, "channel_overview")
    av = table(spark, data_dir, "all_videos")
    vd = table(spark, data_dir, "video_details")
    frames = [ch.select(F.col("published_at").alias("t")),
              av.select(F.col("video_published_at").alias("t")),
              vd.select(F.col("published_at").alias("t"))]
    frames += [f.select(fn.export_date_from_path("source_file").alias("t")) for f in (ch, av, vd)]
    texts = _distinct_texts(frames, "day_text").where(F.col("day_text").isNotNull())
    return texts.select("day_text", fn.to_day("day_text").alias("d"))


def to_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct counter text, as a 64-bit integer."""
    ch = table(spark, data_dir, "channel_overview")
    vd = table(spark, data_dir, "video_details")
    frames = [ch.select(F.col(c).alias("t")) for c in ("view_count", "subscriber_count",
                                                        "video_count")]
    frames += [vd.select(F.col(c).alias("t")) for c in ("video_view_count", "video_like_count",
                                                        "video_comment_count")]
    texts = _distinct_texts(frames, "count_text").where(F.col("count_text").isNotNull())
    return texts.select("count_text", fn.to_count("count_text").alias("value"))


def row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct playlist row with its stored row hash."""
    cols = ["playlist_id", "published_at", "channel_id", "playlist_title"]
    rows = table(spark, data_dir, "playlist").select(*cols).distinct()
    return rows.select(*cols, fn.row_hash(*cols).alias("row_hash"))


def duration_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each video's latest duration and its dashboard duration group."""
    return star.video_duration_groups(table(spark, data_dir, "video_details"))


def stage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed video_details row in staging form (text, export date, hash)."""
    return stage(table(spark, data_dir, "video_details"), VIDEO_DETAILS)


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed video_details row with its path and the export date in it."""
    rows = with_export_date(table(spark, data_dir, "video_details"))
    return rows.select(*ENTITIES["video_details"].columns, "source_file", "export_date")


def uploads_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's uploads playlist, from its most recently written row."""
    return star.uploads_playlist(table(spark, data_dir, "channel_overview"))


# DuckDB forms of the parsing rules, for a column named in {c}.
EXPORT_DATE_SQL = (
    r"NULLIF(regexp_extract({c}, '(?:^|/)year=[^/]*/month=[^/]*/(?:day=[^/]*/)?"
    r"[^/]*([0-9]{{8}})\.parquet$', 1), '')"
)
TO_DAY_SQL = (
    r"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}"
    r":[0-9]{{2}}(\.[0-9]+)?Z?') AND try_strptime(substr({c}, 1, 19), '%Y-%m-%dT%H:%M:%S')"
    r" IS NOT NULL THEN CAST(try_strptime(substr({c}, 1, 10), '%Y-%m-%d') AS DATE)"
    r" WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE)"
    r" END"
)
COMPACT_DATE_SQL = (
    r"CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') "
    r"THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) END"
)
TO_COUNT_SQL = r"CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"
UTC_TS_SQL = (
    r"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}"
    r":[0-9]{{2}}Z') THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%SZ') END"
)


def _row_hash_sql(cols: list[str]) -> str:
    parts = " || ".join(f"coalesce(CAST({c} AS VARCHAR), 'None')" for c in cols)
    return f"sha256({parts})"


EXPORT_DATE_FROM_PATH_SQL = (
    "WITH p AS ("
    + " UNION ".join(f"SELECT source_file FROM {t}" for t in LANDED_TABLES)
    + ") SELECT source_file, " + EXPORT_DATE_SQL.format(c="source_file")
    + " AS export_date FROM p"
)

PARSE_UTC_TIMESTAMP_SQL = (
    "WITH t AS (SELECT comment_published_at AS x FROM video_comments"
    " UNION SELECT comment_updated_at FROM video_comments"
    " UNION SELECT reply_published_at FROM video_replies"
    " UNION SELECT reply_updated_at FROM video_replies)"
    " SELECT x AS ts_text, " + UTC_TS_SQL.format(c="x") + " AS ts FROM t WHERE x IS NOT NULL"
)

TO_DAY_QUERY_SQL = (
    "WITH t AS (SELECT published_at AS x FROM channel_overview"
    " UNION SELECT video_published_at FROM all_videos"
    " UNION SELECT published_at FROM video_details"
    + "".join(f" UNION SELECT {EXPORT_DATE_SQL.format(c='source_file')} FROM {t}"
              for t in ("channel_overview", "all_videos", "video_details"))
    + ") SELECT x AS day_text, " + TO_DAY_SQL.format(c="x") + " AS d FROM t WHERE x IS NOT NULL"
)

TO_COUNT_QUERY_SQL = (
    "WITH t AS (SELECT view_count AS x FROM channel_overview"
    " UNION SELECT subscriber_count FROM channel_overview"
    " UNION SELECT video_count FROM channel_overview"
    " UNION SELECT video_view_count FROM video_details"
    " UNION SELECT video_like_count FROM video_details"
    " UNION SELECT video_comment_count FROM video_details)"
    " SELECT x AS count_text, " + TO_COUNT_SQL.format(c="x") + " AS value FROM t WHERE x IS NOT NULL"
)

ROW_HASH_SQL = (
    "SELECT DISTINCT playlist_id, published_at, channel_id, playlist_title, "
    + _row_hash_sql(["playlist_id", "published_at", "channel_id", "playlist_title"])
    + " AS row_hash FROM playlist"
)

_VD_COLS = list(VIDEO_DETAILS.columns)

STAGE_TABLE_SQL = (
    "WITH s AS (SELECT " + ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in _VD_COLS)
    + ", " + EXPORT_DATE_SQL.format(c="source_file") + " AS export_date FROM video_details)"
    " SELECT *, " + _row_hash_sql(_VD_COLS + ["export_date"]) + " AS row_hash FROM s"
)

READ_LANDING_SQL = (
    "SELECT " + ", ".join(_VD_COLS) + ", source_file, "
    + EXPORT_DATE_SQL.format(c="source_file") + " AS export_date FROM video_details"
)

UPLOADS_PLAYLIST_SQL = (
    "SELECT channel_id, playlist_id FROM channel_overview"
    " QUALIFY row_number() OVER (PARTITION BY channel_id"
    " ORDER BY file_modified DESC NULLS LAST) = 1"
)

DURATION_GROUP_SQL = (
    "WITH d AS (SELECT video_id, video_duration FROM video_details"
    " WHERE " + EXPORT_DATE_SQL.format(c="source_file") + " IS NOT NULL"
    " QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY "
    + EXPORT_DATE_SQL.format(c="source_file") + " DESC, file_modified DESC NULLS LAST) = 1),"
    " g AS (SELECT video_id, video_duration, CASE"
    " WHEN coalesce(video_duration, 0) <= 300 THEN '1. <=5m'"
    " WHEN video_duration <= 900 THEN '2. 5m-15m'"
    " WHEN video_duration <= 1800 THEN '3. 15m-30m'"
    " WHEN video_duration <= 3600 THEN '4. 30m- 60m'"
    " ELSE '5. >60m' END AS duration_group FROM d)"
    " SELECT video_id, video_duration, duration_group,"
    " CAST(substr(duration_group, 1, 1) AS INTEGER) AS group_order FROM g"
)
