"""Further dashboard queries: engagement, growth leaders and reply speed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidstar.operators import comments as comment_ops
from vidstar.operators import measures, star
from vidstar.plans.io import table
from vidstar.plans.scalars import UTC_TS_SQL
from vidstar.plans.warehouse import STAR_SCHEMA_CTES, lookup_playlist_title


def _video_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.video_channels(table(spark, data_dir, "channel_overview"),
                               table(spark, data_dir, "all_videos"))


def _facts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (star.fact_video_detail(table(spark, data_dir, "video_details")),
            star.dim_date(table(spark, data_dir, "channel_overview")))


def channel_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and day: its videos' views, likes, comments and engagement rate."""
    fact, dates = _facts(spark, data_dir)
    return measures.channel_engagement(fact, dates, _video_channels(spark, data_dir))


def playlist_views_gained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views gained over the whole period per playlist title, and per video."""
    fact, dates = _facts(spark, data_dir)
    titles = lookup_playlist_title(spark, data_dir)
    return measures.views_gained_by(fact, dates, titles, "playlist_title")


def top_videos_by_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's five videos that gained the most views over the period."""
    fact, dates = _facts(spark, data_dir)
    return measures.top_videos_by_growth(fact, dates, _video_channels(spark, data_dir), top=5)


def reply_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per video: comments, replied comments and hours until the first reply."""
    return comment_ops.reply_latency(table(spark, data_dir, "video_comments"),
                                     table(spark, data_dir, "video_replies"))


_VIDEO_CHANNELS_SQL = (
    ", vc AS (SELECT av_s.video_id, up.channel_id FROM av_s JOIN"
    " (SELECT DISTINCT channel_id, playlist_id FROM channel_overview"
    " WHERE playlist_id IS NOT NULL) up ON up.playlist_id = av_s.playlist_id)"
)
_PER_VIDEO_SQL = (
    ", b AS (SELECT min(d_date) AS lo, max(d_date) AS hi FROM dim_date),"
    " pv AS (SELECT video_id,"
    " sum(CASE WHEN d_date = (SELECT hi FROM b) THEN video_view_count END) AS on_last,"
    " sum(CASE WHEN d_date = (SELECT lo FROM b) THEN video_view_count END) AS on_first"
    " FROM fact_video_detail WHERE d_date IN (SELECT d_date FROM dim_date) GROUP BY 1)"
)
_GAINED_SQL = ("CASE WHEN {l} IS NULL AND {f} IS NULL THEN NULL"
               " ELSE coalesce({l}, 0) - coalesce({f}, 0) END")

CHANNEL_ENGAGEMENT_SQL = STAR_SCHEMA_CTES + _VIDEO_CHANNELS_SQL + (
    ", s AS (SELECT vc.channel_id, f.d_date, count(*) AS videos,"
    " sum(f.video_view_count) AS views, sum(f.video_like_count) AS likes,"
    " sum(f.video_comment_count) AS comments FROM fact_video_detail f"
    " JOIN vc ON vc.video_id = f.video_id WHERE f.d_date IN (SELECT d_date FROM dim_date)"
    " GROUP BY 1, 2)"
    " SELECT channel_id, d_date, videos, CAST(views AS BIGINT) AS views,"
    " CAST(likes AS BIGINT) AS likes, CAST(comments AS BIGINT) AS comments,"
    " CASE WHEN coalesce(views, 0) = 0 THEN 0.0"
    " ELSE CAST(coalesce(likes, 0) + coalesce(comments, 0) AS DOUBLE) / views END"
    " AS engagement_rate FROM s"
)

PLAYLIST_VIEWS_GAINED_SQL = STAR_SCHEMA_CTES + _PER_VIDEO_SQL + (
    ", g AS (SELECT t.playlist_title, count(*) AS videos, sum(on_last) AS sl,"
    " sum(on_first) AS sf FROM pv LEFT JOIN titled t ON t.video_id = pv.video_id GROUP BY 1)"
    " SELECT playlist_title, videos, CAST(" + _GAINED_SQL.format(l="sl", f="sf")
    + " AS BIGINT) AS views_gained, CASE WHEN videos = 0 THEN 0.0 ELSE CAST("
    + _GAINED_SQL.format(l="sl", f="sf") + " AS DOUBLE) / videos END AS view_per_video FROM g"
)

TOP_VIDEOS_BY_GROWTH_SQL = STAR_SCHEMA_CTES + _VIDEO_CHANNELS_SQL + _PER_VIDEO_SQL + (
    ", r AS (SELECT vc.channel_id, pv.video_id, CAST("
    + _GAINED_SQL.format(l="on_last", f="on_first")
    + " AS BIGINT) AS views_gained FROM pv JOIN vc ON vc.video_id = pv.video_id),"
    " k AS (SELECT *, row_number() OVER (PARTITION BY channel_id"
    " ORDER BY views_gained DESC NULLS LAST, video_id) AS rank FROM r)"
    " SELECT channel_id, CAST(rank AS INTEGER) AS rank, video_id, views_gained"
    " FROM k WHERE rank <= 5"
)

REPLY_LATENCY_SQL = (
    "WITH c AS (SELECT comment_id, arg_max_null(video_id, k) AS video_id,"
    " arg_max_null(" + UTC_TS_SQL.format(c="comment_published_at") + ", k) AS published"
    " FROM (SELECT *, struct_pack(t := " + UTC_TS_SQL.format(c="comment_updated_at")
    + ", f := file_modified) AS k FROM video_comments) GROUP BY comment_id),"
    " fr AS (SELECT comment_id_parrent AS comment_id, min("
    + UTC_TS_SQL.format(c="reply_published_at") + ") AS first_reply"
    " FROM video_replies GROUP BY 1),"
    " j AS (SELECT c.video_id, fr.first_reply,"
    " (epoch_us(fr.first_reply) - epoch_us(c.published)) / 3.6e9 AS h"
    " FROM c LEFT JOIN fr ON fr.comment_id = c.comment_id)"
    " SELECT video_id, count(*) AS comments, count(first_reply) AS replied_comments,"
    " avg(h) AS avg_hours_to_first_reply, max(h) AS max_hours_to_first_reply"
    " FROM j GROUP BY video_id"
)
