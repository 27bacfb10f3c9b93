"""Star-schema queries: the five models, playlist and duration lookups, calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidstar.operators import measures, star
from vidstar.plans.io import table
from vidstar.plans.scalars import COMPACT_DATE_SQL, EXPORT_DATE_SQL, TO_COUNT_SQL, TO_DAY_SQL


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return table(spark, data_dir, name)


def dim_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel dimension as built: distinct attributes over all snapshots."""
    return star.dim_channel(_t(spark, data_dir, "channel_overview"))


def dim_channel_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel dimension with one row per channel, from its newest snapshot."""
    return star.dim_channel_latest(_t(spark, data_dir, "channel_overview"))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot days with week of month, month and year."""
    return star.dim_date(_t(spark, data_dir, "channel_overview"))


def dim_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Video dimension: attributes, durations, resolved playlist and title."""
    return star.dim_video(_t(spark, data_dir, "all_videos"),
                          _t(spark, data_dir, "video_playlists"),
                          _t(spark, data_dir, "playlist"),
                          _t(spark, data_dir, "video_details"))


def fact_channel_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, subscribers and videos per channel per snapshot day."""
    return star.fact_channel_overview(_t(spark, data_dir, "channel_overview"))


def fact_video_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, likes and comments per video per snapshot day."""
    return star.fact_video_detail(_t(spark, data_dir, "video_details"))


def calendar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day of the whole years spanned by the snapshot days."""
    return star.calendar(star.dim_date(_t(spark, data_dir, "channel_overview")), "d_date")


def resolve_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged video's playlist, falling back to its uploads playlist."""
    return star.resolve_playlist(_t(spark, data_dir, "all_videos"),
                                 _t(spark, data_dir, "video_playlists"))


def lookup_playlist_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged video's resolved playlist and its title (``Other`` if unknown)."""
    resolved = star.resolve_playlist(_t(spark, data_dir, "all_videos"),
                                     _t(spark, data_dir, "video_playlists"))
    return star.lookup_playlist_title(resolved, _t(spark, data_dir, "playlist"))


def lookup_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged video with each distinct duration among its snapshots."""
    return star.lookup_duration(_t(spark, data_dir, "all_videos"),
                                _t(spark, data_dir, "video_details"))


def scope_to_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos of every channel through its uploads playlists, with row counts."""
    return star.scope_to_channel(_t(spark, data_dir, "channel_overview"),
                                 _t(spark, data_dir, "all_videos"),
                                 _t(spark, data_dir, "video_details"),
                                 _t(spark, data_dir, "video_comments"))


def videos_by_publish_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos published per calendar month, empty months included."""
    return star.videos_by_publish_month(_t(spark, data_dir, "all_videos"))


def views_by_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Video views per day sliced by playlist title."""
    titles = lookup_playlist_title(spark, data_dir)
    return measures.views_by_playlist(fact_video_detail(spark, data_dir), titles)


def _landed(name: str, alias: str) -> str:
    return (f"{alias} AS (SELECT *, {EXPORT_DATE_SQL.format(c='source_file')} AS export_date"
            f" FROM {name})")


# The staged tables and the five models, as DuckDB common table expressions.
STAR_SCHEMA_CTES = "WITH " + ",\n".join([
    _landed("channel_overview", "ch_l"),
    _landed("all_videos", "av_l"),
    _landed("video_details", "vd_l"),
    _landed("playlist", "pl_l"),
    _landed("video_playlists", "vp_l"),
    "ch_s AS (SELECT * FROM ch_l WHERE export_date IS NOT NULL QUALIFY row_number() OVER"
    " (PARTITION BY channel_id, export_date ORDER BY file_modified DESC NULLS LAST) = 1)",
    "vd_s AS (SELECT * FROM vd_l WHERE export_date IS NOT NULL QUALIFY row_number() OVER"
    " (PARTITION BY video_id, export_date ORDER BY file_modified DESC NULLS LAST) = 1)",
    "av_s AS (SELECT * FROM av_l WHERE export_date IS NOT NULL QUALIFY row_number() OVER"
    " (PARTITION BY video_id ORDER BY export_date DESC, file_modified DESC NULLS LAST) = 1)",
    "pl_s AS (SELECT * FROM pl_l WHERE export_date IS NOT NULL QUALIFY row_number() OVER"
    " (PARTITION BY playlist_id ORDER BY export_date DESC, file_modified DESC NULLS LAST) = 1)",
    "vp_s AS (SELECT * FROM vp_l WHERE export_date IS NOT NULL QUALIFY row_number() OVER"
    " (PARTITION BY video_id ORDER BY export_date DESC, file_modified DESC NULLS LAST,"
    " playlist_id DESC NULLS LAST) = 1)",
    "dim_channel AS (SELECT DISTINCT channel_id, channel_name, description, "
    + TO_DAY_SQL.format(c="published_at") + " AS published_at, country FROM ch_s)",
    "dim_date AS (SELECT DISTINCT d_date, CAST(ceil(day(d_date) / 7.0) AS INTEGER) AS week,"
    " CAST(month(d_date) AS INTEGER) AS month, CAST(year(d_date) AS INTEGER) AS year FROM"
    " (SELECT DISTINCT " + COMPACT_DATE_SQL.format(c="export_date")
    + " AS d_date FROM ch_l WHERE export_date IS NOT NULL))",
    "fact_channel_overview AS (SELECT channel_id, " + COMPACT_DATE_SQL.format(c="export_date")
    + " AS d_date, " + TO_COUNT_SQL.format(c="view_count") + " AS view_count, "
    + TO_COUNT_SQL.format(c="subscriber_count") + " AS subscriber_count, "
    + TO_COUNT_SQL.format(c="video_count") + " AS video_count FROM ch_s)",
    "fact_video_detail AS (SELECT video_id, " + COMPACT_DATE_SQL.format(c="export_date")
    + " AS d_date, " + TO_COUNT_SQL.format(c="video_view_count") + " AS video_view_count, "
    + TO_COUNT_SQL.format(c="video_like_count") + " AS video_like_count, "
    + TO_COUNT_SQL.format(c="video_comment_count") + " AS video_comment_count FROM vd_s)",
    "resolved AS (SELECT av_s.video_id, CASE WHEN vp_s.video_id IS NOT NULL THEN"
    " vp_s.playlist_id ELSE av_s.playlist_id END AS playlist_id,"
    " vp_s.video_id IS NOT NULL AS in_playlist"
    " FROM av_s LEFT JOIN vp_s ON vp_s.video_id = av_s.video_id)",
    "titled AS (SELECT r.video_id, r.playlist_id, CASE WHEN pl_s.playlist_id IS NOT NULL"
    " THEN pl_s.playlist_title ELSE 'Other' END AS playlist_title"
    " FROM resolved r LEFT JOIN pl_s ON pl_s.playlist_id = r.playlist_id)",
    "durations AS (SELECT av_s.video_id, d.video_duration, coalesce(d.n, 0) AS snapshots"
    " FROM av_s LEFT JOIN (SELECT video_id, video_duration, count(*) AS n FROM vd_l"
    " WHERE export_date IS NOT NULL GROUP BY 1, 2) d ON d.video_id = av_s.video_id)",
    "dim_video AS (SELECT DISTINCT av_s.video_id, "
    + TO_DAY_SQL.format(c="av_s.video_published_at") + " AS video_published_at,"
    " av_s.video_title, av_s.video_description, du.video_duration, t.playlist_id,"
    " t.playlist_title FROM av_s LEFT JOIN durations du ON du.video_id = av_s.video_id"
    " LEFT JOIN titled t ON t.video_id = av_s.video_id)",
]) + "\n"

DIM_CHANNEL_SQL = STAR_SCHEMA_CTES + "SELECT * FROM dim_channel"
DIM_DATE_SQL = STAR_SCHEMA_CTES + "SELECT * FROM dim_date"
DIM_VIDEO_SQL = STAR_SCHEMA_CTES + "SELECT * FROM dim_video"
FACT_CHANNEL_OVERVIEW_SQL = STAR_SCHEMA_CTES + "SELECT * FROM fact_channel_overview"
FACT_VIDEO_DETAIL_SQL = STAR_SCHEMA_CTES + "SELECT * FROM fact_video_detail"
RESOLVE_PLAYLIST_SQL = STAR_SCHEMA_CTES + "SELECT * FROM resolved"
LOOKUP_PLAYLIST_TITLE_SQL = STAR_SCHEMA_CTES + "SELECT * FROM titled"
LOOKUP_DURATION_SQL = STAR_SCHEMA_CTES + "SELECT * FROM durations"

DIM_CHANNEL_LATEST_SQL = STAR_SCHEMA_CTES + (
    "SELECT channel_id, channel_name, description, " + TO_DAY_SQL.format(c="published_at")
    + " AS published_at, country FROM ch_s"
    " QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY export_date DESC) = 1"
)

CALENDAR_TABLE_SQL = STAR_SCHEMA_CTES + (
    ", b AS (SELECT min(d_date) AS lo, max(d_date) AS hi FROM dim_date),"
    " days AS (SELECT CAST(unnest(generate_series(make_date(year(lo), 1, 1),"
    " make_date(year(hi), 12, 31), INTERVAL 1 DAY)) AS DATE) AS date FROM b"
    " WHERE lo IS NOT NULL)"
    " SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month_no,"
    " strftime(date, '%B') AS month_name,"
    " CAST(floor((month(date) + 2) / 3) AS INTEGER) AS quarter_no,"
    " 'Qtr ' || CAST(CAST(floor((month(date) + 2) / 3) AS INTEGER) AS VARCHAR) AS quarter,"
    " CAST(day(date) AS INTEGER) AS day FROM days"
)

SCOPE_TO_CHANNEL_SQL = (
    "WITH up AS (SELECT DISTINCT channel_id, playlist_id FROM channel_overview"
    " WHERE playlist_id IS NOT NULL),"
    " pairs AS (SELECT DISTINCT up.channel_id, av.video_id FROM all_videos av"
    " JOIN up ON av.playlist_id = up.playlist_id),"
    " d AS (SELECT video_id, count(*) AS n FROM video_details GROUP BY 1),"
    " c AS (SELECT video_id, count(*) AS n FROM video_comments GROUP BY 1)"
    " SELECT p.channel_id, p.video_id, coalesce(d.n, 0) AS detail_rows,"
    " coalesce(c.n, 0) AS comment_rows FROM pairs p"
    " LEFT JOIN d ON d.video_id = p.video_id LEFT JOIN c ON c.video_id = p.video_id"
)

VIDEOS_BY_PUBLISH_MONTH_SQL = STAR_SCHEMA_CTES + (
    ", p AS (SELECT " + TO_DAY_SQL.format(c="video_published_at") + " AS d FROM av_s),"
    " pub AS (SELECT d FROM p WHERE d IS NOT NULL),"
    " b AS (SELECT min(d) AS lo, max(d) AS hi FROM pub),"
    " m AS (SELECT CAST(unnest(generate_series(make_date(year(lo), 1, 1),"
    " make_date(year(hi), 12, 1), INTERVAL 1 MONTH)) AS DATE) AS ms FROM b WHERE lo IS NOT NULL),"
    " c AS (SELECT CAST(date_trunc('month', d) AS DATE) AS ms, count(*) AS n FROM pub GROUP BY 1)"
    " SELECT CAST(year(m.ms) AS INTEGER) AS year, CAST(month(m.ms) AS INTEGER) AS month_no,"
    " strftime(m.ms, '%B') AS month_name,"
    " 'Qtr ' || CAST(CAST(floor((month(m.ms) + 2) / 3) AS INTEGER) AS VARCHAR) AS quarter,"
    " coalesce(c.n, 0) AS videos FROM m LEFT JOIN c ON c.ms = m.ms"
)

VIEWS_BY_PLAYLIST_SQL = STAR_SCHEMA_CTES + (
    "SELECT f.d_date, t.playlist_title, count(*) AS videos,"
    " CAST(sum(f.video_view_count) AS BIGINT) AS view_count"
    " FROM fact_video_detail f LEFT JOIN titled t ON t.video_id = f.video_id GROUP BY 1, 2"
)
