"""Dashboard queries: daily changes, latest totals, views per video, rollups.

Each query evaluates one dashboard measure for the snapshot days from ``lo``
to ``hi`` (dates or ISO text, both included), by default for all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vidstar.operators import measures, star
from vidstar.operators.measures import DateLike
from vidstar.plans.io import table
from vidstar.plans.warehouse import STAR_SCHEMA_CTES


class _Star:
    """The models a dashboard query needs, built lazily from one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.channel = table(spark, data_dir, "channel_overview")
        self.details = table(spark, data_dir, "video_details")

    @property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.channel)

    @property
    def fact_channel(self) -> DataFrame:
        return star.fact_channel_overview(self.channel)

    @property
    def fact_video(self) -> DataFrame:
        return star.fact_video_detail(self.details)


def video_per_day(spark: SparkSession, data_dir: str, lo: DateLike = None, hi: DateLike = None) -> DataFrame:
    """Each channel's daily change in video count."""
    s = _Star(spark, data_dir)
    return measures.channel_change(s.fact_channel, s.dim_date, "video_count", "video_change", lo=lo, hi=hi)


def view_per_day(spark: SparkSession, data_dir: str, lo: DateLike = None, hi: DateLike = None) -> DataFrame:
    """Each channel's daily change in total views."""
    s = _Star(spark, data_dir)
    return measures.channel_change(s.fact_channel, s.dim_date, "view_count", "view_change", lo=lo, hi=hi)


def subscriber_per_day(spark: SparkSession, data_dir: str, lo: DateLike = None, hi: DateLike = None) -> DataFrame:
    """Each channel's daily change in subscribers."""
    s = _Star(spark, data_dir)
    return measures.channel_change(s.fact_channel, s.dim_date, "subscriber_count",
                                   "subscriber_change", lo=lo, hi=hi)


def channel_daily_growth(spark: SparkSession, data_dir: str, lo: DateLike = None, hi: DateLike = None) -> DataFrame:
    """Views, subscribers and videos of every channel per day, with their changes."""
    s = _Star(spark, data_dir)
    return measures.channel_daily_growth(s.fact_channel, s.dim_date, lo=lo, hi=hi)


def like_per_day(spark: SparkSession, data_dir: str, lo: DateLike = None, hi: DateLike = None) -> DataFrame:
    """Total likes over all videos per day, and the daily growth."""
    s = _Star(spark, data_dir)
    return measures.video_total_change(s.fact_video, s.dim_date, "video_like_count", "like", lo=lo, hi=hi)


def comment_per_day(spark: SparkSession, data_dir: str, lo: DateLike = None, hi: DateLike = None) -> DataFrame:
    """Total comment counts over all videos per day, and the daily growth."""
    s = _Star(spark, data_dir)
    return measures.video_total_change(s.fact_video, s.dim_date, "video_comment_count",
                                       "comment", lo=lo, hi=hi)


def video_view_growth(spark: SparkSession, data_dir: str, lo: DateLike = None, hi: DateLike = None) -> DataFrame:
    """Views each video gained since its previous snapshot."""
    return measures.video_view_growth(_Star(spark, data_dir).fact_video, lo=lo, hi=hi)


def select_period(spark: SparkSession, data_dir: str, lo: DateLike = None, hi: DateLike = None) -> DataFrame:
    """Channel facts of the period, flagging its first and last days."""
    s = _Star(spark, data_dir)
    return measures.select_period(s.fact_channel, s.dim_date, lo=lo, hi=hi)


def count_subscriber_latest(spark: SparkSession, data_dir: str, lo: DateLike = None, hi: DateLike = None) -> DataFrame:
    """Subscribers of each channel on the last selected day."""
    s = _Star(spark, data_dir)
    return measures.channel_latest(s.fact_channel, s.dim_date, "subscriber_count", lo=lo, hi=hi)


def count_video_latest(spark: SparkSession, data_dir: str, lo: DateLike = None, hi: DateLike = None) -> DataFrame:
    """Video count of each channel on the last selected day."""
    s = _Star(spark, data_dir)
    return measures.channel_latest(s.fact_channel, s.dim_date, "video_count", lo=lo, hi=hi)


def count_view_latest(spark: SparkSession, data_dir: str, lo: DateLike = None, hi: DateLike = None) -> DataFrame:
    """Total views of each channel on the last selected day."""
    s = _Star(spark, data_dir)
    return measures.channel_latest(s.fact_channel, s.dim_date, "view_count", lo=lo, hi=hi)


def count_like_latest(spark: SparkSession, data_dir: str, lo: DateLike = None, hi: DateLike = None) -> DataFrame:
    """Likes over all videos on the last selected day."""
    s = _Star(spark, data_dir)
    return measures.video_latest_total(s.fact_video, s.dim_date, "video_like_count",
                                       "like_count", lo=lo, hi=hi)


def count_comment_latest(spark: SparkSession, data_dir: str, lo: DateLike = None, hi: DateLike = None) -> DataFrame:
    """Comments over all videos on the last selected day."""
    s = _Star(spark, data_dir)
    return measures.video_latest_total(s.fact_video, s.dim_date, "video_comment_count",
                                       "comment_count", lo=lo, hi=hi)


def kpi_cards(spark: SparkSession, data_dir: str, lo: DateLike = None, hi: DateLike = None) -> DataFrame:
    """The five latest totals of the dashboard's cards, in one row."""
    s = _Star(spark, data_dir)
    return measures.kpi_cards(s.fact_channel, s.fact_video, s.dim_date, lo=lo, hi=hi)


def view_per_video(spark: SparkSession, data_dir: str, lo: DateLike = None, hi: DateLike = None) -> DataFrame:
    """Average views gained per video in the period, by duration group."""
    s = _Star(spark, data_dir)
    groups = star.video_duration_groups(s.details)
    return measures.view_per_video(s.fact_video, s.dim_date, groups, lo=lo, hi=hi)


def date_hierarchy_rollup(spark: SparkSession, data_dir: str, lo: DateLike = None, hi: DateLike = None) -> DataFrame:
    """View changes and summed views by year, quarter, month and day."""
    s = _Star(spark, data_dir)
    return measures.date_hierarchy_rollup(s.fact_channel, s.dim_date, lo=lo, hi=hi)


def channel_trend(spark: SparkSession, data_dir: str, lo: DateLike = None, hi: DateLike = None,
                  channels: Sequence[str] | None = None) -> DataFrame:
    """Views and subscribers of the selected channels (all by default) by day, for the trend chart."""
    s = _Star(spark, data_dir)
    return measures.channel_trend(s.fact_channel, s.dim_date, lo, hi, channels)


_SELECTED_CHANNEL = (
    ", sel AS (SELECT * FROM fact_channel_overview WHERE d_date IN (SELECT d_date FROM dim_date))"
)


def _change_sql(value: str) -> str:
    return (f"CAST(CASE WHEN lag({value}) OVER w IS NULL THEN 0"
            f" ELSE coalesce({value}, 0) - lag({value}) OVER w END AS BIGINT)")


def _channel_change_sql(value: str, out: str) -> str:
    return (STAR_SCHEMA_CTES + _SELECTED_CHANNEL
            + f" SELECT channel_id, d_date, {_change_sql(value)} AS {out} FROM sel"
            " WINDOW w AS (PARTITION BY channel_id ORDER BY d_date)")


VIDEO_PER_DAY_SQL = _channel_change_sql("video_count", "video_change")
VIEW_PER_DAY_SQL = _channel_change_sql("view_count", "view_change")
SUBSCRIBER_PER_DAY_SQL = _channel_change_sql("subscriber_count", "subscriber_change")

CHANNEL_DAILY_GROWTH_SQL = (
    STAR_SCHEMA_CTES + _SELECTED_CHANNEL
    + " SELECT channel_id, d_date, view_count, subscriber_count, video_count, "
    + _change_sql("view_count") + " AS view_change, "
    + _change_sql("subscriber_count") + " AS subscriber_change, "
    + _change_sql("video_count") + " AS video_change FROM sel"
    " WINDOW w AS (PARTITION BY channel_id ORDER BY d_date)"
)


def _video_total_sql(value: str, prefix: str) -> str:
    return (STAR_SCHEMA_CTES
            + f", t AS (SELECT d_date, CAST(sum({value}) AS BIGINT) AS {prefix}_total"
            " FROM fact_video_detail WHERE d_date IN (SELECT d_date FROM dim_date) GROUP BY 1)"
            f" SELECT d_date, {prefix}_total, {_change_sql(prefix + '_total')} AS {prefix}_change"
            " FROM t WINDOW w AS (ORDER BY d_date)")


LIKE_PER_DAY_SQL = _video_total_sql("video_like_count", "like")
COMMENT_PER_DAY_SQL = _video_total_sql("video_comment_count", "comment")

VIDEO_VIEW_GROWTH_SQL = STAR_SCHEMA_CTES + (
    "SELECT video_id, d_date,"
    " CAST(CASE WHEN lag(video_view_count) OVER w IS NULL OR video_view_count IS NULL THEN 0"
    " ELSE video_view_count - lag(video_view_count) OVER w END AS BIGINT) AS view_change,"
    " CAST(d_date - lag(d_date) OVER w AS INTEGER) AS days_since_previous"
    " FROM fact_video_detail WINDOW w AS (PARTITION BY video_id ORDER BY d_date)"
)

_BOUNDS = ", b AS (SELECT min(d_date) AS lo, max(d_date) AS hi FROM dim_date)"

SELECT_PERIOD_SQL = STAR_SCHEMA_CTES + _BOUNDS + (
    " SELECT channel_id, d_date, view_count, coalesce(d_date = (SELECT lo FROM b), false)"
    " AS is_first, coalesce(d_date = (SELECT hi FROM b), false) AS is_last"
    " FROM fact_channel_overview"
)


def _channel_latest_sql(value: str) -> str:
    return (STAR_SCHEMA_CTES + _BOUNDS
            + " SELECT channel_id, (SELECT hi FROM b) AS d_latest,"
            f" CAST(max(CASE WHEN d_date = (SELECT hi FROM b) THEN {value} END) AS BIGINT)"
            f" AS {value} FROM fact_channel_overview GROUP BY channel_id")


COUNT_SUBSCRIBER_LATEST_SQL = _channel_latest_sql("subscriber_count")
COUNT_VIDEO_LATEST_SQL = _channel_latest_sql("video_count")
COUNT_VIEW_LATEST_SQL = _channel_latest_sql("view_count")


def _video_latest_sql(value: str, out: str) -> str:
    return (STAR_SCHEMA_CTES + _BOUNDS
            + f" SELECT (SELECT hi FROM b) AS d_latest, CAST(sum({value}) AS BIGINT) AS {out}"
            " FROM fact_video_detail WHERE d_date = (SELECT hi FROM b)")


COUNT_LIKE_LATEST_SQL = _video_latest_sql("video_like_count", "like_count")
COUNT_COMMENT_LATEST_SQL = _video_latest_sql("video_comment_count", "comment_count")

KPI_CARDS_SQL = STAR_SCHEMA_CTES + _BOUNDS + (
    ", c AS (SELECT sum(subscriber_count) AS s, sum(video_count) AS v, sum(view_count) AS w"
    " FROM fact_channel_overview WHERE d_date = (SELECT hi FROM b)),"
    " f AS (SELECT sum(video_like_count) AS l, sum(video_comment_count) AS m"
    " FROM fact_video_detail WHERE d_date = (SELECT hi FROM b))"
    " SELECT (SELECT hi FROM b) AS d_latest, CAST(c.s AS BIGINT) AS subscribers,"
    " CAST(c.v AS BIGINT) AS videos, CAST(c.w AS BIGINT) AS views,"
    " CAST(f.l AS BIGINT) AS likes, CAST(f.m AS BIGINT) AS comments FROM c, f"
)

VIEW_PER_VIDEO_SQL = STAR_SCHEMA_CTES + _BOUNDS + (
    ", dur AS (SELECT video_id, video_duration FROM vd_l WHERE export_date IS NOT NULL"
    " QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY export_date DESC,"
    " file_modified DESC NULLS LAST) = 1),"
    " pv AS (SELECT video_id,"
    " sum(CASE WHEN d_date = (SELECT hi FROM b) THEN video_view_count END) AS on_last,"
    " sum(CASE WHEN d_date = (SELECT lo FROM b) THEN video_view_count END) AS on_first"
    " FROM fact_video_detail WHERE d_date IN (SELECT d_date FROM dim_date) GROUP BY 1),"
    " g AS (SELECT CASE WHEN coalesce(dur.video_duration, 0) <= 300 THEN '1. <=5m'"
    " WHEN dur.video_duration <= 900 THEN '2. 5m-15m'"
    " WHEN dur.video_duration <= 1800 THEN '3. 15m-30m'"
    " WHEN dur.video_duration <= 3600 THEN '4. 30m- 60m' ELSE '5. >60m' END AS duration_group,"
    " count(*) AS videos, sum(on_last) AS sl, sum(on_first) AS sf"
    " FROM pv LEFT JOIN dur ON dur.video_id = pv.video_id GROUP BY 1)"
    " SELECT duration_group, videos,"
    " CAST(CASE WHEN sl IS NULL AND sf IS NULL THEN NULL"
    " ELSE coalesce(sl, 0) - coalesce(sf, 0) END AS BIGINT) AS views_gained,"
    " CASE WHEN videos = 0 THEN 0.0 ELSE CAST(CASE WHEN sl IS NULL AND sf IS NULL THEN NULL"
    " ELSE coalesce(sl, 0) - coalesce(sf, 0) END AS DOUBLE) / videos END AS view_per_video"
    " FROM g"
)

DATE_HIERARCHY_ROLLUP_SQL = STAR_SCHEMA_CTES + _SELECTED_CHANNEL + (
    ", ch AS (SELECT d_date, view_count, " + _change_sql("view_count") + " AS view_change"
    " FROM sel WINDOW w AS (PARTITION BY channel_id ORDER BY d_date)),"
    " x AS (SELECT CAST(year(d_date) AS INTEGER) AS y,"
    " CAST(floor((month(d_date) + 2) / 3) AS INTEGER) AS q,"
    " CAST(month(d_date) AS INTEGER) AS m, d_date, view_change, view_count FROM ch)"
    " SELECT 'day' AS level, y AS year, q AS quarter_no, m AS month_no, d_date,"
    " CAST(sum(view_change) AS BIGINT) AS view_change, CAST(sum(view_count) AS BIGINT) AS view_sum"
    " FROM x GROUP BY y, q, m, d_date"
    " UNION ALL SELECT 'month', y, q, m, NULL, CAST(sum(view_change) AS BIGINT),"
    " CAST(sum(view_count) AS BIGINT) FROM x GROUP BY y, q, m"
    " UNION ALL SELECT 'quarter', y, q, NULL, NULL, CAST(sum(view_change) AS BIGINT),"
    " CAST(sum(view_count) AS BIGINT) FROM x GROUP BY y, q"
    " UNION ALL SELECT 'year', y, NULL, NULL, NULL, CAST(sum(view_change) AS BIGINT),"
    " CAST(sum(view_count) AS BIGINT) FROM x GROUP BY y"
    " UNION ALL SELECT 'all', NULL, NULL, NULL, NULL, CAST(sum(view_change) AS BIGINT),"
    " CAST(sum(view_count) AS BIGINT) FROM x"
)

CHANNEL_TREND_SQL = STAR_SCHEMA_CTES + (
    ", s AS (SELECT d_date, CAST(sum(view_count) AS BIGINT) AS v,"
    " CAST(sum(subscriber_count) AS BIGINT) AS u FROM fact_channel_overview GROUP BY 1)"
    " SELECT d.d_date, s.v AS view_count, s.u AS subscriber_count"
    " FROM dim_date d LEFT JOIN s ON s.d_date = d.d_date"
)
