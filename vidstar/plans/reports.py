"""Reports for planning and for trusting the numbers: gaps, growth by attribute, audiences and the dashboard table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vidstar.functions import to_day, yyyymmdd_to_date
from vidstar.jobs.transform import refresh_dashboard
from vidstar.operators import comments as comment_ops
from vidstar.operators import crawls, measures, star
from vidstar.operators.staging import staged_snapshot, staged_upsert
from vidstar.plans import dashboard, history
from vidstar.plans.io import table
from vidstar.plans.scalars import COMPACT_DATE_SQL, EXPORT_DATE_SQL, LANDED_TABLES, TO_COUNT_SQL, TO_DAY_SQL, UTC_TS_SQL
from vidstar.plans.warehouse import STAR_SCHEMA_CTES
from vidstar.schemas import VIDEO_DETAILS
from vidstar.session import run_dir

Day = dt.date | str | None


def crawl_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages and ids that each crawl day asked for and did not get."""
    return crawls.crawl_gaps(table(spark, data_dir, "crawl_pages"))


def playlist_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos that entered or left each playlist between crawl days."""
    return crawls.playlist_changes(table(spark, data_dir, "crawl_pages"))


def landing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a landing file is missing or came late."""
    return crawls.landing_gaps({name: table(spark, data_dir, name) for name in LANDED_TABLES})


def growth_by_attribute(spark: SparkSession, data_dir: str, lo: Day = None, hi: Day = None) -> DataFrame:
    """Daily growth of views, likes and comments by playlist title, duration group and publish year."""
    details = table(spark, data_dir, "video_details")
    attributes = star.video_attributes(table(spark, data_dir, "all_videos"), table(spark, data_dir, "video_playlists"),
                                       table(spark, data_dir, "playlist"), details)
    return measures.growth_by_attribute(star.fact_video_detail(details), attributes, lo, hi)


def view_curve_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median views of each channel's videos at each age in days."""
    details = table(spark, data_dir, "video_details")
    pairs = star.channel_videos(table(spark, data_dir, "channel_overview"), table(spark, data_dir, "all_videos"))
    published = staged_upsert(details, VIDEO_DETAILS).select("video_id", to_day("published_at").alias("publish_date"))
    return measures.view_curve_by_age(star.fact_video_detail(details), pairs, published)


def returning_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and returning accounts that write on each channel, by month."""
    return comment_ops.returning_commenters(table(spark, data_dir, "video_comments"), table(spark, data_dir, "video_replies"))


def comment_sentiment_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of positive and negative comments for each video and day."""
    return comment_ops.comment_sentiment_by_day(table(spark, data_dir, "video_comments"), table(spark, data_dir, "mood_words"))


def dashboard_refresh(spark: SparkSession, data_dir: str, lo: Day = None, hi: Day = None,
                      channels: Sequence[str] | None = None) -> DataFrame:
    """Every dashboard measure for the selected dates and channels, written as one table and read back."""
    overview, details = table(spark, data_dir, "channel_overview"), table(spark, data_dir, "video_details")
    models = {"fact_channel_overview": star.fact_channel_overview(overview), "fact_video_detail": star.fact_video_detail(details),
              "dim_date": star.dim_date(overview)}
    pairs = star.channel_videos(overview, table(spark, data_dir, "all_videos"))
    return refresh_dashboard(spark, models, star.video_duration_groups(details), pairs, run_dir(spark, "dashboard"), lo, hi, channels)


def channel_engagement_range(spark: SparkSession, data_dir: str, lo: Day = "2024-12-15", hi: Day = "2025-01-31") -> DataFrame:
    """Daily engagement of each channel's videos within a date range."""
    pairs = star.channel_videos(table(spark, data_dir, "channel_overview"), table(spark, data_dir, "all_videos"))
    return measures.channel_engagement_range(star.fact_video_detail(table(spark, data_dir, "video_details")), pairs, lo, hi)


def video_duration_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a video's duration changed, which repeats its key in the video dimension."""
    landed = table(spark, data_dir, "video_details").unionByName(table(spark, data_dir, "recut_videos"))
    daily = staged_snapshot(landed, VIDEO_DETAILS)
    return measures.duration_changes(daily.select("video_id", yyyymmdd_to_date("export_date").alias("d_date"), "video_duration"))


def growth_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per day that each video gained under each of its titles."""
    return measures.growth_by_title(dashboard.video_view_growth(spark, data_dir), history.video_title_history(spark, data_dir))


def restated_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published daily view growth that late files changed afterwards."""
    return measures.restated_growth(table(spark, data_dir, "video_details"))


LANDING_GAPS_SQL = "WITH f AS (" + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {COMPACT_DATE_SQL.format(c='d')} AS day, timezone('UTC', file_modified) AS t FROM"
    f" (SELECT {EXPORT_DATE_SQL.format(c='source_file')} AS d, file_modified FROM {name})" for name in LANDED_TABLES
) + """), w AS (SELECT table_name, day, CAST(min(t) AS DATE) AS written FROM f WHERE day IS NOT NULL GROUP BY 1, 2),
g AS (SELECT n AS table_name, CAST(unnest(generate_series((SELECT min(day) FROM w), (SELECT max(day) FROM w), INTERVAL 1 DAY)) AS DATE) AS day
      FROM (SELECT unnest([""" + ", ".join(f"'{n}'" for n in LANDED_TABLES) + """]) AS n))
SELECT g.table_name, g.day, CASE WHEN w.day IS NULL THEN 'missing' ELSE 'late' END AS status, CAST(w.written - w.day AS INTEGER) AS days_late
FROM g LEFT JOIN w ON w.table_name = g.table_name AND w.day = g.day WHERE w.day IS NULL OR w.written > w.day"""

GROWTH_BY_ATTRIBUTE_SQL = STAR_SCHEMA_CTES + """, c AS (SELECT video_id, d_date,
  coalesce(video_view_count - lag(video_view_count) OVER w, 0) AS v, coalesce(video_like_count - lag(video_like_count) OVER w, 0) AS l,
  coalesce(video_comment_count - lag(video_comment_count) OVER w, 0) AS k FROM fact_video_detail WINDOW w AS (PARTITION BY video_id ORDER BY d_date)),
d AS (SELECT video_id, coalesce(video_duration, 0) AS s FROM vd_s QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY export_date DESC) = 1),
a AS (SELECT t.video_id, t.playlist_title, CASE WHEN d.video_id IS NULL THEN NULL WHEN s <= 300 THEN '1. <=5m' WHEN s <= 900 THEN '2. 5m-15m'
  WHEN s <= 1800 THEN '3. 15m-30m' WHEN s <= 3600 THEN '4. 30m- 60m' ELSE '5. >60m' END AS duration_group,
  CAST(year(""" + TO_DAY_SQL.format(c="av_s.video_published_at") + """) AS VARCHAR) AS publish_year
  FROM titled t JOIN av_s ON av_s.video_id = t.video_id LEFT JOIN d ON d.video_id = t.video_id),
r AS (""" + " UNION ALL ".join(
    f"SELECT c.*, '{n}' AS attribute, a.{n} AS attribute_value FROM c LEFT JOIN a ON a.video_id = c.video_id"
    for n in ("playlist_title", "duration_group", "publish_year")) + """)
SELECT d_date, attribute, attribute_value, CAST(sum(v) AS BIGINT) AS view_change, CAST(sum(l) AS BIGINT) AS like_change,
CAST(sum(k) AS BIGINT) AS comment_change FROM r GROUP BY 1, 2, 3"""

VIEW_CURVE_BY_AGE_SQL = STAR_SCHEMA_CTES + """, pub AS (SELECT video_id, """ + TO_DAY_SQL.format(c="published_at") + """ AS p FROM vd_s
  QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY export_date DESC) = 1),
pairs AS (SELECT DISTINCT c.channel_id, a.video_id FROM all_videos a JOIN channel_overview c ON c.playlist_id = a.playlist_id)
SELECT channel_id, CAST(d_date - p AS INTEGER) AS age_days, count(*) AS videos, CAST(median(video_view_count) AS DOUBLE) AS median_views
FROM fact_video_detail f JOIN pub ON pub.video_id = f.video_id JOIN pairs ON pairs.video_id = f.video_id
WHERE video_view_count IS NOT NULL AND d_date >= p GROUP BY 1, 2"""

RETURNING_COMMENTERS_SQL = """WITH r AS (
  SELECT channel_id, comment_author_channel_id AS account, """ + UTC_TS_SQL.format(c="comment_published_at") + """ AS t FROM video_comments
  UNION ALL SELECT p.channel_id, reply_channel_id, """ + UTC_TS_SQL.format(c="reply_published_at") + """ FROM video_replies
  JOIN (SELECT DISTINCT comment_id, channel_id FROM video_comments) p ON p.comment_id = comment_id_parrent),
m AS (SELECT DISTINCT channel_id, account, CAST(date_trunc('month', t) AS DATE) AS month FROM r WHERE account IS NOT NULL AND t IS NOT NULL),
f AS (SELECT *, month = min(month) OVER (PARTITION BY channel_id, account) AS first FROM m)
SELECT channel_id, month, count(*) AS accounts, count(*) FILTER (first) AS new_accounts, count(*) FILTER (NOT first) AS returning_accounts FROM f GROUP BY 1, 2"""

COMMENT_SENTIMENT_BY_DAY_SQL = r"""WITH c AS (SELECT comment_id, video_id, comment_text_display AS t, """ + TO_DAY_SQL.format(c="comment_published_at") + r""" AS day
  FROM video_comments QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY """ + UTC_TS_SQL.format(c="comment_updated_at") + r""" DESC NULLS LAST,
  file_modified DESC NULLS LAST, source_file DESC NULLS LAST) = 1),
w AS (SELECT lower(trim(word)) AS word, bool_or(mood = 'positive') AS p, bool_or(mood = 'negative') AS n FROM mood_words GROUP BY 1),
x AS (SELECT comment_id, video_id, day, unnest(list_distinct(regexp_extract_all(t, '[\p{L}\p{M}\p{Nd}]+')) || ['']) AS word FROM c WHERE day IS NOT NULL),
j AS (SELECT comment_id, video_id, day, max(coalesce(p, false)::INT) AS p, max(coalesce(n, false)::INT) AS n FROM x LEFT JOIN w ON w.word = lower(x.word) GROUP BY ALL)
SELECT video_id, day, count(*) AS comments, avg(p) AS positive_share, avg(n) AS negative_share FROM j GROUP BY 1, 2"""

CHANNEL_ENGAGEMENT_RANGE_SQL = STAR_SCHEMA_CTES + """, pairs AS (SELECT DISTINCT c.channel_id, a.video_id FROM all_videos a
  JOIN channel_overview c ON c.playlist_id = a.playlist_id)
SELECT channel_id, d_date, CAST(sum(video_view_count) AS BIGINT) AS views, CAST(sum(video_like_count) AS BIGINT) AS likes,
  CAST(sum(video_comment_count) AS BIGINT) AS comments, CASE WHEN coalesce(sum(video_view_count), 0) = 0 THEN 0.0
  ELSE (coalesce(sum(video_like_count), 0) + coalesce(sum(video_comment_count), 0)) / sum(video_view_count) END AS engagement_rate
FROM fact_video_detail f JOIN pairs ON pairs.video_id = f.video_id WHERE d_date BETWEEN '2024-12-15' AND '2025-01-31' GROUP BY 1, 2"""

VIDEO_DURATION_CHANGES_SQL = "WITH r AS (SELECT *, " + EXPORT_DATE_SQL.format(c="source_file") + """ AS e FROM
  (SELECT * FROM video_details UNION ALL BY NAME SELECT * FROM recut_videos)),
s AS (SELECT video_id, """ + COMPACT_DATE_SQL.format(c="e") + """ AS d_date, video_duration FROM r WHERE e IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY video_id, e ORDER BY file_modified DESC NULLS LAST) = 1),
l AS (SELECT video_id, d_date, lag(d_date) OVER w AS previous_date, lag(video_duration) OVER w AS old_duration, video_duration AS new_duration
  FROM s WINDOW w AS (PARTITION BY video_id ORDER BY d_date))
SELECT * FROM l WHERE previous_date IS NOT NULL AND old_duration IS DISTINCT FROM new_duration"""

GROWTH_BY_TITLE_SQL = f"""SELECT g.video_id, h.start_date, h.video_title, CAST(sum(view_change) AS BIGINT) AS views_gained,
CAST(sum(coalesce(days_since_previous, 0)) AS BIGINT) AS days,
CASE WHEN sum(coalesce(days_since_previous, 0)) = 0 THEN 0.0 ELSE sum(view_change) / sum(days_since_previous) END AS views_per_day
FROM ({dashboard.VIDEO_VIEW_GROWTH_SQL}) g JOIN ({history.VIDEO_TITLE_HISTORY_SQL}) h ON h.video_id = g.video_id
AND g.d_date >= h.start_date AND (h.end_date IS NULL OR g.d_date <= h.end_date) GROUP BY 1, 2, 3"""

RESTATED_GROWTH_SQL = "WITH r AS (SELECT video_id, views, file_modified, " + COMPACT_DATE_SQL.format(c="e") + """ AS d_date,
  CAST(timezone('UTC', file_modified) AS DATE) AS written FROM (SELECT *, """ + EXPORT_DATE_SQL.format(c="source_file") + """ AS e,
  """ + TO_COUNT_SQL.format(c="video_view_count") + """ AS views FROM video_details) WHERE e IS NOT NULL),
p AS (SELECT DISTINCT written AS p FROM r),
s AS (SELECT p, video_id, d_date, views FROM p JOIN r ON written <= p QUALIFY row_number() OVER
  (PARTITION BY p, video_id, d_date ORDER BY file_modified DESC NULLS LAST) = 1),
c AS (SELECT p, video_id, d_date, coalesce(views - lag(views) OVER (PARTITION BY p, video_id ORDER BY d_date), 0) AS change FROM s)
SELECT video_id, d_date, min(p) AS first_published, CAST(arg_min(change, p) AS BIGINT) AS first_change, CAST(arg_max(change, p) AS BIGINT) AS final_change
FROM c GROUP BY 1, 2 HAVING arg_min(change, p) <> arg_max(change, p)"""

# Measure: its own SQL, its keys in the dashboard table, and its value.
_MEASURES = {
    "view_per_day": (dashboard.VIEW_PER_DAY_SQL, "channel_id, d_date, NULL", "view_change"),
    "subscriber_per_day": (dashboard.SUBSCRIBER_PER_DAY_SQL, "channel_id, d_date, NULL", "subscriber_change"),
    "video_per_day": (dashboard.VIDEO_PER_DAY_SQL, "channel_id, d_date, NULL", "video_change"),
    "like_per_day": (dashboard.LIKE_PER_DAY_SQL, "NULL, d_date, NULL", "like_change"),
    "comment_per_day": (dashboard.COMMENT_PER_DAY_SQL, "NULL, d_date, NULL", "comment_change"),
    "count_view_latest": (dashboard.COUNT_VIEW_LATEST_SQL, "channel_id, d_latest, NULL", "view_count"),
    "count_subscriber_latest": (dashboard.COUNT_SUBSCRIBER_LATEST_SQL, "channel_id, d_latest, NULL", "subscriber_count"),
    "count_video_latest": (dashboard.COUNT_VIDEO_LATEST_SQL, "channel_id, d_latest, NULL", "video_count"),
    "count_like_latest": (dashboard.COUNT_LIKE_LATEST_SQL, "NULL, d_latest, NULL", "like_count"),
    "count_comment_latest": (dashboard.COUNT_COMMENT_LATEST_SQL, "NULL, d_latest, NULL", "comment_count"),
    "view_per_video": (dashboard.VIEW_PER_VIDEO_SQL, "NULL, NULL, duration_group", "view_per_video"),
}
DASHBOARD_REFRESH_SQL = (
    "SELECT * FROM (SELECT NULL::VARCHAR AS measure, NULL::VARCHAR AS channel_id, NULL::DATE AS d_date,"
    " NULL::VARCHAR AS duration_group, NULL::DOUBLE AS value WHERE false"
    + "".join(f" UNION ALL SELECT '{name}', {keys}, {value} FROM ({sql})" for name, (sql, keys, value) in _MEASURES.items()) + ")")
