"""Queries over saved API pages: items, failed pages and the six flattenings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidstar.functions import duration_seconds as duration_seconds_of
from vidstar.operators import flatten
from vidstar.plans.io import table
from vidstar.sources import api_pages


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "api_pages")


def read_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of every good page, one row each, with page order kept."""
    return api_pages.read_api_pages(_pages(spark, data_dir))


def quarantine_failed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages skipped as unparsable, API errors or without items, with why."""
    return api_pages.quarantine_failed_pages(_pages(spark, data_dir))


def flatten_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel items as the nine channel_overview columns."""
    return flatten.flatten_channels(_pages(spark, data_dir)).drop("fetched_at")


def flatten_playlist_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playlist entries (uploads and ordinary playlists) as five columns."""
    return flatten.flatten_playlist_items(_pages(spark, data_dir)).drop("request_key",
                                                                        "fetched_at")


def flatten_video_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Video items as video_details, durations in whole seconds."""
    return flatten.flatten_video_details(_pages(spark, data_dir)).drop("fetched_at")


def flatten_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment threads as the eleven top-level comment columns."""
    return flatten.flatten_comments(_pages(spark, data_dir)).drop("fetched_at")


def flatten_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies embedded in comment threads, one row per reply."""
    return flatten.flatten_replies(_pages(spark, data_dir)).drop("fetched_at")


def flatten_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playlists of every page as the four playlist columns."""
    return flatten.flatten_playlists(_pages(spark, data_dir)).drop("fetched_at")


def duration_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct ISO-8601 duration text of the video pages, in seconds."""
    texts = flatten.video_duration_texts(_pages(spark, data_dir))
    distinct = texts.where(F.col("duration_text").isNotNull()).distinct()
    return distinct.select("duration_text", duration_seconds_of("duration_text").alias("seconds"))


# Items of good pages: parseable JSON objects with an items array and no
# error member.
GOOD_ITEMS_SQL = r"""
WITH checked AS (
  SELECT *,
         CASE WHEN NOT json_valid(body) THEN 'unparsable'
              WHEN json_type(body) <> 'OBJECT' THEN 'unparsable'
              WHEN json_extract(body, '$.error') IS NOT NULL THEN 'error'
              WHEN coalesce(json_type(body, '$.items'), '') <> 'ARRAY' THEN 'no_items'
         END AS reason
  FROM api_pages
),
good AS (SELECT * FROM checked WHERE reason IS NULL),
items AS (
  SELECT g.page_id, g.resource, g.request_key, g.page_no, g.body,
         CAST(i.key AS INTEGER) AS item_pos, i.value AS item
  FROM good g, json_each(g.body, '$.items') i
)
"""

READ_API_PAGES_SQL = GOOD_ITEMS_SQL + r"""
SELECT page_id, resource, request_key, page_no, item_pos,
       json_extract_string(item, '$.kind') AS item_kind,
       CASE WHEN json_type(item, '$.id') = 'VARCHAR'
            THEN json_extract_string(item, '$.id') END AS item_id,
       json_extract_string(body, '$.nextPageToken') AS next_page_token
FROM items
"""

QUARANTINE_FAILED_PAGES_SQL = GOOD_ITEMS_SQL + r"""
SELECT page_id, resource, request_key, reason,
       CASE WHEN reason = 'error'
            THEN TRY_CAST(json_extract(body, '$.error.code') AS INTEGER) END AS error_code,
       CASE WHEN reason = 'error'
            THEN json_extract_string(body, '$.error.message') END AS error_message
FROM checked
WHERE reason IS NOT NULL
"""

FLATTEN_CHANNELS_SQL = GOOD_ITEMS_SQL + r"""
SELECT page_id, item_pos,
       json_extract_string(item, '$.id') AS channel_id,
       json_extract_string(item, '$.snippet.title') AS channel_name,
       json_extract_string(item, '$.snippet.description') AS description,
       json_extract_string(item, '$.snippet.publishedAt') AS published_at,
       json_extract_string(item, '$.snippet.country') AS country,
       json_extract_string(item, '$.statistics.viewCount') AS view_count,
       json_extract_string(item, '$.statistics.subscriberCount') AS subscriber_count,
       json_extract_string(item, '$.statistics.videoCount') AS video_count,
       json_extract_string(item, '$.contentDetails.relatedPlaylists.uploads') AS playlist_id
FROM items WHERE resource = 'channels'
"""

FLATTEN_PLAYLIST_ITEMS_SQL = GOOD_ITEMS_SQL + r"""
SELECT page_id, item_pos,
       json_extract_string(item, '$.contentDetails.videoId') AS video_id,
       coalesce(json_extract_string(item, '$.contentDetails.videoPublishedAt'), 'N/A')
         AS video_published_at,
       json_extract_string(item, '$.snippet.title') AS video_title,
       json_extract_string(item, '$.snippet.description') AS video_description,
       json_extract_string(item, '$.snippet.playlistId') AS playlist_id
FROM items WHERE resource = 'playlistItems'
"""

# Seconds of an ISO-8601 duration text held in column d.
DURATION_OF_D_SQL = r"""
CASE WHEN regexp_full_match(d, 'P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:[.,]\d+)?S)?)?')
          AND regexp_matches(d, '[0-9]')
     THEN 604800 * coalesce(TRY_CAST(NULLIF(regexp_extract(d, '^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:[.,]\d+)?S)?)?$', 1), '') AS BIGINT), 0)
        + 86400 * coalesce(TRY_CAST(NULLIF(regexp_extract(d, '^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:[.,]\d+)?S)?)?$', 2), '') AS BIGINT), 0)
        + 3600 * coalesce(TRY_CAST(NULLIF(regexp_extract(d, '^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:[.,]\d+)?S)?)?$', 3), '') AS BIGINT), 0)
        + 60 * coalesce(TRY_CAST(NULLIF(regexp_extract(d, '^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:[.,]\d+)?S)?)?$', 4), '') AS BIGINT), 0)
        + coalesce(TRY_CAST(NULLIF(regexp_extract(d, '^P(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:[.,]\d+)?S)?)?$', 5), '') AS BIGINT), 0)
END
"""

FLATTEN_VIDEO_DETAILS_SQL = GOOD_ITEMS_SQL + r"""
, v AS (
  SELECT page_id, item_pos, item,
         json_extract_string(item, '$.contentDetails.duration') AS d
  FROM items WHERE resource = 'videos'
)
SELECT page_id, item_pos,
       json_extract_string(item, '$.id') AS video_id,
       json_extract_string(item, '$.snippet.publishedAt') AS published_at,
       json_extract_string(item, '$.snippet.title') AS video_title,
       json_extract_string(item, '$.snippet.description') AS video_description,
       json_extract_string(item, '$.snippet.categoryId') AS category_id,
       CAST(""" + DURATION_OF_D_SQL + r""" AS BIGINT) AS video_duration,
       json_extract_string(item, '$.statistics.viewCount') AS video_view_count,
       json_extract_string(item, '$.statistics.likeCount') AS video_like_count,
       json_extract_string(item, '$.statistics.commentCount') AS video_comment_count
FROM v
"""

DURATION_SECONDS_SQL = GOOD_ITEMS_SQL + r"""
, t AS (
  SELECT DISTINCT json_extract_string(item, '$.contentDetails.duration') AS d
  FROM items WHERE resource = 'videos'
)
SELECT d AS duration_text, CAST(""" + DURATION_OF_D_SQL + r""" AS BIGINT) AS seconds
FROM t WHERE d IS NOT NULL
"""

FLATTEN_COMMENTS_SQL = GOOD_ITEMS_SQL + r"""
SELECT page_id, item_pos,
       json_extract_string(item, '$.id') AS comment_id,
       json_extract_string(item, '$.snippet.channelId') AS channel_id,
       json_extract_string(item, '$.snippet.videoId') AS video_id,
       json_extract_string(item, '$.snippet.topLevelComment.snippet.textDisplay') AS comment_text_display,
       json_extract_string(item, '$.snippet.topLevelComment.snippet.authorDisplayName') AS comment_author,
       json_extract_string(item, '$.snippet.topLevelComment.snippet.authorChannelUrl') AS comment_author_url,
       json_extract_string(item, '$.snippet.topLevelComment.snippet.authorChannelId.value') AS comment_author_channel_id,
       TRY_CAST(json_extract(item, '$.snippet.topLevelComment.snippet.likeCount') AS BIGINT) AS comment_like_count,
       json_extract_string(item, '$.snippet.topLevelComment.snippet.publishedAt') AS comment_published_at,
       json_extract_string(item, '$.snippet.topLevelComment.snippet.updatedAt') AS comment_updated_at,
       TRY_CAST(json_extract(item, '$.snippet.totalReplyCount') AS BIGINT) AS comment_reply_count
FROM items WHERE resource = 'commentThreads'
"""

FLATTEN_REPLIES_SQL = GOOD_ITEMS_SQL + r"""
SELECT i.page_id, i.item_pos, CAST(r.key AS INTEGER) AS reply_pos,
       json_extract_string(r.value, '$.id') AS reply_comment_id,
       json_extract_string(r.value, '$.snippet.parentId') AS comment_id_parrent,
       json_extract_string(r.value, '$.snippet.textDisplay') AS reply_text_display,
       json_extract_string(r.value, '$.snippet.authorDisplayName') AS reply_author,
       json_extract_string(r.value, '$.snippet.authorChannelUrl') AS reply_author_url,
       json_extract_string(r.value, '$.snippet.authorChannelId.value') AS reply_channel_id,
       TRY_CAST(json_extract(r.value, '$.snippet.likeCount') AS BIGINT) AS reply_like_count,
       json_extract_string(r.value, '$.snippet.publishedAt') AS reply_published_at,
       json_extract_string(r.value, '$.snippet.updatedAt') AS reply_updated_at
FROM items i, json_each(i.item, '$.replies.comments') r
WHERE i.resource = 'commentThreads'
"""

FLATTEN_PLAYLISTS_SQL = GOOD_ITEMS_SQL + r"""
SELECT page_id, item_pos,
       json_extract_string(item, '$.id') AS playlist_id,
       json_extract_string(item, '$.snippet.publishedAt') AS published_at,
       json_extract_string(item, '$.snippet.channelId') AS channel_id,
       json_extract_string(item, '$.snippet.title') AS playlist_title
FROM items WHERE resource = 'playlists'
"""
