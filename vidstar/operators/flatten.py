"""Flatten API items into the seven entity tables.

Each flattener takes the item rows of one resource (see
``vidstar.sources.api_pages.page_items``) and selects nested members by
path. A missing member becomes NULL rather than an error; values are taken
as sent, without trimming or case changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidstar.functions import duration_seconds
from vidstar.sources.api_pages import page_items

ID_COLUMNS = ("page_id", "item_pos")


def _get(obj: str, path: str, typ: str = "string") -> Column:
    return F.try_variant_get(obj, path, typ)


def _ids() -> list[Column]:
    return [F.col("page_id"), F.col("item_pos").cast("int").alias("item_pos")]


def flatten_channels(pages: DataFrame) -> DataFrame:
    """Channel items to the nine channel_overview columns."""
    items = page_items(pages, "channels")
    return items.select(
        *_ids(),
        _get("item", "$.id").alias("channel_id"),
        _get("item", "$.snippet.title").alias("channel_name"),
        _get("item", "$.snippet.description").alias("description"),
        _get("item", "$.snippet.publishedAt").alias("published_at"),
        _get("item", "$.snippet.country").alias("country"),
        _get("item", "$.statistics.viewCount").alias("view_count"),
        _get("item", "$.statistics.subscriberCount").alias("subscriber_count"),
        _get("item", "$.statistics.videoCount").alias("video_count"),
        _get("item", "$.contentDetails.relatedPlaylists.uploads").alias("playlist_id"),
        "fetched_at",
    )


def flatten_playlist_items(pages: DataFrame) -> DataFrame:
    """Playlist entries (uploads and ordinary playlists) to five columns.

    A missing publish time is the text ``N/A``, as the crawler stores it.
    """
    items = page_items(pages, "playlistItems")
    return items.select(
        *_ids(),
        _get("item", "$.contentDetails.videoId").alias("video_id"),
        F.coalesce(
            _get("item", "$.contentDetails.videoPublishedAt"), F.lit("N/A")
        ).alias("video_published_at"),
        _get("item", "$.snippet.title").alias("video_title"),
        _get("item", "$.snippet.description").alias("video_description"),
        _get("item", "$.snippet.playlistId").alias("playlist_id"),
        "request_key",
        "fetched_at",
    )


def flatten_video_details(pages: DataFrame) -> DataFrame:
    """Video items to video_details, with the duration in whole seconds."""
    items = page_items(pages, "videos")
    return items.select(
        *_ids(),
        _get("item", "$.id").alias("video_id"),
        _get("item", "$.snippet.publishedAt").alias("published_at"),
        _get("item", "$.snippet.title").alias("video_title"),
        _get("item", "$.snippet.description").alias("video_description"),
        _get("item", "$.snippet.categoryId").alias("category_id"),
        duration_seconds(_get("item", "$.contentDetails.duration")).alias("video_duration"),
        _get("item", "$.statistics.viewCount").alias("video_view_count"),
        _get("item", "$.statistics.likeCount").alias("video_like_count"),
        _get("item", "$.statistics.commentCount").alias("video_comment_count"),
        "fetched_at",
    )


def video_duration_texts(pages: DataFrame) -> DataFrame:
    """The raw ISO duration text of every video item."""
    items = page_items(pages, "videos")
    return items.select(_get("item", "$.contentDetails.duration").alias("duration_text"))


def flatten_comments(pages: DataFrame) -> DataFrame:
    """Comment threads to the eleven top-level comment columns."""
    items = page_items(pages, "commentThreads")
    s = "$.snippet.topLevelComment.snippet"
    return items.select(
        *_ids(),
        _get("item", "$.id").alias("comment_id"),
        _get("item", "$.snippet.channelId").alias("channel_id"),
        _get("item", "$.snippet.videoId").alias("video_id"),
        _get("item", f"{s}.textDisplay").alias("comment_text_display"),
        _get("item", f"{s}.authorDisplayName").alias("comment_author"),
        _get("item", f"{s}.authorChannelUrl").alias("comment_author_url"),
        _get("item", f"{s}.authorChannelId.value").alias("comment_author_channel_id"),
        _get("item", f"{s}.likeCount", "bigint").alias("comment_like_count"),
        _get("item", f"{s}.publishedAt").alias("comment_published_at"),
        _get("item", f"{s}.updatedAt").alias("comment_updated_at"),
        _get("item", "$.snippet.totalReplyCount", "bigint").alias("comment_reply_count"),
        "fetched_at",
    )


def flatten_replies(pages: DataFrame) -> DataFrame:
    """Replies embedded in comment threads, one row per reply.

    A thread without ``replies`` gives no row (an inner explode).
    """
    items = page_items(pages, "commentThreads")
    replies = items.select(
        *_ids(),
        "fetched_at",
        F.posexplode(_get("item", "$.replies.comments", "array<variant>")).alias(
            "reply_pos", "reply"
        ),
    )
    return replies.select(
        "page_id",
        "item_pos",
        F.col("reply_pos").cast("int").alias("reply_pos"),
        _get("reply", "$.id").alias("reply_comment_id"),
        _get("reply", "$.snippet.parentId").alias("comment_id_parrent"),
        _get("reply", "$.snippet.textDisplay").alias("reply_text_display"),
        _get("reply", "$.snippet.authorDisplayName").alias("reply_author"),
        _get("reply", "$.snippet.authorChannelUrl").alias("reply_author_url"),
        _get("reply", "$.snippet.authorChannelId.value").alias("reply_channel_id"),
        _get("reply", "$.snippet.likeCount", "bigint").alias("reply_like_count"),
        _get("reply", "$.snippet.publishedAt").alias("reply_published_at"),
        _get("reply", "$.snippet.updatedAt").alias("reply_updated_at"),
        "fetched_at",
    )


def flatten_playlists(pages: DataFrame) -> DataFrame:
    """Playlist items of every page to the four playlist columns."""
    items = page_items(pages, "playlists")
    return items.select(
        *_ids(),
        _get("item", "$.id").alias("playlist_id"),
        _get("item", "$.snippet.publishedAt").alias("published_at"),
        _get("item", "$.snippet.channelId").alias("channel_id"),
        _get("item", "$.snippet.title").alias("playlist_title"),
        "fetched_at",
    )
