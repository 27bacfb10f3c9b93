"""The seven landed entities: their columns, keys and load strategies.

Column order matters: the stored ``row_hash`` concatenates values in this
order. Every landed row also carries ``source_file`` (its landing path) and
``file_modified`` (when that file was written); together they are what the
incremental loads and the export date are derived from.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LANDING_COLUMNS = ("source_file", "file_modified")

_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
          "timestamp": T.TimestampType(), "date": T.DateType()}


@dataclass(frozen=True)
class Entity:
    """A landed entity and how it is loaded into staging."""

    name: str
    columns: tuple[str, ...]
    keys: tuple[str, ...]
    strategy: str  # "append", "upsert", "snapshot" or "scd2"
    # Extra ordering after (export_date, file_modified) when several rows of
    # one key compete, as (column, descending).
    tie_break: tuple[tuple[str, bool], ...] = ()
    # Non-string landed columns and their Spark types.
    typed: tuple[tuple[str, str], ...] = ()

    def landed_schema(self) -> T.StructType:
        types = dict(self.typed)
        fields = [
            T.StructField(c, _TYPES[types.get(c, "string")], True)
            for c in self.columns
        ]
        fields += [
            T.StructField("source_file", T.StringType(), True),
            T.StructField("file_modified", T.TimestampType(), True),
        ]
        return T.StructType(fields)


CHANNEL_OVERVIEW = Entity(
    "channel_overview",
    ("channel_id", "channel_name", "description", "published_at", "country",
     "view_count", "subscriber_count", "video_count", "playlist_id"),
    ("channel_id",),
    "snapshot",
)
ALL_VIDEOS = Entity(
    "all_videos",
    ("video_id", "video_published_at", "video_title", "video_description", "playlist_id"),
    ("video_id",),
    "upsert",
)
VIDEO_DETAILS = Entity(
    "video_details",
    ("video_id", "published_at", "video_title", "video_description", "category_id",
     "video_duration", "video_view_count", "video_like_count", "video_comment_count"),
    ("video_id",),
    "snapshot",
    typed=(("video_duration", "bigint"),),
)
VIDEO_COMMENTS = Entity(
    "video_comments",
    ("comment_id", "channel_id", "video_id", "comment_text_display", "comment_author",
     "comment_author_url", "comment_author_channel_id", "comment_like_count",
     "comment_published_at", "comment_updated_at", "comment_reply_count"),
    ("comment_id",),
    "append",
    typed=(("comment_like_count", "bigint"), ("comment_reply_count", "bigint")),
)
VIDEO_REPLIES = Entity(
    "video_replies",
    ("reply_comment_id", "comment_id_parrent", "reply_text_display", "reply_author",
     "reply_author_url", "reply_channel_id", "reply_like_count", "reply_published_at",
     "reply_updated_at"),
    ("reply_comment_id",),
    "append",
    typed=(("reply_like_count", "bigint"),),
)
PLAYLIST = Entity(
    "playlist",
    ("playlist_id", "published_at", "channel_id", "playlist_title"),
    ("playlist_id",),
    "upsert",
)
VIDEO_PLAYLISTS = Entity(
    "video_playlists",
    ALL_VIDEOS.columns,
    ("video_id",),
    "upsert",
    # A video in several playlists of one file keeps the greatest playlist id.
    tie_break=(("playlist_id", True),),
)

ENTITIES = {
    e.name: e
    for e in (CHANNEL_OVERVIEW, ALL_VIDEOS, VIDEO_DETAILS, VIDEO_COMMENTS,
              VIDEO_REPLIES, PLAYLIST, VIDEO_PLAYLISTS)
}

STRATEGIES = ("append", "upsert", "snapshot", "scd2")

# Raw API pages as saved by the crawler.
API_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType(), True),
    T.StructField("resource", T.StringType(), True),
    T.StructField("request_key", T.StringType(), True),
    T.StructField("page_no", T.IntegerType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("body", T.StringType(), True),
])

# Incremental marks: one per (table_name, kind).
MARKS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("last_updated", T.TimestampType(), True),
    T.StructField("saved_seq", T.LongType(), False),
])


def staged_schema(entity: Entity) -> T.StructType:
    """Staging form of an entity: every column text, export date and row hash."""
    names = list(entity.columns) + ["export_date", "row_hash"]
    return T.StructType([T.StructField(c, T.StringType(), True) for c in names])
