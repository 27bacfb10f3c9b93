"""Comment history, replies and the incremental marks of the comment loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vidstar.operators import comments as ops
from vidstar.operators.incremental import after_mark, event_marks, marks_after_full_load
from vidstar.plans.io import table
from vidstar.plans.scalars import UTC_TS_SQL
from vidstar.schemas import ENTITIES
from vidstar.session import run_dir
from vidstar.sources.landing import new_files
from vidstar.sources.marks import MarkStore

UTC = dt.timezone.utc
# Mark used when filtering comments without a saved one.
DEFAULT_COMMENT_MARK = dt.datetime(2025, 1, 1, tzinfo=UTC)
# Mark used when listing landed files without a saved one.
DEFAULT_FILE_MARK = dt.datetime(2000, 1, 1, tzinfo=UTC)


def latest_comment_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every comment, with version and copy counts."""
    return ops.latest_comment_versions(table(spark, data_dir, "video_comments"))


def orphan_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies whose parent comment was never landed."""
    return ops.orphan_replies(table(spark, data_dir, "video_comments"),
                              table(spark, data_dir, "video_replies"))


def comments_per_video_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """New comments, replies and distinct commenters per video and day."""
    return ops.comments_per_video_day(table(spark, data_dir, "video_comments"),
                                      table(spark, data_dir, "video_replies"))


def distinct_commenters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment rows and estimated distinct commenting accounts per video."""
    return ops.distinct_commenters_approx(table(spark, data_dir, "video_comments"))


def filter_after_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments updated strictly after the default event-time mark."""
    return after_mark(table(spark, data_dir, "video_comments"), "comment_updated_at",
                      DEFAULT_COMMENT_MARK)


def advance_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """New event-time marks of comments and replies, starting without marks."""
    return event_marks(table(spark, data_dir, "video_comments"),
                       table(spark, data_dir, "video_replies"))


def checkpoint_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marks after loading everything landed, saved to and read from the mark table."""
    landed = {name: table(spark, data_dir, name) for name in ENTITIES}
    store = MarkStore(spark, run_dir(spark, "marks"))
    store.create()
    store.save_frame(marks_after_full_load(landed))
    return store.table()


def scan_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed comment files modified after the default file mark, with row counts."""
    return new_files(table(spark, data_dir, "video_comments"), None, DEFAULT_FILE_MARK)


_COMMENT_COLS = ENTITIES["video_comments"].columns

LATEST_COMMENT_VERSIONS_SQL = (
    "SELECT comment_id, arg_max_null(video_id, k) AS video_id,"
    " arg_max_null(comment_text_display, k) AS comment_text_display,"
    " arg_max_null(comment_like_count, k) AS comment_like_count,"
    " arg_max_null(comment_updated_at, k) AS comment_updated_at,"
    " count(DISTINCT comment_updated_at) AS versions, count(*) AS copies"
    " FROM (SELECT *, struct_pack(t := " + UTC_TS_SQL.format(c="comment_updated_at")
    + ", f := file_modified) AS k FROM video_comments) GROUP BY comment_id"
)

ORPHAN_REPLIES_SQL = (
    "SELECT reply_comment_id, comment_id_parrent, count(*) AS copies FROM video_replies r"
    " WHERE NOT EXISTS (SELECT 1 FROM video_comments c WHERE c.comment_id = r.comment_id_parrent)"
    " GROUP BY 1, 2"
)

FILTER_AFTER_CHECKPOINT_SQL = (
    "SELECT " + ", ".join(_COMMENT_COLS) + ", source_file, file_modified FROM video_comments"
    " WHERE " + UTC_TS_SQL.format(c="comment_updated_at") + " > TIMESTAMP '2025-01-01 00:00:00'"
)

ADVANCE_CHECKPOINT_SQL = (
    "SELECT 'video_comments' AS table_name, max(" + UTC_TS_SQL.format(c="comment_updated_at")
    + ") AS last_updated FROM video_comments UNION ALL SELECT 'video_replies', max("
    + UTC_TS_SQL.format(c="reply_updated_at") + ") FROM video_replies"
)

CHECKPOINT_TABLE_SQL = " UNION ALL ".join(
    [f"SELECT '{n}' AS table_name, 'file' AS kind, timezone('UTC', max(file_modified))"
     f" AS last_updated FROM {n}" for n in ENTITIES]
    + ["SELECT 'video_comments', 'event_time', max("
       + UTC_TS_SQL.format(c="comment_updated_at") + ") FROM video_comments",
       "SELECT 'video_replies', 'event_time', max("
       + UTC_TS_SQL.format(c="reply_updated_at") + ") FROM video_replies"]
)

SCAN_NEW_FILES_SQL = (
    "SELECT source_file, file_modified, count(*) AS row_count FROM video_comments"
    " WHERE source_file LIKE '%.parquet'"
    " AND file_modified > TIMESTAMPTZ '2000-01-01 00:00:00+00' GROUP BY 1, 2"
)

COMMENTS_PER_VIDEO_DAY_SQL = (
    "WITH c AS (SELECT comment_id, arg_max_null(video_id, k) AS video_id,"
    " arg_max_null(comment_published_at, k) AS published, arg_max_null(comment_author_channel_id, k) AS author"
    " FROM (SELECT *, struct_pack(t := " + UTC_TS_SQL.format(c="comment_updated_at")
    + ", f := file_modified) AS k FROM video_comments) GROUP BY comment_id),"
    " r AS (SELECT reply_comment_id, arg_max_null(comment_id_parrent, k) AS parent,"
    " arg_max_null(reply_published_at, k) AS published, arg_max_null(reply_channel_id, k) AS author"
    " FROM (SELECT *, struct_pack(t := " + UTC_TS_SQL.format(c="reply_updated_at")
    + ", f := file_modified) AS k FROM video_replies) GROUP BY reply_comment_id),"
    " e AS (SELECT video_id, CAST(substr(published, 1, 10) AS DATE) AS day, comment_id AS cid,"
    " NULL AS rid, author FROM c UNION ALL SELECT c.video_id,"
    " CAST(substr(r.published, 1, 10) AS DATE), NULL, r.reply_comment_id, r.author"
    " FROM r JOIN c ON c.comment_id = r.parent)"
    " SELECT video_id, day, count(DISTINCT cid) AS comments, count(DISTINCT rid) AS replies,"
    " count(DISTINCT author) AS commenters FROM e GROUP BY 1, 2"
)
