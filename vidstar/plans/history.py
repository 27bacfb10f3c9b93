"""Type-2 history built from all daily snapshots at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidstar.functions import yyyymmdd_to_date
from vidstar.operators.loads import scd2_versions
from vidstar.operators.staging import dated, staged_snapshot
from vidstar.plans.io import table
from vidstar.plans.warehouse import STAR_SCHEMA_CTES
from vidstar.schemas import ALL_VIDEOS, VIDEO_DETAILS

VIDEO_TRACKED = ("video_published_at", "video_title", "video_description", "playlist_id")


def load_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 versions of the uploads entries, every export day loaded in order.

    Copies within a file count once; several rows of one video on one day
    are taken in file order. Equal to applying each day's batch in turn.
    """
    rows = dated(table(spark, data_dir, "all_videos")).select(
        *ALL_VIDEOS.keys, *VIDEO_TRACKED,
        yyyymmdd_to_date("export_date").alias("as_of"), "file_modified",
    ).distinct()
    return scd2_versions(rows, ALL_VIDEOS.keys, VIDEO_TRACKED, "as_of", ["file_modified"])


def video_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of every video's title over its daily snapshots."""
    staged = staged_snapshot(table(spark, data_dir, "video_details"), VIDEO_DETAILS)
    rows = staged.select("video_id", "video_title",
                         yyyymmdd_to_date("export_date").alias("as_of"))
    return scd2_versions(rows, ["video_id"], ["video_title"], "as_of")


def _versions_sql(source: str, tracked: list[str], order: str) -> str:
    cols = ", ".join(tracked)
    lags = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in tracked)
    changed = " OR ".join(f"{c} IS DISTINCT FROM p_{c}" for c in tracked)
    return (
        f", m AS (SELECT video_id, {cols}, as_of, row_number() OVER w AS rn, {lags}"
        f" FROM {source} WINDOW w AS (PARTITION BY video_id ORDER BY {order})),"
        f" s AS (SELECT * FROM m WHERE rn = 1 OR {changed})"
        f" SELECT video_id, {cols}, as_of AS start_date,"
        " CASE WHEN lead(as_of) OVER v IS NULL THEN NULL"
        " ELSE greatest(CAST(lead(as_of) OVER v - 1 AS DATE), as_of) END AS end_date,"
        " lead(as_of) OVER v IS NULL AS is_active FROM s"
        " WINDOW v AS (PARTITION BY video_id ORDER BY rn)"
    )


LOAD_SCD2_SQL = STAR_SCHEMA_CTES + (
    ", r AS (SELECT DISTINCT video_id, " + ", ".join(VIDEO_TRACKED)
    + ", CAST(strptime(export_date, '%Y%m%d') AS DATE) AS as_of, file_modified"
    " FROM av_l WHERE export_date IS NOT NULL)"
) + _versions_sql(
    "r", list(VIDEO_TRACKED),
    "as_of, file_modified NULLS FIRST, " + ", ".join(f"{c} NULLS FIRST" for c in VIDEO_TRACKED))

VIDEO_TITLE_HISTORY_SQL = STAR_SCHEMA_CTES + (
    ", r AS (SELECT video_id, video_title, CAST(strptime(export_date, '%Y%m%d') AS DATE) AS as_of"
    " FROM vd_s)"
) + _versions_sql("r", ["video_title"], "as_of, video_title NULLS FIRST")
