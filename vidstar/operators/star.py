"""Star schema: three dimensions and two facts built from landed entities.

Every model reads only staging forms of the landed rows, so the five models
are independent lazy DataFrames. Small dimension-side inputs (playlists,
dates) are left to adaptive execution, which broadcasts a side only once
its measured size is under the broadcast threshold; the one explicit
broadcast is the calendar, whose size is bounded by the days it spans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidstar.functions import (
    calendar_attributes,
    duration_group,
    duration_group_order,
    to_count,
    to_day,
    week_of_month,
    yyyymmdd_to_date,
)
from vidstar.operators.staging import dated, latest_per_key, staged_snapshot, staged_upsert
from vidstar.schemas import ALL_VIDEOS, CHANNEL_OVERVIEW, PLAYLIST, VIDEO_DETAILS, VIDEO_PLAYLISTS

def _dated_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Dated rows with only ``cols`` and what is needed to date them.

    Works on landed rows (dated by ``source_file``) and on staging tables
    (which already carry ``export_date``).
    """
    extra = [c for c in ("export_date", "source_file", "file_modified") if c in df.columns]
    return dated(df.select(*cols, *extra))


def _channel_attributes() -> list:
    """The channel attribute columns, with the publish time as a UTC date."""
    return [
        "channel_id",
        "channel_name",
        "description",
        to_day("published_at").alias("published_at"),
        "country",
    ]


def dim_channel(channel_overview: DataFrame) -> DataFrame:
    """Distinct channel attributes over every daily snapshot.

    A channel renamed during the span keeps one row per name, so its id
    repeats; the uniqueness check reports it.
    """
    staged = staged_snapshot(channel_overview, CHANNEL_OVERVIEW)
    return staged.select(*_channel_attributes()).distinct()


def dim_channel_latest(channel_overview: DataFrame) -> DataFrame:
    """One row per channel, from its newest snapshot."""
    staged = staged_snapshot(channel_overview, CHANNEL_OVERVIEW)
    newest = latest_per_key(staged, ["channel_id"], [F.col("export_date").desc()])
    return newest.select(*_channel_attributes())


def dim_date(channel_overview: DataFrame) -> DataFrame:
    """The snapshot days: date, week of month, month and year."""
    days = _dated_columns(channel_overview).select("export_date").distinct()
    d = yyyymmdd_to_date("export_date")
    return days.select(
        d.alias("d_date"),
        week_of_month(d).alias("week"),
        F.month(d).cast("int").alias("month"),
        F.year(d).cast("int").alias("year"),
    )


def fact_channel_overview(channel_overview: DataFrame) -> DataFrame:
    """Views, subscribers and videos per channel per snapshot day."""
    staged = staged_snapshot(channel_overview, CHANNEL_OVERVIEW)
    return staged.select(
        "channel_id",
        yyyymmdd_to_date("export_date").alias("d_date"),
        to_count("view_count").alias("view_count"),
        to_count("subscriber_count").alias("subscriber_count"),
        to_count("video_count").alias("video_count"),
    )


def fact_video_detail(video_details: DataFrame) -> DataFrame:
    """Views, likes and comments per video per snapshot day."""
    staged = staged_snapshot(video_details, VIDEO_DETAILS)
    return staged.select(
        "video_id",
        yyyymmdd_to_date("export_date").alias("d_date"),
        to_count("video_view_count").alias("video_view_count"),
        to_count("video_like_count").alias("video_like_count"),
        to_count("video_comment_count").alias("video_comment_count"),
    )


def staged_videos(all_videos: DataFrame) -> DataFrame:
    """The uploads entries after upsert: one row per video."""
    return staged_upsert(all_videos, ALL_VIDEOS)


def resolve_playlist(all_videos: DataFrame, video_playlists: DataFrame) -> DataFrame:
    """Each video's playlist: its playlist entry if any, else its uploads list."""
    videos = staged_videos(all_videos).select("video_id", F.col("playlist_id").alias("_uploads"))
    entries = staged_upsert(video_playlists, VIDEO_PLAYLISTS).select(
        "video_id", F.col("playlist_id").alias("_listed"), F.lit(True).alias("_in")
    )
    joined = videos.join(entries, "video_id", "left")
    in_playlist = F.col("_in").isNotNull()
    return joined.select(
        "video_id",
        F.when(in_playlist, F.col("_listed")).otherwise(F.col("_uploads")).alias("playlist_id"),
        in_playlist.alias("in_playlist"),
    )


def lookup_playlist_title(resolved: DataFrame, playlist: DataFrame) -> DataFrame:
    """Attach the playlist title, or ``Other`` when no playlist has that id.

    The decision is on the key match: a matched NULL or empty title stays.
    """
    titles = staged_upsert(playlist, PLAYLIST).select(
        "playlist_id", "playlist_title", F.lit(True).alias("_known")
    )
    joined = resolved.join(titles, "playlist_id", "left")
    return joined.select(
        "video_id",
        "playlist_id",
        F.when(F.col("_known").isNotNull(), F.col("playlist_title"))
        .otherwise(F.lit("Other"))
        .alias("playlist_title"),
    )


def lookup_duration(all_videos: DataFrame, video_details: DataFrame) -> DataFrame:
    """Each staged video with every distinct duration among its detail rows.

    Detail rows are reduced to (video, duration) counts before the join, so
    the join sees one row per pair instead of one per daily snapshot. A video
    without details gets one row with a NULL duration and 0 snapshots.
    """
    counts = (
        _dated_columns(video_details, "video_id", "video_duration")
        .withColumn("video_duration", F.col("video_duration").cast("bigint"))
        .groupBy("video_id", "video_duration")
        .agg(F.count(F.lit(1)).alias("snapshots"))
    )
    videos = staged_videos(all_videos).select("video_id")
    joined = videos.join(counts, "video_id", "left")
    return joined.select(
        "video_id",
        "video_duration",
        F.coalesce("snapshots", F.lit(0)).cast("bigint").alias("snapshots"),
    )


def dim_video(all_videos: DataFrame, video_playlists: DataFrame, playlist: DataFrame,
              video_details: DataFrame) -> DataFrame:
    """Video attributes with duration, resolved playlist and its title.

    A video whose duration changed has one row per duration. One chain of
    joins: staged uploads, playlist entries and distinct durations are all
    keyed by video, so they share one partitioning; the playlist title is
    joined last on the resolved playlist. Rows are distinct by construction
    (one staged row per video, distinct durations).
    """
    videos = staged_videos(all_videos).select(
        "video_id",
        to_day("video_published_at").alias("video_published_at"),
        "video_title",
        "video_description",
        F.col("playlist_id").alias("_uploads"),
    )
    entries = staged_upsert(video_playlists, VIDEO_PLAYLISTS).select(
        "video_id", F.col("playlist_id").alias("_listed"), F.lit(True).alias("_in"))
    durations = (
        _dated_columns(video_details, "video_id", "video_duration")
        .select("video_id", F.col("video_duration").cast("bigint").alias("video_duration"))
        .distinct()
    )
    titles = staged_upsert(playlist, PLAYLIST).select(
        "playlist_id", "playlist_title", F.lit(True).alias("_known"))
    resolved = (
        videos.join(entries, "video_id", "left")
        .join(durations, "video_id", "left")
        .withColumn("playlist_id", F.when(F.col("_in").isNotNull(), F.col("_listed"))
                    .otherwise(F.col("_uploads")))
    )
    return resolved.join(titles, "playlist_id", "left").select(
        "video_id", "video_published_at", "video_title", "video_description",
        "video_duration", "playlist_id",
        F.when(F.col("_known").isNotNull(), F.col("playlist_title"))
        .otherwise(F.lit("Other")).alias("playlist_title"),
    )


def latest_duration(video_details: DataFrame) -> DataFrame:
    """Each video's duration from its dated details row of the latest export date."""
    rows = _dated_columns(video_details, "video_id", "video_duration")
    if "file_modified" not in rows.columns:
        rows = rows.withColumn("file_modified", F.lit(None).cast("timestamp"))
    newest = latest_per_key(
        rows, ["video_id"],
        [F.col("export_date").desc(), F.col("file_modified").desc_nulls_last()],
    )
    return newest.select("video_id", F.col("video_duration").cast("bigint").alias("video_duration"))


def video_attributes(all_videos: DataFrame, video_playlists: DataFrame, playlist: DataFrame,
                     video_details: DataFrame) -> DataFrame:
    """Playlist title, duration group and publish year of each staged video, one row per video."""
    titles = lookup_playlist_title(resolve_playlist(all_videos, video_playlists), playlist)
    years = staged_videos(all_videos).select(
        "video_id", F.year(to_day("video_published_at")).cast("string").alias("publish_year"))
    groups = video_duration_groups(video_details).select("video_id", "duration_group")
    return titles.join(years, "video_id").join(groups, "video_id", "left").select(
        "video_id", "playlist_title", "duration_group", "publish_year")


def video_duration_groups(video_details: DataFrame) -> DataFrame:
    """Each video's latest duration, its dashboard group and the group's order."""
    d = latest_duration(video_details)
    g = duration_group("video_duration")
    return d.select("video_id", "video_duration", g.alias("duration_group"),
                    duration_group_order(g).alias("group_order"))


def calendar(dates: DataFrame, date_col: str = "d_date") -> DataFrame:
    """Every day of the whole years spanned by a date column, with attributes.

    NULL dates are ignored. The row count is bounded by the years spanned,
    not by the data, so the calendar is safe to broadcast.
    """
    bounds = dates.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(
            F.sequence(
                F.make_date(F.year("lo"), F.lit(1), F.lit(1)),
                F.make_date(F.year("hi"), F.lit(12), F.lit(31)),
            )
        ).alias("date")
    )
    return days.select("date", *calendar_attributes("date"))


def calendar_join(df: DataFrame, date_col: str, cal: DataFrame) -> DataFrame:
    """Attach calendar attributes to any date or timestamp column (date part only).

    The calendar is bounded by the years it spans, so it is broadcast and
    the fact side is never shuffled for this join.
    """
    keyed = df.withColumn("_day", F.to_date(F.col(date_col)))
    attrs = cal.withColumnRenamed("date", "_day")
    return keyed.join(F.broadcast(attrs), "_day", "left").drop("_day")


def video_channels(channel_overview: DataFrame, all_videos: DataFrame) -> DataFrame:
    """Each staged video with the channel whose uploads playlist lists it."""
    uploads = (channel_overview.select("channel_id", "playlist_id")
               .where(F.col("playlist_id").isNotNull()).distinct())
    videos = staged_videos(all_videos).select("video_id", "playlist_id")
    return videos.join(uploads, "playlist_id").select("video_id", "channel_id")


def uploads_playlist(channel_overview: DataFrame) -> DataFrame:
    """Each channel's uploads playlist, from its most recently written row."""
    newest = latest_per_key(
        channel_overview.select("channel_id", "playlist_id", "file_modified"),
        ["channel_id"],
        [F.col("file_modified").desc_nulls_last()],
    )
    return newest.select("channel_id", "playlist_id")


def channel_videos(channel_overview: DataFrame, all_videos: DataFrame,
                   channels: Sequence[str] | None = None) -> DataFrame:
    """Each (channel, video) pair that an uploads playlist of the channel has ever listed."""
    uploads = channel_overview.select("channel_id", "playlist_id")
    if channels is not None:
        uploads = uploads.where(F.col("channel_id").isin(list(channels)))
    uploads = uploads.where(F.col("playlist_id").isNotNull()).distinct()
    listed = all_videos.select("video_id", "playlist_id").distinct()
    return listed.join(uploads, "playlist_id").select("channel_id", "video_id").distinct()


def scope_to_channel(channel_overview: DataFrame, all_videos: DataFrame,
                     video_details: DataFrame, video_comments: DataFrame,
                     channels: Sequence[str] | None = None) -> DataFrame:
    """Videos of the selected channels via their uploads playlists, with row counts.

    Detail and comment rows are counted per video before joining, so a
    video with a very large share of the comments is pre-aggregated on the
    map side rather than joined row by row.
    """
    pairs = channel_videos(channel_overview, all_videos, channels)
    details = video_details.groupBy("video_id").agg(F.count(F.lit(1)).alias("detail_rows"))
    comments = video_comments.groupBy("video_id").agg(F.count(F.lit(1)).alias("comment_rows"))
    out = pairs.join(details, "video_id", "left").join(comments, "video_id", "left")
    return out.select(
        "channel_id",
        "video_id",
        F.coalesce("detail_rows", F.lit(0)).cast("bigint").alias("detail_rows"),
        F.coalesce("comment_rows", F.lit(0)).cast("bigint").alias("comment_rows"),
    )


def videos_by_publish_month(all_videos: DataFrame) -> DataFrame:
    """Videos published per calendar month, months without videos included."""
    published = staged_videos(all_videos).select(to_day("video_published_at").alias("d"))
    published = published.where(F.col("d").isNotNull())
    counts = published.groupBy(F.trunc("d", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("videos")
    )
    bounds = published.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    months = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(
            F.sequence(
                F.make_date(F.year("lo"), F.lit(1), F.lit(1)),
                F.make_date(F.year("hi"), F.lit(12), F.lit(1)),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("month_start")
    )
    joined = months.join(counts, "month_start", "left")
    year, month_no, name, _, quarter, _ = calendar_attributes("month_start")
    return joined.select(
        year, month_no, name, quarter,
        F.coalesce("videos", F.lit(0)).cast("bigint").alias("videos"),
    )
