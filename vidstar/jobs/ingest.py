"""Daily ingest jobs: crawled API pages to landing files to staging tables.

Each job flattens its resource's pages (bad pages are reported and
skipped), lands the crawl as the run date's file, and incrementally loads
every landed file newer than the table's mark. The landing area given to a
job is the history landed so far (rows with ``source_file`` and
``file_modified``); the run's own file is read back from storage and added
to it, so the loader sees exactly what is on disk.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidstar.jobs.concurrency import run_side_by_side
from vidstar.jobs.incremental import LoadResult, incremental_load
from vidstar.jobs.staging_tables import LOAD_ORDER_TYPES
from vidstar.operators import flatten as fl
from vidstar.operators.incremental import after_mark, next_mark
from vidstar.operators.staging import with_export_date
from vidstar.schemas import (
    ALL_VIDEOS,
    CHANNEL_OVERVIEW,
    ENTITIES,
    PLAYLIST,
    VIDEO_COMMENTS,
    VIDEO_DETAILS,
    VIDEO_PLAYLISTS,
    VIDEO_REPLIES,
    Entity,
)
from vidstar.sources.api_pages import quarantine_failed_pages
from vidstar.sources.landing import read_landing_files, scan_new_landing, write_landing
from vidstar.functions import parse_utc_timestamp
from vidstar.sources.marks import MarkStore


@dataclass(frozen=True)
class Workspace:
    """Where one deployment keeps its landing area, staging, marks and reports."""

    root: str

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    def staging(self, entity: str) -> str:
        return f"{self.root}/staging/{entity}"

    @property
    def marks(self) -> str:
        return f"{self.root}/marks"

    @property
    def warehouse(self) -> str:
        return f"{self.root}/warehouse"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


@dataclass(frozen=True)
class History:
    """The landing history of every entity, as landed rows."""

    channel_overview: DataFrame
    all_videos: DataFrame
    video_details: DataFrame
    video_comments: DataFrame
    video_replies: DataFrame
    playlist: DataFrame
    video_playlists: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession) -> History:
        """No landed file of any entity."""
        return cls(**{name: spark.createDataFrame([], e.landed_schema()) for name, e in ENTITIES.items()})


def report_quarantine(pages: DataFrame, ws: Workspace, run_date: dt.date) -> None:
    """Write the run's failed pages to the quarantine report, in place of an earlier report of that date."""
    bad = quarantine_failed_pages(pages).withColumn("run_date", F.lit(run_date))
    (bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date").parquet(ws.quarantine))


# What orders the rows of a crawl, last first, when one key comes several times.
BY_FETCH = ("fetched_at",)
BY_POSITION = ("fetched_at", "page_id", "item_pos")


def _crawl_schema(entity: Entity, order: tuple[str, ...]) -> T.StructType:
    schema = entity.landed_schema()
    fields = [f for f in schema.fields if f.name not in ("source_file", "file_modified")]
    return T.StructType([*fields, *(T.StructField(c, LOAD_ORDER_TYPES[c], True) for c in order)])


def land_crawl(spark: SparkSession, crawl: DataFrame, entity: Entity, ws: Workspace,
               run_date: dt.date, sub_location: str | None = None,
               mark: dt.datetime | None = None, order: tuple[str, ...] = BY_FETCH) -> DataFrame:
    """Write crawl rows as the run date's landing file and read the landing back.

    ``sub_location`` keeps an incremental batch in its own folder of the day.
    With ``mark`` (the table's file mark) only newer files are read; for an
    incremental batch their landing locations are read whole, so a part file
    that arrives late comes with its neighbours.
    """
    schema = _crawl_schema(entity, order)
    rows = crawl.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    write_landing(rows, ws.landing, entity.name, run_date=run_date, sub_location=sub_location)
    if sub_location is None:
        return read_landing_files(spark, ws.landing, entity.name, schema, modified_after=mark)
    return scan_new_landing(spark, ws.landing, entity.name, schema, mark)


def landing_area(history: DataFrame, crawl_landed: DataFrame, entity: Entity) -> DataFrame:
    """History rows plus the run's landed crawl, in one landed-row form."""
    cols = [*entity.columns, "source_file", "file_modified", "export_date"]
    old = with_export_date(history).select(*cols)
    return crawl_landed.unionByName(old, allowMissingColumns=True)


def ingest_entity(spark: SparkSession, entity: Entity, crawl: DataFrame, history: DataFrame,
                  ws: Workspace, marks: MarkStore, run_date: dt.date,
                  strategy: str | None = None, sub_location: str | None = None,
                  order: tuple[str, ...] = BY_FETCH) -> LoadResult:
    """Land one entity's crawl and load all new landed files into staging."""
    mark = marks.get(entity.name, "file")
    landed_crawl = land_crawl(spark, crawl, entity, ws, run_date, sub_location, mark, order)
    area = landing_area(history, landed_crawl, entity)
    return incremental_load(spark, area, entity, ws.staging(entity.name), marks, strategy)


def ingest_channel_overview(spark, pages, history, ws, marks, run_date, order=BY_FETCH) -> LoadResult:
    """Channel pages to the channel snapshot table."""
    return ingest_entity(spark, CHANNEL_OVERVIEW, fl.flatten_channels(pages), history, ws,
                         marks, run_date, order=order)


def uploads_pages(pages: DataFrame) -> DataFrame:
    """Playlist-entry pages of uploads playlists (ids starting ``UU``)."""
    return pages.where((F.col("resource") == "playlistItems")
                       & F.col("request_key").startswith("UU"))


def playlist_pages(pages: DataFrame) -> DataFrame:
    """Playlist-entry pages of ordinary playlists (ids starting ``PL``)."""
    return pages.where((F.col("resource") == "playlistItems")
                       & F.col("request_key").startswith("PL"))


def ingest_all_videos(spark, pages, history, ws, marks, run_date, order=BY_FETCH) -> LoadResult:
    """Uploads-playlist entries to the one-row-per-video upsert table."""
    return ingest_entity(spark, ALL_VIDEOS, fl.flatten_playlist_items(uploads_pages(pages)),
                         history, ws, marks, run_date, order=order)


def ingest_video_details(spark, pages, history, ws, marks, run_date, order=BY_FETCH) -> LoadResult:
    """Video pages (durations in seconds) to the daily video snapshot table."""
    return ingest_entity(spark, VIDEO_DETAILS, fl.flatten_video_details(pages), history, ws,
                         marks, run_date, order=order)


def ingest_playlists(spark, pages, history, ws, marks, run_date, order=BY_FETCH) -> LoadResult:
    """Playlist pages (every page) to the one-row-per-playlist upsert table."""
    return ingest_entity(spark, PLAYLIST, fl.flatten_playlists(pages), history, ws, marks,
                         run_date, order=order)


def ingest_video_playlists(spark, pages, history, ws, marks, run_date, order=BY_FETCH) -> LoadResult:
    """Entries of every ordinary playlist to the one-playlist-per-video table."""
    return ingest_entity(spark, VIDEO_PLAYLISTS,
                         fl.flatten_playlist_items(playlist_pages(pages)),
                         history, ws, marks, run_date, order=order)


@dataclass
class CommentLoad:
    """Staging tables and new event-time marks of one comment run."""

    comments: DataFrame
    replies: DataFrame
    comment_mark: object
    reply_mark: object


def _event_mark(marks: MarkStore, history: DataFrame, table: str, col: str):
    saved = marks.get(table, "event_time")
    if saved is not None:
        return saved
    return history.agg(F.max(parse_utc_timestamp(col))).collect()[0][0]


def ingest_comment_threads(spark, pages, comment_history, reply_history, ws: Workspace,
                           marks: MarkStore, run_date) -> CommentLoad:
    """Comment threads newer than the event-time marks to the append tables.

    Comments and replies are each filtered on their own update time against
    their own mark (a new reply to an old comment is kept). Without a saved
    mark, the mark is the newest time already landed. The two tables load
    side by side; each one's event-time mark is saved after that table is
    written, apart from its file mark.
    """
    def load(entity: Entity, crawl: DataFrame, history: DataFrame, col: str):
        mark = _event_mark(marks, history, entity.name, col)
        taken = after_mark(crawl, col, mark)
        # The batch is named by the mark it was taken after: a rerun from the
        # same mark replaces its own landing folder (and staging partition),
        # a later run adds a new one.
        name = "after=" + (mark.strftime("%Y%m%dT%H%M%S%f") if mark is not None else "start")
        result = ingest_entity(spark, entity, taken, history, ws, marks, run_date,
                               sub_location=name)
        new_mark = next_mark(taken, col, mark).collect()[0][0]
        if new_mark is not None:
            marks.save(entity.name, "event_time", new_mark)
        return result, new_mark

    done = run_side_by_side({
        "comments": lambda: load(VIDEO_COMMENTS, fl.flatten_comments(pages), comment_history,
                                 "comment_updated_at"),
        "replies": lambda: load(VIDEO_REPLIES, fl.flatten_replies(pages), reply_history,
                                "reply_updated_at"),
    })
    (c_load, new_c), (r_load, new_r) = done["comments"], done["replies"]
    return CommentLoad(c_load.table, r_load.table, new_c, new_r)


def ingest_crawl(spark: SparkSession, pages: DataFrame, history: History, ws: Workspace,
                 marks: MarkStore, run_date: dt.date,
                 order: tuple[str, ...] = BY_FETCH) -> dict[str, LoadResult | CommentLoad]:
    """All ingest jobs of one crawl in dependency order, failed pages reported first.

    Channels give the uploads lists, uploads give the videos whose details
    and comments are read; playlists give the playlist entries. Jobs of one
    wave do not depend on each other and run side by side. Results are keyed
    by entity, those of comments and replies together under ``video_comments``.
    """
    report_quarantine(pages, ws, run_date)
    waves = (
        {"channel_overview": ingest_channel_overview, "playlist": ingest_playlists},
        {"all_videos": ingest_all_videos, "video_playlists": ingest_video_playlists},
        {"video_details": ingest_video_details},
    )
    done: dict[str, LoadResult | CommentLoad] = {}
    for wave in waves:
        jobs = {name: (lambda job=job, name=name: job(spark, pages, getattr(history, name), ws, marks,
                                                      run_date, order))
                for name, job in wave.items()}
        if "video_details" in wave:
            jobs["video_comments"] = lambda: ingest_comment_threads(
                spark, pages, history.video_comments, history.video_replies, ws, marks, run_date)
        done |= run_side_by_side(jobs)
    return done


def crawl_days(pages: DataFrame) -> list[dt.date]:
    """The UTC days on which pages were fetched, oldest first (one for each crawl, so a short list)."""
    day = F.floor(F.unix_micros("fetched_at") / 86_400_000_000)
    days = pages.where("fetched_at IS NOT NULL").select(day.cast("int").alias("day")).distinct().collect()
    return [dt.date(1970, 1, 1) + dt.timedelta(days=r.day) for r in sorted(days)]


def pages_by_day(pages: DataFrame) -> Iterator[tuple[dt.date, DataFrame]]:
    """Each crawl day with its own pages, oldest first."""
    for day in crawl_days(pages):
        start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        fetched = F.col("fetched_at")
        yield day, pages.where((fetched >= F.lit(start)) & (fetched < F.lit(start + dt.timedelta(days=1))))


def catch_up_crawls(spark: SparkSession, pages: DataFrame, history: History, ws: Workspace,
                    marks: MarkStore) -> None:
    """Ingest several saved crawl days one after the other, each from the marks the day before left.

    A day that is run again from its old marks replaces its landing files
    and the rows staged from them, so a run stopped midway can start over.
    """
    for day, own in pages_by_day(pages):
        ingest_crawl(spark, own, history, ws, marks, day, BY_POSITION)
