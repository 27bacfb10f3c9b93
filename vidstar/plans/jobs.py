"""Job queries: landing, publishing, the six ingest jobs, the transform and a daily run.

Each job writes to a fresh run folder below the session's shared
checkpoint folder and returns what it wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidstar.functions import yyyymmdd_to_date
from vidstar.jobs import ingest, upkeep
from vidstar.jobs.concurrency import run_side_by_side
from vidstar.jobs.incremental import incremental_load
from vidstar.jobs.transform import History, build_star_schema, daily_channel_run as run_day
from vidstar.jobs.staging_tables import read_staging
from vidstar.operators.crawls import gone_videos
from vidstar.operators.staging import dated, staged_digest
from vidstar.plans.api import DURATION_OF_D_SQL, GOOD_ITEMS_SQL
from vidstar.plans.checks import star_sources
from vidstar.plans.scalars import EXPORT_DATE_SQL, UTC_TS_SQL
from vidstar.plans.io import table
from vidstar.plans.warehouse import fact_video_detail
from vidstar.schemas import ALL_VIDEOS, ENTITIES, VIDEO_COMMENTS, VIDEO_DETAILS, VIDEO_PLAYLISTS, VIDEO_REPLIES
from vidstar.session import run_dir
from vidstar.sources.landing import read_landing_files, write_landing as land
from vidstar.sources.marks import MarkStore
from vidstar.sources.tables import publish_jdbc, read_jdbc

DERBY_DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def write_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every dated video_details day as its own location, twice, and read back.

    The second write of every day replaces the first, so nothing doubles.
    """
    rows = dated(table(spark, data_dir, "video_details"))
    batch = rows.select(*VIDEO_DETAILS.columns,
                        yyyymmdd_to_date("export_date").alias("run_date"))
    root = run_dir(spark, "landing")
    land(batch, root, VIDEO_DETAILS.name, date_col="run_date")
    land(batch, root, VIDEO_DETAILS.name, date_col="run_date")
    back = read_landing_files(spark, root, VIDEO_DETAILS.name, VIDEO_DETAILS.landed_schema())
    return back.select(*VIDEO_DETAILS.columns, "export_date")


def publish_warehouse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace fact_video_detail in a SQL warehouse (twice) and read it back.

    The warehouse here is an embedded Derby database in the run folder,
    visible only to this process; any JDBC URL works the same way.
    """
    fact = fact_video_detail(spark, data_dir)
    folder = run_dir(spark, "jdbc").removeprefix("file:")
    url = f"jdbc:derby:{folder}/warehouse;create=true"
    publish_jdbc(fact, url, "fact_video_detail", DERBY_DRIVER, partitions=4)
    publish_jdbc(fact, url, "fact_video_detail", DERBY_DRIVER, partitions=4)
    days = fact.agg(F.min("d_date"), F.max("d_date")).first()
    by_day = {"partition_column": "d_date", "bounds": tuple(map(str, days))} if days[0] else {}
    return read_jdbc(spark, url, "fact_video_detail", fact.schema, DERBY_DRIVER, partitions=4, **by_day)


def crawl_day(pages: DataFrame, history: DataFrame | None = None) -> dt.date | None:
    """The run date of a crawl: the UTC day of its last fetched page.

    Taken from the instant in microseconds, so the session time zone does
    not move it. Without pages it is the day after the newest landed export
    day of ``history`` (None when there is none either); never the clock.
    """
    micros = pages.agg(F.unix_micros(F.max("fetched_at"))).collect()[0][0]
    if micros is not None:
        return dt.datetime.fromtimestamp(micros / 1e6, tz=dt.timezone.utc).date()
    if history is None:
        return None
    newest = dated(history.select("source_file")).agg(F.max("export_date")).collect()[0][0]
    if newest is None:
        return None
    return dt.datetime.strptime(newest, "%Y%m%d").date() + dt.timedelta(days=1)


def _run(spark: SparkSession, data_dir: str, job, entity: str) -> DataFrame:
    ws = ingest.Workspace(run_dir(spark, "ingest"))
    marks = MarkStore(spark, ws.marks)
    marks.create()
    pages = table(spark, data_dir, "api_pages")
    history = table(spark, data_dir, entity)
    day = crawl_day(pages, history)
    ingest.report_quarantine(pages, ws, day)
    result = job(spark, pages, history, ws, marks, day)
    return result.table


def ingest_channel_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily channel job: crawl to landing to the snapshot staging table."""
    return _run(spark, data_dir, ingest.ingest_channel_overview, "channel_overview")


def ingest_all_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily uploads job: uploads entries to one staging row per video."""
    return _run(spark, data_dir, ingest.ingest_all_videos, "all_videos")


def ingest_video_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily video-statistics job: video pages to the snapshot staging table."""
    return _run(spark, data_dir, ingest.ingest_video_details, "video_details")


def ingest_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playlist job: every playlist page to one staging row per playlist."""
    return _run(spark, data_dir, ingest.ingest_playlists, "playlist")


def ingest_video_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playlist-entry job: entries of every playlist, one playlist per video."""
    return _run(spark, data_dir, ingest.ingest_video_playlists, "video_playlists")


def ingest_comment_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment job: new comments and replies appended; returns the comment table."""
    ws = ingest.Workspace(run_dir(spark, "ingest"))
    marks = MarkStore(spark, ws.marks)
    marks.create()
    pages = table(spark, data_dir, "api_pages")
    comments = table(spark, data_dir, "video_comments")
    day = crawl_day(pages, comments)
    ingest.report_quarantine(pages, ws, day)
    out = ingest.ingest_comment_threads(
        spark, pages, comments, table(spark, data_dir, "video_replies"), ws, marks, day)
    return out.comments


def build_star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform job: write the five models, then report the ten data tests."""
    return build_star_schema(spark, star_sources(spark, data_dir), run_dir(spark, "warehouse"))


def daily_channel_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One crawl day end to end: every ingest job, the star schema and its tests."""
    pages = table(spark, data_dir, "api_pages")
    history = History(*(table(spark, data_dir, n) for n in (
        "channel_overview", "all_videos", "video_details", "video_comments", "video_replies",
        "playlist", "video_playlists")))
    ws = ingest.Workspace(run_dir(spark, "daily"))
    return run_day(spark, pages, history, ws, crawl_day(pages, history.channel_overview))


def catch_up_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Several saved crawl days ingested in turn; returns a digest of the seven staging tables."""
    ws = ingest.Workspace(run_dir(spark, "catch-up"))
    marks = MarkStore(spark, ws.marks)
    marks.create()
    ingest.catch_up_crawls(spark, table(spark, data_dir, "crawl_pages"), ingest.History.empty(spark), ws, marks)
    return staged_digest({name: read_staging(spark, ws.staging(name), entity, entity.strategy)
                          for name, entity in ENTITIES.items()})


def purge_deleted_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed videos staged, then those deleted or made private since removed; returns the rows deleted."""
    ws = ingest.Workspace(run_dir(spark, "purge"))
    marks = MarkStore(spark, ws.marks)
    marks.create()
    run_side_by_side({e.name: lambda e=e: incremental_load(spark, table(spark, data_dir, e.name), e, ws.staging(e.name), marks)
                      for e in (ALL_VIDEOS, VIDEO_DETAILS, VIDEO_PLAYLISTS, VIDEO_COMMENTS, VIDEO_REPLIES)})
    return upkeep.purge_videos(spark, gone_videos(table(spark, data_dir, "crawl_pages")), ws.staging, f"{ws.root}/purged")


def recover_missed_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment threads of several crawl days ingested, then what the marks passed over appended and returned."""
    ws = ingest.Workspace(run_dir(spark, "recover"))
    marks = MarkStore(spark, ws.marks)
    marks.create()
    pages, history = table(spark, data_dir, "crawl_pages"), ingest.History.empty(spark)
    for day, own in ingest.pages_by_day(pages):
        ingest.ingest_comment_threads(spark, own, history.video_comments, history.video_replies, ws, marks, day)
    return upkeep.recover_missed_comments(spark, pages, ws.staging, f"{ws.root}/recovered")


# Expected staging tables of the ingest jobs, in DuckDB: the landed history
# plus the crawl (flattened from the good pages, dated the crawl day), staged
# by each entity's strategy.

_CRAWL_DAY_SQL = (
    ", day AS (SELECT strftime(timezone('UTC', max(fetched_at)), '%Y%m%d') AS d FROM api_pages)"
)

_CRAWL_COLUMNS = {
    "channel_overview": (
        "resource = 'channels'",
        ["json_extract_string(item, '$.id')", "json_extract_string(item, '$.snippet.title')",
         "json_extract_string(item, '$.snippet.description')",
         "json_extract_string(item, '$.snippet.publishedAt')",
         "json_extract_string(item, '$.snippet.country')",
         "json_extract_string(item, '$.statistics.viewCount')",
         "json_extract_string(item, '$.statistics.subscriberCount')",
         "json_extract_string(item, '$.statistics.videoCount')",
         "json_extract_string(item, '$.contentDetails.relatedPlaylists.uploads')"]),
    "all_videos": (
        "resource = 'playlistItems' AND starts_with(request_key, 'UU')",
        ["json_extract_string(item, '$.contentDetails.videoId')",
         "coalesce(json_extract_string(item, '$.contentDetails.videoPublishedAt'), 'N/A')",
         "json_extract_string(item, '$.snippet.title')",
         "json_extract_string(item, '$.snippet.description')",
         "json_extract_string(item, '$.snippet.playlistId')"]),
    "video_playlists": (
        "resource = 'playlistItems' AND starts_with(request_key, 'PL')",
        ["json_extract_string(item, '$.contentDetails.videoId')",
         "coalesce(json_extract_string(item, '$.contentDetails.videoPublishedAt'), 'N/A')",
         "json_extract_string(item, '$.snippet.title')",
         "json_extract_string(item, '$.snippet.description')",
         "json_extract_string(item, '$.snippet.playlistId')"]),
    "video_details": (
        "resource = 'videos'",
        ["json_extract_string(item, '$.id')", "json_extract_string(item, '$.snippet.publishedAt')",
         "json_extract_string(item, '$.snippet.title')",
         "json_extract_string(item, '$.snippet.description')",
         "json_extract_string(item, '$.snippet.categoryId')",
         "(SELECT " + DURATION_OF_D_SQL
         + " FROM (SELECT json_extract_string(item, '$.contentDetails.duration') AS d))",
         "json_extract_string(item, '$.statistics.viewCount')",
         "json_extract_string(item, '$.statistics.likeCount')",
         "json_extract_string(item, '$.statistics.commentCount')"]),
    "playlist": (
        "resource = 'playlists'",
        ["json_extract_string(item, '$.id')", "json_extract_string(item, '$.snippet.publishedAt')",
         "json_extract_string(item, '$.snippet.channelId')",
         "json_extract_string(item, '$.snippet.title')"]),
    "video_comments": (
        "resource = 'commentThreads'",
        ["json_extract_string(item, '$.id')", "json_extract_string(item, '$.snippet.channelId')",
         "json_extract_string(item, '$.snippet.videoId')",
         "json_extract_string(item, '$.snippet.topLevelComment.snippet.textDisplay')",
         "json_extract_string(item, '$.snippet.topLevelComment.snippet.authorDisplayName')",
         "json_extract_string(item, '$.snippet.topLevelComment.snippet.authorChannelUrl')",
         "json_extract_string(item, '$.snippet.topLevelComment.snippet.authorChannelId.value')",
         "TRY_CAST(json_extract(item, '$.snippet.topLevelComment.snippet.likeCount') AS BIGINT)",
         "json_extract_string(item, '$.snippet.topLevelComment.snippet.publishedAt')",
         "json_extract_string(item, '$.snippet.topLevelComment.snippet.updatedAt')",
         "TRY_CAST(json_extract(item, '$.snippet.totalReplyCount') AS BIGINT)"]),
}


def _ingest_sql(name: str, partition: str, order_extra: str = "") -> str:
    entity = ENTITIES[name]
    where, exprs = _CRAWL_COLUMNS[name]
    text = [f"CAST({c} AS VARCHAR) AS {c}" for c in entity.columns]
    crawl = ", ".join(f"{e} AS {c}" for e, c in zip(exprs, entity.columns))
    hashed = " || ".join(f"coalesce({c}, 'None')" for c in [*entity.columns, "export_date"])
    crawl_where = where.replace("request_key", "items.request_key").replace(
        "resource", "items.resource")
    rows = (
        GOOD_ITEMS_SQL + _CRAWL_DAY_SQL
        + f", crawl AS (SELECT {crawl}, p.fetched_at FROM items"
        f" JOIN api_pages p USING (page_id) WHERE {crawl_where})"
    )
    rows += (
        f", u AS (SELECT {', '.join(text)}, {EXPORT_DATE_SQL.format(c='source_file')}"
        " AS export_date, 0 AS crawled, file_modified AS fm FROM " + name
        + f" UNION ALL SELECT {', '.join(text)}, (SELECT d FROM day), 1, fetched_at FROM crawl)"
    )
    if partition:
        rows += (f", s AS (SELECT * FROM u WHERE export_date IS NOT NULL QUALIFY row_number()"
                 f" OVER (PARTITION BY {partition} ORDER BY export_date DESC, crawled DESC,"
                 f" fm DESC NULLS LAST{order_extra}) = 1)")
    else:
        rows += ", s AS (SELECT * FROM u WHERE export_date IS NOT NULL)"
    return rows + (f" SELECT {', '.join(entity.columns)}, export_date, sha256({hashed})"
                   " AS row_hash FROM s")


INGEST_CHANNEL_OVERVIEW_SQL = _ingest_sql("channel_overview", "channel_id, export_date")
INGEST_ALL_VIDEOS_SQL = _ingest_sql("all_videos", "video_id")
INGEST_VIDEO_DETAILS_SQL = _ingest_sql("video_details", "video_id, export_date")
INGEST_PLAYLISTS_SQL = _ingest_sql("playlist", "playlist_id")
INGEST_VIDEO_PLAYLISTS_SQL = _ingest_sql("video_playlists", "video_id",
                                         ", playlist_id DESC NULLS LAST")
INGEST_COMMENT_THREADS_SQL = _ingest_sql("video_comments", "").replace(
    " FROM crawl)",
    " FROM crawl WHERE " + UTC_TS_SQL.format(c="comment_updated_at")
    + " > (SELECT max(" + UTC_TS_SQL.format(c="comment_updated_at")
    + ") FROM video_comments))",
)

WRITE_LANDING_SQL = (
    "SELECT " + ", ".join(VIDEO_DETAILS.columns) + ", "
    + EXPORT_DATE_SQL.format(c="source_file") + " AS export_date FROM video_details WHERE "
    + EXPORT_DATE_SQL.format(c="source_file") + " IS NOT NULL"
)
