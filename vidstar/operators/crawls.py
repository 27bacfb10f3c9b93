"""What crawls asked for and what came back.

A request is everything saved under one resource and request key on one
crawl day. Its pages are followed from number 0 over their next-page tokens,
so a page that failed, or was never saved, shows as the first break.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidstar.functions import export_date_from_path, yyyymmdd_to_date
from vidstar.functions.calendar import utc_day
from vidstar.sources.api_pages import with_document

REQUEST = ("crawl_day", "resource", "request_key")
# Resources whose request key lists the ids asked for.
BY_ID = ("channels", "videos")


def _pages_of_requests(pages: DataFrame) -> DataFrame:
    """Saved pages with their request, ``token`` (of the next page), ``error_code`` and item ids."""
    ids = F.transform(F.try_variant_get("doc", "$.items", "array<variant>"),
                      lambda item: F.try_variant_get(item, "$.id", "string"))
    return with_document(pages).select(
        utc_day("fetched_at").alias("crawl_day"), "resource", "request_key", "page_no", "page_id", "fetched_at", "reason",
        F.try_variant_get("doc", "$.nextPageToken", "string").alias("token"),
        F.try_variant_get("doc", "$.error.code", "int").alias("error_code"),
        F.when(F.col("resource").isin(*BY_ID), ids).alias("ids"))


def followed_pages(saved: DataFrame) -> DataFrame:
    """One row for each page number of each request, with what following the request finds.

    ``page_id`` is the good copy that counts (the last fetched), ``followed``
    whether the page is on the unbroken way from page 0 to the end, and
    ``missing_page`` the number at which the request breaks off, NULL when it
    is complete. ``error_code`` is that of the last error saved for the page.
    """
    last = F.struct("fetched_at", "page_id")
    good, failed = F.col("reason").isNull(), F.col("reason") == "error"
    numbers = saved.groupBy(*REQUEST, "page_no").agg(
        F.max_by(F.when(good, F.struct("page_id", "token")), F.when(good, last)).alias("copy"),
        F.max_by(F.when(failed, F.col("error_code")), F.when(failed, last)).alias("error_code"))
    found = F.col("copy").isNotNull()
    in_order = Window.partitionBy(*REQUEST, found).orderBy("page_no")
    whole = Window.partitionBy(*REQUEST)
    linked = numbers.withColumn("linked", found & (F.col("page_no") == F.row_number().over(in_order) - 1))
    ends = linked.select(
        "*", F.count_if("linked").over(whole).alias("reached"),
        F.min(F.when(F.col("linked") & F.col("copy.token").isNull(), F.col("page_no"))).over(whole).alias("end"))
    return ends.select(
        *REQUEST, "page_no", "copy.page_id", "error_code",
        (F.col("linked") & (F.col("page_no") <= F.coalesce("end", "page_no"))).alias("followed"),
        F.when(F.col("end").isNull(), F.col("reached")).cast("int").alias("missing_page"))


def crawl_gaps(pages: DataFrame) -> DataFrame:
    """Requests that are incomplete: the first missing page, its error code, and ids without an answer.

    Complete requests have no row, so fetching what the rows name closes
    every gap. A later good copy of a page on the same day counts.
    """
    saved = _pages_of_requests(pages)
    breaks = followed_pages(saved).groupBy(*REQUEST).agg(
        F.max("missing_page").alias("missing_page"),
        F.max(F.when(F.col("page_no") == F.col("missing_page"), F.col("error_code"))).alias("error_code"))
    by_id = saved.where(F.col("resource").isin(*BY_ID))
    asked = by_id.select(*REQUEST).distinct().select(*REQUEST, F.explode(F.split("request_key", ",")).alias("id")).where("id <> ''")
    answered = by_id.where("reason IS NULL").select(*REQUEST, F.explode("ids").alias("id"))
    unanswered = asked.distinct().join(answered.distinct(), [*REQUEST, "id"], "left_anti")
    # As many ids at most as the request key lists.
    missing = unanswered.groupBy(*REQUEST).agg(F.sort_array(F.collect_list("id")).alias("missing_ids"))
    return breaks.join(missing, list(REQUEST), "left").where("missing_page IS NOT NULL OR missing_ids IS NOT NULL").select(
        *REQUEST, "missing_page", "error_code", F.coalesce("missing_ids", F.array().cast("array<string>")).alias("missing_ids"))


def gone_videos(pages: DataFrame) -> DataFrame:
    """Ids of videos that were deleted or made private, each once.

    A video is gone when a completely answered request asked for it and no
    good page of that day or a later one has it. Requests with failed or
    missing pages tell nothing, and neither do videos nobody asked for.
    """
    saved = _pages_of_requests(pages.where((F.col("resource") == "videos") & F.col("fetched_at").isNotNull()))
    answered = followed_pages(saved).groupBy(*REQUEST).agg(F.max("missing_page").alias("missing_page")).where("missing_page IS NULL")
    asked = answered.select("crawl_day", F.explode(F.split("request_key", ",")).alias("video_id")).where("video_id <> ''")
    seen = saved.where("reason IS NULL").select("crawl_day", F.explode("ids").alias("video_id"))
    days = asked.select("video_id", F.col("crawl_day").alias("asked"), F.lit(None).cast("date").alias("seen")).unionByName(
        seen.select("video_id", F.lit(None).cast("date").alias("asked"), F.col("crawl_day").alias("seen")))
    return days.groupBy("video_id").agg(F.max("asked").alias("asked"), F.max("seen").alias("seen")).where(
        "asked IS NOT NULL AND (seen IS NULL OR seen < asked)").select("video_id")


def playlist_changes(pages: DataFrame) -> DataFrame:
    """Videos that entered or left a playlist between two crawl days.

    Only days on which a playlist was read to its end count, so a failed page
    never looks like a removal. Each such day is compared with the playlist's
    closest earlier one.
    """
    entries = pages.where(F.col("resource") == "playlistItems")
    complete = followed_pages(_pages_of_requests(entries)).where("missing_page IS NULL AND followed")
    days = complete.select("request_key", "crawl_day").distinct()
    by_day = Window.partitionBy("request_key").orderBy("crawl_day")
    days = days.select("request_key", "crawl_day", F.lag("crawl_day").over(by_day).alias("previous_day"),
                       F.lead("crawl_day").over(by_day).alias("next_day"))
    items = with_document(entries).select("page_id", F.explode(F.try_variant_get("doc", "$.items", "array<variant>")).alias("item"))
    listed = items.select("page_id", F.try_variant_get("item", "$.contentDetails.videoId", "string").alias("video_id")).where("video_id IS NOT NULL")
    videos = complete.join(listed, "page_id").select("request_key", "crawl_day", "video_id").distinct().join(days, ["request_key", "crawl_day"])
    own = Window.partitionBy("request_key", "video_id").orderBy("crawl_day")
    seen = videos.select("*", F.lag("crawl_day").over(own).alias("before"), F.lead("crawl_day").over(own).alias("after"))
    added = seen.where("previous_day IS NOT NULL AND before IS DISTINCT FROM previous_day").select(
        "request_key", "video_id", "crawl_day", F.lit("added").alias("change"), "previous_day")
    removed = seen.where("next_day IS NOT NULL AND after IS DISTINCT FROM next_day").select(
        "request_key", "video_id", F.col("next_day").alias("crawl_day"), F.lit("removed").alias("change"), F.col("crawl_day").alias("previous_day"))
    return added.unionByName(removed).withColumnRenamed("request_key", "playlist_id")


def landing_gaps(landed: dict[str, DataFrame]) -> DataFrame:
    """Days on which a table's landing file is missing, or was written on a later day.

    ``landed`` maps table names to rows with ``source_file`` and
    ``file_modified``. The period runs from the first to the last day over
    all tables. Of several files for one day the one written first counts;
    files without a valid date in their path are ignored.
    """
    files = reduce(DataFrame.unionByName, [
        rows.groupBy("source_file").agg(F.min("file_modified").alias("written")).withColumn("table_name", F.lit(name))
        for name, rows in landed.items()])
    dated = files.select("table_name", yyyymmdd_to_date(export_date_from_path("source_file")).alias("day"), "written")
    written = dated.where("day IS NOT NULL").groupBy("table_name", "day").agg(F.min("written").alias("written"), F.lit(True).alias("landed"))
    # One row for each table and day: bounded by the calendar.
    period = written.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    grid = period.select(F.explode(F.sequence("first", "last")).alias("day")).select(
        F.explode(F.array(*map(F.lit, landed))).alias("table_name"), "day")
    late = F.date_diff(utc_day("written"), F.col("day"))
    status = F.when(F.col("landed").isNull(), "missing").when(late > 0, "late")
    return grid.join(written, ["table_name", "day"], "left").select(
        "table_name", "day", status.alias("status"), F.when(F.col("landed"), late).alias("days_late")).where("status IS NOT NULL")
