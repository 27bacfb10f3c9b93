"""Deleted videos and missed comments, on made-up crawl pages and staging tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.test_crawls import FAILED, _pages, _videos
from vidstar.jobs.ingest import History, Workspace, ingest_comment_threads, pages_by_day
from vidstar.operators.crawls import gone_videos


def test_only_videos_that_an_answered_request_misses_are_gone(spark):
    pages = _pages(
        spark,
        ("videos", "a,b,c,d", 0, 3, 1, _videos("a", "d")),
        # b is back a day later; c isn't asked for again; d is asked for again and gone; e's request failed; a's second page is missing.
        ("videos", "b,d", 0, 4, 1, _videos("b")),
        ("videos", "e", 0, 4, 1, FAILED),
        ("videos", "a", 0, 4, 1, _videos(token="t")),
    )
    assert {r.video_id for r in gone_videos(pages).collect()} == {"c", "d"}
    assert gone_videos(pages.limit(0)).count() == 0


def _landed(spark, entity, *rows):
    """Made-up landed rows given as (day, values by column)."""
    frame = spark.createDataFrame([(day, values) for day, values in rows], "day int, v map<string,string>")
    return frame.select(
        *(F.col("v")[c].cast(entity.landed_schema()[c].dataType).alias(c) for c in entity.columns),
        F.format_string("year=2025/month=01/x2025010%d.parquet", "day").alias("source_file"),
        F.make_timestamp(F.lit(2025), F.lit(1), "day", F.lit(1), F.lit(0), F.lit(0)).alias("file_modified"))
