"""One daily run end to end over the odd-rows tables and their saved pages."""

import datetime as dt
import os

from pyspark.sql import functions as F

from vidstar.jobs.ingest import Workspace
from vidstar.jobs.transform import History, daily_channel_run, read_models
from vidstar.plans.io import table


def test_daily_run_lands_the_crawl_day_and_passes_relationships(spark, scratch, odd_dir):
    names = ("channel_overview", "all_videos", "video_details", "video_comments",
             "video_replies", "playlist", "video_playlists")
    history = History(*(table(spark, odd_dir, n) for n in names))
    pages = table(spark, odd_dir, "api_pages")
    ws = Workspace(os.path.join(scratch, "ws"))
    report = daily_channel_run(spark, pages, history, ws, dt.date(2025, 3, 2)).collect()
    assert len(report) == 10
    assert all(r.passed == (r.failures == 0) for r in report)
    assert {r.failures for r in report if r.test == "relationships"} == {0}
    models = read_models(spark, ws.warehouse)
    crawl_day = dt.date(2025, 3, 2)
    assert models["dim_date"].where(F.col("d_date") == crawl_day).count() == 1
    assert models["fact_channel_overview"].where(F.col("d_date") == crawl_day).count() > 0
    assert models["fact_video_detail"].where(F.col("d_date") == crawl_day).count() > 0
    quarantined = spark.read.parquet(ws.quarantine).select("reason").distinct().collect()
    assert {r.reason for r in quarantined} <= {"unparsable", "error", "no_items"}


def test_models_can_be_registered_in_the_catalog(spark, scratch, small_dir):
    from vidstar.jobs.transform import Sources, build_star_schema

    src = Sources(*(table(spark, small_dir, n) for n in (
        "channel_overview", "all_videos", "video_details", "playlist", "video_playlists")))
    wh = os.path.join(scratch, "wh")
    build_star_schema(spark, src, wh, catalog_schema="dw_test").collect()
    assert spark.table("dw_test.dim_date").count() == table(spark, small_dir, "channel_overview") \
        .select(F.regexp_extract("source_file", r"([0-9]{8})\.parquet$", 1).alias("d")) \
        .where("d <> ''").distinct().count()
    facts = spark.table("dw_test.fact_video_detail")
    assert facts.count() > 0 and dict(facts.dtypes)["d_date"] == "date"


def test_crawl_day_comes_from_the_data(spark, small_dir):
    from vidstar.plans.jobs import crawl_day

    pages = table(spark, small_dir, "api_pages")
    assert crawl_day(pages) == dt.date(2025, 3, 2)
    no_pages = pages.limit(0)
    history = table(spark, small_dir, "channel_overview")
    assert crawl_day(no_pages, history) == dt.date(2025, 3, 1)
    assert crawl_day(no_pages) is None
