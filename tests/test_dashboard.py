"""Dashboard measures match SQL, and the hand-worked cases hold."""

import datetime as dt

import pytest

from tests.sql_compare import assert_same
from vidstar.operators import measures
from vidstar.plans import dashboard as q

CASES = [
    (q.video_per_day, q.VIDEO_PER_DAY_SQL),
    (q.view_per_day, q.VIEW_PER_DAY_SQL),
    (q.subscriber_per_day, q.SUBSCRIBER_PER_DAY_SQL),
    (q.channel_daily_growth, q.CHANNEL_DAILY_GROWTH_SQL),
    (q.like_per_day, q.LIKE_PER_DAY_SQL),
    (q.comment_per_day, q.COMMENT_PER_DAY_SQL),
    (q.video_view_growth, q.VIDEO_VIEW_GROWTH_SQL),
    (q.select_period, q.SELECT_PERIOD_SQL),
    (q.count_subscriber_latest, q.COUNT_SUBSCRIBER_LATEST_SQL),
    (q.count_video_latest, q.COUNT_VIDEO_LATEST_SQL),
    (q.count_view_latest, q.COUNT_VIEW_LATEST_SQL),
    (q.count_like_latest, q.COUNT_LIKE_LATEST_SQL),
    (q.count_comment_latest, q.COUNT_COMMENT_LATEST_SQL),
    (q.kpi_cards, q.KPI_CARDS_SQL),
    (q.view_per_video, q.VIEW_PER_VIDEO_SQL),
    (q.date_hierarchy_rollup, q.DATE_HIERARCHY_ROLLUP_SQL),
    (q.channel_trend, q.CHANNEL_TREND_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_mid(spark, mid_dir, query, sql):
    assert_same(query(spark, mid_dir), sql, mid_dir)


def _days(spark, days):
    return spark.createDataFrame([(dt.date(2024, 9, d),) for d in days], "d_date date")


def test_view_change_uses_previous_selected_date(spark):
    fact = spark.createDataFrame(
        [("c", dt.date(2024, 9, 1), 100), ("c", dt.date(2024, 9, 2), 130),
         ("c", dt.date(2024, 9, 5), 125)],
        "channel_id string, d_date date, view_count bigint",
    )
    dates = _days(spark, [1, 2, 5])
    full = measures.channel_change(fact, dates, "view_count", "v").orderBy("d_date")
    assert [r.v for r in full.collect()] == [0, 30, -5]
    part = measures.channel_change(fact, dates, "view_count", "v", lo="2024-09-02")
    assert [r.v for r in part.orderBy("d_date").collect()] == [0, -5]


def test_view_per_video_counts_late_videos_whole(spark):
    fact = spark.createDataFrame(
        [("v1", dt.date(2024, 9, 1), 100), ("v1", dt.date(2024, 9, 3), 160),
         ("v2", dt.date(2024, 9, 3), 40)],
        "video_id string, d_date date, video_view_count bigint",
    )
    groups = spark.createDataFrame([("v1", "1. <=5m"), ("v2", "1. <=5m")],
                                   "video_id string, duration_group string")
    out = measures.view_per_video(fact, _days(spark, [1, 2, 3]), groups).collect()
    assert [(r.videos, r.views_gained, r.view_per_video) for r in out] == [(2, 100, 50.0)]


def test_latest_total_is_null_without_rows_on_last_date(spark):
    fact = spark.createDataFrame([("v1", dt.date(2024, 9, 2), 5)],
                                 "video_id string, d_date date, video_like_count bigint")
    out = measures.video_latest_total(fact, _days(spark, [1, 2, 3]), "video_like_count",
                                      "like_count").collect()
    assert [(r.d_latest, r.like_count) for r in out] == [(dt.date(2024, 9, 3), None)]


def test_queries_take_a_date_range(spark, small_dir):
    from vidstar.plans import dashboard

    lo, hi = "2024-12-20", "2025-01-10"
    for query in (dashboard.view_per_day, dashboard.like_per_day, dashboard.channel_trend):
        days = {str(r.d_date) for r in query(spark, small_dir, lo=lo, hi=hi).select("d_date").collect()}
        assert min(days) == lo and max(days) == hi
    one = dashboard.channel_daily_growth(spark, small_dir, lo, hi).where("d_date = '2024-12-20'").collect()
    assert one and all(r.view_change == 0 for r in one)


def test_command_line_refuses_a_selection_a_query_lacks(capsys):
    from vidstar.__main__ import main

    assert main(["run", "dim_date", "nowhere", "--from", "2025-01-01"]) == 2
    assert "selection" in capsys.readouterr().err
