"""Reports against their SQL, and hand-worked cases for selections and odd values."""

import datetime as dt

import pytest

from tests.sql_compare import assert_same
from vidstar.operators import measures
from vidstar.plans import reports

CASES = ["landing_gaps", "growth_by_attribute", "view_curve_by_age", "returning_commenters", "comment_sentiment_by_day", "dashboard_refresh",
         "channel_engagement_range", "video_duration_changes", "growth_by_title", "restated_growth"]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(reports, name)(spark, odd_dir), getattr(reports, f"{name.upper()}_SQL"), odd_dir)


def _d(day):
    return dt.date(2025, 1, day)


def test_dashboard_for_selected_dates_and_channels(spark):
    # Made-up facts: channel B has no row on the last selected day; video y belongs to both channels.
    channels = [("A", _d(1), 100, 10, 1), ("A", _d(2), 130, 11, 2), ("A", _d(4), 125, None, 2), ("B", _d(2), 7, 1, 1), ("C", _d(5), 9, 9, 9)]
    videos = [("x", _d(1), 5, 1, 1), ("x", _d(2), 50, 2, None), ("x", _d(4), 80, 5, 2), ("y", _d(4), 20, 1, 1), ("z", _d(2), 1000, 1000, 1000)]
    dates = spark.createDataFrame([(_d(d),) for d in (1, 2, 4, 5)], "d_date date")
    args = (
        spark.createDataFrame(channels, "channel_id string, d_date date, view_count long, subscriber_count long, video_count long"),
        spark.createDataFrame(videos, "video_id string, d_date date, video_view_count long, video_like_count long, video_comment_count long"),
        dates, spark.createDataFrame([("x", "1. <=5m"), ("y", "5. >60m"), ("z", "5. >60m")], "video_id string, duration_group string"),
        spark.createDataFrame([("A", "x"), ("A", "y"), ("B", "y"), ("C", "z")], "channel_id string, video_id string"))
    rows = measures.dashboard(*args, lo=_d(2), hi=_d(4), channels=["A", "B"]).collect()
    found = {(r.measure, r.channel_id, r.d_date and r.d_date.day, r.duration_group): r.value for r in rows}
    assert len(found) == len(rows)
    assert found == {
        **{("view_per_day", "A", 2, None): 0, ("view_per_day", "A", 4, None): -5, ("view_per_day", "B", 2, None): 0},
        **{("subscriber_per_day", "A", 2, None): 0, ("subscriber_per_day", "A", 4, None): -11, ("subscriber_per_day", "B", 2, None): 0},
        **{("video_per_day", "A", 2, None): 0, ("video_per_day", "A", 4, None): 0, ("video_per_day", "B", 2, None): 0},
        **{("count_view_latest", "A", 4, None): 125, ("count_view_latest", "B", 4, None): None},
        **{("count_subscriber_latest", "A", 4, None): None, ("count_subscriber_latest", "B", 4, None): None},
        **{("count_video_latest", "A", 4, None): 2, ("count_video_latest", "B", 4, None): None},
        **{("like_per_day", None, 2, None): 0, ("like_per_day", None, 4, None): 4},
        **{("comment_per_day", None, 2, None): 0, ("comment_per_day", None, 4, None): 0},
        **{("count_like_latest", None, 4, None): 6, ("count_comment_latest", None, 4, None): 3},
        **{("view_per_video", None, None, "1. <=5m"): 30, ("view_per_video", None, None, "5. >60m"): 20},
    }


def test_growth_by_attribute_sums_agree(spark):
    # Made-up facts: v has no attributes, u an empty title, and one like count is missing.
    facts = [("t", _d(1), 10, 1, 1), ("t", _d(3), 15, None, 2), ("u", _d(1), 7, 0, 0), ("u", _d(3), 5, 4, 0), ("v", _d(3), 99, 9, 9)]
    fact = spark.createDataFrame(facts, "video_id string, d_date date, video_view_count long, video_like_count long, video_comment_count long")
    attributes = spark.createDataFrame([("t", None, "a"), ("u", "", "a")], "video_id string, title string, year string")
    found = {(r.d_date.day, r.attribute, r.attribute_value): tuple(r)[3:] for r in measures.growth_by_attribute(fact, attributes).collect()}
    assert found == {(1, "title", None): (0, 0, 0), (1, "title", ""): (0, 0, 0), (1, "year", "a"): (0, 0, 0),
                     (3, "title", None): (5, 0, 1), (3, "title", ""): (-2, 4, 0), (3, "year", "a"): (3, 4, 1), (3, "year", None): (0, 0, 0)}


def test_medians_are_exact_for_any_spread_of_values(spark):
    import random
    import statistics

    made = random.Random(4)
    groups = {f"c{n}": [made.choice([0, 5, made.randint(0, 10), made.randint(0, 10**12)]) for _ in range(n)] for n in (1, 2, 3, 50, 501)}
    rows = [(f"{c}-{i}", c, v) for c, views in groups.items() for i, v in enumerate(views)]
    videos = spark.createDataFrame(rows, "video_id string, channel_id string, video_view_count long")
    fact = videos.selectExpr("video_id", "DATE'2025-01-05' AS d_date", "video_view_count")
    published = videos.selectExpr("video_id", "DATE'2025-01-02' AS publish_date")
    found = {r.channel_id: (r.age_days, r.videos, r.median_views) for r in measures.view_curve_by_age(fact, videos, published).collect()}
    assert found == {c: (3, len(v), statistics.median(v)) for c, v in groups.items()}
