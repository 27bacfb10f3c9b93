"""Plan checks: no per-row Python, pruned scans, filters reaching the files."""

import pytest

from vidstar.plans import api, comments, dashboard, history, insights, scalars, warehouse

LAZY_QUERIES = [
    api.read_api_pages, api.flatten_comments, api.flatten_replies, api.duration_seconds,
    scalars.to_day, scalars.stage_table, scalars.duration_group,
    warehouse.dim_video, warehouse.dim_channel, warehouse.fact_video_detail,
    warehouse.scope_to_channel, warehouse.views_by_playlist, warehouse.calendar_table,
    dashboard.view_per_video, dashboard.channel_daily_growth, dashboard.kpi_cards,
    dashboard.date_hierarchy_rollup, dashboard.like_per_day,
    comments.latest_comment_versions, comments.comments_per_video_day,
    comments.distinct_commenters_approx, comments.orphan_replies,
    history.load_scd2, history.video_title_history,
    insights.top_videos_by_growth, insights.channel_engagement, insights.reply_latency,
]
PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonMapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=[q.__name__ for q in LAZY_QUERIES])
def test_no_python_in_the_plan(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(dashboard.view_per_video(spark, small_dir))
    # The video snapshot scan reads ids, views, duration and file columns only.
    assert "video_description" not in plan and "video_title" not in plan


def test_latest_row_per_key_is_limited_before_the_shuffle(spark, small_dir):
    plan = _plan(warehouse.fact_video_detail(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_date_range_reaches_the_scan_as_a_filter(spark, small_dir):
    from vidstar.operators import measures, star
    from vidstar.plans.io import table

    channel = table(spark, small_dir, "channel_overview")
    facts = star.fact_channel_overview(channel)
    out = measures.channel_change(facts, star.dim_date(channel), "view_count", "c",
                                  lo="2024-12-01", hi="2024-12-31")
    assert "2024-12-01" in _plan(out)
