"""Engagement, growth leaders and reply speed match SQL."""

import pytest

from tests.sql_compare import assert_same
from vidstar.plans import insights as q

CASES = [
    (q.channel_engagement, q.CHANNEL_ENGAGEMENT_SQL),
    (q.playlist_views_gained, q.PLAYLIST_VIEWS_GAINED_SQL),
    (q.top_videos_by_growth, q.TOP_VIDEOS_BY_GROWTH_SQL),
    (q.reply_latency, q.REPLY_LATENCY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_mid(spark, mid_dir, query, sql):
    assert_same(query(spark, mid_dir), sql, mid_dir)
