"""Saved API pages: good items, quarantine and the six flattenings match SQL."""

import pytest
from pyspark.sql import functions as F

from tests.sql_compare import assert_same
from vidstar.plans import api

CASES = [
    (api.read_api_pages, api.READ_API_PAGES_SQL),
    (api.quarantine_failed_pages, api.QUARANTINE_FAILED_PAGES_SQL),
    (api.flatten_channels, api.FLATTEN_CHANNELS_SQL),
    (api.flatten_playlist_items, api.FLATTEN_PLAYLIST_ITEMS_SQL),
    (api.flatten_video_details, api.FLATTEN_VIDEO_DETAILS_SQL),
    (api.flatten_comments, api.FLATTEN_COMMENTS_SQL),
    (api.flatten_replies, api.FLATTEN_REPLIES_SQL),
    (api.flatten_playlists, api.FLATTEN_PLAYLISTS_SQL),
    (api.duration_seconds, api.DURATION_SECONDS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("query,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_matches_sql_on_small(spark, small_dir, query, sql):
    assert_same(query(spark, small_dir), sql, small_dir)


def test_bad_pages_are_reported_not_read(spark):
    # Made-up page bodies for the test: a good page, an API error, a broken document.
    pages = spark.createDataFrame(
        [
            (1, "videos", "a", 0, None, '{"items":[{"id":"v1","kind":"k"}],"nextPageToken":"t"}'),
            (2, "videos", "b", 0, None, '{"error":{"code":403,"message":"off"}}'),
            (3, "videos", "c", 0, None, '{"items":[{"id":'),
            (4, "videos", "d", 0, None, '{"kind":"x"}'),
            (5, "videos", "e", 0, None, '[1, 2]'),
            (6, "videos", "f", 0, None, '{"items":[{"id":"v2"}]} trailing'),
            (7, "videos", "g", 0, None, '{"items":[]}{"items":[]}'),
            (8, "videos", "h", 0, None, '{"items":[]},1] 2'),
            (9, "videos", "i", 0, None, None),
        ],
        "page_id long, resource string, request_key string, page_no int, "
        "fetched_at timestamp, body string",
    )
    from vidstar.sources.api_pages import quarantine_failed_pages, read_api_pages

    items = read_api_pages(pages).collect()
    assert [(r.page_id, r.item_id, r.next_page_token) for r in items] == [(1, "v1", "t")]
    bad = {r.page_id: (r.reason, r.error_code) for r in quarantine_failed_pages(pages).collect()}
    assert bad == {2: ("error", 403), 3: ("unparsable", None), 4: ("no_items", None),
                   **{page: ("unparsable", None) for page in range(5, 10)}}


def test_pages_saved_as_json_lines(spark, scratch):
    import os

    from vidstar.operators.flatten import flatten_video_details
    from vidstar.sources.api_pages import quarantine_failed_pages, read_json_pages

    # Made-up saved responses for the test: one good page, one truncated line.
    path = os.path.join(scratch, "pages.jsonl")
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"items":[{"id":"v1","contentDetails":{"duration":"PT1M1S"},'
                '"statistics":{"viewCount":"7"}}]}\n')
        f.write('{"items":[{"id":\n')
    pages = read_json_pages(spark, path).withColumn("resource", F.lit("videos"))
    rows = flatten_video_details(pages).collect()
    assert [(r.video_id, r.video_duration, r.video_view_count) for r in rows] == [("v1", 61, "7")]
    assert [r.reason for r in quarantine_failed_pages(pages).collect()] == ["unparsable"]
