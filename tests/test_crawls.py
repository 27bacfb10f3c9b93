"""Crawl reports and catching up on several crawl days, on made-up API pages."""

import datetime as dt
import json

import pytest
from vidstar.jobs.ingest import History, Workspace, catch_up_crawls
from vidstar.operators.crawls import crawl_gaps, playlist_changes
from vidstar.schemas import API_PAGES_SCHEMA
from vidstar.sources.api_pages import quarantine_failed_pages, read_api_pages


def _pages(spark, *pages):
    """Made-up pages given as (resource, request key, page number, day, hour, body)."""
    rows = [(i, resource, key, number, dt.datetime(2025, 3, day, hour), body if isinstance(body, str) else json.dumps(body))
            for i, (resource, key, number, day, hour, body) in enumerate(pages, 1)]
    return spark.createDataFrame(rows, API_PAGES_SCHEMA)


def _videos(*ids, token=None, **more):
    return {"items": [{"id": i, **more} for i in ids], **({"nextPageToken": token} if token else {})}


def _entries(*ids, token=None):
    return {"items": [{"contentDetails": {"videoId": i}, "snippet": {"playlistId": "PL1"}} for i in ids],
            **({"nextPageToken": token} if token else {})}


FAILED = {"error": {"code": 503, "message": "later"}}


def test_gaps_name_the_first_missing_page_and_unanswered_ids(spark):
    pages = _pages(
        spark,
        ("videos", "a,b,c,a", 0, 3, 1, _videos("a")),
        ("videos", "a,b,c,a", 0, 3, 2, _videos("a", "c")),
        ("playlistItems", "PL1", 0, 3, 1, _entries("a", token="t")),
        ("playlistItems", "PL1", 1, 3, 1, {"error": {"code": 500}}),
        ("playlistItems", "PL1", 1, 3, 2, FAILED),
        ("playlistItems", "PL1", 2, 3, 1, _entries("b")),
        # Closed on the same day by a later good copy.
        ("playlistItems", "PL2", 0, 3, 1, FAILED),
        ("playlistItems", "PL2", 0, 3, 5, _entries()),
        # Never saved: page 1. The next day's request is another one.
        ("commentThreads", "v", 0, 3, 1, {"items": [], "nextPageToken": "t"}),
        ("commentThreads", "v", 0, 4, 1, {"items": []}),
        ("channels", "U1", 0, 4, 1, '{"items": ['),
    )
    found = {(r.crawl_day.day, r.request_key): (r.missing_page, r.error_code, r.missing_ids) for r in crawl_gaps(pages).collect()}
    assert found == {(3, "a,b,c,a"): (None, None, ["b"]), (3, "PL1"): (1, 503, []), (3, "v"): (1, None, []),
                     (4, "U1"): (0, None, ["U1"])}
    assert crawl_gaps(pages.limit(0)).count() == 0


def test_failed_pages_are_no_removals(spark):
    pages = _pages(
        spark,
        ("playlistItems", "PL1", 0, 3, 1, _entries("a", token="t")), ("playlistItems", "PL1", 1, 3, 1, _entries("b", "b")),
        ("playlistItems", "PL1", 0, 4, 1, _entries("a", token="t")), ("playlistItems", "PL1", 1, 4, 1, FAILED),
        ("playlistItems", "PL1", 0, 5, 1, _entries("a", "c")), ("playlistItems", "PL1", 1, 5, 1, _entries("left over")),
        ("playlistItems", "PL1", 0, 6, 1, _entries()), ("playlistItems", "PL1", 0, 7, 1, _entries("c")),
    )
    found = sorted((r.crawl_day.day, r.video_id, r.change, r.previous_day.day) for r in playlist_changes(pages).collect())
    assert found == [(5, "b", "removed", 3), (5, "c", "added", 3), (6, "a", "removed", 5), (6, "c", "removed", 5), (7, "c", "added", 6)]


def test_repeated_member_names_are_read_and_bodies_parsed_once(spark):
    pages = _pages(spark, ("videos", "a", 0, 3, 1, '{"items": [{"id": "x", "id": "a"}], "kind": 1, "kind": 2}'))
    items = read_api_pages(pages)
    assert [r.item_id for r in items.collect()] == ["a"] and quarantine_failed_pages(pages).count() == 0
    plan = items._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def _thread(comment, updated, *replies):
    snippet = lambda time: {"updatedAt": f"2025-03-{time}:00:00Z", "publishedAt": "2025-03-01T00:00:00Z"}
    return {"id": comment, "snippet": {"topLevelComment": {"snippet": snippet(updated)}},
            "replies": {"comments": [{"id": r, "snippet": snippet(t)} for r, t in replies]}}
