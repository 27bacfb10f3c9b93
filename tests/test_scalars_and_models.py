"""Parsing rules over every distinct value, and the star-schema models, match SQL."""

import pytest

from tests.sql_compare import assert_same
from vidstar.plans import scalars, warehouse

CASES = [
    (scalars.export_date_from_path, scalars.EXPORT_DATE_FROM_PATH_SQL),
    (scalars.parse_utc_timestamp, scalars.PARSE_UTC_TIMESTAMP_SQL),
    (scalars.to_day, scalars.TO_DAY_QUERY_SQL),
    (scalars.to_count, scalars.TO_COUNT_QUERY_SQL),
    (scalars.row_hash, scalars.ROW_HASH_SQL),
    (scalars.duration_group, scalars.DURATION_GROUP_SQL),
    (scalars.stage_table, scalars.STAGE_TABLE_SQL),
    (scalars.read_landing, scalars.READ_LANDING_SQL),
    (scalars.uploads_playlist, scalars.UPLOADS_PLAYLIST_SQL),
    (warehouse.dim_channel, warehouse.DIM_CHANNEL_SQL),
    (warehouse.dim_channel_latest, warehouse.DIM_CHANNEL_LATEST_SQL),
    (warehouse.dim_date, warehouse.DIM_DATE_SQL),
    (warehouse.dim_video, warehouse.DIM_VIDEO_SQL),
    (warehouse.fact_channel_overview, warehouse.FACT_CHANNEL_OVERVIEW_SQL),
    (warehouse.fact_video_detail, warehouse.FACT_VIDEO_DETAIL_SQL),
    (warehouse.resolve_playlist, warehouse.RESOLVE_PLAYLIST_SQL),
    (warehouse.lookup_playlist_title, warehouse.LOOKUP_PLAYLIST_TITLE_SQL),
    (warehouse.lookup_duration, warehouse.LOOKUP_DURATION_SQL),
    (warehouse.calendar_table, warehouse.CALENDAR_TABLE_SQL),
    (warehouse.scope_to_channel, warehouse.SCOPE_TO_CHANNEL_SQL),
    (warehouse.videos_by_publish_month, warehouse.VIDEOS_BY_PUBLISH_MONTH_SQL),
    (warehouse.views_by_playlist, warehouse.VIEWS_BY_PLAYLIST_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_small(spark, small_dir, query, sql):
    assert_same(query(spark, small_dir), sql, small_dir)
