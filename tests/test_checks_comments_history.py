"""Data tests, comment history, marks and type-2 history match SQL."""

import pytest

from tests.sql_compare import assert_same
from vidstar.plans import checks, comments, history

CASES = [
    (checks.check_unique, checks.CHECK_UNIQUE_SQL),
    (checks.check_not_null, checks.CHECK_NOT_NULL_SQL),
    (checks.check_relationships, checks.CHECK_RELATIONSHIPS_SQL),
    (checks.check_primary_key, checks.CHECK_PRIMARY_KEY_SQL),
    (checks.quality_report, checks.QUALITY_REPORT_SQL),
    (comments.latest_comment_versions, comments.LATEST_COMMENT_VERSIONS_SQL),
    (comments.orphan_replies, comments.ORPHAN_REPLIES_SQL),
    (comments.comments_per_video_day, comments.COMMENTS_PER_VIDEO_DAY_SQL),
    (comments.filter_after_checkpoint, comments.FILTER_AFTER_CHECKPOINT_SQL),
    (comments.advance_checkpoint, comments.ADVANCE_CHECKPOINT_SQL),
    (comments.checkpoint_table, comments.CHECKPOINT_TABLE_SQL),
    (comments.scan_new_files, comments.SCAN_NEW_FILES_SQL),
    (history.load_scd2, history.LOAD_SCD2_SQL),
    (history.video_title_history, history.VIDEO_TITLE_HISTORY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_small(spark, small_dir, query, sql):
    assert_same(query(spark, small_dir), sql, small_dir)


def test_approx_commenters_within_five_percent(spark, mid_dir):
    from tests.sql_compare import duckdb_frame

    got = {r.video_id: (r.comment_rows, r.approx_commenters)
           for r in comments.distinct_commenters_approx(spark, mid_dir).collect()}
    exact = duckdb_frame(
        "SELECT video_id, count(*) AS n, count(DISTINCT comment_author_channel_id) AS d"
        " FROM video_comments GROUP BY 1", mid_dir)
    assert len(got) == len(exact)
    for rec in exact.itertuples():
        rows, approx = got[rec.video_id]
        assert rows == rec.n
        if rec.d == 0:
            assert approx == 0
        else:
            assert abs(approx - rec.d) <= 0.05 * rec.d
