"""Load strategies, type-2 history, models and checks on small hand-made tables."""

import datetime as dt

from pyspark.sql import functions as F

from vidstar.operators import loads, quality, star
from vidstar.operators.staging import latest_per_key

D = dt.date


def test_append_keeps_both_and_key_check_rejects(spark):
    target = spark.createDataFrame([("a", "1")], "k string, v string")
    batch = spark.createDataFrame([("a", "2")], "k string, v string")
    assert loads.load_append(target, batch).count() == 2
    kept = loads.load_append_checked(target, batch, ["k"], key_check=True)
    assert [r.v for r in kept.collect()] == ["1"]


def test_upsert_last_batch_row_wins_and_absent_keys_stay(spark):
    target = spark.createDataFrame([("a", "1", 0), ("b", "2", 0)], "k string, v string, seq int")
    batch = spark.createDataFrame([("b", "3", 1), ("b", "4", 2), ("c", "5", 1), ("c", None, 0)],
                                  "k string, v string, seq int")
    out = loads.load_upsert(target, batch, ["k"], [F.col("seq").desc()])
    assert sorted((r.k, r.v) for r in out.collect()) == [("a", "1"), ("b", "4"), ("c", "5")]
    again = loads.load_upsert(out, batch, ["k"], [F.col("seq").desc()])
    assert sorted(again.collect()) == sorted(out.collect())


def test_snapshot_same_day_reload_keeps_missing_keys(spark):
    day1 = spark.createDataFrame([("a", "1", "d1"), ("b", "2", "d1")],
                                 "k string, v string, export_date string")
    reload = spark.createDataFrame([("a", "3", "d1")], "k string, v string, export_date string")
    day2 = spark.createDataFrame([("a", "4", "d2")], "k string, v string, export_date string")
    out = loads.load_snapshot(day1, reload, ["k"], [])
    out = loads.load_snapshot(out, day2, ["k"], [])
    assert sorted((r.k, r.export_date, r.v) for r in out.collect()) == [
        ("a", "d1", "3"), ("a", "d2", "4"), ("b", "d1", "2")]


def _scd2_rows(spark, rows):
    return spark.createDataFrame(rows, "k string, v string, as_of date, seq int")


def test_scd2_versions_from_all_days(spark):
    rows = _scd2_rows(spark, [("x", "A", D(2024, 9, 1), 0), ("x", "A", D(2024, 9, 2), 0),
                              ("x", "B", D(2024, 9, 3), 0), ("x", "A", D(2024, 9, 5), 0)])
    out = loads.scd2_versions(rows, ["k"], ["v"], "as_of", ["seq"]).orderBy("start_date")
    assert [(r.v, r.start_date, r.end_date, r.is_active) for r in out.collect()] == [
        ("A", D(2024, 9, 1), D(2024, 9, 2), False),
        ("B", D(2024, 9, 3), D(2024, 9, 4), False),
        ("A", D(2024, 9, 5), None, True)]


def test_scd2_two_changes_in_one_day(spark):
    rows = _scd2_rows(spark, [("x", "A", D(2024, 9, 1), 0), ("x", "B", D(2024, 9, 1), 1)])
    out = loads.scd2_versions(rows, ["k"], ["v"], "as_of", ["seq"]).orderBy("is_active")
    assert [(r.v, r.start_date, r.end_date, r.is_active) for r in out.collect()] == [
        ("A", D(2024, 9, 1), D(2024, 9, 1), False), ("B", D(2024, 9, 1), None, True)]


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_scd2_incremental_equals_bulk_and_replay_is_harmless(spark):
    empty = spark.createDataFrame([], "k string, v string, start_date date, end_date date, "
                                      "is_active boolean")
    table = empty
    days = [("A", 1), ("A", 2), ("B", 3), (None, 4), ("A", 5)]
    for v, d in days:
        batch = spark.createDataFrame([("x", v)], "k string, v string")
        table, late = loads.load_scd2(table, batch, ["k"], ["v"], F.lit(D(2024, 9, d)))
        table = spark.createDataFrame(table.collect(), table.schema)
    replay = spark.createDataFrame([("x", "B")], "k string, v string")
    replayed, late = loads.load_scd2(table, replay, ["k"], ["v"], F.lit(D(2024, 9, 3)))
    assert late.count() == 1
    assert _sorted(replayed.collect()) == _sorted(table.collect())
    bulk = loads.scd2_versions(
        spark.createDataFrame([("x", v, D(2024, 9, d)) for v, d in days],
                              "k string, v string, as_of date"), ["k"], ["v"], "as_of")
    assert _sorted(bulk.collect()) == _sorted(table.collect())
    assert table.where("is_active").count() == 1


def test_latest_per_key_with_hot_key(spark):
    hot = [("h", i) for i in range(5000)] + [("c", 1)]
    df = spark.createDataFrame(hot, "k string, n int").repartition(8)
    out = latest_per_key(df, ["k"], [F.col("n").desc()])
    assert sorted((r.k, r.n) for r in out.collect()) == [("c", 1), ("h", 4999)]


def test_calendar_spans_whole_years(spark):
    dates = spark.createDataFrame([(D(2023, 6, 1),), (D(2024, 2, 1),), (None,)], "d_date date")
    cal = star.calendar(dates)
    rows = cal.orderBy("date").collect()
    assert len(rows) == 731 and rows[0].date == D(2023, 1, 1) and rows[-1].date == D(2024, 12, 31)
    assert (rows[40].month_name, rows[40].quarter, rows[40].quarter_no) == ("February", "Qtr 1", 1)


def _landed(spark, rows, schema):
    return spark.createDataFrame(rows, schema + ", source_file string, file_modified timestamp")


def test_dim_video_fallbacks(spark):
    t = dt.datetime(2024, 9, 2)
    path = "x/year=2024/month=09/x20240901.parquet"
    videos = _landed(spark, [("v1", "N/A", "t1", "d", "UU1", path, t),
                             ("v2", "2024-09-01T00:00:00Z", "t2", "d", "UU1", path, t),
                             ("v3", "2024-09-01T00:00:00Z", "t3", "d", "UU1", path, t)],
                     "video_id string, video_published_at string, video_title string, "
                     "video_description string, playlist_id string")
    entries = _landed(spark, [("v2", "x", "t2", "d", "PL1", path, t)],
                      "video_id string, video_published_at string, video_title string, "
                      "video_description string, playlist_id string")
    playlists = _landed(spark, [("PL1", "2024", "UC1", None, path, t)],
                        "playlist_id string, published_at string, channel_id string, "
                        "playlist_title string")
    details = _landed(spark, [("v1", 10, path, t), ("v2", 20, path, t)],
                      "video_id string, video_duration bigint")
    out = {r.video_id: r for r in star.dim_video(videos, entries, playlists, details).collect()}
    assert (out["v1"].playlist_id, out["v1"].playlist_title, out["v1"].video_published_at) == \
        ("UU1", "Other", None)
    assert (out["v2"].playlist_id, out["v2"].playlist_title) == ("PL1", None)
    assert out["v3"].video_duration is None


def test_relationships_ignore_null_keys(spark):
    dim = spark.createDataFrame([("a",)], "k string")
    fact = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    rel = quality.Relationship("fact", fact, "k", dim, "k")
    out = quality.check_relationships([rel]).collect()
    assert [(r.key_value, r.fact_rows) for r in out] == [("b", 1)]
    report = quality.quality_report([quality.KeyCheck("dim", dim, "k")], [rel]).collect()
    assert {(r.test, r.failures) for r in report} == {("unique", 0), ("not_null", 0),
                                                      ("relationships", 1)}


def test_calendar_join_uses_date_part(spark):
    dates = spark.createDataFrame([(D(2024, 3, 1),)], "d_date date")
    events = spark.createDataFrame([(dt.datetime(2024, 3, 5, 23, 59),), (None,)], "ts timestamp")
    out = star.calendar_join(events, "ts", star.calendar(dates)).orderBy("ts").collect()
    assert [(r.month_name, r.quarter, r.day) for r in out] == [(None, None, None),
                                                               ("March", "Qtr 1", 5)]


def test_scan_new_landing_is_strict_to_the_microsecond(spark, scratch):
    import os
    import time as _time

    from vidstar.schemas import PLAYLIST
    from vidstar.sources.landing import read_landing_files, scan_new_landing, write_landing

    rows = spark.createDataFrame([("PL1", "2024", "UC1", "t")],
                                 "playlist_id string, published_at string, channel_id string, "
                                 "playlist_title string")
    write_landing(rows, scratch, "playlist", run_date="2024-09-01")
    _time.sleep(1.1)
    write_landing(rows, scratch, "playlist", run_date="2024-09-02")
    landed = read_landing_files(spark, scratch, "playlist", PLAYLIST.landed_schema())
    times = sorted({r.file_modified for r in landed.collect()})
    assert len(times) == 2
    newer = scan_new_landing(spark, scratch, "playlist", PLAYLIST.landed_schema(), times[0])
    assert {r.export_date for r in newer.collect()} == {"20240902"}
    assert scan_new_landing(spark, scratch, "playlist", PLAYLIST.landed_schema(),
                            times[1]).count() == 0
    assert os.path.isdir(os.path.join(scratch, "playlist", "year=2024", "month=09", "day=01"))


def test_star_join_filters_through_dimension(spark):
    from vidstar.operators.measures import star_join

    fact = spark.createDataFrame([("v1", 10), ("v2", 5), ("v3", 1)], "video_id string, views long")
    dim = spark.createDataFrame([("v1", "A", 100), ("v2", "A", 900), ("v3", "B", 100)],
                                "video_id string, playlist string, duration long")
    out = star_join(fact, dim, "video_id", ["playlist"], ["views"], F.col("duration") < 500)
    assert sorted((r.playlist, r.views) for r in out.collect()) == [("A", 10), ("B", 1)]


def test_key_check_only_rejects_keys_already_loaded(spark):
    target = spark.createDataFrame([("a", "1")], "k string, v string")
    repeats_inside = spark.createDataFrame([("b", "2"), ("b", "3")], "k string, v string")
    out = loads.load_append_checked(target, repeats_inside, ["k"], key_check=True)
    assert out.count() == 3
    import pytest
    with pytest.raises(loads.BatchRejected):
        loads.reject_if_repeated(target, repeats_inside, ["k"])
