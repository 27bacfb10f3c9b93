"""Parsing rules and column helpers on small hand-made values, odd ones included."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from vidstar import functions as fn


def _one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def test_duration_seconds(spark):
    texts = ["PT15M33S", "PT1H", "P1DT2H3M4S", "P0D", "P1W", "PT1.9S",
             "junk", "P", "PT", "P1M", None, "pt1h", " PT1H"]
    got = [r.s for r in _one_col(spark, texts).select(fn.duration_seconds("x").alias("s")).collect()]
    assert got == [933, 3600, 93784, 0, 604800, 1, None, None, None, None, None, None, None]


def test_row_hash_matches_hashlib_and_has_no_separator(spark):
    df = spark.createDataFrame([("ab", "c", None), ("a", "bc", None), ("", "x", "y")],
                               "a string, b string, c string")
    got = [r.h for r in df.select(fn.row_hash("a", "b", "c").alias("h")).collect()]
    want = [hashlib.sha256(s.encode()).hexdigest() for s in ("abcNone", "abcNone", "xy")]
    assert got == want
    changes = [r.h for r in df.select(fn.change_hash("a", "b", "c").alias("h")).collect()]
    assert changes[0] != changes[1]


def test_row_hash_of_integer_is_its_digits(spark):
    df = spark.createDataFrame([(3000000000,)], "n bigint")
    got = df.select(fn.row_hash("n").alias("h")).first().h
    assert got == hashlib.sha256(b"3000000000").hexdigest()


def test_export_date_from_path(spark):
    paths = ["v/year=2024/month=09/v20240915.parquet",
             "v/year=2024/month=09/day=15/v20240915.parquet",
             "v/other.parquet", "v/backfill/v_backfill.parquet",
             "v/year=2024/month=09/v20240915.parquet.tmp", None]
    got = [r.d for r in _one_col(spark, paths).select(
        fn.export_date_from_path("x").alias("d")).collect()]
    assert got == ["20240915", "20240915", None, None, None, None]


def test_to_day_and_to_count(spark):
    texts = ["2024-09-01T23:30:00Z", "2014-08-13T06:56:48.713533Z", "20240915", "N/A",
             "2024-02-30T00:00:00Z", "20241399", "", None]
    got = [r.d for r in _one_col(spark, texts).select(fn.to_day("x").alias("d")).collect()]
    assert got == [dt.date(2024, 9, 1), dt.date(2014, 8, 13), dt.date(2024, 9, 15),
                   None, None, None, None, None]
    counts = ["3000000000", "0012", "-5", "1.5", " 7", "99999999999999999999", None]
    got = [r.n for r in _one_col(spark, counts).select(fn.to_count("x").alias("n")).collect()]
    assert got == [3000000000, 12, None, None, None, None, None]


def test_parse_utc_timestamp_independent_of_session_zone(spark):
    df = _one_col(spark, ["2024-11-03T08:15:00Z", "2024-11-03 08:15:00", "2024-11-03T25:00:00Z"])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        epochs = [r.e for r in df.select(
            F.unix_timestamp(fn.parse_utc_timestamp("x")).alias("e")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert epochs == [1730621700, None, None]


def test_week_of_month_and_duration_group(spark):
    days = _one_col(spark, [dt.date(2024, 9, d) for d in (1, 7, 8, 28, 29, 30)], "date")
    assert [r.w for r in days.select(fn.week_of_month("x").alias("w")).collect()] == \
        [1, 1, 2, 4, 5, 5]
    secs = _one_col(spark, [None, 300, 301, 900, 901, 1800, 1801, 3600, 3601], "bigint")
    groups = [r.g for r in secs.select(fn.duration_group("x").alias("g")).collect()]
    assert [int(g[0]) for g in groups] == [1, 1, 2, 2, 3, 3, 4, 4, 5]
    assert groups[-2] == "4. 30m- 60m"


def test_safe_divide_and_close_date(spark):
    df = spark.createDataFrame([(10, 0, dt.date(2024, 9, 3), dt.date(2024, 9, 1)),
                                (10, 4, dt.date(2024, 9, 1), dt.date(2024, 9, 1))],
                               "a long, b long, as_of date, start date")
    out = df.select(fn.safe_divide("a", "b").alias("q"),
                    fn.close_date("as_of", "start").alias("c")).collect()
    assert [(r.q, r.c) for r in out] == [(0.0, dt.date(2024, 9, 2)), (2.5, dt.date(2024, 9, 1))]
