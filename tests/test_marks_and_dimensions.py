"""Event-time marks, the mark table, and renamed channels in the dimensions."""

import datetime as dt

from vidstar.operators import star

UTC = dt.timezone.utc


def _comments(spark, times):
    return spark.createDataFrame([(f"c{i}", t) for i, t in enumerate(times)],
                                 "comment_id string, comment_updated_at string")


def test_renamed_channel_repeats_in_dimension_but_not_in_latest(spark):
    rows = spark.createDataFrame(
        [("UC1", "Old", "d", "2020-01-01T00:00:00Z", None,
          "ch/year=2024/month=09/ch20240901.parquet", dt.datetime(2024, 9, 1)),
         ("UC1", "New", "d", "2020-01-01T00:00:00Z", None,
          "ch/year=2024/month=09/ch20240902.parquet", dt.datetime(2024, 9, 2)),
         ("UC1", "Gone", "d", "2020-01-01T00:00:00Z", None,
          "ch/backfill/ch_backfill.parquet", dt.datetime(2024, 9, 3))],
        "channel_id string, channel_name string, description string, published_at string, "
        "country string, source_file string, file_modified timestamp")
    assert sorted(r.channel_name for r in star.dim_channel(rows).collect()) == ["New", "Old"]
    latest = star.dim_channel_latest(rows).collect()
    assert [(r.channel_name, r.published_at) for r in latest] == [("New", dt.date(2020, 1, 1))]
