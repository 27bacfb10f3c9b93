"""Sinks and sources: SQL warehouse round trip, landing edge cases, mark kinds."""

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from vidstar.schemas import PLAYLIST
from vidstar.sources.landing import read_landing_files, write_landing

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_empty_landing_batch_still_writes_its_schema(spark, scratch):
    empty = spark.createDataFrame([], PLAYLIST.landed_schema()).drop("source_file",
                                                                     "file_modified")
    write_landing(empty, scratch, "playlist", run_date="2024-09-01")
    assert os.path.isdir(os.path.join(scratch, "playlist", "year=2024", "month=09", "day=01"))
    back = read_landing_files(spark, scratch, "playlist", PLAYLIST.landed_schema())
    assert back.count() == 0
    assert back.columns[:4] == list(PLAYLIST.columns)


def test_rewriting_a_day_changes_only_that_day(spark, scratch):
    import datetime as dt

    from pyspark.sql import functions as F

    def batch(rows):
        # Made-up playlist rows for the test: (id, title, day).
        return spark.createDataFrame(
            [(p, "2024", "UC1", t, dt.date(2024, 9, d)) for p, t, d in rows],
            "playlist_id string, published_at string, channel_id string, "
            "playlist_title string, run_date date")

    write_landing(batch([("a", "one", 1), ("b", "two", 2)]), scratch, "playlist",
                  date_col="run_date")
    write_landing(batch([("b", "two again", 2), ("c", "three", 2)]), scratch, "playlist",
                  date_col="run_date")
    back = read_landing_files(spark, scratch, "playlist", PLAYLIST.landed_schema())
    got = sorted((r.export_date, r.playlist_id, r.playlist_title)
                 for r in back.select("export_date", "playlist_id", "playlist_title").collect())
    assert got == [("20240901", "a", "one"), ("20240902", "b", "two again"),
                   ("20240902", "c", "three")]
    assert back.where(F.col("file_modified").isNull()).count() == 0
