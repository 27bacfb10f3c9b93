"""File streams: restart without repeats, late rows dropped by a running mark."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from vidstar.schemas import ENTITIES, VIDEO_COMMENTS, VIDEO_DETAILS
from vidstar.jobs.staging_tables import read_staging
from vidstar.streaming.landing_stream import (
    stream_lake_to_staging,
    stream_landing_to_staging,
)

UTC = dt.timezone.utc


def _land(spark, folder, name, rows, schema, modified):
    """Write one landed file and give it the time it landed."""
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    stamp = modified.replace(tzinfo=UTC).timestamp()
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            os.utime(os.path.join(path, f), (stamp, stamp))


def _comment(cid, updated, source):
    # Made-up comment rows for the test.
    return (cid, "UC1", "v1", "text", "@a", None, None, 0, updated, updated, 0, source,
            None)


COMMENT_SCHEMA = VIDEO_COMMENTS.landed_schema()


def _detail(vid, views, source):
    # Made-up video statistics rows for the test.
    return (vid, "2024-01-01T00:00:00Z", "t", "d", "1", 60, views, None, None, source, None)


def test_snapshot_stream_restart_matches_one_load(spark, scratch):
    landing = os.path.join(scratch, "landing")
    staging, ckpt = os.path.join(scratch, "staging"), os.path.join(scratch, "ckpt")
    schema = VIDEO_DETAILS.landed_schema()
    day1 = "video_details/year=2024/month=09/video_details20240901.parquet"
    day2 = "video_details/year=2024/month=09/video_details20240902.parquet"
    _land(spark, landing, "a", [_detail("v1", "10", day1), _detail("v2", "5", day1)], schema,
          dt.datetime(2024, 9, 1, 3))
    stream_landing_to_staging(spark, landing, VIDEO_DETAILS, staging, ckpt)
    _land(spark, landing, "b", [_detail("v1", "12", day2)], schema, dt.datetime(2024, 9, 2, 3))
    # A rewrite of day 1 lands late; it replaces that day's row of v1 only.
    _land(spark, landing, "c", [_detail("v1", "11", day1)], schema, dt.datetime(2024, 9, 3, 3))
    stream_landing_to_staging(spark, landing, VIDEO_DETAILS, staging, ckpt)
    stream_landing_to_staging(spark, landing, VIDEO_DETAILS, staging, ckpt)
    rows = read_staging(spark, staging, VIDEO_DETAILS, "snapshot").select(
        "video_id", "export_date", "video_view_count").collect()
    assert sorted(tuple(r) for r in rows) == [("v1", "20240901", "11"), ("v1", "20240902", "12"),
                                             ("v2", "20240901", "5")]
    hashes = read_staging(spark, staging, VIDEO_DETAILS, "snapshot").where(
        F.length("row_hash") != 64).count()
    assert hashes == 0


def _parts(spark, landing, name, ids, parts, updated="2025-01-05T00:00:00Z"):
    """Made-up comments landed by Spark in several part files, without a source path of their own."""
    rows = spark.createDataFrame([_comment(i, updated, None) for i in ids], COMMENT_SCHEMA)
    path = os.path.join(landing, "video_comments", "year=2025", "month=01", name)
    rows.repartition(parts).write.mode("append").parquet(path)


def test_one_stream_feeds_tables_of_every_strategy(spark, scratch, odd_dir):
    from vidstar.jobs.staging_tables import read_staging
    from vidstar.operators.staging import stage, staged_digest, staged_snapshot, staged_upsert, dated
    from vidstar.plans.io import table

    names = ("video_details", "video_playlists", "video_replies")
    entities = [ENTITIES[n] for n in names]
    landing, staging = os.path.join(scratch, "landing"), lambda name: os.path.join(scratch, "staging", name)
    for part, condition in enumerate(("file_modified <= '2025-01-10'", "file_modified > '2025-01-10'")):
        for name in names:
            rows = table(spark, odd_dir, name).where(condition).withColumn("day", F.sha2("source_file", 256))
            rows.repartition(2, "video_id" if "video_id" in rows.columns else "reply_comment_id").write.partitionBy(
                "day").parquet(os.path.join(landing, name, str(part)))
        stream_lake_to_staging(spark, landing, entities, staging, os.path.join(scratch, "ckpt"), files_per_batch=150)
    got = staged_digest({e.name: read_staging(spark, staging(e.name), e, e.strategy) for e in entities})
    whole = {"snapshot": staged_snapshot, "upsert": staged_upsert, "append": lambda rows, _: dated(rows)}
    want = staged_digest({e.name: stage(whole[e.strategy](table(spark, odd_dir, e.name), e), e) for e in entities})
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
