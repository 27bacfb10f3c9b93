"""Part files written together are one landing location for append tables."""

import datetime as dt

from pyspark.sql import functions as F

from vidstar.functions import to_count, to_day
from vidstar.schemas import ENTITIES
from vidstar.sources.landing import whole_units


def _rows(spark, part, first, last, minute):
    entity = ENTITIES["video_comments"]
    folder = "video_comments/year=2025/month=01/day=05"
    rows = spark.range(first, last).select(
        *(F.col("id").cast("string").cast(f.dataType).alias(f.name) for f in entity.landed_schema()
          if f.name not in ("source_file", "file_modified")))
    return (rows.withColumn("source_file", F.lit(f"{folder}/part-{part}.parquet"))
            .withColumn("file_modified", F.lit(dt.datetime(2025, 1, 5, 10, minute)))
            .withColumn("export_date", F.lit("20250105")))


def test_trailing_newline_is_not_a_number_or_day(spark):
    row = spark.createDataFrame([("12\n", "20250105\n")], "n string, d string").select(to_count(F.col("n")), to_day(F.col("d"))).first()
    assert tuple(row) == (None, None)


def test_a_location_with_most_rows_is_not_brought_into_one_task(spark):
    landed = spark.range(1000).select("id", F.when(F.col("id") < 900, "a/part-1").otherwise(F.concat(F.lit("f"), "id")).alias("source_file"))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        found = whole_units(landed, landed.where("id IN (5, 950)"))
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert found.count() == 901
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
