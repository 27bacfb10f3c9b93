"""Data tests on the star schema and key checks on landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidstar.jobs.transform import Sources, build_models, build_star_schema, tests_for
from vidstar.operators.quality import (
    KeyCheck,
    check_not_null as not_null_rows,
    check_primary_key as repeated_file_keys,
    check_relationships as orphan_keys,
    check_unique as repeated_keys,
)
from vidstar.plans.io import table
from vidstar.plans.warehouse import STAR_SCHEMA_CTES
from vidstar.schemas import ENTITIES
from vidstar.session import run_dir


def star_sources(spark: SparkSession, data_dir: str) -> Sources:
    """The landed tables the star schema is built from."""
    return Sources(*(table(spark, data_dir, n) for n in (
        "channel_overview", "all_videos", "video_details", "playlist", "video_playlists")))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension keys whose non-NULL value repeats (renamed channels, changed durations)."""
    keys, _ = tests_for(build_models(star_sources(spark, data_dir)))
    return repeated_keys(keys)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension keys with NULL rows, and how many."""
    keys, _ = tests_for(build_models(star_sources(spark, data_dir)))
    return not_null_rows(keys)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys without a matching dimension row, with their fact row counts."""
    _, rels = tests_for(build_models(star_sources(spark, data_dir)))
    return orphan_keys(rels)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL or repeated keys inside each landed file of the seven tables."""
    checks = [KeyCheck(name, table(spark, data_dir, name), entity.keys[0])
              for name, entity in ENTITIES.items()]
    return repeated_file_keys(checks)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the five models, then report the ten data tests."""
    warehouse = run_dir(spark, "warehouse")
    return build_star_schema(spark, star_sources(spark, data_dir), warehouse)


_DIM_KEYS = (("dim_channel", "channel_id"), ("dim_date", "d_date"), ("dim_video", "video_id"))
_RELS = (("fact_channel_overview", "channel_id", "dim_channel"),
         ("fact_channel_overview", "d_date", "dim_date"),
         ("fact_video_detail", "video_id", "dim_video"),
         ("fact_video_detail", "d_date", "dim_date"))

CHECK_UNIQUE_SQL = STAR_SCHEMA_CTES + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS key_value,"
    f" count(*) AS occurrences FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in _DIM_KEYS
)

CHECK_NOT_NULL_SQL = STAR_SCHEMA_CTES + "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS null_rows"
    f" FROM {t} WHERE {c} IS NULL"
    for t, c in _DIM_KEYS
) + ") WHERE null_rows > 0"

CHECK_RELATIONSHIPS_SQL = STAR_SCHEMA_CTES + " UNION ALL ".join(
    f"SELECT '{f}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS key_value,"
    f" count(*) AS fact_rows FROM {f} WHERE {c} IS NOT NULL"
    f" AND {c} NOT IN (SELECT {c} FROM {d} WHERE {c} IS NOT NULL) GROUP BY {c}"
    for f, c, d in _RELS
)

QUALITY_REPORT_SQL = STAR_SCHEMA_CTES + ", r AS (" + " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, 'unique' AS test, '{c}' AS column_name,"
     f" (SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}"
     f" HAVING count(*) > 1)) AS failures" for t, c in _DIM_KEYS]
    + [f"SELECT '{t}', 'not_null', '{c}', (SELECT count(*) FROM {t} WHERE {c} IS NULL)"
       for t, c in _DIM_KEYS]
    + [f"SELECT '{f}', 'relationships', '{c}', (SELECT count(*) FROM {f} WHERE {c} IS NOT NULL"
       f" AND {c} NOT IN (SELECT {c} FROM {d} WHERE {c} IS NOT NULL))" for f, c, d in _RELS]
) + (") SELECT table_name, test, column_name, CAST(failures AS BIGINT) AS failures,"
               " failures = 0 AS passed FROM r")

CHECK_PRIMARY_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, source_file, CAST({e.keys[0]} AS VARCHAR) AS key_value,"
    f" count(*) AS occurrences FROM {name} GROUP BY source_file, {e.keys[0]}"
    f" HAVING count(*) > 1 OR {e.keys[0]} IS NULL"
    for name, e in ENTITIES.items()
)
