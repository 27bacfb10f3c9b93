"""Reading the landed tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidstar.schemas import API_PAGES_SCHEMA, ENTITIES


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame.

    The seven entities and the saved pages are read with their declared
    schemas, so every file is read with the same column types; other tables
    take the schema from their files.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if name in ENTITIES:
        return spark.read.schema(ENTITIES[name].landed_schema()).parquet(path)
    if name in ("api_pages", "crawl_pages"):
        return spark.read.schema(API_PAGES_SCHEMA).parquet(path)
    return spark.read.parquet(path)
