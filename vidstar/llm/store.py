"""Intermediate tables that several steps read.

A settled table is written once below the session's shared checkpoint folder,
so a lost executor costs a reread and not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from vidstar.session import run_dir


def settled(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back."""
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
