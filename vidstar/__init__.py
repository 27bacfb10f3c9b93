"""vidstar: video-channel analytics on Apache Spark.

Flattens crawled API pages into entity tables, lands them as dated Parquet,
loads them incrementally (append, upsert, daily snapshot, type-2 history),
builds a star schema with data tests and computes dashboard measures, all
as Spark DataFrame, SQL and Structured Streaming jobs.
"""

__version__ = "0.1.0"
