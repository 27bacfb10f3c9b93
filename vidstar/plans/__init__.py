"""Ready-to-run queries over a folder of landed tables.

Each query is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` (``<data_dir>/<table>.parquet``) and
returns its result lazily. Where a query's result can be stated in plain
SQL, the module also holds that SQL as a constant; the tests run it in
DuckDB over the same files and compare.
"""
