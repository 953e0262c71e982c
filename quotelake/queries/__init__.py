"""Built-in queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is a store or a directory with one ``<table>.parquet`` per table. It is read-only:
queries that modify a table write to their own store in the shared checkpoint directory.

Queries that can be expressed in plain SQL have a DuckDB equivalent alongside them in ``<query>.sql``.
"""
