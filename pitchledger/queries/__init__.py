"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` is a warehouse or a directory of ``<name>.parquet`` input tables, and is never modified. Queries that run
a job write to a new directory under the session's ``spark.checkpoint.dir``. Each ``*_sql`` module reimplements the
corresponding module's queries in DuckDB SQL, as an independent check of their results.
"""
