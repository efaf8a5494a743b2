"""Predefined reports over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

A data directory contains the tables in `postpulse.sources.tables.TABLE_SCHEMAS`. Reports that write
output use a new directory under `spark.checkpoint.dir` and return the written data. To choose the
output path, call the underlying job in `postpulse.jobs` or `postpulse.streaming`. Reports that can be
expressed in SQL have a DuckDB equivalent in the matching `_sql` module, and the tests compare the two.
"""
