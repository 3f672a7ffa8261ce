"""Predefined jobs over a data directory. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

Jobs that write data take an ``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``.
Each module has a ``<module>_sql`` counterpart with DuckDB reference queries, written for clarity rather
than speed. The tests check the job results against these queries.
"""
