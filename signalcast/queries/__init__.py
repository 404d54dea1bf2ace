"""Built-in queries that take ``(spark, data_dir)`` and run a job with default settings on a directory of raw tables.

Any files a query writes go to a new directory under ``spark.checkpoint.dir``. Queries that can be expressed in SQL
have a DuckDB reference implementation in ``sql/<query>.sql``, and the tests compare the two results.
"""
