"""Whole jobs, and the entry points that run each query over a folder of tables.

Every entry point takes ``(spark, root)``, where ``root`` holds one Parquet dataset per
table (``<root>/<table>.parquet``), and returns a DataFrame. Jobs that deliver several
results write them as named Parquet outputs below the session's shared folder
(``spark.checkpoint.dir``) and return a summary read back from what they wrote.

Where a result can be stated in SQL, the module carries it as a ``*_SQL`` constant over
views named like the tables; the tests run it in DuckDB and compare.
"""
