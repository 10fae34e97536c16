"""Predefined queries over the tables in a data directory. Each is a function of `(spark, data_dir)`.

Where a query can be expressed in plain SQL, reference SQL is defined next to it, in DuckDB's dialect over views named
after the tables. The SQL is written for clarity rather than scale: it specifies the expected result, and the tests
check the query against it. Queries that write files use a new directory under `spark.checkpoint.dir`.
"""
