"""Named queries: every job and report as a function of ``(spark, data_dir)`` over a dataset directory.

A query that writes tables uses a new store in the cluster's shared directory and returns the stored data.

Where the result can be expressed in SQL, a query ``name`` has a reference statement ``NAME_SQL`` in the same module.
It is written for DuckDB, favors simplicity over scalability, and provides the expected result in tests.
"""
