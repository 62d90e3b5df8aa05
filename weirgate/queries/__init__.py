"""Built-in queries, each a function that takes a SparkSession and the directory of raw tables.

A query that runs a job gives it directories in the shared workspace and returns the job's output.
If a query can be expressed in SQL, the ``<NAME>_SQL`` constant next to it holds a DuckDB reference
implementation, written for simplicity rather than scale. The tests compare the two.
"""
