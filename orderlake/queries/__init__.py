"""Predefined reports and operational drills over a directory of exported tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. The exported tables are
read-only: jobs that write tables use a fresh scratch directory. Where a result can be expressed in
plain SQL, a ``<NAME>_SQL`` constant next to the function holds the equivalent DuckDB query, and
the tests assert that both return the same rows.
"""
