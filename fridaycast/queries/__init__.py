"""Predefined queries that run the library's operators and jobs on the tables in a landing directory.

Every query takes ``(spark, landing)`` and returns a DataFrame. Queries that write tables use a new temporary
directory, so they never modify their input. Where a query can be expressed in plain SQL, the adjacent ``*_sql``
module provides a DuckDB equivalent, and the tests compare the two results.
"""
