"""Predefined queries over a data directory. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

Streaming queries replay the stored table through their job and return its output. For a query ``name``, the
constant ``NAME_SQL`` is a reference implementation in plain DuckDB SQL, not optimized for scale; the tests
compare the two.
"""
