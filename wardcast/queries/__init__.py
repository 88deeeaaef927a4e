"""Predefined jobs over a directory of study tables, each a function of ``(spark, data_dir)``.

Jobs that write files also take ``output``, which defaults to a new directory under the cluster's
shared directory. The ``*_sql`` modules provide DuckDB reference queries for the tests.
"""
