"""Predefined queries over a directory of input tables, described in :mod:`pairsift.sources.tables`.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write files accept
an output directory, which defaults to a scratch directory. Each module has a companion ``*_sql``
module with equivalent DuckDB reference queries for the tests.
"""
