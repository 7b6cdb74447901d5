"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

A query reads the tables in :mod:`cardshelf.sources.tables`, runs one job or operator over all of
their rows, and writes only to a new scratch directory. Most queries that build a table or model also
accept a ``root`` directory to persist it under, so that the next run can resume or overwrite it.

Each module has a matching ``*_sql.py`` with reference queries in DuckDB SQL, and the tests compare
the results of the two implementations.
"""
