"""Predefined queries that run the jobs and operators on a directory of registry tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write files use a fresh
working folder and return the data read back from it. Each module has a matching ``*_sql.py`` with
equivalent DuckDB SQL, which the tests use as a reference.
"""
