"""Batch jobs, with one package per subject area.

Each package has DataFrame transformations, a ``queries`` module that runs them on a folder of
tables, and, where the results can be expressed in SQL, an ``expected_sql`` module that the tests run on DuckDB.
"""
