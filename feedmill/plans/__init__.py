"""Batch jobs, organised by feed.

Job modules take DataFrames or paths. Each package's ``queries`` module wraps them as functions of
``(spark, tables)`` that run on a folder of landing tables. Its ``sql`` folder holds the equivalent
DuckDB queries, which the tests use as a reference.
"""
