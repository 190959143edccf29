"""Batch jobs that read tables from a source directory, apply operators and publish the results.

A job is a function of ``(spark, source)`` that returns its main result. Jobs that publish tables
also take an ``output`` location, which defaults to scratch storage. Each companion ``_sql`` module
holds equivalent DuckDB queries, which the tests use as reference implementations.
"""
