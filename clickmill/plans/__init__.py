"""Batch jobs, with one package per domain.

In each package, ``queries`` runs the jobs on the tables in a data folder, and ``sql`` defines
equivalent DuckDB queries that provide the exact expected results for the tests.
"""
