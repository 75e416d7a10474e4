"""Predefined queries, each taking a SparkSession and the directory that contains the input tables.

Queries that write tables use a new folder on shared storage and never modify their input. Where a query can be
expressed in SQL, the matching `*_sql` module provides a DuckDB reference implementation as an independent check.
"""
