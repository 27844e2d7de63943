"""Predefined queries using the standard policy. Each takes a SparkSession and a table directory.

Queries that run a job build its stores in scratch space and read the results back. Most queries
also have an independent DuckDB SQL implementation under `sql/`, which the tests compare against.
"""
