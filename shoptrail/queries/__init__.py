"""Predefined queries over a directory of source tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data
use a temporary warehouse on shared storage and never write to ``data_dir``.

Each module with deterministic results has a companion ``*_sql`` module with independent reference
queries in DuckDB SQL. The tests compare the two.
"""
