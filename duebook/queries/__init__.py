"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Amounts and rates are returned as doubles for use in notebooks and charts. Queries that can be expressed in plain SQL
have an equivalent DuckDB SQL constant defined next to them, and the tests compare the two results.
"""
