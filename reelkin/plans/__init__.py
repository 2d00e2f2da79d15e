"""Jobs and queries that connect operators to their inputs and outputs.

A query takes ``(spark, data_dir)``, reads the tables in that directory and returns a DataFrame. Each
``*_sql`` module reimplements its sibling module's queries in plain DuckDB SQL as an independent check.
"""
