"""Predefined queries that run operators and jobs against a directory of stored tables.

Each takes ``(spark, sf_dir)``, where ``sf_dir`` contains one ``<name>.parquet`` per table in
:data:`postlytics.schemas.STORED_TABLES`, and returns a DataFrame. Queries that run a job write to shared
scratch space and return the job's output. A ``<NAME>_SQL`` constant next to a query defines the equivalent
DuckDB SQL; the tests compare the two results.
"""
