"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains one ``<table>.parquet`` per input table. Queries that write use a fresh
scratch workspace and never modify their inputs. Each module has a companion ``<module>_sql`` with
equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
