"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that store tables or export files write them to a new scratch folder; use the ``export``
command or the jobs in ``pinproof.plans`` to choose the destination. The ``*_sql`` modules provide
DuckDB SQL reference implementations that the tests compare against.
"""
