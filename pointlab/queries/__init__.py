"""Predefined queries over a directory of the standard tables, each taking (spark, data_dir).

Queries that write files use a new directory under ``spark.checkpoint.dir``. Each module has a
matching ``*_sql`` module with equivalent DuckDB SQL, used to validate the results independently.
"""
