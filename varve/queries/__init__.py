"""Predefined queries over the default date ranges, each a function of ``(spark, source_dir)``.

A query that writes tables creates a new target directory under ``spark.checkpoint.dir``, loads its
job's initial state, runs the job and returns the stored rows. For a persistent warehouse, use the
classes in ``varve.jobs`` or the CLI.

Each module has a companion ``*_sql`` module that defines the expected results in DuckDB SQL.
"""
