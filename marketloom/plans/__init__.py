"""Spark jobs, organized by domain.

Each module has up to three layers: DataFrame transformations; entry points that take sources,
parameters and target paths and handle writes, validation and reporting; and standard queries
``(spark, data_dir)`` that run an entry point with its usual parameters against scratch targets.
A ``.sql`` file next to a module specifies the expected result of the query with the same name.
"""
