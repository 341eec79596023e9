"""Batch jobs and reports, organized by subject area.

Each module has up to three layers: DataFrame transformations, jobs that take paths and write
outputs, and queries that take ``(spark, data_dir)`` and read the tables in that directory.
Queries that persist data write to ``out``, defaulting to a new scratch directory.
"""
