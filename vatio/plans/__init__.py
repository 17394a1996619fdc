"""Composed jobs. Each public job takes ``(spark, root)`` plus keyword parameters.

``root`` is the folder holding the landed tables (one Parquet table per
input). Jobs return lazy DataFrames unless they have to write (publishing,
upserts, backfills, ingest tables).
"""
