"""Structured Streaming jobs. All are restart-safe, and none drops late-arriving rows.

Functions that take `(spark, data_dir)` backfill a job from stored rows. If passed a `lake`, they write to it,
and calling them again resumes from the last checkpoint.
"""
