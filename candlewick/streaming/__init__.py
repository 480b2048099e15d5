"""Structured Streaming jobs over the landed logs.

Sources are Parquet file streams over a log folder (or a single table file);
each job runs with ``availableNow`` triggers and a checkpoint, so it can be
stopped at any point and restarted without losing or repeating input.
"""
