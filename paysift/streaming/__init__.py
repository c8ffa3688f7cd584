"""Structured Streaming jobs: file ingestion and incremental upkeep of Silver and Gold.

A landing folder receives Parquet files of feed rows (one or more source
files each, never a source file split across files). Every job reads it with
the file stream source, which records the files it has read in its
checkpoint, and runs with ``trigger(availableNow=True)`` so one call processes
whatever has landed and stops; calling again resumes from the checkpoint.
"""
