"""Structured Streaming jobs over landed files.

Each job reads a folder of landed Parquet files as a file stream, runs with
``trigger(availableNow=True)`` (take everything new, then stop), and keeps
its progress in a checkpoint folder, so a rerun resumes where the last run
stopped and a run with no new files changes nothing.
"""
