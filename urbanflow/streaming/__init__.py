"""Incremental versions of the cleaning and aggregation jobs on Structured Streaming.

Files are picked up as they land in a folder; the checkpoint records which
files were processed, so each file is processed once across restarts.
Runs use ``trigger(availableNow=True)``: process everything that has landed,
then stop, which suits scheduled runs as well as continuous ones.
"""
