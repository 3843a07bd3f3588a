"""Structured Streaming jobs over the files that land in the raw tables.

Each run processes the available files and stops, so the scheduler determines data freshness. The next run,
including a restart after a crash, resumes from the checkpoint in the output folder.
"""
