"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a warehouse and returns the started query. Its
checkpoint is stored in the warehouse's state directory, so a restart resumes where it stopped.
All writes are idempotent, so retries neither lose nor duplicate rows.
"""
