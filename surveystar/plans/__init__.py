"""Batch jobs: ingest source data, build the star schema, publish the mart, and run incremental loads."""
