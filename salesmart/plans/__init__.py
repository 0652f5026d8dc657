"""Batch jobs: ingest files, build and publish the sales tables, and refresh stored tables."""
