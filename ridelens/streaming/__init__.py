"""Incremental and streaming jobs: file ingest, stream cleaning, counts, de-duplication and merges."""
