"""Structured Streaming jobs: ingest, counting and outlining as rows or files arrive."""
