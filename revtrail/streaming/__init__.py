"""Structured Streaming jobs for the ingest: a drop folder as a stream of files."""
