"""End-to-end jobs: loading snapshot files, the daily ingest and the reports."""
