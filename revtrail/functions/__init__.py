"""Column helpers and the per-record parsers used inside Arrow-batched tasks."""
