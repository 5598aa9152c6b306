"""Structured Streaming forms of the jobs: catalog ingestion, genre counts,
gold maintenance and request answering, each restartable from its
checkpoint without losing or repeating rows."""
