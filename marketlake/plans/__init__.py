"""Batch jobs that read from sources or the store, apply operators and write to the store."""
