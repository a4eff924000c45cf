"""Incremental loads of landing files: commit logs, rate-limited micro-batches, file streams."""
