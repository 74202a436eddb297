"""Batch jobs that combine operators with storage. Each is safe to interrupt and rerun."""
