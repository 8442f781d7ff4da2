"""Batch jobs that read a warehouse, apply operators and commit the result."""
