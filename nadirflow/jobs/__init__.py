"""Batch jobs that write or modify tables. Each is safe to retry after a failure."""
