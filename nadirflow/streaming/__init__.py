"""Structured Streaming jobs. Their results do not depend on batch sizes or arrival order."""
