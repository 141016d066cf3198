"""Skew-resistant operators that keep partitions balanced when the data has hot keys."""
