"""Telemetry analyses implemented as DataFrame transformations."""
