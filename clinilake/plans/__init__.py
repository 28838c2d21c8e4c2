"""Lazy transformations shared across jobs: dimension lookups, prescription aggregates, messages."""
