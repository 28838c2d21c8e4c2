"""Warehouse readers, and atomic writers that never expose an interrupted job's partial output."""
