"""Helpers that build small warehouses and compare results."""
