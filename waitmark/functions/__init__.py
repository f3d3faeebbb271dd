"""Shared column expressions: exact measures, and CSV cell parsing and validation."""
