"""Reporting layer for BI clients and the dashboard."""
