"""Distributed algorithms shared across jobs: skew joins, row positions and exact quantiles."""
