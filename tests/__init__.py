"""Tests for the waitmark library."""
