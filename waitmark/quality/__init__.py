"""Checks, profiles and audits of landing files and stored tables."""
