"""Ingestion of landing files, uploads and submitted records into the warehouse."""
