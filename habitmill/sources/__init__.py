"""Schemas, readers and ingestion for the four activity logs."""
