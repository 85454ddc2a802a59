"""Catalog table sinks that support append, overwrite by date and upsert."""
