"""Structured Streaming versions of the count ingest and the ERP history refresh."""
