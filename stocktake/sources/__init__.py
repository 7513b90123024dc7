"""Readers: project tables, folder manifests, spreadsheet scans and history."""
