"""Scans of the landed inputs and the ingest jobs that type them."""
