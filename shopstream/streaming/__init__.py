"""Continuous ingest and incremental mart maintenance."""
