"""Readers, line ingest, arrival order and the CSV result sink."""
