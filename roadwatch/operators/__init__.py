"""Detectors, keyed sequences, sessions, audits and summaries on DataFrames."""
