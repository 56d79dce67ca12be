"""Streaming forms of the detectors and the job, and replay of history."""
