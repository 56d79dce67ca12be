"""Whole jobs, and one entry function per named query."""
