"""Column expressions used across jobs."""

from roadwatch.functions.formatting import csv_line, double_text, int_text

__all__ = [
    "csv_line",
    "double_text",
    "int_text",
]
