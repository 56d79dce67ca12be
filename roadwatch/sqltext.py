"""SQL statements that state what some queries return, for cross-checking.

Each ``<name>.sql`` file sits beside the code of the query it describes and
is written for DuckDB over the stored tables registered as views
(``position_reports``, ``report_lines``, ``report_files``).  Tests run both
and compare the rows as multisets.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    """Query name -> path of its ``.sql`` file."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def sql_for(name: str) -> str:
    path = sql_files().get(name)
    if path is None:
        raise KeyError(f"no SQL statement for {name!r}")
    return path.read_text()
