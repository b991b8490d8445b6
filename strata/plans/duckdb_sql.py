"""DuckDB statements of what some jobs return, kept as .sql files beside the
jobs; the test suite runs them over the same source tables and compares."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def duckdb_statements() -> dict[str, str]:
    """Job name -> DuckDB SQL over the source tables registered as views."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
