"""Reference SQL for queries whose result plain SQL can state exactly.

A ``<query>.sql`` file sits beside the module that implements the query and
computes, in DuckDB, what that query returns, over views named like the
stored tables.  The test suite runs both and compares them row for row.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_PACKAGE.rglob("*.sql"))}
