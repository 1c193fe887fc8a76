"""DuckDB statements that state independently what some queries return.

Each ``<query>.sql`` file sits beside the operator module that implements the
query and reads the export tables as views of the same names. Tests run both
and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL, for every query that has one."""
    return {p.stem: p.read_text() for p in sorted(_HERE.rglob("*.sql"))}
