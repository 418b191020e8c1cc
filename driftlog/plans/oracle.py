"""Reference SQL for the deterministic reports, used to test them.

Each ``driftlog/plans/sql/<report>.sql`` states in plain SQL (DuckDB dialect, over
the tables registered as views under their names) what the report of the same
name returns.  The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map of report name to its reference SQL."""
    folder = resources.files("driftlog.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
