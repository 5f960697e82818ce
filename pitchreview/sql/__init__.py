"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<name>.sql`` file is a SELECT over the landed tables registered as
views under their own names. The tests run it in DuckDB and compare the
result with the Spark query of the same name.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
