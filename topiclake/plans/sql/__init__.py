"""Reference SQL for the named analyses, one ``<name>.sql`` file each.

Each file is a standalone DuckDB query over the tables ``posts``,
``post_types`` and ``users`` that states what the analysis of the same name
returns. The test suite runs both and compares the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """``{name: sql}`` for every reference query shipped with the package."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
