"""Reference SQL for DuckDB that states, independently of the Spark code, what some jobs return.

Each ``sql/<job>.sql`` file reads the source tables registered as views under
their own names. Tests run both engines over the same tables and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL for every job that has a reference statement."""
    folder = resources.files(__package__).joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
