"""Reference SQL, one file per query, named for what it computes.

Each file states a query's result in plain SQL over the tables registered
under their own names (DuckDB dialect).  Tests run the SQL next to the Spark
job and compare the two results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL, for every query that has a file here."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
