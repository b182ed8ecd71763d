"""Reference SQL for DuckDB, one file per query, used to test the Spark plans.

Each file states in plain SQL what its query returns, over the stored tables
registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
