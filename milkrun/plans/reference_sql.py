"""Reference SQL statements kept beside the plans, one file per query.

Each statement reads the warehouse tables as views under their own names and
states what the matching plan returns; the tests run them on DuckDB.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("milkrun.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    return (resources.files("milkrun.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
