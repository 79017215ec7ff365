"""KPI jobs, reports and audits, each a function of (spark, root).

Some jobs also have a plain-SQL statement of their result (``<job>.sql`` in
this folder, DuckDB dialect, over views named after the raw tables); tests
run both and compare.
"""

from __future__ import annotations

from importlib import resources


def statement_names() -> list[str]:
    """Names of the jobs that have a SQL statement of their result."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """The SQL statement of a job's result (DuckDB dialect)."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
