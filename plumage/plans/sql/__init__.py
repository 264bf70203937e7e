"""Reference SQL for the jobs, runnable on DuckDB over the dataset tables as views.

Each file states in plain SQL what one job returns; the tests run it next to
the Spark job and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL text of ``name.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
