"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<job>.sql`` file is an independent statement of one job's result
over the tables registered as views under their own names (``pos_changes``,
``pos_state``...).  The test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Jobs that have reference SQL."""
    folder = resources.files("tillstream.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files("tillstream.plans").joinpath("sql", f"{name}.sql").read_text()
