"""SQL statements of what several reports return, for checking them.

Each ``sql/<report>.sql`` file states one report's result in plain SQL over
the tables ``station_readings``, ``reading_lines`` and ``sensor_documents``,
written independently of the Spark plan (correlated subqueries instead of
joins back to aggregates).  The test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the reports that have a SQL statement."""
    folder = resources.files("thermograph.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The SQL statement of one report."""
    return resources.files("thermograph.plans").joinpath("sql", f"{name}.sql").read_text()
