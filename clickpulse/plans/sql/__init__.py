"""Reference SQL statements (DuckDB dialect) stating what the jobs compute.

Each file is named for what it computes and reads the input tables as views
under their own names.  The test suite runs them in DuckDB over the same
Parquet tables and compares the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The text of ``<name>.sql`` from this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
