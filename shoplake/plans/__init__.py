"""End-to-end jobs.

Each job takes the session and the warehouse root folder holding the input tables,
plus keyword parameters with the defaults of the daily run, and returns a DataFrame.
Jobs that store a table write it under the session's warehouse folder (or a folder
the caller names) and return a reader over what was stored. SQL files beside the
jobs state the same results in plain SQL over the input tables; the tests compare
the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The plain-SQL statement of a job's result, from ``<name>.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
