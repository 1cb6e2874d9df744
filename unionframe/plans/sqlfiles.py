"""Access to the reference SQL kept beside each job.

Each ``<job>.sql`` file states, in DuckDB's dialect over the delivered
tables, what the job of the same name returns.  The test suite runs both
and compares the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(package: str, name: str) -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_over(package: str, name: str, **views: str) -> str:
    """Reference SQL that reads further named results, each given by its own SQL."""
    named = ",\n".join(f"{view} AS (\n{sql}\n)" for view, sql in views.items())
    return f"WITH {named}\nSELECT * FROM (\n{reference_sql(package, name)}\n)"
