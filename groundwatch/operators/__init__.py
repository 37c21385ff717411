"""DataFrame operators, with reference SQL (DuckDB dialect) for those whose result SQL can state.

Each ``<query>.sql`` file beside these modules computes, over tables registered
under their own names, what the query of that name returns.  The test suite
runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of a query, read from ``<name>.sql`` in this package."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
