"""Reference SQL of the queries whose results SQL can state, for tests.

Each ``NAME.sql`` beside this module computes what the query of that name
returns, in DuckDB's dialect, over views named after the tables.  Braced
names are parameters.
"""

from __future__ import annotations

from importlib import resources


# Shared SQL that queries include by placeholder: every landed sales record as
# ``{records}``, and the served request rows as ``{served}``.
FRAGMENTS = {"records": "landed_sales_records", "served": "run_report_requests"}
# Files that only serve as fragments and compute no query of their own.
FRAGMENT_ONLY = {"landed_sales_records"}


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql(name: str, **params) -> str:
    """The SQL of query ``name`` with its parameters and shared CTEs filled in."""
    text = _read(name)
    fill = dict(params)
    for placeholder, fragment in FRAGMENTS.items():
        if "{" + placeholder + "}" in text:
            fill[placeholder] = _read(fragment).strip()
    return text.format(**fill) if fill else text


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] not in FRAGMENT_ONLY)
