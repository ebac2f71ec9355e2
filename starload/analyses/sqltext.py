"""Shared predicates of the SQL texts that state expected results."""

from __future__ import annotations

from starload.plans.dataset import SOURCE_KEYS


def header_row_sql(alias: str = "") -> str:
    """SQL predicate true when every source field equals its own name."""
    p = f"{alias}." if alias else ""
    return "coalesce(" + " AND ".join(f"{p}{k} = '{k}'" for k in SOURCE_KEYS) + ", false)"


def data_rows_sql(pull_date: str | None = None) -> str:
    """SQL for the extract without repeated page headers, optionally one pull."""
    where = f"NOT {header_row_sql()}"
    if pull_date:
        where += f" AND pull_date = DATE '{pull_date}'"
    return f"(SELECT * FROM inspection_extract WHERE {where})"
