"""Named datasets a load can run for.

A dataset entry names the fields of a source and the tables that its load reads
and writes. Resolving a name happens before any Spark work, so a misspelt name
fails at once instead of after a half-finished load.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from starload.plans.dataset import FIELDS, Field


@dataclass(frozen=True)
class DatasetEntry:
    name: str
    fields: tuple[Field, ...]  # source key, column and type of each typed column
    pages_table: str  # fetched API pages, one CSV body per row
    raw_table: str  # one JSON object per record
    typed_table: str
    extract_table: str | None = None  # staged text rows of every pull
    catalog_table: str | None = None  # data dictionary that a star load is checked against


DATASETS: dict[str, DatasetEntry] = {
    "restaurant_inspections": DatasetEntry(
        name="restaurant_inspections",
        fields=FIELDS,
        pages_table="csv_pages",
        raw_table="inspection_blobs",
        typed_table="inspections",
        extract_table="inspection_extract",
        catalog_table="field_catalog",
    ),
}


def declare(name: str, fields: Iterable[Field]) -> DatasetEntry:
    """Make a dataset known by its name, fields and types alone. Its typed table
    has the dataset's name; ``<name>_pages`` and ``<name>_raw`` are the others."""
    DATASETS[name] = DatasetEntry(name, tuple(fields), f"{name}_pages", f"{name}_raw", name)
    return DATASETS[name]


def resolve(name: str) -> DatasetEntry:
    """The entry registered under ``name``; an unknown name raises KeyError."""
    try:
        return DATASETS[name]
    except KeyError:
        known = ", ".join(sorted(DATASETS))
        raise KeyError(f"unknown dataset {name!r}; known datasets: {known}") from None
