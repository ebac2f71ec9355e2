"""Text hazards that break bulk loads: tabs, line breaks, non-ASCII, outer
whitespace and double quotes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OUTER = [" ", "\t", "\n", "\r"]


def hazards(value: Column) -> dict[str, Column]:
    """Predicates per hazard, in report order; each is NULL-safe (NULL is no hazard)."""
    first = F.substring(value, 1, 1)
    last = F.substring(value, -1, 1)
    checks = {
        "tab": value.contains("\t"),
        "newline": value.contains("\n") | value.contains("\r"),
        # A character outside ASCII takes more than one byte in UTF-8.
        "non_ascii": F.length(value) != F.octet_length(value),
        "outer_space": first.isin(_OUTER) | last.isin(_OUTER),
        "quote": value.contains('"'),
    }
    return {name: F.coalesce(cond, F.lit(False)) for name, cond in checks.items()}


HAZARD_NAMES = ["tab", "newline", "non_ascii", "outer_space", "quote"]
