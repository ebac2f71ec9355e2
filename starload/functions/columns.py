"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def qcol(name: str) -> Column:
    """A column reference that survives spaces, dots and reserved words."""
    return F.col("`" + name.replace("`", "``") + "`")


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def is_header_row(columns: Sequence[str]) -> Column:
    """True when every named field holds exactly its own column name.

    A repeated page header repeats the names; a NULL field is never a header
    field, so a data row with a missing first field is kept.
    """
    return all_of(F.coalesce(qcol(c) == F.lit(c), F.lit(False)) for c in columns)


def row_digest(fields: Iterable[T.StructField]) -> Column:
    """SHA-256 digest of a row's ``fields``: equal for equal rows, with NULL equal to
    NULL. 32 bytes stand for a row of any width where rows are only compared."""

    def part(field: T.StructField) -> Column:
        value = qcol(field.name)
        if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            value = value + F.lit(0.0)  # -0.0 equals 0.0
        text = value.cast("string")
        # Lengths keep values from running into each other.
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(part, fields)), 256))


def null_safe_key_match(left, right, columns: Sequence[str]) -> Column:
    """Join condition on many columns with NULL equal to NULL (hash-joinable)."""
    return all_of(left[c].eqNullSafe(right[c]) for c in columns)


def date_within_days(ts: Column, as_of: str, days: int) -> Column:
    """Inclusive range of calendar dates ``as_of - days`` .. ``as_of``.

    Compares dates, not timestamps, so 06:00 on ``as_of`` is inside.
    """
    d = F.to_date(ts)
    end = F.to_date(F.lit(as_of))
    return d.between(F.date_sub(end, days), end)

