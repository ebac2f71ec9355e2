"""Schema-on-read JSON: pack rows into one text blob and read keys back.

A raw row is kept as a flat JSON object of strings and nulls, so a new or
missing source field never breaks a load. Reading parses each blob once into
an all-text struct (``from_json``), never one parse per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions.columns import qcol


def pack_json(columns: Sequence[str]) -> Column:
    """JSON object keyed by column name; a NULL field becomes JSON null.

    ``ignoreNullFields`` is off so absent and null stay distinguishable:
    every packed key is present.
    """
    return F.to_json(
        F.struct(*[qcol(c).alias(c) for c in columns]),
        {"ignoreNullFields": "false"},
    )


def text_struct_type(keys: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(k, T.StringType(), True) for k in keys])


def read_text_fields(blob: Column, keys: Sequence[str], strict: bool = True) -> Column:
    """Parse ``blob`` into a struct holding ``keys`` as decoded text.

    Absent keys and JSON nulls read as NULL, other keys are ignored, lookup is
    case-sensitive. ``strict`` fails the job on a malformed blob instead of
    silently reading it as all NULL.
    """
    options = {"mode": "FAILFAST"} if strict else {}
    return F.from_json(blob, text_struct_type(keys), options)


def top_level_keys(blob: Column) -> Column:
    """Array of the object's top-level keys, present even when the value is null."""
    return F.json_object_keys(blob)
