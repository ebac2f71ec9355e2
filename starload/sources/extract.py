"""The staged extract: text rows of every pull, as the paged API delivered them.

Every page after the first repeats the header as a data row; those rows are
recognised by value (each field equals its own name), never by position, so
the rule works for any dataset and any page size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.analyses.sqltext import data_rows_sql
from starload.functions.columns import is_header_row
from starload.plans.dataset import SOURCE_KEYS


def drop_repeated_headers(rows: DataFrame, fields: Sequence[str] = SOURCE_KEYS) -> DataFrame:
    """All rows except repeated page headers; repeats of data rows are kept."""
    return rows.where(~is_header_row(fields))


def pull_rows(rows: DataFrame, pull_date: str) -> DataFrame:
    """Rows of one pull; the filter reaches the Parquet scan."""
    return rows.where(F.col("pull_date") == F.to_date(F.lit(pull_date)))


def staged_pull(rows: DataFrame, pull_date: str, fields: Sequence[str] = SOURCE_KEYS) -> DataFrame:
    """The data rows of one pull, repeated headers removed."""
    return drop_repeated_headers(pull_rows(rows, pull_date), fields)


# The same rows in plain SQL over the published table name.
DROP_REPEATED_HEADERS_SQL = f"SELECT * FROM {data_rows_sql()} e"
