"""Relational building blocks: latest rows per group, NULL-safe set
difference, recent-row filter and ranked top-k.

Each is a DataFrame-to-DataFrame function built from joins, aggregates and
windows, so Catalyst keeps predicate pushdown and column pruning intact.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions.columns import date_within_days, null_safe_key_match, qcol


def latest_rows_where(
    df: DataFrame, key: str, ts: str, qualifies: Column
) -> DataFrame:
    """All rows of each ``key`` at the greatest ``ts`` among its qualifying rows.

    The qualifying filter picks the time, not the rows: every row at that time
    is kept, qualifying or not, and a newer non-qualifying row does not move
    it. A key without a qualifying row contributes nothing.

    The maximum is a partial (map-side) aggregate, so a key holding a large
    share of rows costs one small record per task; the semi-join is on
    (key, ts), which spreads a hot key's rows over its many visit times.
    """
    latest = df.where(qualifies).groupBy(key).agg(F.max(ts).alias(ts))
    return df.join(latest, on=[key, ts], how="left_semi").select(*[qcol(c) for c in df.columns])


def null_safe_difference(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Rows of ``left`` equal to no ``right`` row on ``columns``, NULL equal to NULL.

    Plans as a hash or sort-merge anti-join: ``<=>`` keys are hashable.
    """
    r = right.select(*[qcol(c) for c in columns])
    return left.join(r, on=null_safe_key_match(left, r, columns), how="left_anti")


def recent_rows(df: DataFrame, ts: str, as_of: str, days: int = 7) -> DataFrame:
    """Rows whose ``ts`` falls on a date from ``as_of - days`` to ``as_of``.

    On a timestamp column the date range is stated as a half-open range of
    timestamps on the bare column (from midnight ``days`` before ``as_of`` up
    to, not including, midnight after it), which the Parquet scan can use to
    skip row groups; a function of the column could not be pushed down.
    """
    kind = df.schema[ts].dataType
    if isinstance(kind, (T.TimestampNTZType, T.TimestampType)):
        first = dt.date.fromisoformat(as_of) - dt.timedelta(days=days)
        after = dt.date.fromisoformat(as_of) + dt.timedelta(days=1)
        target = "timestamp_ntz" if isinstance(kind, T.TimestampNTZType) else "timestamp"
        lo, hi = (F.lit(d.isoformat()).cast(target) for d in (first, after))
        return df.where((qcol(ts) >= lo) & (qcol(ts) < hi))
    return df.where(date_within_days(qcol(ts), as_of, days))


def top_k(df: DataFrame, measure: str, k: int, tie_breaks: Sequence[Column]) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, descending.

    Ties at the cut are broken by ``tie_breaks`` so the result is repeatable.
    Plans as TakeOrderedAndProject: each task keeps only its own top k.
    """
    return df.orderBy(F.col(measure).desc(), *tie_breaks).limit(k)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows,
    otherwise unchanged so the planner picks a shuffle join.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the table turns out large.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
