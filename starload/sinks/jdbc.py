"""Deliver published tables to a relational database through JDBC.

Each table is written in full to a database table of the same name,
replacing earlier content (the table definition is kept when the driver
supports truncation), then read back and compared with the source rows as
a multiset. Every task of the write opens its own connection, so
``max_connections`` bounds the load on the database by coalescing the
written DataFrame; the read-back is split on a numeric column when one is
given, so it is not one task either.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.quality.checks import multiset_difference_count


def write_table(df: DataFrame, url: str, table: str, properties: Mapping[str, str], max_connections: int = 8) -> None:
    opts = {"truncate": "true", "batchsize": "10000", **properties}
    df.coalesce(max_connections).write.mode("overwrite").jdbc(url, table, properties=opts)


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    split_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 8,
) -> DataFrame:
    if split_column and bounds:
        lo, hi = bounds
        return spark.read.jdbc(url, table, split_column, lo, hi, partitions, properties=dict(properties))
    return spark.read.jdbc(url, table, properties=dict(properties))


def export_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str],
    split_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write every table, read each back, and report table_name, rows_read
    and same_content (equal multisets, NULLs and text exact)."""
    split_columns = split_columns or {}
    reports = []
    for name, df in tables.items():
        write_table(df, url, name, properties)
        column = split_columns.get(name)
        bounds = None
        if column:
            lo, hi = df.agg(F.min(column), F.max(column)).first()
            bounds = (int(lo), int(hi)) if lo is not None else None
        back = read_table(spark, url, name, properties, column, bounds).select(*df.columns)
        diff = multiset_difference_count(df, back)
        reports.append(
            back.agg(F.count(F.lit(1)).alias("rows_read"))
            .crossJoin(diff)
            .select(F.lit(name).alias("table_name"), "rows_read", (F.col("differences") == 0).alias("same_content"))
        )
    return reduce(DataFrame.unionByName, reports)
