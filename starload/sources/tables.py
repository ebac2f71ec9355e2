"""Reading the published tables of a dataset folder.

Each table is a Parquet dataset named ``<root>/<name>.parquet``. Reads are
lazy, so filters and column selections of the callers reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
