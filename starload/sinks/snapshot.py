"""CSV snapshots that read back exactly what was written.

Spark's CSV defaults lose information: the writer trims outer spaces, a
backslash is taken as an escape, and on reading an unquoted and a quoted
empty field both become NULL. These options keep every value: quotes are
escaped by doubling, nothing is trimmed, an empty string is written as a
quoted ``""`` and a NULL as an empty unquoted field, and the reader uses a
NUL character as its null marker so that only the unquoted empty field reads
as NULL. Records may hold line breaks, so files are read with ``multiLine``;
such files cannot be split and one task reads each whole, which is why no file
gets more than ``RECORDS_PER_FILE`` records, however much a task writes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RECORDS_PER_FILE = 200_000

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV files with a header line, one folder per partition value."""
    writer = df.write.mode(mode).options(**WRITE_OPTIONS).option("maxRecordsPerFile", RECORDS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files written by ``write_csv`` under ``schema``.

    ``enforceSchema`` is off, so a file whose header names differ from the
    schema fails instead of being read by position.
    """
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
