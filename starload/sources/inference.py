"""Draft column types for delimited text, inferred from every value.

The draft is for a person to correct: digit strings with leading zeros (zip
codes, phone numbers) infer as integers and would lose their zeros if used
as is. Inference scans all values, never a sample, as one distributed
aggregation per field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted text per inferred type, tried in this order.
INT_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ISO_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def _misses(value: Column, ok: Column) -> Column:
    """Count of non-NULL values failing ``ok``."""
    return F.count_if(value.isNotNull() & ~F.coalesce(ok, F.lit(False)))


def infer_types(values: DataFrame) -> DataFrame:
    """``field_name, inferred_type, non_null`` from long rows ``field_name, value``."""
    v = F.col("value")
    stats = values.groupBy("field_name").agg(
        F.count(v).alias("non_null"),
        _misses(v, v.rlike(INT_TEXT) & v.try_cast("int").isNotNull()).alias("_not_int"),
        _misses(v, v.rlike(INT_TEXT) & v.try_cast("bigint").isNotNull()).alias("_not_bigint"),
        _misses(v, v.rlike(DECIMAL_TEXT)).alias("_not_double"),
        _misses(v, v.rlike(ISO_TIMESTAMP_TEXT) & v.try_cast("timestamp_ntz").isNotNull()).alias("_not_ts"),
    )
    inferred = (
        F.when(F.col("non_null") == 0, "STRING")
        .when(F.col("_not_int") == 0, "INT")
        .when(F.col("_not_bigint") == 0, "BIGINT")
        .when(F.col("_not_double") == 0, "DOUBLE")
        .when(F.col("_not_ts") == 0, "TIMESTAMP")
        .otherwise("STRING")
    )
    return stats.select("field_name", inferred.alias("inferred_type"), "non_null")


def record_values(records: DataFrame) -> DataFrame:
    """Long form ``field_name, value`` of parsed records (header and values arrays)."""
    pairs = records.select(F.explode(F.arrays_zip("header", "values")).alias("_p"))
    return pairs.select(F.col("_p.header").alias("field_name"), F.col("_p.values").alias("value"))
