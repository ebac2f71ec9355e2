"""Repair of a dimension that holds the same member under several ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.columns import null_safe_key_match


def merge_repeated_members(dim: DataFrame, key: str, parts: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The dimension with one row per member, and ``key, kept_key`` for each id
    that gave way. The lowest id of a member stays; NULL parts equal NULL."""
    kept = dim.groupBy(*parts).agg(F.min(key).alias(key)).select(*dim.columns)
    lowest = kept.withColumnRenamed(key, "kept_key")
    same = dim.join(lowest, null_safe_key_match(dim, lowest, parts)).where(F.col(key) != F.col("kept_key"))
    return kept, same.groupBy(key).agg(F.min("kept_key").alias("kept_key"))


def repoint(fact: DataFrame, merged: DataFrame, key: str) -> DataFrame:
    """``fact`` with replaced ids; rows that become equal appear once."""
    moved = fact.join(merged, key, "left").withColumn(key, F.coalesce("kept_key", key))
    return moved.select(*fact.columns).distinct()


# The fact after repeated addresses are merged.
MERGED_ADDRESS_FACT_SQL = """
WITH kept AS (SELECT address_id, min(address_id) OVER (
                PARTITION BY boro, building, street, zipcode, latitude, longitude) AS kept_id FROM address_dim),
merged AS (SELECT address_id, min(kept_id) AS kept_id FROM kept WHERE kept_id <> address_id GROUP BY 1)
SELECT DISTINCT restaurant_id, cuisine_id, coalesce(kept_id, f.address_id) AS address_id, inspection_date,
       inspection_type, action, violation_code, violation_description, critical_flag, grade
FROM inspection_fact f LEFT JOIN merged m ON m.address_id = f.address_id
"""
