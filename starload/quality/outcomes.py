"""What became of each typed row on its way into the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.plans.dataset import ADDRESS_PARTS

# Rows that agree in these columns have the same outcome.
DECIDING_COLUMNS = ["camis", "inspection_date", *ADDRESS_PARTS, "cuisine"]


def row_outcomes(typed: DataFrame, restaurant_dim: DataFrame, address_dim: DataFrame, cuisine_dim: DataFrame) -> DataFrame:
    """``typed`` with ``outcome``: the first reason for which the load of the latest
    graded visits leaves a row out, or ``loaded``.

    A NULL in an address or a cuisine equals nothing, so such a row is lost at its lookup.
    """
    graded = typed.where("grade IS NOT NULL").groupBy("camis").agg(F.max("inspection_date").alias("_latest"))
    places = restaurant_dim.select(F.col("restaurant_id").alias("camis"), F.lit(True).alias("_place")).distinct()
    addresses = address_dim.select(*ADDRESS_PARTS, F.lit(True).alias("_address")).distinct()
    cuisines = cuisine_dim.select(F.col("cuisine_desc").alias("cuisine"), F.lit(True).alias("_cuisine")).distinct()
    found = typed.join(graded, "camis", "left").join(places, "camis", "left").join(addresses, ADDRESS_PARTS, "left").join(cuisines, "cuisine", "left")
    outcome = (
        F.when(F.col("_latest").isNull(), "never_graded")
        .when(~F.col("inspection_date").eqNullSafe(F.col("_latest")), "other_visit")
        .when(F.col("_place").isNull(), "unknown_restaurant")
        .when(F.col("_address").isNull(), "unknown_address")
        .when(F.col("_cuisine").isNull(), "unknown_cuisine")
        .otherwise("loaded")
    )
    return found.select(*typed.columns, outcome.alias("outcome"))


def lost_rows(outcomes: DataFrame) -> DataFrame:
    """Rows of the latest graded visits that a dimension lookup would silently drop."""
    return outcomes.where(F.col("outcome").startswith("unknown_"))


def whole_rows(typed: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``typed`` that ``labels`` names, with their ``outcome``. Labels hold
    the deciding columns and the outcome, each combination once."""
    named = labels.withColumnsRenamed({c: f"_{c}" for c in DECIDING_COLUMNS})
    found = typed.join(named, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in DECIDING_COLUMNS])
    return found.select(*typed.columns, "outcome")


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("camis", "outcome").agg(F.count(F.lit(1)).alias("row_count"))


ROW_OUTCOMES_SQL = """
SELECT camis, CASE
    WHEN NOT EXISTS (SELECT 1 FROM inspections g WHERE g.camis = i.camis AND g.grade IS NOT NULL) THEN 'never_graded'
    WHEN inspection_date <> (SELECT max(inspection_date) FROM inspections g WHERE g.camis = i.camis AND g.grade IS NOT NULL) THEN 'other_visit'
    WHEN NOT EXISTS (SELECT 1 FROM restaurant_dim r WHERE r.restaurant_id = i.camis) THEN 'unknown_restaurant'
    WHEN NOT EXISTS (SELECT 1 FROM address_dim a WHERE a.boro = i.boro AND a.building = i.building AND a.street = i.street
        AND a.zipcode = i.zipcode AND a.latitude = i.latitude AND a.longitude = i.longitude) THEN 'unknown_address'
    WHEN NOT EXISTS (SELECT 1 FROM cuisine_dim c WHERE c.cuisine_desc = i.cuisine) THEN 'unknown_cuisine'
    ELSE 'loaded' END AS outcome, count(*) AS row_count
FROM inspections i GROUP BY ALL
"""
