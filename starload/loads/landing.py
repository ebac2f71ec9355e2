"""Fetched pages in the raw JSON layer, with an account of every field.

A record keeps exactly the fields that its page's header names, so an empty
value (JSON null) and a field that the source did not send stay different.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.columns import null_safe_key_match
from starload.sources.pages import first_fetches, parse_pages


def page_blobs(pages: DataFrame) -> DataFrame:
    """Raw rows (``blob_id, loaded_at, data_blob``) of all records, dated by their pull."""
    return parse_pages(first_fetches(pages)).select(
        F.monotonically_increasing_id().alias("blob_id"),
        F.col("pull_date").cast("timestamp_ntz").alias("loaded_at"),
        F.to_json(F.map_from_arrays("header", "values")).alias("data_blob"),
    )


def field_account(raw: DataFrame, pulls: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per pull and field: the pull's records, those that have the field, and
    those with a value. Fields of ``catalog`` are listed for every pull of
    ``pulls``, also where no record has them."""
    objects = raw.select(F.to_date("loaded_at").alias("pull_date"), F.from_json("data_blob", "map<string,string>").alias("object"))
    records = objects.groupBy("pull_date").agg(F.count(F.lit(1)).alias("records"))
    found = objects.select("pull_date", F.explode("object").alias("field_name", "value")).groupBy("pull_date", "field_name").agg(
        F.count(F.lit(1)).alias("records_with_field"), F.count("value").alias("filled")
    )
    dictionary = catalog.agg(F.collect_set("source_key").alias("fields"))  # one row
    declared = pulls.select("pull_date").distinct().crossJoin(F.broadcast(dictionary)).select(
        "pull_date", F.explode("fields").alias("field_name"), F.lit(True).alias("declared"), F.lit(0).alias("records_with_field"), F.lit(0).alias("filled")
    )
    fields = declared.unionByName(found.withColumn("declared", F.lit(False))).groupBy("pull_date", "field_name").agg(
        F.max("declared").alias("declared"), F.sum("records_with_field").alias("records_with_field"), F.sum("filled").alias("filled")
    )
    return fields.join(records, null_safe_key_match(fields, records, ["pull_date"]), "left").select(
        fields["pull_date"], "field_name", "declared", F.coalesce("records", F.lit(0)).alias("records"), "records_with_field", "filled"
    )
