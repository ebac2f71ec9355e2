"""Raw JSON blobs cast into typed rows as they land, as a stream.

A stateless projection: every blob becomes one typed row carrying its
blob_id, with the same casts as the batch load (a value that does not cast
fails the query). The Parquet file sink commits each micro-batch with the
checkpoint, so a restart repeats no blob.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starload.operators.raw import flatten_blobs


def typed_rows_stream(blobs: DataFrame) -> DataFrame:
    """Streaming typed rows, keyed by blob_id, from streaming blobs."""
    return flatten_blobs(blobs, keep=["blob_id"])


def start_blob_flatten(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Cast the blobs that have landed in ``source`` into ``sink`` and stop."""
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = typed_rows_stream(reader.parquet(source))
    return (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )
