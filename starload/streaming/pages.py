"""Fetched CSV pages ingested as a stream of snapshot rows.

Pages land as Parquet files (fetch_id, pull_date, page_no, body) in fetch_id
order. Of several fetches of one page (pull_date, page_no) only the first
counts; a refetch that lands later adds nothing, even after a restart.

The first-fetch rule is per-page state: ``applyInPandasWithState`` keyed by
the page keeps the fetch_id it took. Within a micro-batch the group holds
every fetch of the page in that batch and takes the lowest fetch_id; in later
batches the state says the page is done. State is one small record per page,
spread over the shuffle partitions of the stateful operator, and lives in the
checkpoint, so a restarted query knows which pages it took.

The sink is Spark's Parquet file sink: it commits each micro-batch's files
in its metadata log together with the checkpoint, so a batch replayed after
a crash (even one stopped mid-write) is written once, and batch readers of
the sink folder see only committed files.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starload.plans.dataset import SNAPSHOT_KEYS
from starload.sources.pages import csv_records

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("pull_date", T.DateType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

STATE_SCHEMA = T.StructType([T.StructField("fetch_id", T.LongType())])


def snapshot_row_schema(names: Sequence[str] = SNAPSHOT_KEYS) -> T.StructType:
    return T.StructType(
        [
            T.StructField("pull_date", T.DateType()),
            T.StructField("page_no", T.IntegerType()),
            T.StructField("record_no", T.IntegerType()),
        ]
        + [T.StructField(n, T.StringType()) for n in names]
    )


def _page_records(pull_date, page_no, body: str, names: Sequence[str]) -> pd.DataFrame:
    reader = csv_records(body)
    header = next(reader, None) or []
    position = {name: i for i, name in enumerate(header)}
    rows = []
    for n, values in enumerate(reader, start=1):
        if len(values) != len(header):
            raise ValueError(
                f"page {pull_date} #{page_no}: record {n} has {len(values)} fields, header has {len(header)}"
            )
        rows.append([pull_date, page_no, n] + [values[position[k]] if k in position else None for k in names])
    return pd.DataFrame(rows, columns=["pull_date", "page_no", "record_no", *names])


def take_first_fetch(names: Sequence[str] = SNAPSHOT_KEYS):
    """The per-page state function: records of the page's first fetch, once."""

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        best = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            row = pdf.loc[pdf["fetch_id"].idxmin()]
            if best is None or row["fetch_id"] < best["fetch_id"]:
                best = row
        if state.exists or best is None:
            return
        state.update((int(best["fetch_id"]),))
        yield _page_records(best["pull_date"], int(best["page_no"]), best["body"], names)

    return step


def snapshot_rows_stream(pages: DataFrame, names: Sequence[str] = SNAPSHOT_KEYS) -> DataFrame:
    """Streaming snapshot rows from a streaming DataFrame of fetched pages."""
    return pages.groupBy("pull_date", "page_no").applyInPandasWithState(
        take_first_fetch(names),
        snapshot_row_schema(names),
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def read_pages_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_page_ingest(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the page stream from ``source`` (a folder or glob of Parquet
    files) into the Parquet folder ``sink``.

    ``available_now`` processes what has landed and stops; otherwise the
    query keeps running and picks up pages as they land.
    """
    rows = snapshot_rows_stream(read_pages_stream(spark, source, max_files_per_trigger))
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start(sink)


def read_snapshot_sink(spark: SparkSession, sink: str, names: Sequence[str] = SNAPSHOT_KEYS) -> DataFrame:
    """The committed rows of a page sink (only files its metadata log names)."""
    return spark.read.schema(snapshot_row_schema(names)).parquet(sink)
