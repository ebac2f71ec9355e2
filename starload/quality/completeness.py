"""Tell whether a pull arrived whole before it replaces good data.

A source ends a pull with a page that isn't full. So a pull was cut off if its last page
is full, if a page number is missing, or if a page before the last has too few records.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.sources.pages import PAGE_KEYS, csv_records, first_fetches


def page_sizes(pages: DataFrame) -> DataFrame:
    """``pull_date, page_no, records`` of the first fetch of every page."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = [max(0, sum(1 for _ in csv_records(body)) - 1) for body in batch["body"]]
            yield batch[PAGE_KEYS].assign(records=sizes)

    return first_fetches(pages).select(*PAGE_KEYS, "body").mapInPandas(count, "pull_date date, page_no int, records bigint")


def pull_completeness(sizes: DataFrame) -> DataFrame:
    """One row per pull: its pages and records, and whether it is complete."""
    short = F.col("records") < F.col("full")
    pulls = sizes.crossJoin(sizes.agg(F.max("records").alias("full"))).groupBy("pull_date").agg(
        F.count("*").alias("pages"), F.sum("records").alias("records"), F.max("page_no").cast("bigint").alias("highest"),
        F.count_if(short).alias("short"), F.max_by(short, "page_no").alias("reached_end"),
    )
    counted = pulls.select(
        "pull_date", "pages", "records", (F.col("highest") - F.col("pages")).alias("missing_pages"),
        (F.col("short") - F.col("reached_end").cast("bigint")).alias("short_pages"), "reached_end",
    )
    return counted.withColumn("is_complete", F.expr("missing_pages = 0 AND short_pages = 0 AND reached_end"))


def ranges_to_fetch(sizes: DataFrame) -> DataFrame:
    """The pages to fetch again: ``pull_date, first_page, last_page``, missing or short
    pages in ranges. ``last_page`` is NULL where the source has to be read to its end."""
    full = sizes.agg(F.max("records").alias("full"))
    # Only numbers are sorted here, one small row for each page that is in order.
    last = sizes.groupBy("pull_date").agg(F.max("page_no").alias("highest"))
    marked = sizes.crossJoin(full).join(F.broadcast(last), "pull_date").select("pull_date", "page_no", "highest", (F.col("records") < F.col("full")).alias("short"))
    sound = marked.where("NOT short OR page_no = highest")
    before = F.coalesce(F.lag("page_no").over(Window.partitionBy("pull_date").orderBy("page_no")), F.lit(0))
    gaps = sound.select("pull_date", (before + 1).alias("first_page"), (F.col("page_no") - 1).alias("last_page")).where("first_page <= last_page")
    unfinished = marked.where("page_no = highest AND NOT short").select("pull_date", (F.col("highest") + 1).alias("first_page"), F.lit(None).cast("int").alias("last_page"))
    return gaps.unionAll(unfinished)
