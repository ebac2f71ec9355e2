"""Scan of a paged source whose fields are not known beforehand.

Every Spark partition of the page table is a range of pages that one task
reads on its own. How a page's text becomes rows is up to the page reader,
which can be replaced; if it raises for one page, the whole read fails.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.columns import null_safe_key_match
from starload.sources.pages import PAGE_KEYS, csv_records, field_value, first_fetches, parse_pages

PageReader = Callable[[str], Iterable[list]]
BATCH_ROWS = 5_000


def scan_pages(pages: DataFrame, read_page: PageReader = csv_records) -> DataFrame:
    """``pull_date, page_no, row_no, fields``: every row of the first fetch of
    each page, its values as texts. Row 0 is the page's header."""

    def batch(rows: list) -> pa.RecordBatch:
        dates, numbers, places, fields = zip(*rows)
        columns = [pa.array(dates, pa.date32()), pa.array(numbers, pa.int32()), pa.array(places, pa.int32()), pa.array(fields, pa.list_(pa.string()))]
        return pa.RecordBatch.from_arrays(columns, ["pull_date", "page_no", "row_no", "fields"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for part in batches:
            for page in part.to_pylist():
                for row_no, fields in enumerate(read_page(page["body"])):
                    rows.append((page["pull_date"], page["page_no"], row_no, fields))
                    if len(rows) == BATCH_ROWS:
                        yield batch(rows)
                        rows = []
        if rows:
            yield batch(rows)

    return first_fetches(pages).select(*PAGE_KEYS, "body").mapInArrow(read, "pull_date date, page_no int, row_no int, fields array<string>")


def trace_citations(fact: DataFrame, pages: DataFrame) -> DataFrame:
    """Each citation of ``fact`` with every page record that delivered it.

    A citation that no record explains has NULL for the page columns. Only the
    first fetch of a page counts.
    """
    citations = fact.select("restaurant_id", "inspection_date", "violation_code").distinct()
    fetches = pages.groupBy(*PAGE_KEYS).agg(F.min("fetch_id").alias("fetch_id"))
    records = parse_pages(first_fetches(pages)).select(
        *PAGE_KEYS, "record_no",
        field_value("camis").try_cast("bigint").alias("_camis"),
        field_value("inspection_date").try_cast("date").alias("_date"),
        field_value("violation_code").alias("_code"),
    )
    found = records.join(fetches, null_safe_key_match(records, fetches, PAGE_KEYS)).select(records["*"], fetches["fetch_id"])
    same = (F.col("restaurant_id") == F.col("_camis")) & (F.col("inspection_date") == F.col("_date")) & F.col("violation_code").eqNullSafe(F.col("_code"))
    return citations.join(found, same, "left").select(*citations.columns, *PAGE_KEYS, "fetch_id", "record_no")
