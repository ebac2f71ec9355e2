"""Fetched CSV pages: one row per API page fetch, the page body as text.

A body is a CSV document whose first record is the header. Quoted fields may
hold commas, doubled quotes and line breaks, so a body cannot be split into
records by line; each page is parsed whole by the standard ``csv`` module
inside ``mapInPandas`` (Arrow batches, one page per row), which is the only
step here that runs Python. Everything after it (naming fields, casting,
de-duplicating, aggregating) is built-in Spark expressions.

Parsed records carry the page header and the record's values as two string
arrays; ``field_columns`` turns them into named columns on the JVM side, so
values follow the header by name and pages with different layouts line up.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions.columns import qcol
from starload.operators.relational import broadcast_if_small

PAGE_KEYS = ["pull_date", "page_no"]
# Up to this many refetched pages travel to every task, about 40 bytes each.
BROADCAST_PAGES = 1_000_000

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("pull_date", T.DateType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("record_no", T.IntegerType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("values", T.ArrayType(T.StringType())),
    ]
)

HEADER_SCHEMA = T.StructType(
    [
        T.StructField("pull_date", T.DateType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("header", T.ArrayType(T.StringType())),
    ]
)


def csv_records(body: str) -> Iterator[list]:
    # An unquoted empty field reads as None (missing), a quoted one as ''.
    return csv.reader(io.StringIO(body, newline=""), quoting=csv.QUOTE_NOTNULL, strict=True)


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for pull_date, page_no, body in zip(batch["pull_date"], batch["page_no"], batch["body"]):
            reader = csv_records(body)
            header = next(reader, None)
            if header is None:
                continue
            records = []
            for n, values in enumerate(reader, start=1):
                if len(values) != len(header):
                    raise ValueError(
                        f"page {pull_date} #{page_no}: record {n} has {len(values)} fields, "
                        f"header has {len(header)}"
                    )
                records.append((pull_date, page_no, n, header, values))
            if records:  # an empty frame would have no column types
                yield pd.DataFrame(records, columns=["pull_date", "page_no", "record_no", "header", "values"])


def _header_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        headers = [next(csv_records(body), []) for body in batch["body"]]
        yield pd.DataFrame(
            {
                "pull_date": batch["pull_date"],
                "page_no": batch["page_no"],
                "fetch_id": batch["fetch_id"],
                "header": headers,
            }
        )


def refetched_pages(pages: DataFrame) -> DataFrame:
    """Pages fetched more than once: the page, how many ``fetches``, and the first one's id."""
    fetches = pages.groupBy(*PAGE_KEYS).agg(F.count("*").alias("fetches"), F.min("fetch_id").alias("first_fetch_id"))
    return fetches.where("fetches > 1")


def join_refetched(pages: DataFrame, kind: str) -> DataFrame:
    """``pages`` joined to those fetched more than once. These are few, so the page
    bodies stay where they are read: nothing shuffles or sorts them."""
    again = broadcast_if_small(refetched_pages(pages).withColumnsRenamed({k: f"_{k}" for k in PAGE_KEYS}), BROADCAST_PAGES)
    return pages.join(again, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in PAGE_KEYS], kind)


def first_fetches(pages: DataFrame) -> DataFrame:
    """One fetch per page (pull_date, page_no): the one with the lowest fetch_id."""
    first = join_refetched(pages, "left").where("first_fetch_id IS NULL OR fetch_id = first_fetch_id")
    return first.select(*PAGE_KEYS, "fetch_id", "body")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Records of every page row: pull_date, page_no, record_no, header, values.

    A record with a different field count than its header fails the job.
    """
    return pages.select(*PAGE_KEYS, "body").mapInPandas(_parse_batches, RECORD_SCHEMA)


def page_headers(pages: DataFrame) -> DataFrame:
    """The parsed header of every page row.

    Only the first line of a body is sent to Python, unless it has a quote: then
    the header may go on over a line break, and the whole body is sent.
    """
    line = F.substring_index("body", "\n", 1)
    start = F.when(line.contains('"'), F.col("body")).otherwise(line).alias("body")
    return pages.select(*PAGE_KEYS, "fetch_id", start).mapInPandas(_header_batches, HEADER_SCHEMA)


def page_fields(pages: DataFrame) -> list[str]:
    """Every field named in the header of any page, in header order."""
    fields = page_headers(pages).select(F.posexplode("header").alias("place", "name"))
    return [r["name"] for r in fields.groupBy("name").agg(F.min("place").alias("place")).orderBy("place", "name").collect()]


def field_value(name: str) -> Column:
    """Value of the header field ``name`` in a parsed record, NULL when absent."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.element_at(F.col("values"), pos.cast("int")))


def field_columns(records: DataFrame, names: Sequence[str], keep: Sequence[str] = ("pull_date", "page_no", "record_no")) -> DataFrame:
    """Named text columns from parsed records, following each page's header.

    All fields are found in one array. With an expression for each of them, the code
    generated for a few dozen fields is longer than what the JVM compiles, and is
    interpreted for every record.
    """
    kept = [qcol(k) for k in keep]
    wanted = F.array(*[F.lit(n) for n in names]).cast("array<string>")
    places = F.transform(wanted, lambda name: F.array_position("header", name).cast("int"))
    fields = F.transform(places, lambda place: F.when(place > 0, F.element_at("values", place)))
    return records.select(*kept, fields.alias("_fields")).select(*kept, *[F.col("_fields")[i].alias(n) for i, n in enumerate(names)])


def staging_schema(pages: DataFrame) -> DataFrame:
    """Each pull's all-text staging schema: pull_date, position, field_name, data_type.

    Every page of a pull must carry the same header; otherwise the job fails.
    """
    headers = page_headers(pages)
    per_pull = headers.groupBy("pull_date").agg(
        F.count_distinct(F.col("header")).alias("_layouts"),
        F.first("header").alias("header"),
    )
    checked = per_pull.select(
        "pull_date",
        F.when(F.col("_layouts") == 1, F.col("header"))
        .otherwise(F.raise_error(F.concat(F.lit("pages of pull "), F.col("pull_date").cast("string"), F.lit(" carry different headers"))))
        .alias("header"),
    )
    return checked.select(
        "pull_date", F.posexplode("header").alias("_pos", "field_name")
    ).select(
        "pull_date",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "field_name",
        F.lit("STRING").alias("data_type"),
    )
