"""A Spark data source for data that an API hands out in numbered pages.

``register_paged_source(spark)`` makes the format ``paged_csv`` known::

    spark.read.format("paged_csv").option("url", "https://host/data.csv?limit=1000&page={page}").load()

gives ``page_no`` and ``body``, one row for each page; ``{page}`` in the address stands for
the page's number, counted from 1, and ``{offset}`` for the records before it. Every Spark
partition is a range of pages that one task fetches on its own, so many tasks share the
download. If a page cannot be fetched, the read fails: a pull is never silently short.

Read as a stream, the source keeps the last page taken as its offset. Only pages that
arrived since are fetched, also after a restart from the checkpoint.

Options: ``url``; ``pages``, the number of pages (default: found by asking for pages at
growing distances, a few dozen requests however many there are); ``pages_per_task`` (50);
``page_rows``, the records of a full page, needed for ``{offset}``. A stream given
``page_rows`` leaves a shorter last page until it is full.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from starload.sources.pages import csv_records

FORMAT = "paged_csv"
TIMEOUT_SECONDS = 60


@dataclass
class PageRange(InputPartition):
    first: int
    last: int


class PageAddress:
    """Fetches the pages of one source."""

    def __init__(self, options: dict[str, str]):
        if "url" not in options:
            raise ValueError("the paged source needs the option 'url'")
        self.url = options["url"]
        self.page_rows = int(options.get("page_rows", 0))
        self.per_task = int(options.get("pages_per_task", 50))
        self.pages = int(options["pages"]) if "pages" in options else None
        if "{offset}" in self.url and not self.page_rows:
            raise ValueError("an address with {offset} needs the option 'page_rows'")

    def fetch(self, page: int) -> str:
        address = self.url.replace("{page}", str(page)).replace("{offset}", str((page - 1) * self.page_rows))
        with urllib.request.urlopen(address, timeout=TIMEOUT_SECONDS) as answer:
            return answer.read().decode("utf-8")

    def records(self, page: int) -> int:
        """Records of a page; 0 if the source does not have it (yet)."""
        try:
            return max(0, sum(1 for _ in csv_records(self.fetch(page))) - 1)
        except urllib.error.HTTPError as error:
            if error.code != 404:
                raise
        except urllib.error.URLError as error:
            if not isinstance(error.reason, FileNotFoundError):
                raise
        return 0

    def last_page(self, known: int = 0) -> int:
        """The last page with records, from one that is known to exist."""
        if self.pages is not None:
            return self.pages
        step = 1
        while self.records(known + step):
            known, step = known + step, step * 2
        while step > 1:
            step //= 2
            if self.records(known + step):
                known += step
        return known

    def ranges(self, after: int, last: int) -> list[PageRange]:
        return [PageRange(first, min(first + self.per_task - 1, last)) for first in range(after + 1, last + 1, self.per_task)]

    def read(self, part: PageRange) -> Iterator[tuple[int, str]]:
        for page in range(part.first, part.last + 1):
            yield page, self.fetch(page)


class PagedReader(DataSourceReader):
    def __init__(self, address: PageAddress):
        self.address = address

    def partitions(self) -> list[PageRange]:
        return self.address.ranges(0, self.address.last_page())

    def read(self, partition: PageRange) -> Iterator[tuple[int, str]]:
        return self.address.read(partition)


class PagedStreamReader(DataSourceStreamReader):
    def __init__(self, address: PageAddress):
        self.address = address
        self.known = 0

    def initialOffset(self) -> dict:
        return {"page": 0}

    def latestOffset(self) -> dict:
        self.known = self.address.last_page(self.known)
        short = self.known and self.address.page_rows and self.address.records(self.known) < self.address.page_rows
        return {"page": self.known - bool(short)}

    def partitions(self, start: dict, end: dict) -> list[PageRange]:
        return self.address.ranges(start["page"], end["page"])

    def read(self, partition: PageRange) -> Iterator[tuple[int, str]]:
        return self.address.read(partition)


class PagedSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "page_no int, body string"

    def reader(self, schema) -> PagedReader:
        return PagedReader(PageAddress(self.options))

    def streamReader(self, schema) -> PagedStreamReader:
        return PagedStreamReader(PageAddress(self.options))


def register_paged_source(spark: SparkSession) -> None:
    spark.dataSource.register(PagedSource)


def fetch_pull(spark: SparkSession, url: str, pull_date: str, **options: object) -> DataFrame:
    """One pull of a paged source as a table of fetched pages, which every load takes:
    ``fetch_id, pull_date, page_no, body``."""
    register_paged_source(spark)
    pages = spark.read.format(FORMAT).options(url=url, **options).load()
    return pages.select(F.col("page_no").cast("bigint").alias("fetch_id"), F.lit(pull_date).cast("date").alias("pull_date"), "page_no", "body")
