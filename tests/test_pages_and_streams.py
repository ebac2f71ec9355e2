"""Fetched CSV pages: batch parsing, the page stream and its restarts all give
the records of each page's first fetch, checked against a plain-Python parse
of small pages built here (made up for the test, with awkward CSV)."""

import csv
import datetime as dt
import io
import re
import time
import uuid

import pytest
from pyspark.sql import functions as F

from starload.plans.dataset import SNAPSHOT_KEYS
from starload.session import scratch_path
from starload.sources.pages import field_columns, first_fetches, parse_pages, staging_schema
from starload.streaming import pages as page_stream

D1, D2 = dt.date(2024, 6, 10), dt.date(2024, 6, 17)


# Pages made up for the test: shuffled and partial headers, quoted commas,
# line breaks, doubled quotes, NULL and empty-string fields, refetches.
HEADER_A = ["dba", "camis", "boro", "website", "score"]
HEADER_B = ["camis", "dba", "nta"]
PAGES = [
    (1, D1, 1, 'dba,camis,boro,website,score\n"Joe, ""the"" cook",30000001,,"",12\n"two\nlines",30000002,QN,http://x,\n'),
    (2, D1, 2, "camis,dba,nta\n"),
    (3, D2, 1, 'camis,dba,nta\n30000003, padded ,NTA1\n30000004,é,\n'),
    (4, D1, 1, "camis,dba\n39999999,REFETCH\n"),
    (5, D1, 2, "camis,dba\n39999998,LATE RECORDS\n"),
    (6, D2, 3, 'dba,camis\n"tab\there",30000005\n'),
]


def expected_rows():
    """Plain-Python parse: first fetch per page, fields by header name."""
    first = {}
    for fetch_id, pull, page, body in sorted(PAGES):
        first.setdefault((pull, page), body)
    rows = []
    for (pull, page), body in first.items():
        reader = csv.reader(io.StringIO(body, newline=""), quoting=csv.QUOTE_NOTNULL)
        header = next(reader)
        for n, values in enumerate(reader, start=1):
            named = dict(zip(header, values))
            rows.append((pull, page, n, *[named.get(k) for k in SNAPSHOT_KEYS]))
    return sorted(rows, key=lambda r: (r[0], r[1], r[2]))


def _rows(df):
    cols = ["pull_date", "page_no", "record_no", *SNAPSHOT_KEYS]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda r: (r[0], r[1], r[2]))


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(PAGES, "fetch_id long, pull_date date, page_no int, body string")


def test_expected_rows_cover_awkward_values():
    rows = expected_rows()
    by_key = {(r[0], r[1], r[2]): r for r in rows}
    dba = SNAPSHOT_KEYS.index("dba") + 3
    boro = SNAPSHOT_KEYS.index("boro") + 3
    website = SNAPSHOT_KEYS.index("website") + 3
    assert by_key[(D1, 1, 1)][dba] == 'Joe, "the" cook'
    assert by_key[(D1, 1, 1)][boro] is None and by_key[(D1, 1, 1)][website] == ""
    assert by_key[(D1, 1, 2)][dba] == "two\nlines"
    assert all(r[3] not in ("39999999", "39999998") for r in rows)


def test_batch_parse_takes_first_fetch(spark, pages):
    got = field_columns(parse_pages(first_fetches(pages)), SNAPSHOT_KEYS)
    assert _rows(got) == expected_rows()


def test_naming_fields_stays_compiled(spark, pages, capsys):
    """The JVM interprets generated methods of 8,000 bytes and more, for every record."""
    field_columns(parse_pages(pages), SNAPSHOT_KEYS).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_fields_of_odd_headers(spark):
    # A page made up for the test: a name that comes twice, one that is missing, and an empty one.
    odd = spark.createDataFrame([(1, D1, 1, 'a,a,,""\n1,2,3,4\n,5,,\n')], "fetch_id long, pull_date date, page_no int, body string")
    records = parse_pages(odd)
    assert sorted(map(tuple, field_columns(records, ["", "b", "a"], keep=["record_no"]).collect())) == [(1, "4", None, "1"), (2, None, None, None)]
    assert sorted(map(tuple, field_columns(records, [], keep=["record_no"]).collect())) == [(1,), (2,)]


def test_ragged_record_fails(spark):
    bad = spark.createDataFrame([(1, D1, 1, "a,b\n1,2,3\n")], "fetch_id long, pull_date date, page_no int, body string")
    with pytest.raises(Exception, match="fields"):
        parse_pages(bad).collect()


def test_staging_schema_follows_header_order(spark, pages):
    one_layout = pages.where(F.col("fetch_id").isin(3))
    got = [(r.position, r.field_name) for r in staging_schema(one_layout).orderBy("position").collect()]
    assert got == [(1, "camis"), (2, "dba"), (3, "nta")]


def _land(spark, pages, folder, groups):
    """Write the pages as one file per group, in fetch_id order."""
    for ids in groups:
        pages.where(F.col("fetch_id").isin(ids)).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)


@pytest.mark.parametrize("groups", [[[1, 2, 3, 4, 5, 6]], [[1], [2], [3], [4], [5], [6]], [[1, 2], [3, 4, 5], [6]]])
def test_stream_equals_batch_for_any_split(spark, pages, groups):
    base = scratch_path(spark, f"pages-{uuid.uuid4().hex[:6]}")
    _land(spark, pages, f"{base}/landing", groups)
    q = page_stream.start_page_ingest(spark, f"{base}/landing", f"{base}/rows", f"{base}/cp", max_files_per_trigger=1)
    q.awaitTermination()
    assert _rows(page_stream.read_snapshot_sink(spark, f"{base}/rows")) == expected_rows()


def test_stream_restarts_lose_and_repeat_nothing(spark, pages):
    base = scratch_path(spark, "pages-restart")
    landing, sink, cp = f"{base}/landing", f"{base}/rows", f"{base}/cp"
    for i, ids in enumerate([[1], [2, 3], [4], [5, 6]]):
        _land(spark, pages, landing, [ids])
        q = page_stream.start_page_ingest(spark, landing, sink, cp, max_files_per_trigger=1, available_now=False)
        if i % 2:
            q.processAllAvailable()
        q.stop()
    page_stream.start_page_ingest(spark, landing, sink, cp, max_files_per_trigger=1).awaitTermination()
    assert _rows(page_stream.read_snapshot_sink(spark, sink)) == expected_rows()


def test_header_layout_changes_between_pulls(spark):
    from starload.analyses.reports import header_layout_changes

    # Three pulls made up for the test: a field dropped, then one added back
    # and another added; pages of one pull may repeat the header.
    pages = spark.createDataFrame(
        [
            (1, D1, 1, "a,b,c\n1,2,3\n"),
            (2, D1, 2, "a,b,c\n"),
            (3, D2, 1, "a,c\n1,3\n"),
            (4, dt.date(2024, 6, 24), 1, 'a,b,"c",d\n'),
        ],
        "fetch_id long, pull_date date, page_no int, body string",
    )
    got = sorted(tuple(r) for r in header_layout_changes(pages).collect())
    assert got == sorted([
        (D2, D1, "b", "removed"),
        (dt.date(2024, 6, 24), D2, "b", "added"),
        (dt.date(2024, 6, 24), D2, "d", "added"),
    ])


def test_page_layouts_within_pull(spark):
    from starload.analyses.reports import page_layouts_within_pull

    # Pages made up for the test: pull D1 has two pages with the usual header,
    # one that drops a field and adds another, one that only reorders, and a
    # refetch whose later odd header must not count; pull D2 ties two layouts.
    pages = spark.createDataFrame(
        [
            (1, D1, 1, "a,b,c\n1,2,3\n"),
            (2, D1, 2, "a,b,c\n"),
            (3, D1, 3, "a,c,d\n1,3,4\n"),
            (4, D1, 4, "c,b,a\n"),
            (5, D1, 1, "x,y\n"),
            (6, D2, 2, "p,q\n"),
            (7, D2, 1, "q\n"),
        ],
        "fetch_id long, pull_date date, page_no int, body string",
    )
    got = sorted(
        (r.pull_date, r.page_no, r.fetch_id, tuple(r.header), tuple(r.common_header), tuple(r.missing_fields), tuple(r.extra_fields))
        for r in page_layouts_within_pull(pages).collect()
    )
    assert got == [
        (D1, 3, 3, ("a", "c", "d"), ("a", "b", "c"), ("b",), ("d",)),
        (D1, 4, 4, ("c", "b", "a"), ("a", "b", "c"), (), ()),
        (D2, 2, 6, ("p", "q"), ("q",), (), ("p",)),
    ]
