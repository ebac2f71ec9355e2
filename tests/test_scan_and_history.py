"""Page scans, citation traces, merged changes, member ids and periods over several pulls."""

import csv
import datetime as dt
import io

import pytest
from pyspark.errors import PythonException

from starload import jobs
from starload.analyses.visits import ESTABLISHMENT, establishment_history
from starload.loads import star
from starload.operators.repairs import merge_repeated_members
from starload.plans.dataset import ADDRESS_PARTS
from starload.sources.scan import scan_pages
from tests.conftest import data_dir

PAGES = "fetch_id long, pull_date date, page_no int, body string"
DAY = dt.date(2024, 1, 1)


def test_scan_reads_every_row_of_first_fetches(spark):
    pages = [
        (2, DAY, 1, "a,b\nlate,x\n"),
        (1, DAY, 1, 'a,b\n" x ","one, ""two""\nthree"\n,""\n'),
        (3, DAY, 2, "other\n"),
    ]
    got = scan_pages(spark.createDataFrame(pages, PAGES).repartition(3))
    assert sorted(tuple(r) for r in got.drop("pull_date").collect()) == [
        (1, 0, ["a", "b"]), (1, 1, [" x ", 'one, "two"\nthree']), (1, 2, [None, ""]), (2, 0, ["other"]),
    ]


def test_scan_with_another_reader_fails_as_a_whole(spark):
    def lines(body):
        if "broken" in body:
            raise ValueError("unreadable page")
        return [line.split("|") for line in body.split("\n")]

    pages = spark.createDataFrame([(1, DAY, 1, "a|b\n1|2"), (2, DAY, 2, "broken")], PAGES)
    good = scan_pages(pages.where("page_no = 1"), lines)
    assert sorted(r.fields for r in good.collect()) == [["1", "2"], ["a", "b"]]
    with pytest.raises(PythonException, match="unreadable page"):
        scan_pages(pages, lines).collect()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_citations_trace_to_their_records(spark, folder):
    t = jobs.Tables(spark, data_dir(folder))
    first = {}
    for r in t.csv_pages.collect():
        first[(r.pull_date, r.page_no)] = min(first.get((r.pull_date, r.page_no), r), r, key=lambda x: x.fetch_id)
    delivered = {}
    for page in first.values():
        for n, row in enumerate(csv.DictReader(io.StringIO(page.body, newline=""), quoting=csv.QUOTE_NOTNULL), start=1):
            key = (row["camis"], (row["inspection_date"] or "")[:10], row["violation_code"])
            delivered.setdefault(key, []).append((page.pull_date, page.page_no, page.fetch_id, n))
    want = []
    for c in t.inspection_fact.select("restaurant_id", "inspection_date", "violation_code").distinct().collect():
        want += [(*c, *place) for place in delivered.get((str(c[0]), str(c[1]), c[2]), [(None,) * 4])]
    got = [tuple(r) for r in jobs.trace_citations_to_pages(spark, data_dir(folder)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_new_members_are_numbered_load_by_load(spark):
    dim = spark.createDataFrame([(7, "old"), (3, None)], "cuisine_id long, cuisine_desc string")
    later = DAY + dt.timedelta(7)
    rows = [(later, "c"), (later, "a"), (DAY, "b"), (DAY, None), (later, "b"), (DAY, "old")]
    got = star.new_members_by_pull(spark, dim, "cuisine_id", ["cuisine_desc"], spark.createDataFrame(rows, "pull_date date, cuisine_desc string"))
    found = {r.cuisine_desc: (r.cuisine_id, r.version, r.first_pull) for r in got.collect()}
    assert found.pop("b") == (8, 1, DAY)
    assert found.pop(None) == (3, 0, None) and found.pop("old") == (7, 0, None)
    assert {k: v[1:] for k, v in found.items()} == {"a": (2, later), "c": (2, later)}
    assert {v[0] for v in found.values()} == {9, 10}


def test_history_closes_a_missing_establishment(spark):
    pulls = [DAY + dt.timedelta(7 * i) for i in range(4)]
    row = lambda pull, camis, dba: (pull, camis, "2024-01-01", dba, *[None] * 5)
    rows = [row(pulls[0], "1", "A"), row(pulls[1], "1", "A"), row(pulls[3], "1", "A"), *[row(p, "2", "B") for p in pulls], row(pulls[0], "camis", "dba")]
    schema = "pull_date date, camis string, inspection_date string, " + ", ".join(f"{c} string" for c in ESTABLISHMENT)
    got = establishment_history(spark.createDataFrame(rows, schema)).select("camis", "valid_from", "valid_to", "is_current")
    assert sorted(tuple(r) for r in got.collect()) == [
        ("1", pulls[0], pulls[2], False), ("1", pulls[3], None, True), ("2", pulls[0], None, True),
    ]


def test_merged_addresses_need_no_second_repair(spark):
    t = jobs.Tables(spark, data_dir("sf0.01"))
    kept, merged = merge_repeated_members(t.address_dim, "address_id", ADDRESS_PARTS)
    assert merged.count() == t.address_dim.count() - kept.count() > 0
    again, nothing = merge_repeated_members(kept, "address_id", ADDRESS_PARTS)
    assert nothing.isEmpty() and again.exceptAll(kept).isEmpty()
