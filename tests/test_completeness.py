"""Pulls that arrived whole or were cut off."""

import datetime as dt

from starload import jobs
from starload.quality.completeness import page_sizes, pull_completeness, ranges_to_fetch
from tests.conftest import data_dir


def test_cut_off_pulls_are_told_from_whole_ones(spark):
    # Made-up pulls: the records of each page by number. A full page has three.
    pulls = {
        1: {1: 3, 2: 3, 3: 1}, 2: {1: 3, 2: 0}, 3: {1: 3, 2: 3}, 4: {1: 3, 4: 2}, 5: {1: 1, 2: 3, 3: 2, 4: 2, 5: 0}, 6: {3: 3},
    }
    rows = [(day * 100 + page, dt.date(2024, 6, day), page, "a,b\n" + 'x,"1\n2"\n' * n) for day, pages in pulls.items() for page, n in pages.items()]
    rows.append((999, dt.date(2024, 6, 1), 3, "a,b\n" + "x,y\n" * 9))  # fetched again, doesn't count
    sizes = page_sizes(spark.createDataFrame(rows, "fetch_id long, pull_date date, page_no int, body string"))
    got = {r.pull_date.day: tuple(r)[1:] for r in pull_completeness(sizes).collect()}
    assert got == {
        1: (3, 7, 0, 0, True, True), 2: (2, 3, 0, 0, True, True), 3: (2, 6, 0, 0, False, False),
        4: (2, 5, 2, 0, True, False), 5: (5, 8, 0, 3, True, False), 6: (1, 3, 2, 0, False, False),
    }
    ranges = {(r.pull_date.day, r.first_page, r.last_page) for r in ranges_to_fetch(sizes).collect()}
    assert ranges == {(3, 3, None), (4, 2, 3), (5, 1, 1), (5, 3, 4), (6, 1, 2), (6, 4, None)}


def test_report_covers_every_pull(spark):
    report = jobs.pull_completeness(spark, data_dir("sf0.001"))
    pages = jobs.read_table(spark, data_dir("sf0.001"), "csv_pages").select("pull_date", "page_no").distinct()
    assert {(r.pull_date, r.pages) for r in report.collect()} == {(r.pull_date, r["count"]) for r in pages.groupBy("pull_date").count().collect()}
