"""The star kept current by a stream of pages, against all pages at once in plain Python."""

import csv
import datetime as dt
import io
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starload import jobs
from starload.plans.dataset import ADDRESS_PARTS, FACT_COLUMNS
from starload.session import scratch_path
from starload.sinks.versions import Warehouse
from starload.streaming import pages as page_stream
from starload.streaming.star import apply_pages, current_star, keep_current
from tests.conftest import data_dir

PLACE = ["cuisine_description", *ADDRESS_PARTS]


def expected(pages):
    first = {}
    for p in sorted(pages, key=lambda p: -p.fetch_id):
        first[p.pull_date, p.page_no] = p.body
    visits, names = defaultdict(list), defaultdict(list)
    for (pull, _), body in first.items():
        header, *records = csv.reader(io.StringIO(body, newline=""), quoting=csv.QUOTE_NOTNULL)
        for record in records:
            r = dict(zip(header, record))
            if r["camis"] and r["inspection_date"]:
                visits[r["camis"], r["inspection_date"]].append((pull, r))
                names[r["camis"]].append((r["record_date"] or "", r["inspection_date"], r["dba"]))
    latest = {}
    for (camis, day), found in visits.items():
        newest = max(pull for pull, _ in found)
        rows = [r for pull, r in found if pull == newest]
        if any(r["grade"] is not None for r in rows) and day > latest.get(camis, ("",))[0]:
            latest[camis] = day, rows
    out = set()
    for camis, (day, rows) in latest.items():
        top = max(n[:2] for n in names[camis])
        name = min((n[2] for n in names[camis] if n[:2] == top), key=lambda n: (n is None, n))
        for r in rows:
            if all(r[c] is not None for c in PLACE):
                place = [float(r[c]) if c in ("latitude", "longitude") else r[c] for c in PLACE]
                out.add((int(camis), name, *place, dt.date.fromisoformat(day[:10]), *(r[c] for c in FACT_COLUMNS[4:])))
    return Counter(out)


@pytest.fixture(scope="module")
def pages(spark):
    return spark.read.parquet(data_dir("sf0.001") + "/csv_pages.parquet")


def test_star_built_in_one_batch(spark, pages):
    got = jobs.keep_star_current(spark, data_dir("sf0.001"))
    assert Counter(tuple(r) for r in got.collect()) == expected(pages.collect())


def test_pages_landing_bit_by_bit_give_the_same_star_after_a_failure(spark, pages, tmp_path):
    wh, cuts = Warehouse(spark, scratch_path(spark, "bit-by-bit")), pages.approxQuantile("fetch_id", [0.0, 0.4, 0.7, 1.0], 0)
    calls = []

    def failing_once(warehouse, records, batch):
        apply_pages(warehouse, records, batch)
        calls.append(batch)
        if len(calls) == 2:
            raise RuntimeError("lost after publishing")  # Spark has to run this batch again

    for low, high in zip(cuts, cuts[1:]):
        part = pages.where((F.col("fetch_id") > low) | (F.col("fetch_id") == cuts[0])) if low == cuts[0] else pages.where(F.col("fetch_id") > low)
        part.where(F.col("fetch_id") <= high).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        for _ in range(2):
            query = keep_current(page_stream.read_pages_stream(spark, f"{tmp_path}/landing"), wh, f"{tmp_path}/checkpoint", failing_once)
            try:
                query.awaitTermination()
                break
            except Exception as error:
                assert "lost after publishing" in str(error)
    assert calls == [0, 1, 1, 2] and wh.current().number == 3
    assert Counter(tuple(r) for r in current_star(wh).collect()) == expected(pages.collect())
