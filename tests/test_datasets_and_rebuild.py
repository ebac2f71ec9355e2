"""Datasets declared by their fields, rebuilt stars, merged visits and landed pages."""

import datetime as dt

from pyspark.sql import functions as F

from starload import jobs
from starload.loads import star
from starload.plans import registry
from starload.plans.dataset import FACT_SCHEMA, Field
from tests.conftest import data_dir
from tests.duck import compare, duck_connection

PULL = dt.date(2024, 6, 17)


def _write_pages(spark, folder, name, *pages):
    """Pages of (pull date, body), made up for the test."""
    rows = [(i, day, i, body) for i, (day, body) in enumerate(pages, 1)]
    spark.createDataFrame(rows, "fetch_id long, pull_date date, page_no int, body string").write.parquet(f"{folder}/{name}.parquet")


def test_a_declared_dataset_loads_like_any_other(spark, tmp_path):
    registry.declare("permits", [Field("No", "permit_no", "bigint"), Field("owner", "owner", "string"), Field("fee", "fee", "double"), Field("at", "at", "timestamp")])
    body = 'No,owner,fee,at,extra\n1," a, ""b""\nc ",2.5,2024-01-02 03:04:05.000006,x\n1,"",,,\n'
    _write_pages(spark, tmp_path, "permits_pages", (PULL, body), (PULL, "fee,No\n-1e3,2\n"), (dt.date(2024, 6, 10), "No\n9\n"))
    for name in ("address_dim", "restaurant_dim", "cuisine_dim", "inspection_fact"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").limit(3).write.parquet(f"{tmp_path}/{name}.parquet")
    counts = {r.table_name: r.row_count for r in jobs.run_named_dataset(spark, str(tmp_path), "permits", "2024-06-17").collect()}
    assert counts == {"permits": 3, "permits_raw": 3, "address_dim": 3, "restaurant_dim": 3, "cuisine_dim": 3, "inspection_fact": 3}
    wh = jobs.Warehouse(spark, jobs.scratch_path(spark, "permits"))
    pages = jobs.read_table(spark, str(tmp_path), "permits_pages").where(F.col("pull_date") == PULL)
    typed = wh.table("permits", jobs.load_dataset(spark, wh, registry.resolve("permits"), pages, "2024-06-17"))
    assert {tuple(r) for r in typed.collect()} == {(1, ' a, "b"\nc ', 2.5, dt.datetime(2024, 1, 2, 3, 4, 5, 6)), (1, "", None, None), (2, None, -1000.0, None)}


def test_star_rebuilt_from_raw_matches_sql(spark):
    root = data_dir("sf0.01")
    ok, message = compare(jobs.rebuild_star_from_raw(spark, root), duck_connection(root), star.rebuilt_star_sql(jobs.AS_OF))
    assert ok, message


def test_landed_pages_tell_null_from_absent(spark, tmp_path):
    early = dt.date(2024, 6, 3)
    _write_pages(spark, tmp_path, "csv_pages", (PULL, 'a,b\n1,\n2,""\n'), (PULL, "b,New\nx,y\n"), (early, "a\n"))
    spark.createDataFrame([("a",), ("b",), ("gone",)], "source_key string").write.parquet(f"{tmp_path}/field_catalog.parquet")
    got = {tuple(r) for r in jobs.land_pages_in_raw(spark, str(tmp_path)).collect()}
    assert got == {
        (PULL, "a", True, 3, 2, 2), (PULL, "b", True, 3, 3, 2), (PULL, "New", False, 3, 1, 1), (PULL, "gone", True, 3, 0, 0),
        (early, "a", True, 0, 0, 0), (early, "b", True, 0, 0, 0), (early, "gone", True, 0, 0, 0),
    }
