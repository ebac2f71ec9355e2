"""Queries with no SQL statement, checked against exact answers, round trips
and plain-Python versions over the regular and odd tables."""

import json
import math

import pytest
from pyspark.sql import functions as F

from starload import jobs
from starload.loads import star
from starload.plans.dataset import SNAPSHOT_KEYS
from starload.sources.extract import drop_repeated_headers
from starload.sources.pages import field_columns, first_fetches, parse_pages
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_error(spark, folder):
    root = data_dir(folder)
    est = {r.zipcode: r.restaurants_est for r in jobs.approx_restaurants_per_zipcode(spark, root).collect()}
    exact = {r.zipcode: r.n for r in jobs.Tables(spark, root).inspections.groupBy("zipcode")
             .agg(F.countDistinct("camis").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for z, n in exact.items():
        assert abs(est[z] - n) <= 0.1 * n, (z, est[z], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_score_quantiles_within_rank_error(spark, folder):
    root = data_dir(folder)
    scores = {}
    for r in jobs.Tables(spark, root).inspections.where(F.col("score").isNotNull()).select("boro", "score").collect():
        scores.setdefault(r.boro, []).append(r.score)
    for r in jobs.score_quantiles_by_boro(spark, root).collect():
        values = sorted(scores[r.boro])
        assert r.scored_rows == len(values)
        for q, got in ((0.5, r.median_score), (0.9, r.p90_score)):
            # the answer's rank lies within n/accuracy (+1) of the wanted rank
            lo = values[max(0, math.ceil(q * len(values)) - 2)]
            hi = values[min(len(values) - 1, math.ceil(q * len(values)))]
            assert lo <= got <= hi, (r.boro, q, got, lo, hi)


@pytest.mark.parametrize("folder", FOLDERS)
def test_csv_round_trip_changes_no_value(spark, folder):
    root = data_dir(folder)
    back = jobs.csv_round_trip(spark, root)
    rows = drop_repeated_headers(jobs.Tables(spark, root).inspection_extract)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_snapshot_equals_first_fetch_parse(spark, folder):
    root = data_dir(folder)
    snap = jobs.pull_pages_to_snapshot(spark, root)
    direct = field_columns(parse_pages(first_fetches(jobs.Tables(spark, root).csv_pages)), SNAPSHOT_KEYS)
    direct = direct.select(*snap.columns)
    assert snap.exceptAll(direct).count() == 0 and direct.exceptAll(snap).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_field_access_matches_python(spark, folder):
    root = data_dir(folder)
    keys = ["camis", "dba", "cuisine_description", "nta", "website"]
    want = []
    for r in jobs.Tables(spark, root).inspection_blobs.collect():
        d = json.loads(r.data_blob)
        want.append((r.blob_id, *[None if d.get(k) is None else str(d[k]) for k in keys]))
    assert _bag(jobs.json_field_access(spark, root)) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_preview_is_a_hundred_real_rows(spark, folder):
    root = data_dir(folder)
    preview = jobs.preview_rows(spark, root)
    assert preview.count() == min(100, jobs.Tables(spark, root).inspections.count())
    assert preview.exceptAll(jobs.Tables(spark, root).inspections).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_staging_schema_matches_python_headers(spark, folder):
    import csv
    import io

    root = data_dir(folder)
    headers = {}
    for r in jobs.Tables(spark, root).csv_pages.collect():
        header = next(csv.reader(io.StringIO(r.body, newline="")), [])
        headers.setdefault(r.pull_date, set()).add(tuple(header))
    got = {}
    for r in jobs.staging_schema_from_header(spark, root).orderBy("pull_date", "position").collect():
        got.setdefault(r.pull_date, []).append(r.field_name)
    assert {p: {tuple(f)} for p, f in got.items()} == headers
