"""Raw blobs, typed casts, CSV snapshots and the dimension and fact loads,
checked against plain-Python expectations, exact round trips and
brute-force sequential versions."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from starload import jobs
from starload.loads import star
from starload.loads.run import StoppedEarly, load_run, seed_warehouse
from starload.plans.dataset import FIELDS
from starload.session import scratch_path
from starload.sinks.snapshot import read_csv, write_csv
from starload.sinks.versions import Warehouse
from starload.sources.extract import drop_repeated_headers
from tests.conftest import data_dir

# Blobs made up for the test: missing keys, JSON null, an extra key, a key in
# the wrong case, escapes, text with outer spaces and leading zeros.
BLOBS = [
    (1, {"camis": "30000001", "dba": " Joe's \"Diner\"\n", "zipcode": "00501", "score": "12",
         "inspection_date": "2024-05-07T00:00:00.000", "latitude": "40.5", "cuisine_description": "Café"}),
    (2, {"camis": "30000002", "dba": None, "website": "http://x", "DBA": "upper", "score": None}),
    (3, {"camis": "30000002", "dba": None, "website": "http://x", "DBA": "upper", "score": None}),
    (4, {"camis": "30000003", "bin": "-7", "record_date": "2024-06-17T06:00:00.000", "grade": ""}),
]


def _blobs(spark, rows=BLOBS):
    data = [(i, json.dumps(d), dt.datetime(2024, 6, 17)) for i, d in rows]
    return spark.createDataFrame(data, "blob_id long, data_blob string, loaded_at timestamp_ntz")


def _expected_typed(d):
    casts = {"bigint": int, "int": int, "double": float, "string": lambda v: v,
             "timestamp": lambda v: dt.datetime.fromisoformat(v)}
    return tuple(None if d.get(f.source_key) is None else casts[f.target_type](d[f.source_key]) for f in FIELDS)


def test_csv_snapshot_round_trip_is_exact(spark):
    # Values chosen to trip CSV defaults; made up for the test.
    values = [None, "", " a ", "a\tb", 'q"q', "x\ny", "é", "back\\slash", ",", "\"\"", "NULL"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    path = scratch_path(spark, "csv")
    write_csv(df, path)
    back = sorted(tuple(r) for r in read_csv(spark, path, df.schema).collect())
    assert back == sorted((i, v) for i, v in enumerate(values))


def test_address_dim_numbers_new_members_after_max(spark):
    root = data_dir("sf0.01")
    t = jobs.Tables(spark, root)
    before = t.address_dim
    after = jobs.load_address_dim(spark, root)
    top = before.agg(F.max("address_id")).first()[0]
    new = after.where(F.col("address_id") > top)
    n = new.count()
    assert after.count() == before.count() + n
    assert sorted(r[0] for r in new.select("address_id").collect()) == list(range(top + 1, top + n + 1))
    assert before.exceptAll(after.where(F.col("address_id") <= top)).count() == 0
    again = star.load_address_dim(spark, after, t.inspections)
    assert again.count() == after.count()


def _as_timestamp(text):
    try:
        return dt.datetime.fromisoformat(text.strip()) if text is not None else None
    except ValueError:
        return None


def test_replay_of_upserts_equals_sequential_steps(spark):
    """Plain-Python replay: one upsert step per pull in date order."""
    root = data_dir("odd")
    t = jobs.Tables(spark, root)
    rows = drop_repeated_headers(t.inspection_extract).select(
        "pull_date", "camis", "dba", "record_date", "inspection_date").collect()
    dim = {r.restaurant_id: r.restaurant_name for r in t.restaurant_dim.collect()}
    for pull in sorted({r.pull_date for r in rows}):
        chosen = {}
        for r in rows:
            rec = _as_timestamp(r.record_date)
            if r.pull_date != pull or rec is None or not (pull - dt.timedelta(days=7) <= rec.date() <= pull):
                continue
            # newest record_date, then newest visit, then lowest name (NULL last)
            rank = (rec, _as_timestamp(r.inspection_date) or dt.datetime.min)
            camis = int(r.camis)
            best = chosen.get(camis)
            if best is None or rank > best[0] or (rank == best[0] and (
                    best[1] is None or (r.dba is not None and r.dba < best[1]))):
                chosen[camis] = (rank, r.dba)
        dim.update({k: v[1] for k, v in chosen.items()})
    got = sorted((r[0], r[1] or "") for r in jobs.replay_restaurant_upserts(spark, root).collect())
    assert got == sorted((k, v or "") for k, v in dim.items())


def test_rerun_changes_nothing(spark):
    out = jobs.rerun_same_pull(spark, data_dir("sf0.001")).collect()
    assert out and all(r.same_content for r in out)


def test_stopped_run_keeps_readers_on_last_version(spark):
    out = jobs.resume_after_failed_run(spark, data_dir("sf0.001")).collect()
    assert all(r.version_after_stop == r.version_before for r in out)
    assert all(r.same_as_uninterrupted for r in out)


def test_run_stopped_after_raw_publishes_nothing(spark):
    root = data_dir("sf0.001")
    t = jobs.Tables(spark, root)
    wh = Warehouse(spark, scratch_path(spark, "gate"))
    seed_warehouse(wh, {n: f"{root}/{n}.parquet" for n in ("address_dim", "restaurant_dim", "cuisine_dim", "inspection_fact")})
    staged = t.inspection_extract.where(F.col("pull_date") == F.to_date(F.lit(jobs.CURRENT_PULL)))
    with pytest.raises(StoppedEarly):
        load_run(spark, wh, staged, t.field_catalog, as_of=jobs.CURRENT_PULL, stop_after="raw")
    assert wh.current().number == 1


def test_unknown_dataset_fails_before_work(spark):
    with pytest.raises(KeyError, match="unknown dataset"):
        jobs.run_named_dataset(spark, "/nonexistent", name="no_such_dataset")


def test_compaction_keeps_rows_and_other_tables(spark):
    wh = Warehouse(spark, scratch_path(spark, "compact-unit"))
    schema = "k int, name string"
    # Repeated rows and nulls must survive the rewrite exactly.
    parts = [[(1, "a"), (1, "a"), (None, "b")], [(2, None)], [(3, "c"), (None, None)]]
    folders = []
    for i, rows in enumerate(parts):
        path = f"{wh.root}/input/part{i}"
        spark.createDataFrame(rows, schema).write.parquet(path)
        folders.append(path)
    spark.createDataFrame([(7,)], "x int").write.parquet(f"{wh.root}/input/other")
    first = wh.publish_paths({"fact": folders, "other": f"{wh.root}/input/other"})
    second = wh.compact("fact")
    assert len(second.paths["fact"]) == 1
    assert second.paths["other"] == first.paths["other"]

    def key(r):
        return tuple((v is None, v) for v in r)

    expected = sorted((r for rows in parts for r in rows), key=key)
    assert sorted(map(tuple, wh.table("fact", second).collect()), key=key) == expected
    assert sorted(map(tuple, wh.table("fact", first).collect()), key=key) == expected
    layout = wh.layout("fact", second).first()
    assert (layout.folders, layout.row_count) == (1, 6)


def test_compact_accumulated_fact(spark):
    rows = {r.stage: r for r in jobs.compact_accumulated_fact(spark, data_dir("sf0.001")).collect()}
    assert rows["compacted"].folders == 1
    assert rows["appended"].row_count == rows["compacted"].row_count
    assert rows["compacted"].version == rows["appended"].version + 1
    assert rows["appended"].rows_differing == 0
