"""Steps that must not hold or move whole tables, whatever their size."""

from starload.analyses.reports import CHANGE_FIELDS, pull_to_pull_changes
from starload.quality.checks import multiset_difference_count
from starload.session import scratch_path
from starload.sinks.snapshot import read_csv, write_csv
from starload.sinks.versions import Warehouse
from starload.sources.pages import page_headers


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_csv_files_hold_a_bounded_number_of_records(spark, monkeypatch):
    monkeypatch.setattr("starload.sinks.snapshot.RECORDS_PER_FILE", 10)
    rows = spark.range(35).selectExpr("CAST(id AS STRING) AS name").coalesce(1)
    path = scratch_path(spark, "bounded-csv")
    write_csv(rows, path)
    back = read_csv(spark, path, rows.schema)
    assert len(back.inputFiles()) == 4
    assert sorted(back.collect()) == sorted(rows.collect())


def test_tables_are_compared_by_one_shuffle_of_digests(spark):
    kind = "a string, b string, x double"
    first = spark.createDataFrame([("p", None, 0.0), (None, "p", 1.0), ("", "p", 1.0), ("1", "23", None), ("r", "r", 2.0), ("r", "r", 2.0)], kind)
    same = spark.createDataFrame([("r", "r", 2.0), (None, "p", 1.0), ("p", None, -0.0), ("r", "r", 2.0), ("1", "23", None), ("", "p", 1.0)], kind)
    other = spark.createDataFrame([(None, "p", 0.0), (None, "p", 1.0), ("", "p", 1.0), ("12", "3", None), ("r", "r", 2.0)], kind)
    assert multiset_difference_count(first, same).first()[0] == 0
    assert multiset_difference_count(first, other).first()[0] == 5
    assert plan(multiset_difference_count(first, other)).count("Exchange hashpartitioning") == 1


def test_written_tables_are_compressed_well(spark):
    run = Warehouse(spark, scratch_path(spark, "compressed")).new_run()
    files = run.write("numbers", spark.range(10)).inputFiles()
    assert files and all(file.endswith(".zstd.parquet") for file in files)


def test_pulls_are_not_folded_before_the_shuffle(spark):
    pulls = [spark.createDataFrame([[v] * len(CHANGE_FIELDS) for v in vs], ", ".join(f"{c} string" for c in CHANGE_FIELDS)) for vs in ("aab", "bcc")]
    changes = pull_to_pull_changes(*pulls)
    assert sorted((r.change, r.camis) for r in changes.collect()) == [("added", "c"), ("removed", "a")]
    assert "HashAggregate" not in plan(pull_to_pull_changes(*pulls)).partition("Exchange hashpartitioning")[2].partition("Initial Plan")[0]


def test_headers_are_read_without_the_records(spark):
    bodies = ['a,b\n1,2\n', 'a,b\r\n1,2\r\n', '"a\nx","b ""q"""\n1,2\n', "", "a,b"]
    pages = spark.createDataFrame([(i, None, 1, b) for i, b in enumerate(bodies)], "fetch_id long, pull_date date, page_no int, body string")
    headers = page_headers(pages)
    assert [r.header for r in headers.orderBy("fetch_id").collect()] == [["a", "b"], ["a", "b"], ["a\nx", 'b "q"'], [], ["a", "b"]]
    assert "substring_index" in plan(headers)
