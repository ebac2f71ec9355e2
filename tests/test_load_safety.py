"""What a load must not lose, and what must not be published."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starload import jobs
from starload.loads.run import load_run, seed_warehouse
from starload.quality.outcomes import count_outcomes, lost_rows, row_outcomes
from starload.session import materialize, scratch_path
from starload.sinks.versions import GateFailed, Warehouse
from starload.sources.pages import field_columns, first_fetches, page_fields, parse_pages
from tests.conftest import data_dir

PULL = dt.date(2024, 6, 17)
STAR = ("address_dim", "restaurant_dim", "cuisine_dim", "inspection_fact")


def _pages(spark, *bodies):
    return spark.createDataFrame([(i, PULL, i, b) for i, b in enumerate(bodies, 1)], "fetch_id long, pull_date date, page_no int, body string")


def _warehouse(spark, root):
    wh = Warehouse(spark, scratch_path(spark, "safety"))
    seed_warehouse(wh, {n: f"{root}/{n}.parquet" for n in STAR})
    return wh


def test_page_with_only_a_header_gives_no_row(spark):
    alone = _pages(spark, "camis,extra\n")
    assert parse_pages(alone).count() == 0
    assert page_fields(alone) == ["camis", "extra"]
    two = _pages(spark, "camis,extra\n", "camis,dba\n1,x\n").coalesce(1)
    assert [tuple(r) for r in field_columns(parse_pages(two), ["camis", "dba", "extra"], keep=["page_no"]).collect()] == [(2, "1", "x", None)]


def test_unknown_field_reaches_the_raw_blobs_and_a_missing_one_is_reported(spark):
    root = data_dir("sf0.001")
    staged = jobs.staged_text_for_pull(spark, root, jobs.CURRENT_PULL)
    assert "nta" not in staged.columns
    wh = _warehouse(spark, root)
    result = load_run(spark, wh, staged.withColumn("brand_new", F.lit("kept")), jobs.Tables(spark, root).field_catalog, as_of=jobs.CURRENT_PULL)
    raw = wh.table("inspection_blobs")
    assert raw.columns == ["blob_id", "loaded_at", "data_blob"]
    assert raw.where(F.get_json_object("data_blob", "$.brand_new") != "kept").count() == 0 < raw.count()
    assert {r.check_name: r.violations for r in result.report.collect()}["missing_fields"] == 1


def test_half_written_manifest_does_not_block_the_next_run(spark):
    wh = _warehouse(spark, data_dir("sf0.001"))
    folder = wh.root.removeprefix("file:")
    os.makedirs(f"{folder}/manifests/version=2/attempt=died/_temporary/0")
    assert wh.current().number == 1
    run = wh.new_run()
    run.write("cuisine_dim", wh.table("cuisine_dim").limit(1))
    assert run.publish().number == 2 and wh.table("cuisine_dim").count() == 1


def test_failed_check_stops_publication(spark):
    wh = _warehouse(spark, data_dir("sf0.001"))
    run = wh.new_run()
    run.write("cuisine_dim", wh.table("cuisine_dim").limit(1))
    report = spark.createDataFrame([("row_count", 3, True), ("duplicate_groups", 9, False)], "check_name string, violations long, blocking boolean")
    with pytest.raises(GateFailed, match="row_count=3"):
        run.publish(report)
    assert wh.current().number == 1


def test_rows_are_counted_while_written(spark, tmp_path):
    run = Warehouse(spark, str(tmp_path)).new_run()
    run.write("some", spark.range(7))
    run.write("none", spark.range(7).where("id < 0"))
    run.write("empty", spark.createDataFrame([], "id long"))
    assert run.rows == {"some": 7, "none": 0, "empty": 0}


def test_page_bodies_are_not_shuffled(spark):
    pages = spark.read.parquet(data_dir("sf0.001") + "/csv_pages.parquet")
    first = first_fetches(pages)
    plan = first._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if ("Exchange" in line or "Sort" in line or "Aggregate" in line) and "body" in line]
    assert "BroadcastHashJoin" in plan and not moved
    lowest = pages.groupBy("pull_date", "page_no").agg(F.min("fetch_id").alias("fetch_id"))
    assert sorted(r.fetch_id for r in first.collect()) == sorted(r.fetch_id for r in lowest.collect())


def test_rows_lost_at_a_lookup_are_set_aside_whole(spark):
    root = data_dir("odd")
    t = jobs.Tables(spark, root)
    typed = t.inspections
    labelled = row_outcomes(typed, t.restaurant_dim, t.address_dim, t.cuisine_dim.orderBy("cuisine_id").limit(3))
    lost = lost_rows(labelled)
    counted = count_outcomes(labelled).where("outcome LIKE 'unknown%'").agg({"row_count": "sum"}).first()[0]
    assert lost.columns == [*typed.columns, "outcome"] and lost.count() == counted > 0
    assert lost.drop("outcome").exceptAll(typed).isEmpty() and labelled.count() == typed.count()


def test_lookups_run_once_and_lost_rows_stay_whole(spark, tmp_path, monkeypatch):
    # Rows made up for the test: repeated rows, NULL address parts and cuisines, a visit with
    # two addresses, a later visit without a grade, and an establishment never graded.
    rows = [
        (1, 5, "A", "Q", "7", 1.0, "Thai", "x"), (1, 5, "A", "Q", "7", 1.0, "Thai", "x"), (1, 5, None, "Q", "8", 1.0, "Thai", "y"),
        (1, 4, "B", "Q", "7", 1.0, "Thai", "x"), (1, 6, None, "Q", "7", 1.0, "Thai", None),
        (2, 5, "A", None, "7", 1.0, "Thai", "x"), (2, 5, "A", None, "7", 1.0, "Thai", "x"), (2, 5, None, "Q", "7", -0.0, "Thai", ""),
        (3, 5, "A", "Q", "7", 1.0, None, "x"), (3, 5, "A", "Q", "7", 1.0, "Greek", None),
        (4, 5, None, "Q", "7", 1.0, "Thai", "x"), (5, 5, "A", "Q", "7", 1.0, "Thai", "x"), (None, 5, "A", "Q", "7", 1.0, "Thai", "x"),
    ]
    typed = spark.createDataFrame(rows, "camis long, day int, grade string, boro string, building string, latitude double, cuisine string, note string")
    typed = typed.select("*", F.date_add(F.lit("2024-06-01").cast("date"), F.col("day")).cast("timestamp_ntz").alias("inspection_date"), *[F.lit(v).alias(k) for k, v in {"street": "S", "zipcode": "0", "longitude": 2.0}.items()])
    typed.write.parquet(f"{tmp_path}/inspections.parquet")
    spark.sql("SELECT explode(array(1L, 2L, 3L, 4L)) AS restaurant_id").write.parquet(f"{tmp_path}/restaurant_dim.parquet")
    address = "'Q' AS boro, '7' AS building, 'S' AS street, '0' AS zipcode, {} AS latitude, 2.0D AS longitude"
    spark.sql(" UNION ALL ".join(f"SELECT {i}L AS address_id, {address.format(x)}" for i, x in enumerate(["1.0D", "1.0D", "0.0D"]))).write.parquet(f"{tmp_path}/address_dim.parquet")
    spark.sql("SELECT 1L AS cuisine_id, 'Thai' AS cuisine_desc UNION ALL SELECT 2L, NULL").write.parquet(f"{tmp_path}/cuisine_dim.parquet")

    written = {}

    def kept(df, session, name, **how):
        written[name] = materialize(df, session, name, **how)
        return written[name]

    monkeypatch.setattr(jobs, "materialize", kept)
    counts = jobs.load_row_outcomes(spark, str(tmp_path))
    assert "Join" not in counts._jdf.queryExecution().executedPlan().toString()

    t = jobs.Tables(spark, str(tmp_path))
    direct = row_outcomes(t.inspections, t.restaurant_dim, t.address_dim, t.cuisine_dim)
    lost, expected = written["lost_rows"], lost_rows(direct)
    assert lost.columns == expected.columns
    assert sorted(map(repr, lost.collect())) == sorted(map(repr, expected.collect()))
    assert sorted(map(repr, counts.collect())) == sorted(map(repr, count_outcomes(direct).collect()))
    assert {(r.camis, r.outcome): r.row_count for r in counts.collect()} == {
        (1, "loaded"): 2, (1, "unknown_address"): 1, (1, "other_visit"): 2, (2, "unknown_address"): 2, (2, "loaded"): 1,
        (3, "unknown_cuisine"): 2, (4, "never_graded"): 1, (5, "unknown_restaurant"): 1, (None, "never_graded"): 1,
    }
