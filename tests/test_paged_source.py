"""The paged source, over page files that stand for an API's answers."""

import pytest

from starload.loads.run import pages_to_staged_text
from starload.sources.paged import FORMAT, PageAddress, fetch_pull, register_paged_source
from tests.conftest import data_dir


def put(folder, page, *names):
    (folder / f"{page}.csv").write_text("\n".join(["id,name", *(f'{page},"{n}"' for n in names)]) + "\n")


@pytest.fixture
def source(tmp_path):
    for page in range(1, 8):
        put(tmp_path, page, "a", "b, c")
    return tmp_path, f"file://{tmp_path}/{{page}}.csv"


def test_pages_are_read_in_ranges(spark, source):
    pages = fetch_pull(spark, source[1], "2024-06-17", pages_per_task=3)
    assert pages.rdd.getNumPartitions() == 3
    assert sorted(r.page_no for r in pages.collect()) == list(range(1, 8))
    rows = pages_to_staged_text(pages, ["id", "name"]).collect()
    assert sorted((r.id, r.name) for r in rows) == sorted((str(p), n) for p in range(1, 8) for n in ("a", "b, c"))


def test_a_page_that_fails_fails_the_read(spark, source):
    (source[0] / "5.csv").unlink()
    with pytest.raises(Exception, match="5.csv"):
        fetch_pull(spark, source[1], "2024-06-17", pages=7).collect()


def test_the_last_page_is_found(tmp_path):
    address = PageAddress({"url": f"file://{tmp_path}/{{page}}.csv"})
    for page in range(1, 30):
        assert address.last_page() == page - 1 == address.last_page(max(0, page - 3))
        put(tmp_path, page, "a")
    put(tmp_path, 30)  # a header without records ends the pull
    assert address.last_page() == 29
    with pytest.raises(ValueError, match="page_rows"):
        PageAddress({"url": "https://a.example/?from={offset}"})


def test_a_pull_equals_the_pages_it_came_from(spark, tmp_path):
    table = spark.read.parquet(data_dir("sf0.001") + "/csv_pages.parquet").where("pull_date = '2024-06-17'")
    bodies = {r.page_no: r.body for r in table.orderBy("fetch_id", ascending=False).collect()}
    for page, body in bodies.items():
        (tmp_path / f"{page}.csv").write_text(body, newline="")
    assert {r.page_no: r.body for r in fetch_pull(spark, f"file://{tmp_path}/{{page}}.csv", "2024-06-17").collect()} == bodies


def test_a_stream_takes_each_page_once_also_after_a_restart(spark, source, tmp_path_factory):
    folder, url = source
    register_paged_source(spark)
    out = tmp_path_factory.mktemp("stream")

    def run():
        pages = spark.readStream.format(FORMAT).options(url=url, page_rows=2, pages_per_task=2).load()
        query = pages.writeStream.format("parquet").option("checkpointLocation", f"{out}/state").start(f"{out}/pages")
        query.processAllAvailable()
        query.stop()
        return sorted(r.page_no for r in spark.read.parquet(f"{out}/pages").collect())

    assert run() == list(range(1, 8))
    put(folder, 8, "a", "b")
    put(folder, 9, "a")  # not full yet
    for page in range(1, 8):
        (folder / f"{page}.csv").write_text("id,name\nfetched,again\nfetched,again\n")
    assert run() == list(range(1, 9))
    assert spark.read.parquet(f"{out}/pages").where("body like '%again%'").count() == 0
    put(folder, 9, "a", "b")
    assert run() == list(range(1, 10))
