"""Keep the star current while fetched pages land, without full reloads.

Each micro-batch of new pages updates the three dimensions and the fact of the
establishments in it, and publishes all tables together. Two working tables hold what
later batches may need: ``visits`` has the rows of every visit as the newest pull gave
them, ``names`` each establishment's newest name. Both, and the fact, are partitioned by
buckets of establishments, and a batch reads and rewrites only the buckets it touches.

The version that publishes a batch also names it. If Spark runs a batch again after a
failure, it is found published and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starload.loads import star
from starload.loads.run import empty_star
from starload.operators.raw import typed_from_text
from starload.plans.dataset import FACT_COLUMNS
from starload.session import materialize
from starload.sinks.versions import Run, Warehouse
from starload.streaming.pages import snapshot_rows_stream

BUCKET, BUCKETS = "id_bucket", 64
# What orders the names of an establishment, newest first.
NAME_ORDER = ["record_date", "inspection_date"]


def _published(run: Run, name: str, empty: DataFrame) -> DataFrame:
    return run.previous(name) if run.base and name in run.base.paths else empty


def _in_buckets(rows: DataFrame, buckets: Sequence[int]) -> DataFrame:
    return rows.where(F.col(BUCKET).isin(list(buckets)))


def apply_pages(warehouse: Warehouse, records: DataFrame, batch: int) -> None:
    """Bring the star up to date with the records of new pages, as one version.

    ``records`` has the text fields of each record and its ``pull_date``. Those
    without establishment or visit time don't count.
    """
    spark, run = warehouse.spark, warehouse.new_run()
    # Read the batch even if it is published: the stream's state of taken pages is saved by reading it.
    records = materialize(records, spark, "landed-records")
    done = spark.createDataFrame([(batch,)], "batch bigint")
    if _published(run, "batches", done.limit(0)).where(F.col("batch") >= batch).take(1):
        return
    typed = typed_from_text(records, keep=["pull_date"]).where("camis IS NOT NULL AND inspection_date IS NOT NULL")
    new = typed.withColumn(BUCKET, F.pmod("camis", F.lit(BUCKETS)).cast("int"))
    buckets = [r[0] for r in new.select(BUCKET).distinct().collect()]  # at most BUCKETS
    if buckets:
        # A visit has the rows of the newest pull that delivers it.
        rows = _in_buckets(_published(run, "visits", new.limit(0)), buckets).unionByName(new)
        newest = rows.groupBy("camis", "inspection_date").agg(F.max("pull_date").alias("pull_date"))
        current = rows.join(newest, ["camis", "inspection_date", "pull_date"], "left_semi").select(*new.columns)
        visits = _in_buckets(run.write_partitions("visits", current, BUCKET, replaced=buckets), buckets)

        held = new.select("camis", "dba", *NAME_ORDER, BUCKET)
        names = _in_buckets(_published(run, "names", held.limit(0)), buckets).unionByName(held)
        # Per time the lowest name by code point, NULL last; then the newest time.
        per_time = names.groupBy("camis", BUCKET, *NAME_ORDER).agg(F.min("dba").alias("dba"))
        latest = per_time.groupBy("camis", BUCKET).agg(F.max_by(F.struct("dba", *NAME_ORDER), F.struct(*NAME_ORDER)).alias("n"))
        kept = run.write_partitions("names", latest.select("camis", "n.*", BUCKET), BUCKET, replaced=buckets)

        empty = empty_star(spark)
        dims = {
            "address_dim": run.append("address_dim", star.new_addresses(spark, _published(run, "address_dim", empty["address_dim"]), new)),
            "cuisine_dim": run.append("cuisine_dim", star.new_cuisines(spark, _published(run, "cuisine_dim", empty["cuisine_dim"]), new)),
            "restaurant_dim": run.write("restaurant_dim", kept.select(F.col("camis").alias("restaurant_id"), F.col("dba").alias("restaurant_name"))),
        }
        staged = star.stage_fact(visits, dims["restaurant_dim"], dims["address_dim"], dims["cuisine_dim"])
        fact = staged.withColumn(BUCKET, F.pmod("restaurant_id", F.lit(BUCKETS)).cast("int"))
        run.write_partitions("inspection_fact", fact.select(*FACT_COLUMNS, BUCKET), BUCKET, replaced=buckets)
    run.write("batches", done)
    run.publish()


def keep_current(pages: DataFrame, warehouse: Warehouse, checkpoint: str, apply: Callable[[Warehouse, DataFrame, int], None] = apply_pages) -> StreamingQuery:
    """Start a stream of fetched pages (``fetch_id, pull_date, page_no, body``) into the
    star of ``warehouse``. It handles what has landed and stops; started again from its
    checkpoint, it goes on with the pages that landed since. One stream per warehouse."""

    def step(records: DataFrame, batch: int) -> None:
        apply(warehouse, records, batch)

    writer = snapshot_rows_stream(pages).writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def current_star(warehouse: Warehouse) -> DataFrame:
    """The published fact with the values of its dimensions."""
    dims = {name: warehouse.table(name) for name in ("address_dim", "restaurant_dim", "cuisine_dim")}
    return star.fact_values(warehouse.table("inspection_fact"), dims)
