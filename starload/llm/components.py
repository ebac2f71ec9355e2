"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.session import materialize


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to over any path.

    ``links`` has the columns ``a`` and ``b``. Every step takes the smallest label
    around each node and then that label's own label, so that long chains close
    up in few steps. Each step is written and read back.
    """
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct()
    both = materialize(both, spark, "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component")), spark, "labels")
    while True:
        around = both.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("lowest"))
        stepped = labels.join(around, "node").select("node", "component", F.least("component", "lowest").alias("lowest"))
        onward = labels.select(F.col("node").alias("lowest"), F.col("component").alias("beyond"))
        new = materialize(
            stepped.join(onward, "lowest").select("node", F.least("lowest", "beyond").alias("component"), (F.least("lowest", "beyond") != F.col("component")).alias("changed")),
            spark, "labels",
        )
        labels = new.select("node", "component")
        if new.where("changed").isEmpty():
            return labels
