"""Session settings and shared storage locations.

Jobs that write intermediate tables (snapshots, new dimension versions, stream
sinks) put them under the cluster's shared checkpoint folder, which the session
names in ``spark.checkpoint.dir``. Only a single-process session without that
setting gets a temporary folder on its own machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a production session should carry. AQE re-plans joins and shuffle
# sizes at run time and splits skewed partitions (one establishment holds about
# a tenth of all inspection rows); ANSI mode makes a bad cast fail the job, the
# behaviour the typed load promises.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        # A single-process session (tests, a laptop) has no cluster folder;
        # it gets a private one, as the setting is unset.
        root = tempfile.mkdtemp(prefix="starload-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that materialize tables need a "
            "shared folder visible to every executor"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/starload/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, spark: SparkSession, name: str, compact: bool = False) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts lineage so a lost executor re-reads the written files instead of
    recomputing the whole plan, and fixes non-deterministic values (range
    bounds, numbering) once for every later reader.

    ``compact`` is for large steps: the files are written with zstd, and the
    shuffles behind them are removed at once. Otherwise those stay on disk until
    the driver happens to collect its garbage, so that those of all steps add up.
    """
    path = scratch_path(spark, name)
    if not compact:
        df.write.parquet(path)
        return spark.read.parquet(path)
    before = spark.conf.get(_REMOVE_SHUFFLES, None)
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        if before is None:
            spark.conf.unset(_REMOVE_SHUFFLES)
        else:
            spark.conf.set(_REMOVE_SHUFFLES, before)
    return spark.read.parquet(path)
