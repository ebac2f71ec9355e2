"""All-or-nothing publication of a run's tables.

Tables are never overwritten in place (overwriting a path that the same plan
reads deletes its input). Each run writes its tables to new folders, runs
its checks, and only then writes a manifest naming one folder per table.
Readers resolve the newest manifest, so they see either the previous run or
the whole new one, never a part. A run that stops before its manifest leaves
the published version untouched; the next run starts over and writes fresh
folders. One writer per warehouse is assumed.

Layout under the warehouse root::

    tables/<name>/v<version>-<run>/     Parquet files written by one run
    reports/v<version>-<run>/           the run's quality report
    manifests/version=<n>/attempt=<id>/ one JSON file: table_name, path, run_id

The manifest is a single file that appears by a rename. A run that dies while
writing it leaves an attempt without a file, which readers do not see, and the
next run publishes the same version number from a folder of its own.

A table that a run does not change keeps its previous paths in the new
manifest, so publishing never copies unchanged data. A table may span
several folders: a run that only adds rows (the accumulated fact) writes the
new rows to one new folder and publishes the previous folders plus that one,
instead of rewriting the whole table. A table may also be kept in partitions, so
that a merge rewrites only those it touches: Spark writes them as
``tables/<name>/partitions/<column>=<value>/load=v<version>-<run>/``, and a version
names the folders of all its partitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starload.quality.checks import gate_failures


# Manifest rows; ``version`` comes from the ``version=<n>`` folder name.
MANIFEST_SCHEMA = "table_name string, path string, run_id string, version int, attempt string"

# Raw JSON rows repeat their field names; this codec makes them about half as large as the default does.
COMPRESSION = "zstd"


class GateFailed(RuntimeError):
    """A blocking quality check found violations; nothing was published."""


@dataclass(frozen=True)
class Version:
    number: int
    paths: dict[str, tuple[str, ...]] = field(default_factory=dict)


class Warehouse:
    """Versioned tables under one root folder, published by manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- reading ------------------------------------------------------------

    def current(self) -> Version | None:
        """The newest published version, or None before the first publish."""
        try:
            manifests = self.spark.read.schema(MANIFEST_SCHEMA).json(f"{self.root}/manifests")
        except AnalysisException:
            return None
        newest = manifests.agg(F.max("version")).first()[0]
        if newest is None:
            return None
        rows = manifests.where(F.col("version") == newest).select("table_name", "path").collect()
        paths: dict[str, list[str]] = {}
        for r in rows:
            paths.setdefault(r["table_name"], []).append(r["path"])
        return Version(int(newest), {name: tuple(sorted(p)) for name, p in paths.items()})

    def table(self, name: str, version: Version | None = None) -> DataFrame:
        v = version or self.current()
        if v is None or name not in v.paths:
            raise KeyError(f"table {name} is not published in {self.root}")
        return self._read(v.paths[name])

    def _read(self, paths: Sequence[str]) -> DataFrame:
        """Rows of some folders; those of partitions also have the partition's column."""
        if "/partitions/" not in paths[0]:
            return self.spark.read.parquet(*paths)
        root = paths[0].partition("/partitions/")[0] + "/partitions"
        return self.spark.read.option("basePath", root).parquet(*paths).drop("load")

    def summary(self, version: Version | None = None) -> DataFrame:
        """One row per table of a version: version, table_name, row_count.

        Counts come from Parquet footers, so this reads no data pages.
        """
        v = version or self.current()
        if v is None:
            raise KeyError(f"nothing is published in {self.root}")
        parts = [
            self.spark.read.parquet(*paths).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(v.number).alias("version"), F.lit(name).alias("table_name"), "row_count"
            )
            for name, paths in sorted(v.paths.items())
        ]
        return reduce(DataFrame.unionByName, parts)

    def layout(self, name: str, version: Version | None = None) -> DataFrame:
        """One row for a table of a version: version, table_name, folders,
        files and row_count. The row count comes from Parquet footers."""
        v = version or self.current()
        if v is None or name not in v.paths:
            raise KeyError(f"table {name} is not published in {self.root}")
        df = self.spark.read.parquet(*v.paths[name])
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(v.number).alias("version"),
            F.lit(name).alias("table_name"),
            F.lit(len(v.paths[name])).alias("folders"),
            F.lit(len(df.inputFiles())).alias("files"),
            "row_count",
        )

    # -- writing ------------------------------------------------------------

    def compact(self, name: str, max_records_per_file: int = 0) -> Version:
        """Rewrite a table that spans many folders of small files into one
        folder of large files and publish that as the next version.

        The rows are copied exactly: no shuffle, no sort, no dedup. The file
        source already packs small input files into read partitions of up to
        ``spark.sql.files.maxPartitionBytes`` each, so each written file holds
        about that much input; ``max_records_per_file`` (0 = no bound) caps
        rows per file as well. Other tables keep their folders, and readers of
        the previous version are unaffected until the manifest is written.
        """
        run = self.new_run()
        path = run._new_folder(name)
        (
            run.previous(name)
            .write.mode("errorifexists")
            .option("maxRecordsPerFile", max_records_per_file)
            .parquet(path)
        )
        run.written[name] = (path,)
        return run.publish()


    def new_run(self) -> "Run":
        return Run(self, self.current())

    def publish_paths(self, paths: Mapping[str, str | Sequence[str]], run_id: str | None = None) -> Version:
        """Publish existing table folders as the next version, without copying.

        A table maps to one path or to several whose files together hold it.
        """
        base = self.current()
        number = (base.number if base else 0) + 1
        run_id = run_id or uuid.uuid4().hex[:12]
        merged = dict(base.paths) if base else {}
        merged.update({name: (p,) if isinstance(p, str) else tuple(p) for name, p in paths.items()})
        rows = [(name, path, run_id) for name, ps in sorted(merged.items()) for path in ps]
        manifest = self.spark.createDataFrame(rows, "table_name string, path string, run_id string")
        manifest.coalesce(1).write.mode("errorifexists").json(f"{self.root}/manifests/version={number}/attempt={uuid.uuid4().hex[:12]}")
        return Version(number, merged)


class Run:
    """One load: writes table versions, then publishes them together."""

    def __init__(self, warehouse: Warehouse, base: Version | None):
        self.warehouse = warehouse
        self.base = base
        self.number = (base.number if base else 0) + 1
        self.run_id = uuid.uuid4().hex[:12]
        self.written: dict[str, tuple[str, ...]] = {}
        self.rows: dict[str, int] = {}

    def previous(self, name: str) -> DataFrame:
        return self.warehouse.table(name, self.base)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write one table of this run and return it read back (lineage cut). Its rows
        are counted as they are written."""
        path, seen = self._new_folder(name), Observation()
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").option("compression", COMPRESSION).parquet(path)
        self.written[name] = (path,)
        self.rows[name] = seen.get.get("rows", 0)
        return self.warehouse.spark.read.parquet(path)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Add ``rows`` to the table as published in the base version: only the
        new rows are written, and the table's next version is the previous
        folders plus the new one (none when no row was added). Returns the
        whole table."""
        earlier = tuple(self.base.paths.get(name, ())) if self.base else ()
        path = self._new_folder(name)
        rows.write.mode("errorifexists").parquet(path)
        added = self.warehouse.spark.read.parquet(path)
        self.written[name] = earlier + ((path,) if added.take(1) or not earlier else ())
        return self.warehouse.spark.read.parquet(*self.written[name])

    def write_partitions(self, name: str, rows: DataFrame, column: str, replaced: Sequence[object] | None = None) -> DataFrame:
        """Write ``rows`` into one folder for each value of ``column``. They take the
        place of the partitions ``replaced`` (None: of the whole table); all other
        partitions keep their files. Returns the whole table."""
        root, load = f"{self.warehouse.root}/tables/{name}/partitions", f"v{self.number}-{self.run_id}"
        spread = rows.hint("rebalance", column).withColumn("load", F.lit(load))
        spread.write.mode("append").partitionBy(column, "load").parquet(root)
        try:
            files = self.warehouse.spark.read.parquet(f"{root}/*/load={load}").inputFiles()
        except AnalysisException:  # no row was written
            files = []
        new = {f"{root}/{file.split('/')[-3]}/load={load}" for file in files}
        gone = {f"{column}={value}" for value in replaced or ()}
        earlier = self.base.paths.get(name, ()) if self.base and replaced is not None else ()
        self.written[name] = tuple(sorted(new.union(path for path in earlier if path.split("/")[-2] not in gone)))
        return self.warehouse._read(self.written[name])

    def _new_folder(self, name: str) -> str:
        return f"{self.warehouse.root}/tables/{name}/v{self.number}-{self.run_id}"

    def publish(self, report: DataFrame | None = None) -> Version:
        """Keep the report, stop on a failed blocking check, else publish all."""
        if report is not None:
            path = f"{self.warehouse.root}/reports/v{self.number}-{self.run_id}"
            report.coalesce(1).write.mode("errorifexists").parquet(path)
            kept = self.warehouse.spark.read.parquet(path)
            failed = gate_failures(kept).collect()
            if failed:
                names = ", ".join(f"{r['check_name']}={r['violations']}" for r in failed)
                raise GateFailed(f"blocking checks failed, nothing published: {names}")
            self.written["quality_report"] = (path,)
        return self.warehouse.publish_paths(self.written, self.run_id)
