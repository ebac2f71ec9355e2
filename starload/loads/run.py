"""One dataset load, end to end, published as a whole.

    staged text rows -> raw JSON blobs -> typed table -> three dimensions
    -> staged fact -> fact -> quality gate -> manifest

Every table of the run is written to a new folder and read back, so later
steps scan files instead of recomputing the plan, and a lost executor costs
one stage. The three dimensions are written before the fact is staged, so
the fact resolves the keys that this run published.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starload.loads import merges, star
from starload.operators.raw import flatten_blobs, pack_rows, raw_rows
from starload.operators.relational import null_safe_difference
from starload.plans.dataset import FACT_COLUMNS, SNAPSHOT_KEYS, STAR_SCHEMAS
from starload.plans.registry import DatasetEntry
from starload.quality.checks import gate_report
from starload.sinks.versions import Run, Version, Warehouse
from starload.session import scratch_path
from starload.sinks.snapshot import read_csv, write_csv
from starload.sources.extract import drop_repeated_headers
from starload.sources.pages import field_columns, first_fetches, page_fields, parse_pages

STAR_TABLES = ["address_dim", "restaurant_dim", "cuisine_dim", "inspection_fact"]
STEPS = ["raw", "typed", "dimensions", "fact", "checks"]


class StoppedEarly(RuntimeError):
    """The load was asked to stop after a step; nothing was published."""


@dataclass(frozen=True)
class LoadResult:
    version: Version
    report: DataFrame


def empty_star(spark: SparkSession) -> dict[str, DataFrame]:
    """Empty tables of the declared star schemas, for a first load."""
    return {name: spark.createDataFrame([], schema) for name, schema in STAR_SCHEMAS.items()}


def seed_warehouse(warehouse: Warehouse, table_paths: Mapping[str, str]) -> Version:
    """Publish already-written tables (for example the star of earlier runs)
    as the warehouse's first version; nothing is copied."""
    current = warehouse.current()
    if current is not None:
        return current
    return warehouse.publish_paths(dict(table_paths))


# Columns that say where a staged row came from; all others are source fields.
RECORD_KEYS = ("pull_date", "page_no", "record_no")


def _previous_star(spark: SparkSession, run: Run) -> dict[str, DataFrame]:
    empty = empty_star(spark)
    if run.base is None:
        return empty
    return {n: (run.previous(n) if n in run.base.paths else empty[n]) for n in STAR_TABLES}


def load_raw(run: Run, staged_text: DataFrame, as_of: str, table: str = "inspection_blobs") -> DataFrame:
    """Keep every data row as a JSON object of whatever fields it came with, also
    unknown ones. Returns the raw table."""
    keys = [c for c in staged_text.columns if c not in RECORD_KEYS]
    rows = drop_repeated_headers(staged_text, keys)
    return run.write(table, raw_rows(pack_rows(rows, keys), as_of))


def load_dimensions(spark: SparkSession, run: Run, previous: Mapping[str, DataFrame], typed: DataFrame, as_of: str) -> dict[str, DataFrame]:
    """The next version of the three dimensions. None needs another, so they are
    written at the same time; of addresses and cuisines, only new ones are written."""
    loads = {
        "address_dim": lambda old: run.append("address_dim", star.new_addresses(spark, old, typed)),
        "cuisine_dim": lambda old: run.append("cuisine_dim", star.new_cuisines(spark, old, typed)),
        "restaurant_dim": lambda old: run.write("restaurant_dim", star.upsert_restaurant_dim(old, typed, as_of)),
    }
    with ThreadPoolExecutor(len(loads)) as pool:
        written = {name: pool.submit(load, previous[name]) for name, load in loads.items()}
    return {name: done.result() for name, done in written.items()}


def load_run(
    spark: SparkSession,
    warehouse: Warehouse,
    staged_text: DataFrame,
    catalog: DataFrame,
    as_of: str,
    fact_mode: str = "append",
    stop_after: str | None = None,
) -> LoadResult:
    """Load one pull's staged text rows and publish the next version.

    ``staged_text`` has one text column per source field (named by source
    key) and may carry repeated page headers, which are dropped. ``as_of`` is
    the run date that selects recently refreshed establishments.
    ``fact_mode`` is 'append' (keep earlier facts, add unseen rows) or
    'replace' (publish only this run's latest rows). ``stop_after`` ends the
    run after the named step without publishing, leaving readers on the
    previous version.
    """
    if fact_mode not in ("append", "replace"):
        raise ValueError(f"fact_mode must be 'append' or 'replace', not {fact_mode!r}")
    if stop_after is not None and stop_after not in STEPS:
        raise ValueError(f"stop_after must be one of {STEPS}")
    run = warehouse.new_run()
    previous = _previous_star(spark, run)

    def checkpoint(step: str) -> None:
        if stop_after == step:
            raise StoppedEarly(f"stopped after {step}; version {run.base.number if run.base else 0} stays published")

    raw = load_raw(run, staged_text, as_of)
    checkpoint("raw")
    typed = run.write("inspections", flatten_blobs(raw))
    checkpoint("typed")

    dims = load_dimensions(spark, run, previous, typed, as_of)
    checkpoint("dimensions")

    staged_fact = star.stage_fact(typed, dims["restaurant_dim"], dims["address_dim"], dims["cuisine_dim"])
    if fact_mode == "append":
        # Only the unseen rows are written; earlier fact files are kept as they are.
        if merges.MONTH in previous["inspection_fact"].columns:
            merges.append_visits(run, staged_fact)
        else:
            fresh = null_safe_difference(staged_fact, previous["inspection_fact"], FACT_COLUMNS)
            run.append("inspection_fact", fresh.select(*FACT_COLUMNS))
    else:
        run.write("inspection_fact", staged_fact)
    checkpoint("fact")

    # Both counts were taken while the tables were written.
    counts = spark.createDataFrame([(run.rows["inspection_blobs"], run.rows["inspections"])], "source_rows bigint, loaded_rows bigint")
    report = gate_report(counts, typed, raw, catalog, dims)
    checkpoint("checks")
    version = run.publish(report)
    return LoadResult(version, warehouse.spark.read.parquet(*version.paths["quality_report"]))


def load_dataset(spark: SparkSession, warehouse: Warehouse, entry: DatasetEntry, pages: DataFrame, pull: str) -> Version:
    """Load one pull of a dataset that is declared by its fields alone: fetched
    pages, dated CSV snapshot, raw JSON objects, typed table. Both tables are
    replaced together; all others stay as they are."""
    staged = through_snapshot(spark, pages)
    run = warehouse.new_run()
    raw = load_raw(run, staged, pull, entry.raw_table)
    run.write(entry.typed_table, flatten_blobs(raw, entry.fields))
    return run.publish()


def rebuild_star(spark: SparkSession, warehouse: Warehouse, blobs: DataFrame, as_of: str) -> Version:
    """Publish the typed table, all dimensions and the fact from raw rows alone,
    as a first load does; nothing published earlier is read."""
    run = warehouse.new_run()
    typed = run.write("inspections", flatten_blobs(blobs))
    dims = load_dimensions(spark, run, empty_star(spark), typed, as_of)
    run.write("inspection_fact", star.stage_fact(typed, dims["restaurant_dim"], dims["address_dim"], dims["cuisine_dim"]))
    return run.publish()


def pages_to_staged_text(pages: DataFrame, names=SNAPSHOT_KEYS) -> DataFrame:
    """Parsed records of the first fetch of every page, as named text columns."""
    return field_columns(parse_pages(first_fetches(pages)), names)


def write_pull_snapshots(pages: DataFrame, path: str, names=SNAPSHOT_KEYS) -> DataFrame:
    """Write one dated CSV snapshot folder per pull (``pull_date=YYYY-MM-DD``)
    and return the parsed records that were written."""
    records = pages_to_staged_text(pages, names)
    write_csv(records, path, partition_by=["pull_date"])
    return records


def snapshot_schema(names) -> T.StructType:
    fields = [("page_no", T.IntegerType()), ("record_no", T.IntegerType()), *[(n, T.StringType()) for n in names], ("pull_date", T.DateType())]
    return T.StructType([T.StructField(*f) for f in fields])


def through_snapshot(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Staged text rows of fetched pages, written as dated CSV snapshots and read back."""
    path, names = scratch_path(spark, "snapshots"), page_fields(pages)
    write_pull_snapshots(pages, path, names)
    return read_csv(spark, path, snapshot_schema(names))
