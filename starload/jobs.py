"""Runnable jobs: each takes a Spark session and the folder holding a
dataset's tables (``<root>/<table>.parquet``) and returns a DataFrame.

Jobs that write (snapshots, table versions, stream sinks) write under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), each run in a
fresh folder. Run dates and names are keyword parameters; their defaults are
the dates of the example inspections data (pulls of 2024-06-10 and
2024-06-17).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.analyses import reports, visits
from starload.functions.json import read_text_fields
from starload.loads import merges, star
from starload.loads.run import (
    STAR_TABLES,
    StoppedEarly,
    load_dataset,
    load_run,
    rebuild_star,
    seed_warehouse,
    snapshot_schema,
    through_snapshot,
    write_pull_snapshots,
)
from starload.loads.landing import field_account, page_blobs
from starload.operators.raw import flatten_blobs, pack_rows, raw_rows, typed_from_text
from starload.operators.relational import null_safe_difference, recent_rows
from starload.operators.repairs import merge_repeated_members, repoint
from starload.plans import registry
from starload.plans.dataset import ADDRESS_PARTS, EXTRACT_META, FACT_COLUMNS, SNAPSHOT_KEYS, SOURCE_KEYS, TABLES
from starload.quality import checks, completeness, outcomes
from starload.session import materialize, scratch_path
from starload.sinks.snapshot import read_csv, write_csv
from starload.sinks.versions import GateFailed, Warehouse
from starload.sources import inference
from starload.streaming import blobs as blob_stream
from starload.streaming import pages as page_stream
from starload.streaming import star as star_stream
from starload.sources.extract import drop_repeated_headers, pull_rows, staged_pull
from starload.sources.pages import first_fetches, page_headers, parse_pages, staging_schema
from starload.sources.scan import scan_pages, trace_citations
from starload.sources.tables import read_table, table_path

CURRENT_PULL = "2024-06-17"
PREVIOUS_PULL = "2024-06-10"
AS_OF = CURRENT_PULL
EXAMPLE_NAME = "BURGER BARN"


class Tables:
    """Lazy access to the tables of one dataset folder by attribute."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def dims(self) -> dict[str, DataFrame]:
        return {"address_dim": self.address_dim, "restaurant_dim": self.restaurant_dim, "cuisine_dim": self.cuisine_dim}


def _warehouse(spark: SparkSession, root: str, name: str) -> Warehouse:
    """A fresh warehouse whose first version is the star published in ``root``."""
    wh = Warehouse(spark, scratch_path(spark, name))
    seed_warehouse(wh, {t: table_path(root, t) for t in STAR_TABLES})
    return wh


def _write_version(spark: SparkSession, root: str, name: str, table: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as the next version of ``table`` and return the published rows."""
    wh = _warehouse(spark, root, name)
    run = wh.new_run()
    run.write(table, df)
    version = run.publish()
    return wh.table(table, version)


# --- Analyses of the published star ---------------------------------------

def grades_by_zipcode(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.grades_by_zipcode(t.address_dim, t.inspection_fact)


def restaurant_violations(spark: SparkSession, root: str, name: str = EXAMPLE_NAME) -> DataFrame:
    t = Tables(spark, root)
    return reports.restaurant_violations(t.inspection_fact, t.restaurant_dim, name)


def cuisine_distribution(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.cuisine_distribution(t.inspection_fact, t.cuisine_dim)


def top_violators(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.top_violators(t.inspection_fact, t.restaurant_dim)


def top_violators_by_establishment(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.top_violators_by_establishment(t.inspection_fact, t.restaurant_dim)


def worst_zipcodes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.worst_zipcodes(t.inspection_fact, t.address_dim)


def current_grade_per_restaurant(spark: SparkSession, root: str) -> DataFrame:
    return reports.current_grade_per_restaurant(Tables(spark, root).inspection_fact)


def superseded_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    return reports.superseded_fact_rows(Tables(spark, root).inspection_fact)


def addresses_without_facts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.addresses_without_facts(t.address_dim, t.inspection_fact)


def repeated_address_members(spark: SparkSession, root: str) -> DataFrame:
    return reports.repeated_address_members(Tables(spark, root).address_dim)


# --- Analyses of the typed table ------------------------------------------

def grade_improvements(spark: SparkSession, root: str) -> DataFrame:
    return reports.grade_improvements(Tables(spark, root).inspections)


def grade_transitions(spark: SparkSession, root: str) -> DataFrame:
    return reports.grade_transitions(Tables(spark, root).inspections)


def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    return reports.date_dimension(Tables(spark, root).inspections)


def count_by_boro_grade(spark: SparkSession, root: str) -> DataFrame:
    return reports.count_by_boro_grade(Tables(spark, root).inspections)


def graded_rows_per_restaurant(spark: SparkSession, root: str) -> DataFrame:
    return reports.graded_rows_per_restaurant(Tables(spark, root).inspections)


def latest_visit_per_restaurant(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_visit_per_restaurant(Tables(spark, root).inspections)


def conflicting_names(spark: SparkSession, root: str) -> DataFrame:
    return reports.conflicting_names(Tables(spark, root).inspections)


def distinct_addresses(spark: SparkSession, root: str) -> DataFrame:
    return reports.distinct_addresses(Tables(spark, root).inspections)


def resolve_address_ids(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.resolve_address_ids(t.inspections, t.address_dim)


def unmatched_addresses_strict(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.unmatched_addresses_strict(t.inspections, t.address_dim)


def approx_restaurants_per_zipcode(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_restaurants_per_zipcode(Tables(spark, root).inspections)


def score_quantiles_by_boro(spark: SparkSession, root: str) -> DataFrame:
    return reports.score_quantiles_by_boro(Tables(spark, root).inspections)


def inspection_visits(spark: SparkSession, root: str) -> DataFrame:
    return visits.inspection_visits(Tables(spark, root).inspections)


def recurring_violations(spark: SparkSession, root: str) -> DataFrame:
    return visits.recurring_violations(Tables(spark, root).inspections)


def illogical_values(spark: SparkSession, root: str) -> DataFrame:
    return visits.illogical_values(Tables(spark, root).inspections)


def closure_periods(spark: SparkSession, root: str) -> DataFrame:
    return visits.closure_periods(Tables(spark, root).inspections)


def results_cube(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.results_cube(t.inspection_fact, t.address_dim, t.cuisine_dim)


def load_row_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Count each establishment's typed rows by outcome; the rows lost at a lookup
    are written to the quarantine table ``lost_rows``."""
    t = Tables(spark, root)
    labelled = outcomes.row_outcomes(t.inspections, t.restaurant_dim, t.address_dim, t.cuisine_dim)
    # Whole rows stay out of the lookups: the columns that decide an outcome go through
    # them once, for the counts and for the lost rows.
    labels = materialize(labelled.select(*outcomes.DECIDING_COLUMNS, "outcome"), spark, "row_outcomes", compact=True)
    lost = materialize(outcomes.lost_rows(labels).distinct(), spark, "lost_labels", compact=True)
    materialize(outcomes.whole_rows(t.inspections, lost), spark, "lost_rows")
    return outcomes.count_outcomes(labels)


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    return reports.preview_rows(Tables(spark, root).inspections)


def latest_graded_rows(spark: SparkSession, root: str) -> DataFrame:
    return star.latest_graded_rows(Tables(spark, root).inspections)


def recent_records(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return recent_rows(Tables(spark, root).inspections, "record_date", as_of, 7)


# --- Staged extract and fetched pages -------------------------------------

def drop_repeated_headers_job(spark: SparkSession, root: str) -> DataFrame:
    return drop_repeated_headers(Tables(spark, root).inspection_extract)


def restaurant_name_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.restaurant_name_history(Tables(spark, root).inspection_extract)


def establishment_history(spark: SparkSession, root: str) -> DataFrame:
    return visits.establishment_history(Tables(spark, root).inspection_extract)


def pull_to_pull_changes(spark: SparkSession, root: str, earlier: str = PREVIOUS_PULL, later: str = CURRENT_PULL) -> DataFrame:
    e = Tables(spark, root).inspection_extract
    return reports.pull_to_pull_changes(staged_pull(e, earlier), staged_pull(e, later))


def late_arriving_rows(spark: SparkSession, root: str, earlier: str = PREVIOUS_PULL, later: str = CURRENT_PULL) -> DataFrame:
    e = Tables(spark, root).inspection_extract
    return reports.late_arriving_rows(staged_pull(e, earlier), staged_pull(e, later), earlier)


def text_hazard_scan(spark: SparkSession, root: str) -> DataFrame:
    return checks.text_hazard_scan(drop_repeated_headers(Tables(spark, root).inspection_extract))


def page_refetch_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.page_refetch_report(Tables(spark, root).csv_pages)


def staging_schema_from_header(spark: SparkSession, root: str) -> DataFrame:
    return staging_schema(Tables(spark, root).csv_pages)


def paged_source_scan(spark: SparkSession, root: str) -> DataFrame:
    return scan_pages(Tables(spark, root).csv_pages)


def trace_citations_to_pages(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return trace_citations(t.inspection_fact, t.csv_pages)


def infer_column_types(spark: SparkSession, root: str) -> DataFrame:
    pages = Tables(spark, root).csv_pages
    # Fields that only pages without records name have no values, but belong in the draft.
    named = page_headers(pages).select(F.explode("header").alias("field_name"), F.lit(None).cast("string").alias("value")).distinct()
    return inference.infer_types(inference.record_values(parse_pages(pages)).unionAll(named))


def csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    rows = drop_repeated_headers(Tables(spark, root).inspection_extract)
    path = scratch_path(spark, "csv-round-trip")
    write_csv(rows, path)
    return read_csv(spark, path, rows.schema)




def pull_pages_to_snapshot(spark: SparkSession, root: str) -> DataFrame:
    path = scratch_path(spark, "snapshots")
    write_pull_snapshots(Tables(spark, root).csv_pages, path)
    back = read_csv(spark, path, snapshot_schema(SNAPSHOT_KEYS))
    return back.select("pull_date", "page_no", "record_no", *SNAPSHOT_KEYS)


# --- Raw and typed layers --------------------------------------------------

def json_field_access(spark: SparkSession, root: str, keys=("camis", "dba", "cuisine_description", "nta", "website")) -> DataFrame:
    blobs = Tables(spark, root).inspection_blobs
    parsed = blobs.select("blob_id", read_text_fields(F.col("data_blob"), list(keys)).alias("_r"))
    return parsed.select("blob_id", *[F.col("_r").getField(k).alias(k) for k in keys])


def pack_extract_to_raw(spark: SparkSession, root: str, pull: str = CURRENT_PULL) -> DataFrame:
    rows = staged_pull(Tables(spark, root).inspection_extract, pull)
    raw = _write_version(spark, root, "pack", "inspection_blobs", raw_rows(pack_rows(rows, SOURCE_KEYS), pull))
    return raw.select("data_blob")


def flatten_raw_to_typed(spark: SparkSession, root: str) -> DataFrame:
    typed = flatten_blobs(Tables(spark, root).inspection_blobs)
    return _write_version(spark, root, "flatten", "inspections", typed)


def extract_to_typed_rows(spark: SparkSession, root: str, pull: str = CURRENT_PULL) -> DataFrame:
    rows = staged_pull(Tables(spark, root).inspection_extract, pull)
    wh = _warehouse(spark, root, "extract-to-typed")
    run = wh.new_run()
    raw = run.write("inspection_blobs", raw_rows(pack_rows(rows.select(*SOURCE_KEYS), SOURCE_KEYS), pull))
    run.write("inspections", flatten_blobs(raw))
    return wh.table("inspections", run.publish())


def pages_to_typed_rows(spark: SparkSession, root: str, pull: str = CURRENT_PULL) -> DataFrame:
    pages = pull_rows(Tables(spark, root).csv_pages, pull)
    records = parse_pages(first_fetches(pages))
    blobs = records.select(F.to_json(F.map_from_arrays("header", "values")).alias("data_blob"))
    wh = _warehouse(spark, root, "pages-to-typed")
    run = wh.new_run()
    raw = run.write("inspection_blobs", raw_rows(blobs, pull))
    run.write("inspections", flatten_blobs(raw))
    return wh.table("inspections", run.publish())


def land_pages_in_raw(spark: SparkSession, root: str) -> DataFrame:
    """Land every pull's pages as JSON objects and account for each field, so a
    field that the source dropped or added shows before anything is typed."""
    t = Tables(spark, root)
    wh = _warehouse(spark, root, "land-pages")
    run = wh.new_run()
    raw = run.write("inspection_blobs", page_blobs(t.csv_pages))
    run.publish()
    return field_account(raw, t.csv_pages, t.field_catalog)


def pull_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Tell for every pull whether it arrived whole. Only whole pulls are loaded into the
    raw layer; the page ranges to fetch again are published beside it."""
    pages = Tables(spark, root).csv_pages
    wh = Warehouse(spark, scratch_path(spark, "complete-pulls"))
    run = wh.new_run()
    sizes = run.write("page_sizes", completeness.page_sizes(pages))
    report = run.write("pull_completeness", completeness.pull_completeness(sizes))
    run.write("pages_to_fetch", completeness.ranges_to_fetch(sizes))
    run.write("inspection_blobs", page_blobs(pages.join(F.broadcast(report.where("is_complete")), "pull_date", "left_semi")))
    run.publish()
    return report


def rebuild_star_from_raw(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Rebuild the star from the raw layer, as after losing the published tables,
    and return the fact with its dimension values."""
    wh = Warehouse(spark, scratch_path(spark, "rebuild"))
    version = rebuild_star(spark, wh, Tables(spark, root).inspection_blobs, as_of)
    dims = {name: wh.table(name, version) for name in ("address_dim", "restaurant_dim", "cuisine_dim")}
    return star.fact_values(wh.table("inspection_fact", version), dims)


# --- Dimension and fact loads ---------------------------------------------

def load_address_dim(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _write_version(spark, root, "address-dim", "address_dim", star.load_address_dim(spark, t.address_dim, t.inspections))


def load_cuisine_dim(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _write_version(spark, root, "cuisine-dim", "cuisine_dim", star.load_cuisine_dim(spark, t.cuisine_dim, t.inspections))


def upsert_restaurant_dim(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    nxt = star.upsert_restaurant_dim(t.restaurant_dim, t.inspections, as_of)
    return _write_version(spark, root, "restaurant-dim", "restaurant_dim", nxt)


def merge_skip_unchanged(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Classify incoming names and merge the inserted and updated ones into the
    published dimension, of which only the buckets with such a name are rewritten."""
    t = Tables(spark, root)
    wh = _warehouse(spark, root, "merge")
    changes = materialize(star.restaurant_changes(wh.table("restaurant_dim"), t.inspections, as_of), spark, "name-changes")
    merges.merge_names(wh, changes)
    return changes


def _staged(t: Tables, null_safe: bool = False) -> DataFrame:
    return star.stage_fact(t.inspections, t.restaurant_dim, t.address_dim, t.cuisine_dim, null_safe=null_safe)


def stage_latest_fact(spark: SparkSession, root: str) -> DataFrame:
    return _staged(Tables(spark, root))


def stage_latest_fact_null_safe(spark: SparkSession, root: str) -> DataFrame:
    return _staged(Tables(spark, root), null_safe=True)


def fact_rows_to_append(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return null_safe_difference(_staged(t), t.inspection_fact, FACT_COLUMNS)


def append_unseen_facts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _write_version(spark, root, "append-fact", "inspection_fact", star.append_facts(t.inspection_fact, _staged(t)))


def replace_latest_fact(spark: SparkSession, root: str) -> DataFrame:
    return _write_version(spark, root, "replace-fact", "inspection_fact", _staged(Tables(spark, root)))


def merge_updated_visits(spark: SparkSession, root: str) -> DataFrame:
    """Replace the published rows of visits that the source has corrected, and return
    the fact as published. Only months with a corrected visit are rewritten."""
    t = Tables(spark, root)
    staged = materialize(_staged(t), spark, "staged-fact")
    wh = _warehouse(spark, root, "merge-visits")
    return wh.table("inspection_fact", merges.merge_visits(wh, staged)).select(*FACT_COLUMNS)


def retract_withdrawn_citations(spark: SparkSession, root: str) -> DataFrame:
    """Take citations that the source's latest pull no longer has out of the published
    fact, and return the fact as published."""
    extract = Tables(spark, root).inspection_extract
    latest = extract.agg(F.max("pull_date")).first()[0]
    wh = _warehouse(spark, root, "retract-citations")
    version, _ = merges.retract_citations(wh, drop_repeated_headers(extract.where(F.col("pull_date") == F.lit(latest))))
    return wh.table("inspection_fact", version).select(*FACT_COLUMNS)


def replay_restaurant_upserts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    rows = drop_repeated_headers(t.inspection_extract)
    return star.replay_restaurant_upserts(t.restaurant_dim, rows)


def merge_repeated_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Keep one id per address, point the fact at it, and publish both together."""
    t = Tables(spark, root)
    kept, merged = merge_repeated_members(t.address_dim, "address_id", ADDRESS_PARTS)
    wh = _warehouse(spark, root, "merge-addresses")
    run = wh.new_run()
    run.write("address_dim", kept)
    run.write("inspection_fact", repoint(t.inspection_fact, merged, "address_id"))
    return wh.table("inspection_fact", run.publish())


def dimension_member_lineage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return star.member_lineage(spark, t.address_dim, t.cuisine_dim, t.inspection_extract)


# --- Checks -----------------------------------------------------------------

def row_count_reconciliation(spark: SparkSession, root: str, pull: str = CURRENT_PULL) -> DataFrame:
    t = Tables(spark, root)
    return checks.row_count_reconciliation(staged_pull(t.inspection_extract, pull), t.inspections)


def duplicate_violation_groups(spark: SparkSession, root: str) -> DataFrame:
    return checks.duplicate_violation_groups(Tables(spark, root).inspections)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return checks.null_profile(Tables(spark, root).inspections)


def dimension_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return checks.dimension_constraint_violations(t.dims(), t.field_catalog)


def fact_key_integrity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return checks.fact_key_integrity(t.inspection_fact, t.dims())


def field_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return checks.field_coverage_report(t.field_catalog, t.inspection_blobs)


def uncastable_values(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return checks.uncastable_values(t.inspection_blobs, t.field_catalog)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return checks.table_row_counts({name: getattr(t, name) for name in TABLES})


def quality_gate_report(spark: SparkSession, root: str, pull: str = CURRENT_PULL) -> DataFrame:
    """The gate report of the published tables, kept with a run that is
    published only when every blocking check is clean."""
    t = Tables(spark, root)
    report = checks.quality_gate_report(
        staged_pull(t.inspection_extract, pull), t.inspections, t.inspection_blobs, t.field_catalog, t.dims()
    )
    wh = _warehouse(spark, root, "gate")
    run = wh.new_run()
    kept = run.write("quality_report", report)
    if not checks.gate_failures(kept).take(1):
        run.publish()
    return kept


# --- Whole runs -------------------------------------------------------------

def staged_text_for_pull(spark: SparkSession, root: str, pull: str, entry=None) -> DataFrame:
    """The staged text rows of one pull.

    The pull's fetched pages are written as a dated CSV snapshot and read
    back; a pull without fetched pages falls back to the staged extract.
    """
    entry = entry or registry.resolve("restaurant_inspections")
    pages = pull_rows(read_table(spark, root, entry.pages_table), pull)
    if pages.select("page_no").take(1):
        return pull_rows(through_snapshot(spark, pages), pull)
    return pull_rows(read_table(spark, root, entry.extract_table), pull)


def full_load_run(spark: SparkSession, root: str, pull: str = CURRENT_PULL, fact_mode: str = "append") -> DataFrame:
    """Load one pull end to end on top of the published star and publish the
    run as one version; returns the row count of every published table."""
    t = Tables(spark, root)
    staged = staged_text_for_pull(spark, root, pull)
    wh = _warehouse(spark, root, "full-load")
    result = load_run(spark, wh, staged, t.field_catalog, as_of=pull, fact_mode=fact_mode)
    return wh.summary(result.version)


def run_named_dataset(spark: SparkSession, root: str, name: str = "restaurant_inspections", run_date: str = CURRENT_PULL) -> DataFrame:
    """Resolve ``name`` (unknown names fail before any Spark work) and run the
    full load of its pull dated ``run_date``. A dataset without a data dictionary
    is loaded to its raw and typed tables; it has no star."""
    entry = registry.resolve(name)
    wh = _warehouse(spark, root, f"dataset-{entry.name}")
    if entry.catalog_table is None:
        return wh.summary(load_dataset(spark, wh, entry, pull_rows(read_table(spark, root, entry.pages_table), run_date), run_date))
    staged = staged_text_for_pull(spark, root, run_date, entry)
    result = load_run(spark, wh, staged, read_table(spark, root, entry.catalog_table), as_of=run_date)
    return wh.summary(result.version)


COMPARED_TABLES = ["inspections", *STAR_TABLES]


def _compare_versions(wh_a: Warehouse, va, wh_b: Warehouse, vb, names=COMPARED_TABLES) -> DataFrame:
    """Per table: rows in each version and whether the contents are equal."""
    from functools import reduce

    parts = []
    for name in names:
        a, b = wh_a.table(name, va), wh_b.table(name, vb)
        diff = checks.multiset_difference_count(a, b)
        counts = a.agg(F.count(F.lit(1)).alias("rows_first")).crossJoin(
            b.agg(F.count(F.lit(1)).alias("rows_second"))
        )
        parts.append(
            counts.crossJoin(diff).select(
                F.lit(name).alias("table_name"),
                "rows_first",
                "rows_second",
                (F.col("differences") == 0).alias("same_content"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def rerun_same_pull(spark: SparkSession, root: str, pull: str = CURRENT_PULL) -> DataFrame:
    """Load one pull twice in a row; the second load must leave every
    published table exactly as the first left it."""
    t = Tables(spark, root)
    staged = staged_pull(t.inspection_extract, pull)
    wh = _warehouse(spark, root, "rerun")
    first = load_run(spark, wh, staged, t.field_catalog, as_of=pull).version
    second = load_run(spark, wh, staged, t.field_catalog, as_of=pull).version
    return _compare_versions(wh, first, wh, second).select(
        "table_name",
        F.lit(first.number).alias("first_version"),
        F.lit(second.number).alias("second_version"),
        "rows_first",
        "rows_second",
        "same_content",
    )


def resume_after_failed_run(
    spark: SparkSession, root: str, pull: str = CURRENT_PULL, stop_after: str = "dimensions"
) -> DataFrame:
    """Stop a load after ``stop_after``, check readers still see the last whole
    version, then run again from the start and compare with a load that was
    never interrupted."""
    t = Tables(spark, root)
    staged = staged_pull(t.inspection_extract, pull)
    wh = _warehouse(spark, root, "resume")
    before = wh.current()
    try:
        load_run(spark, wh, staged, t.field_catalog, as_of=pull, stop_after=stop_after)
    except StoppedEarly:
        pass
    seen_after_stop = wh.current()
    resumed = load_run(spark, wh, staged, t.field_catalog, as_of=pull).version
    clean_wh = _warehouse(spark, root, "resume-clean")
    clean = load_run(spark, clean_wh, staged, t.field_catalog, as_of=pull).version
    return _compare_versions(wh, resumed, clean_wh, clean).select(
        "table_name",
        F.lit(before.number).alias("version_before"),
        F.lit(seen_after_stop.number).alias("version_after_stop"),
        F.lit(resumed.number).alias("version_after_resume"),
        F.col("rows_first").alias("rows_after_resume"),
        F.col("same_content").alias("same_as_uninterrupted"),
    )


def replay_full_loads(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole load for every pull of the staged extract in date order,
    each on top of the version the previous one published.

    Runs are sequential by nature (each reads what the last published); the
    loop is over pull dates, one small aggregate row per pull, and each run
    is distributed Spark work.
    """
    from functools import reduce

    t = Tables(spark, root)
    extract = t.inspection_extract
    pulls = [r[0] for r in extract.select("pull_date").distinct().orderBy("pull_date").collect()]
    wh = _warehouse(spark, root, "replay")
    summaries = []
    for pull in pulls:
        day = pull.isoformat()
        version = load_run(spark, wh, staged_pull(extract, day), t.field_catalog, as_of=day).version
        summaries.append(wh.summary(version).withColumn("pull_date", F.lit(pull)))
    return reduce(DataFrame.unionByName, summaries).select("version", "pull_date", "table_name", "row_count")


def compact_accumulated_fact(spark: SparkSession, root: str) -> DataFrame:
    """Load every pull in date order in append mode, so the accumulated fact
    spans one folder of new rows per pull, then compact it into one folder.

    Returns the fact's layout before and after (``stage`` 'appended' and
    'compacted': version, folders, files, row_count) and ``rows_differing``,
    the rows in one version and not the other counted with multiplicity in
    both directions, which is 0 when the rewrite kept every row exactly.
    """
    t = Tables(spark, root)
    extract = t.inspection_extract
    pulls = [r[0] for r in extract.select("pull_date").distinct().orderBy("pull_date").collect()]
    wh = _warehouse(spark, root, "compact")
    for pull in pulls:
        day = pull.isoformat()
        load_run(spark, wh, staged_pull(extract, day), t.field_catalog, as_of=day)
    appended = wh.current()
    compacted = wh.compact("inspection_fact")
    before = wh.table("inspection_fact", appended)
    after = wh.table("inspection_fact", compacted)
    differing = checks.multiset_difference_count(before, after).first()[0]
    layouts = wh.layout("inspection_fact", appended).withColumn("stage", F.lit("appended")).unionByName(
        wh.layout("inspection_fact", compacted).withColumn("stage", F.lit("compacted"))
    )
    return layouts.select(
        "stage", "version", "table_name", "folders", "files", "row_count",
        F.lit(differing).cast("long").alias("rows_differing"),
    )


def publish_run_version(spark: SparkSession, root: str) -> DataFrame:
    """Write the typed table and the star as one run, check the dimension keys
    and the fact's references, and publish all five tables together only when
    no blocking check fails. Returns each table with the version readers see
    and whether this run's version became visible."""
    t = Tables(spark, root)
    wh = Warehouse(spark, scratch_path(spark, "publish"))
    run = wh.new_run()
    written = {name: run.write(name, getattr(t, name)) for name in COMPARED_TABLES}
    dims = {k: written[k] for k in ("address_dim", "restaurant_dim", "cuisine_dim")}
    report = checks.publish_gate_report(written["inspection_fact"], dims)
    published = True
    try:
        run.publish(report)
    except GateFailed:
        published = False
    seen = wh.current()
    counts = [
        written[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in COMPARED_TABLES
    ]
    from functools import reduce

    return reduce(DataFrame.unionByName, counts).select(
        "table_name",
        "row_count",
        F.lit(run.number).alias("run_version"),
        F.lit(seen.number if seen else 0).alias("visible_version"),
        F.lit(published).alias("published"),
    )


# --- Streams ----------------------------------------------------------------

def _table_glob(root: str, name: str) -> str:
    """A path pattern matching the table, whether it is one file or a folder."""
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def stream_page_ingest(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the fetched pages as a stream into snapshot rows and return the
    sink's committed rows once every landed page is processed."""
    base = scratch_path(spark, "page-stream")
    query = page_stream.start_page_ingest(
        spark, _table_glob(root, "csv_pages"), f"{base}/rows", f"{base}/checkpoint", max_files_per_trigger
    )
    query.awaitTermination()
    return page_stream.read_snapshot_sink(spark, f"{base}/rows")


def keep_star_current(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Build the star from the fetched pages as they land, starting from nothing, and
    return the fact with its dimension values once every landed page is in it."""
    base = scratch_path(spark, "current-star")
    wh = Warehouse(spark, f"{base}/star")
    pages = page_stream.read_pages_stream(spark, _table_glob(root, "csv_pages"), max_files_per_trigger)
    star_stream.keep_current(pages, wh, f"{base}/checkpoint").awaitTermination()
    return star_stream.current_star(wh)


def stream_blob_flatten(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Cast the raw blobs as a stream into typed rows keyed by blob_id and
    return the sink's committed rows once every landed blob is processed."""
    base = scratch_path(spark, "blob-stream")
    query = blob_stream.start_blob_flatten(
        spark, _table_glob(root, "inspection_blobs"), f"{base}/rows", f"{base}/checkpoint", max_files_per_trigger
    )
    query.awaitTermination()
    return spark.read.parquet(f"{base}/rows")


def header_layout_changes(spark: SparkSession, root: str) -> DataFrame:
    """Fields added to or removed from the fetched pages' header between pulls."""
    return reports.header_layout_changes(Tables(spark, root).csv_pages)


def page_layouts_within_pull(spark: SparkSession, root: str) -> DataFrame:
    """Pages whose header differs from their pull's most common header."""
    return reports.page_layouts_within_pull(Tables(spark, root).csv_pages)
