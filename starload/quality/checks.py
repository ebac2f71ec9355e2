"""Data-quality checks that gate publication of a run.

Every check is a distributed aggregation returning a small DataFrame, so it
can be shown, stored with the run, compared with an independent SQL
statement, and used to stop a publish. Scalars are combined with one-row
cross joins on the executors; nothing is collected to compute a check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.analyses.sqltext import data_rows_sql
from starload.functions.casts import castable
from starload.functions.columns import qcol, row_digest
from starload.functions.json import top_level_keys
from starload.functions.text import HAZARD_NAMES, hazards
from starload.operators.relational import broadcast_if_small
from starload.plans.dataset import FACT_COLUMNS, SOURCE_KEYS


# --- Counts ---------------------------------------------------------------

def row_count_reconciliation(source_rows: DataFrame, loaded: DataFrame) -> DataFrame:
    """Records delivered against rows loaded; both count records, never lines."""
    s = source_rows.agg(F.count(F.lit(1)).alias("source_rows"))
    t = loaded.agg(F.count(F.lit(1)).alias("loaded_rows"))
    return s.crossJoin(t).select(
        "source_rows", "loaded_rows", (F.col("source_rows") == F.col("loaded_rows")).alias("counts_match")
    )


def row_count_reconciliation_sql(pull: str) -> str:
    return f"""
SELECT s.n AS source_rows, t.n AS loaded_rows, s.n = t.n AS counts_match
FROM (SELECT count(*) AS n FROM {data_rows_sql(pull)} e) s, (SELECT count(*) AS n FROM inspections) t
"""


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of every named table, repeats and header rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts_sql(names: Sequence[str]) -> str:
    return "\nUNION ALL\n".join(f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in names)


DUPLICATE_KEYS = ["camis", "inspection_date", "violation_code", "score", "grade"]


def duplicate_violation_groups(typed: DataFrame) -> DataFrame:
    """Citation groups occurring more than once (reported, not blocking)."""
    groups = typed.where(F.col("violation_code").isNotNull()).groupBy(*DUPLICATE_KEYS).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    return groups.where(F.col("row_count") > 1)


DUPLICATE_VIOLATION_GROUPS_SQL = """
SELECT camis, inspection_date, violation_code, score, grade, count(*) AS row_count
FROM inspections WHERE violation_code IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def null_profile(typed: DataFrame) -> DataFrame:
    """NULLs per column in one pass over the table."""
    cols = typed.columns
    row = typed.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in cols],
    )
    pairs = [x for c in cols for x in (F.lit(c), F.col(f"`{c}`"))]
    return row.select(F.stack(F.lit(len(cols)), *pairs).alias("column_name", "null_count"), F.col("_total").alias("total_rows"))


def null_profile_sql(columns: Sequence[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS total_rows FROM inspections"
        for c in columns
    )


# --- Dimensions and fact --------------------------------------------------

DIMENSION_KEYS = {"address_dim": "address_id", "restaurant_dim": "restaurant_id", "cuisine_dim": "cuisine_id"}
LENGTH_CHECKED = ["boro", "building", "street", "zipcode"]


def _key_violations(dim: DataFrame, key: str) -> DataFrame:
    """One row: key values occurring more than once, and NULL keys."""
    per_key = dim.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("duplicate_key"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_key"),
    )


def dimension_constraint_violations(dims: Mapping[str, DataFrame], catalog: DataFrame) -> DataFrame:
    """Key uniqueness and NULL keys of every dimension, and address text over
    the data dictionary's length limits (counted in code points)."""
    out = None
    for table, key in DIMENSION_KEYS.items():
        kv = _key_violations(dims[table], key)
        rows = kv.select(F.lit(table).alias("table_name"), F.stack(
            F.lit(2), F.lit("duplicate_key"), F.col("duplicate_key"), F.lit("null_key"), F.col("null_key")
        ).alias("rule", "violations"))
        out = rows if out is None else out.unionByName(rows)
    limits = catalog.groupBy().pivot("column_name", LENGTH_CHECKED).agg(F.first("max_length"))
    addr = dims["address_dim"].crossJoin(F.broadcast(limits.select(*[F.col(c).alias(f"_max_{c}") for c in LENGTH_CHECKED])))
    too_long = addr.agg(*[
        F.count_if(F.char_length(addr[c]) > F.col(f"_max_{c}")).alias(f"too_long_{c}") for c in LENGTH_CHECKED
    ])
    labels = [f"too_long_{c}" for c in LENGTH_CHECKED]
    rows = too_long.select(
        F.lit("address_dim").alias("table_name"),
        F.stack(F.lit(len(labels)), *[x for lab in labels for x in (F.lit(lab), F.col(lab))]).alias("rule", "violations"),
    )
    return out.unionByName(rows)


def _dimension_constraint_sql() -> str:
    parts = []
    for table, key in DIMENSION_KEYS.items():
        parts.append(
            f"SELECT '{table}' AS table_name, 'duplicate_key' AS rule, "
            f"(SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS violations"
        )
        parts.append(
            f"SELECT '{table}', 'null_key', (SELECT count(*) FROM {table} WHERE {key} IS NULL)"
        )
    for c in LENGTH_CHECKED:
        parts.append(
            f"SELECT 'address_dim', 'too_long_{c}', (SELECT count(*) FROM address_dim a WHERE length(a.{c}) > "
            f"(SELECT max_length FROM field_catalog WHERE column_name = '{c}'))"
        )
    return "\nUNION ALL\n".join(parts)


DIMENSION_CONSTRAINT_VIOLATIONS_SQL = _dimension_constraint_sql()

FACT_KEYS = {"restaurant_id": "restaurant_dim", "cuisine_id": "cuisine_dim", "address_id": "address_dim"}


def fact_key_integrity(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Fact rows whose key finds no dimension row (a NULL key never resolves)."""
    out = None
    for key, table in FACT_KEYS.items():
        ids = dims[table].select(key)
        missing = fact.join(ids, fact[key] == ids[key], "left_anti").select(*FACT_COLUMNS, F.lit(key).alias("missing_key"))
        out = missing if out is None else out.unionByName(missing)
    return out


FACT_KEY_INTEGRITY_SQL = "\nUNION ALL\n".join(
    f"SELECT f.*, '{key}' AS missing_key FROM inspection_fact f "
    f"WHERE NOT EXISTS (SELECT 1 FROM {table} d WHERE d.{key} = f.{key})"
    for key, table in FACT_KEYS.items()
)


# --- Raw layer ------------------------------------------------------------

def field_coverage_report(catalog: DataFrame, blobs: DataFrame) -> DataFrame:
    """Declared and arrived top-level keys, with how many blobs hold each."""
    total = blobs.agg(F.count(F.lit(1)).alias("_total"))
    keys = blobs.select(F.explode(F.array_distinct(top_level_keys(F.col("data_blob")))).alias("field_key"))
    arrived = keys.groupBy("field_key").agg(F.count(F.lit(1)).alias("_with"))
    declared = catalog.select(F.col("source_key").alias("field_key"), F.lit(True).alias("_declared")).distinct()
    both = arrived.join(declared, "field_key", "full_outer").crossJoin(F.broadcast(total))
    with_key = F.coalesce(F.col("_with"), F.lit(0)).cast("long")
    return both.select(
        "field_key",
        F.coalesce(F.col("_declared"), F.lit(False)).alias("declared"),
        with_key.alias("blobs_with_key"),
        (F.col("_total") - with_key).alias("blobs_without_key"),
    )


FIELD_COVERAGE_REPORT_SQL = """
WITH k AS (SELECT b.blob_id, unnest(list_distinct(json_keys(b.data_blob))) AS field_key FROM inspection_blobs b),
a AS (SELECT field_key, count(*) AS n FROM k GROUP BY 1),
d AS (SELECT DISTINCT source_key AS field_key FROM field_catalog),
t AS (SELECT count(*) AS total FROM inspection_blobs)
SELECT coalesce(a.field_key, d.field_key) AS field_key, d.field_key IS NOT NULL AS declared,
       coalesce(a.n, 0) AS blobs_with_key, t.total - coalesce(a.n, 0) AS blobs_without_key
FROM a FULL OUTER JOIN d ON a.field_key = d.field_key, t
"""


MAX_CATALOG_ROWS = 10_000


def uncastable_values(blobs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Raw values under typed (non-text) fields that the typed load cannot cast.

    Blobs are parsed once into a string map and exploded into (key, value);
    the declared fields (a data dictionary, one row per source field) are
    broadcast after a check of their size.
    """
    typed_fields = catalog.where(F.col("target_type") != "string").select(
        F.col("source_key"), F.col("target_type")
    )
    entries = blobs.select(
        "blob_id",
        F.explode(F.from_json("data_blob", "map<string,string>", {"mode": "FAILFAST"})).alias("source_key", "value"),
    ).where(F.col("value").isNotNull())
    joined = entries.join(broadcast_if_small(typed_fields, MAX_CATALOG_ROWS), "source_key")
    t = F.col("target_type")
    v = F.col("value")
    ok = (
        F.when(t == "bigint", castable(v, "bigint"))
        .when(t == "int", castable(v, "int"))
        .when(t == "double", castable(v, "double"))
        .when(t == "timestamp", castable(v, "timestamp"))
        .otherwise(F.lit(True))
    )
    return joined.where(~ok).select("blob_id", "source_key", "value")


def text_hazard_scan(rows: DataFrame, columns: Sequence[str] = SOURCE_KEYS) -> DataFrame:
    """Values showing each load-breaking text hazard, per column, in one pass.

    The columns are unpivoted into (column_name, value) pairs, so each hazard
    is one small expression per value instead of a few hundred aggregates in
    one row; the count per column is a partial aggregate, one record per
    column and task before the shuffle. Every column is reported, zero
    counts included.
    """
    pairs = rows.select(
        F.stack(F.lit(len(columns)), *[x for c in columns for x in (F.lit(c), qcol(c).cast("string"))]).alias(
            "column_name", "value"
        )
    )
    found = hazards(F.col("value"))
    per_column = pairs.groupBy("column_name").agg(*[F.count_if(found[n]).alias(n) for n in HAZARD_NAMES])
    names = rows.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _pos int")
    every = names.join(per_column, "column_name", "left")
    counts = [x for n in HAZARD_NAMES for x in (F.lit(n), F.coalesce(F.col(n), F.lit(0)).cast("long"))]
    return every.select("column_name", F.stack(F.lit(len(HAZARD_NAMES)), *counts).alias("hazard", "values_found"))


def text_hazard_scan_sql(columns: Sequence[str] = SOURCE_KEYS) -> str:
    tests = {
        "tab": "{c} LIKE '%' || chr(9) || '%'",
        "newline": "({c} LIKE '%' || chr(10) || '%' OR {c} LIKE '%' || chr(13) || '%')",
        "non_ascii": "regexp_matches({c}, '[^\\x00-\\x7F]')",
        "outer_space": "(left({c}, 1) IN (' ', chr(9), chr(10), chr(13)) OR right({c}, 1) IN (' ', chr(9), chr(10), chr(13)))",
        "quote": "{c} LIKE '%\"%'",
    }
    parts = []
    for c in columns:
        for name in HAZARD_NAMES:
            parts.append(
                f"SELECT '{c}' AS column_name, '{name}' AS hazard, "
                f"count(*) FILTER (WHERE {tests[name].format(c=c)}) AS values_found FROM {data_rows_sql()} e"
            )
    return "\nUNION ALL\n".join(parts)


TEXT_HAZARD_SCAN_SQL = text_hazard_scan_sql()


# --- Gate -----------------------------------------------------------------

def quality_gate_report(
    source_rows: DataFrame,
    typed: DataFrame,
    blobs: DataFrame,
    catalog: DataFrame,
    dims: Mapping[str, DataFrame],
) -> DataFrame:
    """One row per gating check: check_name, violations, blocking.

    Publication may proceed only when every blocking check has zero
    violations (see ``gate_passes``).
    """
    return gate_report(row_count_reconciliation(source_rows, typed), typed, blobs, catalog, dims)


def gate_report(counts: DataFrame, typed: DataFrame, blobs: DataFrame, catalog: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """The gate report, given one row with ``source_rows`` and ``loaded_rows``."""
    rc = counts.select(
        F.lit("row_count").alias("check_name"),
        F.abs(F.col("source_rows") - F.col("loaded_rows")).cast("long").alias("violations"),
        F.lit(True).alias("blocking"),
    )
    dup = duplicate_violation_groups(typed).agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit("duplicate_groups").alias("check_name"), "violations", F.lit(False).alias("blocking")
    )
    coverage = field_coverage_report(catalog, blobs)
    missing = coverage.agg(F.count_if(F.col("declared") & (F.col("blobs_with_key") == 0)).alias("violations")).select(
        F.lit("missing_fields").alias("check_name"), "violations", F.lit(False).alias("blocking")
    )
    return rc.unionByName(dup).unionByName(missing).unionByName(_dimension_key_check(dims))


def _dimension_key_check(dims: Mapping[str, DataFrame]) -> DataFrame:
    """Blocking check: repeated or NULL surrogate keys over the three dimensions."""
    key_rows = None
    for table, key in DIMENSION_KEYS.items():
        kv = _key_violations(dims[table], key).select((F.col("duplicate_key") + F.col("null_key")).alias("v"))
        key_rows = kv if key_rows is None else key_rows.unionByName(kv)
    return key_rows.agg(F.sum("v").cast("long").alias("violations")).select(
        F.lit("dimension_keys").alias("check_name"), "violations", F.lit(True).alias("blocking")
    )


def publish_gate_report(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Checks that gate publishing a star: unique, non-NULL dimension keys and
    fact rows whose keys all resolve. Both block."""
    refs = fact_key_integrity(fact, dims).agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
        F.lit("fact_keys").alias("check_name"), "violations", F.lit(True).alias("blocking")
    )
    return _dimension_key_check(dims).unionByName(refs)


def quality_gate_report_sql(pull: str) -> str:
    dims = " + ".join(
        f"(SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY 1 HAVING count(*) > 1))"
        f" + (SELECT count(*) FROM {t} WHERE {k} IS NULL)"
        for t, k in DIMENSION_KEYS.items()
    )
    return f"""
SELECT 'row_count' AS check_name,
       abs((SELECT count(*) FROM {data_rows_sql(pull)} e) - (SELECT count(*) FROM inspections)) AS violations,
       true AS blocking
UNION ALL
SELECT 'duplicate_groups', (SELECT count(*) FROM ({DUPLICATE_VIOLATION_GROUPS_SQL})), false
UNION ALL
SELECT 'missing_fields', (SELECT count(*) FROM field_catalog c WHERE NOT EXISTS (
    SELECT 1 FROM inspection_blobs b WHERE list_contains(json_keys(b.data_blob), c.source_key))), false
UNION ALL
SELECT 'dimension_keys', {dims}, true
"""


def gate_failures(report: DataFrame) -> DataFrame:
    """Blocking checks with violations; empty means publication may proceed."""
    return report.where(F.col("blocking") & (F.col("violations") > 0))


# --- Table comparison -----------------------------------------------------

def multiset_difference_count(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row, ``differences``: rows of ``a`` missing from ``b`` plus rows of
    ``b`` missing from ``a``, counting repeats (zero means equal multisets).

    Rows are compared by their SHA-256 digests, so only digests and counts are
    shuffled, once, however wide the tables are.
    """
    fields = a.schema.fields
    same_types = b.select(*[qcol(f.name).cast(f.dataType).alias(f.name) for f in fields])
    sides = a.select(row_digest(fields).alias("_row"), F.lit(1).alias("_n")).unionAll(
        same_types.select(row_digest(fields).alias("_row"), F.lit(-1).alias("_n"))
    )
    surplus = sides.groupBy("_row").agg(F.abs(F.sum("_n")).alias("_n"))
    return surplus.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("differences"))
