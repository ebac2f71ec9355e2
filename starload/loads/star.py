"""The inspections star schema: three dimensions and the latest-visit fact.

Each load is a function from the published tables and the typed rows of a
run to the next version of one table. They are compositions of the generic
operators: insert-only dimensions with surrogate keys, a type 1 upsert, the
latest-graded-visit selection, key lookups and a NULL-safe append.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.operators.dimensions import classify_changes, insert_only_load, latest_value_per_key, numbered_new_members, type1_upsert
from starload.operators.facts import append_unseen, lookup_key
from starload.operators.relational import latest_rows_where, recent_rows
from starload.functions.columns import null_safe_key_match
from starload.operators.keys import assign_keys, next_key_base
from starload.functions.casts import castable, cast_text
from starload.operators.raw import strict_cast
from starload.plans.dataset import ADDRESS_PARTS, FACT_COLUMNS, FIELDS

FIELD_BY_KEY = {f.source_key: f for f in FIELDS}


def load_address_dim(spark: SparkSession, address_dim: DataFrame, typed: DataFrame, null_safe: bool = True) -> DataFrame:
    """Published addresses plus unseen six-part tuples numbered after the highest id.

    NULL parts match NULL by default, so loading the same rows again adds
    nothing; ``null_safe=False`` re-inserts every tuple with a NULL part, as a
    plain-equality probe does.
    """
    return insert_only_load(spark, address_dim, typed, "address_id", ADDRESS_PARTS, null_safe=null_safe)


def load_cuisine_dim(spark: SparkSession, cuisine_dim: DataFrame, typed: DataFrame, null_safe: bool = True) -> DataFrame:
    """Published cuisines plus unseen labels (NULL included) with new ids."""
    return insert_only_load(
        spark, cuisine_dim, typed, "cuisine_id", ["cuisine_desc"], source_parts=["cuisine"], null_safe=null_safe
    )


def new_addresses(spark: SparkSession, address_dim: DataFrame, typed: DataFrame) -> DataFrame:
    """Only the addresses that ``address_dim`` lacks, with their new ids."""
    return numbered_new_members(spark, address_dim, typed, "address_id", ADDRESS_PARTS)


def new_cuisines(spark: SparkSession, cuisine_dim: DataFrame, typed: DataFrame) -> DataFrame:
    """Only the cuisines that ``cuisine_dim`` lacks, with their new ids."""
    return numbered_new_members(spark, cuisine_dim, typed, "cuisine_id", ["cuisine_desc"], source_parts=["cuisine"])


def incoming_names(typed: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """``restaurant_id, restaurant_name`` for establishments refreshed in the
    ``days`` before ``as_of``: the name on the row with the newest record
    date, then newest visit, then the lowest name (NULL only when all are)."""
    recent = recent_rows(typed, "record_date", as_of, days)
    chosen = latest_value_per_key(recent, "camis", "dba", ["record_date", "inspection_date"])
    return chosen.select(F.col("camis").alias("restaurant_id"), F.col("dba").alias("restaurant_name"))


def upsert_restaurant_dim(restaurant_dim: DataFrame, typed: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Type 1 restaurant dimension: insert new ids, overwrite names of known
    ids from recently refreshed rows (a NULL name overwrites too), keep the rest."""
    return type1_upsert(restaurant_dim, incoming_names(typed, as_of, days), "restaurant_id", "restaurant_name")


def restaurant_changes(restaurant_dim: DataFrame, typed: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Each incoming establishment labelled insert, update or unchanged."""
    changes = classify_changes(restaurant_dim, incoming_names(typed, as_of, days), "restaurant_id", "restaurant_name")
    return changes.select(
        "restaurant_id", F.col("_new").alias("new_name"), F.col("_old").alias("old_name"), "action"
    )


def new_members_by_pull(spark: SparkSession, dim: DataFrame, key: str, parts: list[str], incoming: DataFrame) -> DataFrame:
    """Every member after loading all pulls in turn: ``key``, the parts, and the
    ``version`` and ``first_pull`` of the load that added it (0 and NULL for the
    published ones). ``incoming`` has ``pull_date`` and the parts.

    A member's load is the first pull that has it, so one aggregate replaces the
    loop over pulls; a sort by pull gives earlier loads the lower ids.
    """
    pulls = incoming.select("pull_date").distinct().select(
        "pull_date", F.row_number().over(Window.orderBy("pull_date")).alias("version")
    )
    first = incoming.groupBy(*parts).agg(F.min("pull_date").alias("pull_date"))
    unseen = first.join(dim, null_safe_key_match(first, dim, parts), "left_anti").join(pulls, "pull_date")
    numbered = assign_keys(spark, unseen.orderBy("version", *parts), key, next_key_base(dim, key), f"lineage-{key}")
    published = dim.select(key, *parts, F.lit(0).alias("version"), F.lit(None).cast("date").alias("first_pull"))
    return published.unionByName(numbered.withColumnRenamed("pull_date", "first_pull"))


def member_lineage(spark: SparkSession, address_dim: DataFrame, cuisine_dim: DataFrame, extract: DataFrame) -> DataFrame:
    """Which load first introduced each address and cuisine member."""
    rows = extract.where(~F.col("camis").eqNullSafe("camis"))
    places = rows.select("pull_date", *[F.col(c).try_cast(address_dim.schema[c].dataType).alias(c) for c in ADDRESS_PARTS])
    cuisines = rows.select("pull_date", F.col("cuisine_description").alias("cuisine_desc"))
    addresses = new_members_by_pull(spark, address_dim, "address_id", ADDRESS_PARTS, places).withColumnRenamed("address_id", "member_id")
    labels = new_members_by_pull(spark, cuisine_dim, "cuisine_id", ["cuisine_desc"], cuisines).withColumnRenamed("cuisine_id", "member_id")
    both = addresses.withColumn("dimension", F.lit("address")).unionByName(labels.withColumn("dimension", F.lit("cuisine")), allowMissingColumns=True)
    return both.select("dimension", "member_id", "version", "first_pull", *ADDRESS_PARTS, "cuisine_desc")


# Without member_id: the order within one load is open.
MEMBER_LINEAGE_SQL = """
WITH data AS (SELECT * FROM inspection_extract WHERE camis IS DISTINCT FROM 'camis'),
pulls AS (SELECT pull_date, row_number() OVER (ORDER BY pull_date) AS version FROM (SELECT DISTINCT pull_date FROM data)),
places AS (SELECT boro, building, street, zipcode, TRY_CAST(latitude AS DOUBLE) AS latitude,
                  TRY_CAST(longitude AS DOUBLE) AS longitude, min(pull_date) AS pull_date FROM data GROUP BY ALL),
labels AS (SELECT cuisine_description AS cuisine_desc, min(pull_date) AS pull_date FROM data GROUP BY ALL)
SELECT 'address' AS dimension, 0 AS version, NULL::DATE AS first_pull, boro, building, street, zipcode, latitude, longitude,
       NULL AS cuisine_desc FROM address_dim
UNION ALL SELECT 'cuisine', 0, NULL, NULL, NULL, NULL, NULL, NULL, NULL, cuisine_desc FROM cuisine_dim
UNION ALL SELECT 'address', version, pull_date, boro, building, street, zipcode, latitude, longitude, NULL
  FROM places p JOIN pulls USING (pull_date) WHERE NOT EXISTS (SELECT 1 FROM address_dim a
    WHERE a.boro IS NOT DISTINCT FROM p.boro AND a.building IS NOT DISTINCT FROM p.building
      AND a.street IS NOT DISTINCT FROM p.street AND a.zipcode IS NOT DISTINCT FROM p.zipcode
      AND a.latitude IS NOT DISTINCT FROM p.latitude AND a.longitude IS NOT DISTINCT FROM p.longitude)
UNION ALL SELECT 'cuisine', version, pull_date, NULL, NULL, NULL, NULL, NULL, NULL, cuisine_desc
  FROM labels l JOIN pulls USING (pull_date) WHERE NOT EXISTS (SELECT 1 FROM cuisine_dim c
    WHERE c.cuisine_desc IS NOT DISTINCT FROM l.cuisine_desc)
"""


def latest_graded_rows(typed: DataFrame) -> DataFrame:
    """All rows of each establishment at its latest graded visit time."""
    return latest_rows_where(typed, "camis", "inspection_date", F.col("grade").isNotNull())


def stage_fact(
    typed: DataFrame,
    restaurant_dim: DataFrame,
    address_dim: DataFrame,
    cuisine_dim: DataFrame,
    null_safe: bool = False,
) -> DataFrame:
    """Candidate fact rows of a run: latest graded rows resolved to the three
    dimension keys, visit time truncated to a date, distinct.

    Plain equality (default) drops rows with an unknown establishment, a NULL
    address part or a NULL cuisine; ``null_safe`` keeps the last two kinds by
    matching NULL to NULL. The latest-visit cut runs first, so the joins see
    only the rows that can reach the fact.
    """
    latest = latest_graded_rows(typed)
    known = latest.join(
        restaurant_dim.select(F.col("restaurant_id").alias("camis")).distinct(), "camis", "left_semi"
    ).withColumn("restaurant_id", F.col("camis"))
    with_address = lookup_key(known, address_dim, "address_id", ADDRESS_PARTS, ADDRESS_PARTS, null_safe)
    with_cuisine = lookup_key(with_address, cuisine_dim, "cuisine_id", ["cuisine"], ["cuisine_desc"], null_safe)
    staged = with_cuisine.withColumn("inspection_date", F.to_date("inspection_date"))
    return staged.select(*FACT_COLUMNS).distinct()


def append_facts(fact: DataFrame, staged: DataFrame) -> DataFrame:
    """Published fact plus the staged rows it does not hold (NULL equal to NULL)."""
    return append_unseen(fact, staged, FACT_COLUMNS)


# What tells visits apart.
VISIT = ["restaurant_id", "inspection_date"]


def corrected_visits(fact: DataFrame, staged: DataFrame) -> DataFrame:
    """Staged rows of the visits whose rows are not those that ``fact`` holds:
    the only rows that a merge has to write."""
    published = fact.join(staged.select(*VISIT).distinct(), VISIT, "left_semi")
    sides = staged.select(*FACT_COLUMNS, F.lit(1).alias("new"), F.lit(0).alias("old")).unionAll(
        published.select(*FACT_COLUMNS, F.lit(0).alias("new"), F.lit(1).alias("old"))
    )
    differing = sides.groupBy(*FACT_COLUMNS).agg(F.max("new").alias("new"), F.max("old").alias("old")).where("new <> old")
    return staged.join(differing.select(*VISIT).distinct(), VISIT, "left_semi").select(*FACT_COLUMNS)


def fact_values(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows with the values of the three dimensions in place of their ids."""
    joined = fact.join(dims["restaurant_dim"], "restaurant_id").join(dims["cuisine_dim"], "cuisine_id").join(dims["address_dim"], "address_id")
    return joined.select("restaurant_id", "restaurant_name", "cuisine_desc", *ADDRESS_PARTS, *FACT_COLUMNS[3:]).distinct()


def replay_restaurant_upserts(restaurant_dim: DataFrame, text_pulls: DataFrame, days: int = 7) -> DataFrame:
    """The restaurant dimension after applying the upsert of every pull in
    date order, each with its own pull date as run date, computed in one pass.

    Type 1 steps compose: an id's final name is the one chosen in the latest
    pull in which it was incoming, and ids never incoming keep their name.
    So the per-pull choices reduce with ``max_by`` over the pull date instead
    of a loop of joins. ``text_pulls`` is staged text rows with a
    ``pull_date``; a record_date that is not a timestamp makes the row not
    incoming, and the incoming rows' camis and visit time must cast.
    """
    record_text = F.col("record_date")
    record_ts = F.when(castable(record_text, "timestamp"), cast_text(record_text, "timestamp"))
    dated = text_pulls.select("pull_date", "camis", "dba", "inspection_date", record_ts.alias("record_date"))
    recent = dated.where(F.to_date("record_date").between(F.date_sub("pull_date", days), F.col("pull_date")))
    typed = recent.select(
        "pull_date",
        strict_cast(F.col("camis"), FIELD_BY_KEY["camis"]).alias("camis"),
        "dba",
        "record_date",
        strict_cast(F.col("inspection_date"), FIELD_BY_KEY["inspection_date"]).alias("inspection_date"),
    )
    per_time = typed.groupBy("pull_date", "camis", "record_date", "inspection_date").agg(F.min("dba").alias("dba"))
    per_pull = per_time.groupBy("pull_date", "camis").agg(
        F.max_by("dba", F.struct("record_date", "inspection_date")).alias("dba")
    )
    final = per_pull.groupBy("camis").agg(F.max_by("dba", F.col("pull_date")).alias("dba"))
    incoming = final.select(F.col("camis").alias("restaurant_id"), F.col("dba").alias("restaurant_name"))
    return type1_upsert(restaurant_dim, incoming, "restaurant_id", "restaurant_name")


# --- The same results in plain SQL over the published table names ---------

LATEST_GRADED_ROWS_SQL = """
SELECT i.* FROM inspections i
JOIN (SELECT camis, max(inspection_date) AS latest FROM inspections
      WHERE grade IS NOT NULL GROUP BY camis) m
  ON i.camis = m.camis AND i.inspection_date = m.latest
"""


def stage_fact_sql(null_safe: bool = False) -> str:
    eq = "IS NOT DISTINCT FROM" if null_safe else "="
    address_match = " AND ".join(f"a.{p} {eq} i.{p}" for p in ADDRESS_PARTS)
    return f"""
SELECT DISTINCT i.camis AS restaurant_id, c.cuisine_id, a.address_id,
       CAST(i.inspection_date AS DATE) AS inspection_date, i.inspection_type, i.action,
       i.violation_code, i.violation_description, i.critical_flag, i.grade
FROM ({LATEST_GRADED_ROWS_SQL}) i
JOIN (SELECT DISTINCT restaurant_id FROM restaurant_dim) r ON r.restaurant_id = i.camis
JOIN address_dim a ON {address_match}
JOIN cuisine_dim c ON c.cuisine_desc {eq} i.cuisine
"""


STAGE_FACT_SQL = stage_fact_sql()
STAGE_FACT_NULL_SAFE_SQL = stage_fact_sql(null_safe=True)

FACT_ROWS_TO_APPEND_SQL = f"""
SELECT * FROM ({STAGE_FACT_SQL}) s
WHERE NOT EXISTS (
  SELECT 1 FROM inspection_fact f WHERE {" AND ".join(f"f.{c} IS NOT DISTINCT FROM s.{c}" for c in FACT_COLUMNS)}
)
"""

APPEND_FACTS_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT {", ".join(FACT_COLUMNS)} FROM inspection_fact
  UNION ALL
  SELECT * FROM ({FACT_ROWS_TO_APPEND_SQL})
)
"""


UPDATED_VISITS_SQL = f"""
WITH staged AS ({STAGE_FACT_SQL})
SELECT * FROM staged
UNION
SELECT {", ".join(FACT_COLUMNS)} FROM inspection_fact f WHERE NOT EXISTS (
  SELECT 1 FROM staged s WHERE s.restaurant_id = f.restaurant_id AND s.inspection_date = f.inspection_date)
"""


def rebuilt_star_sql(as_of: str) -> str:
    kinds = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "timestamp": "TIMESTAMP", "string": "VARCHAR"}
    typed = ", ".join(f"CAST(data_blob ->> '$.{f.source_key}' AS {kinds[f.target_type]}) AS {f.column}" for f in FIELDS)
    return f"""
WITH inspections AS (SELECT {typed} FROM inspection_blobs),
names AS (
  SELECT camis, dba FROM ({recent_rows_sql(as_of)})
  QUALIFY row_number() OVER (PARTITION BY camis ORDER BY record_date DESC, inspection_date DESC, dba ASC NULLS LAST) = 1
)
SELECT DISTINCT i.camis AS restaurant_id, n.dba AS restaurant_name, i.cuisine AS cuisine_desc, {", ".join(f"i.{p}" for p in ADDRESS_PARTS)},
       CAST(i.inspection_date AS DATE) AS inspection_date, {", ".join(f"i.{c}" for c in FACT_COLUMNS[4:])}
FROM ({LATEST_GRADED_ROWS_SQL}) i JOIN names n ON n.camis = i.camis
WHERE {" AND ".join(f"i.{c} IS NOT NULL" for c in ["cuisine", *ADDRESS_PARTS])}
"""


def recent_rows_sql(as_of: str, days: int = 7) -> str:
    return f"""
SELECT * FROM inspections
WHERE CAST(record_date AS DATE) BETWEEN DATE '{as_of}' - INTERVAL {days} DAY AND DATE '{as_of}'
"""


def upsert_restaurant_dim_sql(as_of: str, days: int = 7) -> str:
    return f"""
WITH incoming AS (
  SELECT camis AS restaurant_id, dba AS restaurant_name FROM ({recent_rows_sql(as_of, days)})
  QUALIFY row_number() OVER (PARTITION BY camis
                             ORDER BY record_date DESC, inspection_date DESC, dba ASC NULLS LAST) = 1
)
SELECT r.restaurant_id, r.restaurant_name FROM restaurant_dim r
WHERE r.restaurant_id NOT IN (SELECT restaurant_id FROM incoming)
UNION ALL
SELECT restaurant_id, restaurant_name FROM incoming
"""
