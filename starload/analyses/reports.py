"""Analyses over the published star and the typed table.

Each function takes DataFrames and returns a DataFrame; the ``*_SQL``
constant beside it states the same result in plain SQL over tables named as
published, which the tests run in DuckDB as an independent check.

Where a join meets a large fact, the fact is first reduced by a partial
aggregate on the join key, so the shuffle carries one row per key and task
instead of every fact row, and a hot key costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.analyses.sqltext import data_rows_sql
from starload.operators.relational import latest_rows_where, null_safe_difference, top_k
from starload.plans.dataset import ADDRESS_PARTS, FACT_COLUMNS, SOURCE_KEYS
from starload.sources.extract import drop_repeated_headers
from starload.sources.pages import first_fetches, join_refetched, page_headers


# --- Published star -------------------------------------------------------

def grades_by_zipcode(address_dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Joined (address, fact) pairs per zipcode and grade; an address without
    facts counts once under a NULL grade, as a left join does."""
    per_address = fact.groupBy("address_id", "grade").agg(F.count(F.lit(1)).alias("_n"))
    pairs = address_dim.select("address_id", "zipcode").join(per_address, "address_id", "left")
    return pairs.groupBy("zipcode", "grade").agg(
        F.sum(F.coalesce(F.col("_n"), F.lit(1))).cast("long").alias("row_count")
    )


GRADES_BY_ZIPCODE_SQL = """
SELECT a.zipcode, f.grade, count(*) AS row_count
FROM address_dim a LEFT JOIN inspection_fact f ON f.address_id = a.address_id
GROUP BY 1, 2
"""


def restaurant_violations(fact: DataFrame, restaurant_dim: DataFrame, name: str) -> DataFrame:
    """Fact rows of every establishment named exactly ``name``."""
    named = restaurant_dim.where(F.col("restaurant_name") == F.lit(name))
    return fact.join(named, "restaurant_id").select(*FACT_COLUMNS, "restaurant_name")


def restaurant_violations_sql(name: str) -> str:
    quoted = name.replace("'", "''")
    return f"""
SELECT f.*, r.restaurant_name
FROM inspection_fact f JOIN restaurant_dim r ON r.restaurant_id = f.restaurant_id
WHERE r.restaurant_name = '{quoted}'
"""


def cuisine_distribution(fact: DataFrame, cuisine_dim: DataFrame) -> DataFrame:
    """Fact rows per cuisine label, largest first. The count is of violation
    rows with an establishment id, not of distinct establishments."""
    per_id = fact.groupBy("cuisine_id").agg(F.count("restaurant_id").alias("_n"))
    joined = per_id.join(cuisine_dim, "cuisine_id")
    counts = joined.groupBy("cuisine_desc").agg(F.sum("_n").cast("long").alias("total_restaurants"))
    return counts.orderBy(F.col("total_restaurants").desc(), F.col("cuisine_desc").asc_nulls_last())


CUISINE_DISTRIBUTION_SQL = """
SELECT c.cuisine_desc, count(f.restaurant_id) AS total_restaurants
FROM inspection_fact f JOIN cuisine_dim c ON c.cuisine_id = f.cuisine_id
GROUP BY 1 ORDER BY 2 DESC
"""


def results_cube(fact: DataFrame, address_dim: DataFrame, cuisine_dim: DataFrame) -> DataFrame:
    """Establishments, visits and violations by borough, cuisine and grade, with all subtotals.

    ``by_boro``, ``by_cuisine`` and ``by_grade`` tell a subtotal's NULL from a missing
    value. Rows are first reduced to visits, then to establishments, so that distinct
    counts need no list of values and the grand total is added up in parts.
    """
    visit, levels = ["restaurant_id", "inspection_date"], ["boro", "cuisine_desc", "grade"]
    flags = ["by_boro", "by_cuisine", "by_grade"]
    cited = F.col("violation_code").isNotNull()
    rows = fact.groupBy("address_id", "cuisine_id", "grade", *visit).agg(
        F.count_if(cited).alias("_cited"), F.count_if(cited & (F.col("critical_flag") == "Critical")).alias("_critical")
    )
    named = rows.join(address_dim.select("address_id", "boro"), "address_id", "left").join(cuisine_dim.select("cuisine_id", "cuisine_desc"), "cuisine_id", "left")
    subsets = [[c for k, c in enumerate(levels) if n >> k & 1] for n in range(8)]
    sums = [F.sum("_cited").alias("_cited"), F.sum("_critical").alias("_critical")]
    per_visit = named.groupingSets([[*map(F.col, [*s, *visit])] for s in subsets], *levels, *visit).agg(
        *[(F.grouping(c) == 0).alias(flag) for flag, c in zip(flags, levels)], *sums
    )
    per_place = per_visit.groupBy(*flags, *levels, "restaurant_id").agg(F.count(F.lit(1)).alias("_visits"), *sums)
    return per_place.groupBy(*flags, *levels).agg(
        F.count("restaurant_id").alias("establishments"), F.sum("_visits").alias("visits"),
        F.sum("_cited").alias("violations"), F.sum("_critical").alias("critical_violations"),
    )


RESULTS_CUBE_SQL = """
SELECT grouping(boro) = 0 AS by_boro, grouping(cuisine_desc) = 0 AS by_cuisine, grouping(grade) = 0 AS by_grade,
       boro, cuisine_desc, grade, count(DISTINCT restaurant_id) AS establishments,
       count(DISTINCT (restaurant_id, inspection_date)) AS visits, count(violation_code) AS violations,
       count(violation_code) FILTER (WHERE critical_flag = 'Critical') AS critical_violations
FROM inspection_fact LEFT JOIN address_dim USING (address_id) LEFT JOIN cuisine_dim USING (cuisine_id)
GROUP BY CUBE (boro, cuisine_desc, grade)
"""


def violations_per_restaurant(fact: DataFrame, restaurant_dim: DataFrame) -> DataFrame:
    """``restaurant_id, restaurant_name, violations`` for fact rows with a dimension row."""
    per_id = fact.groupBy("restaurant_id").agg(F.count("violation_code").alias("violations"))
    return per_id.join(restaurant_dim, "restaurant_id").select("restaurant_id", "restaurant_name", "violations")


def top_violators(fact: DataFrame, restaurant_dim: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` trade names with the most cited violations; branches sharing
    a name merge. Ties at the cut go to the lower name."""
    per_name = violations_per_restaurant(fact, restaurant_dim).groupBy("restaurant_name").agg(
        F.sum("violations").cast("long").alias("violations")
    )
    return top_k(per_name, "violations", k, [F.col("restaurant_name").asc_nulls_last()])


TOP_VIOLATORS_SQL = """
SELECT r.restaurant_name, count(f.violation_code) AS violations
FROM inspection_fact f JOIN restaurant_dim r ON r.restaurant_id = f.restaurant_id
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 100
"""


def top_violators_by_establishment(fact: DataFrame, restaurant_dim: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` establishments (not names) with the most cited violations."""
    return top_k(violations_per_restaurant(fact, restaurant_dim), "violations", k, [F.col("restaurant_id").asc()])


TOP_VIOLATORS_BY_ESTABLISHMENT_SQL = """
SELECT r.restaurant_id, r.restaurant_name, count(f.violation_code) AS violations
FROM inspection_fact f JOIN restaurant_dim r ON r.restaurant_id = f.restaurant_id
GROUP BY 1, 2 ORDER BY 3 DESC, 1 ASC LIMIT 100
"""


def worst_zipcodes(fact: DataFrame, address_dim: DataFrame) -> DataFrame:
    """Critical violations per zipcode, most first."""
    per_id = fact.where(F.col("critical_flag") == "Critical").groupBy("address_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_id.join(address_dim.select("address_id", "zipcode"), "address_id")
    counts = joined.groupBy("zipcode").agg(F.sum("_n").cast("long").alias("critical_violations"))
    return counts.orderBy(F.col("critical_violations").desc(), F.col("zipcode").asc_nulls_last())


WORST_ZIPCODES_SQL = """
SELECT a.zipcode, count(*) AS critical_violations
FROM inspection_fact f JOIN address_dim a ON a.address_id = f.address_id
WHERE f.critical_flag = 'Critical'
GROUP BY 1 ORDER BY 2 DESC
"""


def current_grade_per_restaurant(fact: DataFrame) -> DataFrame:
    """Each establishment's grades at its latest graded date in the fact."""
    graded = fact.where(F.col("grade").isNotNull())
    latest = latest_rows_where(graded, "restaurant_id", "inspection_date", F.lit(True))
    return latest.select("restaurant_id", "inspection_date", "grade").distinct()


CURRENT_GRADE_PER_RESTAURANT_SQL = """
SELECT DISTINCT f.restaurant_id, f.inspection_date, f.grade
FROM inspection_fact f
JOIN (SELECT restaurant_id, max(inspection_date) AS d FROM inspection_fact
      WHERE grade IS NOT NULL GROUP BY 1) m
  ON m.restaurant_id = f.restaurant_id AND m.d = f.inspection_date
WHERE f.grade IS NOT NULL
"""


def superseded_fact_rows(fact: DataFrame) -> DataFrame:
    """Fact rows older than their establishment's latest date in the fact.

    Every dated row is either at that date or older, so the older ones are an
    anti-join on both columns, which spreads a busy establishment over its dates.
    """
    latest = fact.groupBy("restaurant_id").agg(F.max("inspection_date").alias("inspection_date"))
    dated = fact.where("restaurant_id IS NOT NULL AND inspection_date IS NOT NULL")
    return dated.join(latest, ["restaurant_id", "inspection_date"], "left_anti").select(*FACT_COLUMNS)


SUPERSEDED_FACT_ROWS_SQL = """
SELECT f.* FROM inspection_fact f
JOIN (SELECT restaurant_id, max(inspection_date) AS d FROM inspection_fact GROUP BY 1) m
  ON m.restaurant_id = f.restaurant_id
WHERE f.inspection_date < m.d
"""


def addresses_without_facts(address_dim: DataFrame, fact: DataFrame) -> DataFrame:
    return address_dim.join(fact.select("address_id").distinct(), "address_id", "left_anti")


ADDRESSES_WITHOUT_FACTS_SQL = """
SELECT * FROM address_dim a
WHERE NOT EXISTS (SELECT 1 FROM inspection_fact f WHERE f.address_id = a.address_id)
"""


def repeated_address_members(address_dim: DataFrame) -> DataFrame:
    """Six-part tuples held under more than one id (NULL parts equal)."""
    groups = address_dim.groupBy(*ADDRESS_PARTS).agg(
        F.count(F.lit(1)).alias("member_count"),
        F.array_sort(F.collect_list("address_id")).alias("address_ids"),
    )
    return groups.where(F.col("member_count") > 1)


REPEATED_ADDRESS_MEMBERS_SQL = """
SELECT boro, building, street, zipcode, latitude, longitude,
       count(*) AS member_count, list_sort(list(address_id)) AS address_ids
FROM address_dim GROUP BY ALL HAVING count(*) > 1
"""


# --- Typed table ----------------------------------------------------------

def _grade_steps(typed: DataFrame) -> DataFrame:
    """Distinct letter grades per establishment and grade date, each with the
    previous letter in date order (ties on a date ordered by letter).

    The window runs over distinct (grade date, letter) pairs, at most three
    per calendar day, so even the most visited establishment's partition is
    bounded by its calendar span, not by its row count.
    """
    pairs = (
        typed.where(F.col("grade").isin("A", "B", "C") & F.col("grade_date").isNotNull())
        .select("camis", "grade_date", "grade")
        .distinct()
    )
    w = Window.partitionBy("camis").orderBy("grade_date", "grade")
    return pairs.withColumn("prev_grade", F.lag("grade").over(w))


def grade_improvements(typed: DataFrame) -> DataFrame:
    """Establishments whose letter grade improved, how often, first and last letter."""
    steps = _grade_steps(typed)
    order = F.struct("grade_date", "grade")
    per = steps.groupBy("camis").agg(
        F.count_if(F.col("prev_grade") > F.col("grade")).alias("improvements"),
        F.min_by("grade", order).alias("first_grade"),
        F.max_by("grade", order).alias("last_grade"),
    )
    return per.where(F.col("improvements") > 0)


_GRADE_STEPS_SQL = """
WITH p AS (SELECT DISTINCT camis, grade_date, grade FROM inspections
           WHERE grade IN ('A', 'B', 'C') AND grade_date IS NOT NULL),
s AS (SELECT *, lag(grade) OVER (PARTITION BY camis ORDER BY grade_date, grade) AS prev_grade,
             row_number() OVER (PARTITION BY camis ORDER BY grade_date, grade) AS rn_first,
             row_number() OVER (PARTITION BY camis ORDER BY grade_date DESC, grade DESC) AS rn_last
      FROM p)
"""

GRADE_IMPROVEMENTS_SQL = _GRADE_STEPS_SQL + """
SELECT camis, count(*) FILTER (WHERE prev_grade > grade) AS improvements,
       max(grade) FILTER (WHERE rn_first = 1) AS first_grade,
       max(grade) FILTER (WHERE rn_last = 1) AS last_grade
FROM s GROUP BY camis HAVING count(*) FILTER (WHERE prev_grade > grade) > 0
"""


def grade_transitions(typed: DataFrame) -> DataFrame:
    """Moves between consecutive letter grades, counted over all establishments."""
    steps = _grade_steps(typed).where(F.col("prev_grade").isNotNull())
    return steps.groupBy(F.col("prev_grade").alias("from_grade"), F.col("grade").alias("to_grade")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("camis").alias("establishments"),
    )


GRADE_TRANSITIONS_SQL = _GRADE_STEPS_SQL + """
SELECT prev_grade AS from_grade, grade AS to_grade, count(*) AS transitions,
       count(DISTINCT camis) AS establishments
FROM s WHERE prev_grade IS NOT NULL GROUP BY 1, 2
"""


PLACEHOLDER_VISIT = "1900-01-01"


def date_dimension(typed: DataFrame, placeholder: str = PLACEHOLDER_VISIT) -> DataFrame:
    """One row per calendar day between the first and last real visit date."""
    days = typed.select(F.to_date("inspection_date").alias("d")).where(F.col("d") != F.to_date(F.lit(placeholder)))
    span = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    cal = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return cal.select(
        "day",
        (F.year("day") * 10000 + F.month("day") * 100 + F.dayofmonth("day")).cast("int").alias("date_key"),
        F.year("day").alias("year"),
        F.month("day").alias("month"),
        F.dayofmonth("day").alias("day_of_month"),
        (F.weekday("day") + 1).cast("int").alias("iso_day_of_week"),
    )


DATE_DIMENSION_SQL = f"""
WITH d AS (SELECT CAST(inspection_date AS DATE) AS d FROM inspections
           WHERE CAST(inspection_date AS DATE) <> DATE '{PLACEHOLDER_VISIT}'),
g AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT day, CAST(year(day) * 10000 + month(day) * 100 + day(day) AS INTEGER) AS date_key,
       CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       CAST(day(day) AS INTEGER) AS day_of_month, CAST(isodow(day) AS INTEGER) AS iso_day_of_week
FROM g
"""


def count_by_boro_grade(typed: DataFrame) -> DataFrame:
    return typed.groupBy("boro", "grade").agg(F.count(F.lit(1)).alias("row_count"))


COUNT_BY_BORO_GRADE_SQL = "SELECT boro, grade, count(*) AS row_count FROM inspections GROUP BY 1, 2"


def graded_rows_per_restaurant(typed: DataFrame) -> DataFrame:
    return typed.groupBy("camis").agg(
        F.count(F.lit(1)).alias("row_count"), F.count("grade").alias("graded_rows")
    )


GRADED_ROWS_PER_RESTAURANT_SQL = (
    "SELECT camis, count(*) AS row_count, count(grade) AS graded_rows FROM inspections GROUP BY 1"
)


def latest_visit_per_restaurant(typed: DataFrame) -> DataFrame:
    return typed.groupBy("camis").agg(
        F.max("inspection_date").alias("latest_inspection"), F.max("grade_date").alias("latest_graded")
    )


LATEST_VISIT_PER_RESTAURANT_SQL = """
SELECT camis, max(inspection_date) AS latest_inspection, max(grade_date) AS latest_graded
FROM inspections GROUP BY 1
"""


def conflicting_names(typed: DataFrame) -> DataFrame:
    """Establishments whose rows carry more than one distinct non-NULL name."""
    names = typed.groupBy("camis").agg(F.array_sort(F.collect_set("dba")).alias("names"))
    return names.select("camis", F.size("names").cast("long").alias("name_count"), "names").where(
        F.col("name_count") > 1
    )


CONFLICTING_NAMES_SQL = """
SELECT camis, count(DISTINCT dba) AS name_count, list_sort(list(DISTINCT dba) FILTER (WHERE dba IS NOT NULL)) AS names
FROM inspections GROUP BY 1 HAVING count(DISTINCT dba) > 1
"""


def distinct_addresses(typed: DataFrame) -> DataFrame:
    return typed.select(*ADDRESS_PARTS).distinct()


DISTINCT_ADDRESSES_SQL = "SELECT DISTINCT boro, building, street, zipcode, latitude, longitude FROM inspections"


def resolve_address_ids(typed: DataFrame, address_dim: DataFrame) -> DataFrame:
    """Address id of each typed row by plain equality of the six parts.

    A single address can hold a large share of rows; AQE's skew-join handling
    splits that partition of the typed side instead of sending it to one task.
    """
    d = address_dim.select("address_id", *[F.col(p).alias(f"_d_{p}") for p in ADDRESS_PARTS])
    cond = [typed[p] == d[f"_d_{p}"] for p in ADDRESS_PARTS]
    return typed.join(d, cond, "inner").select("camis", "inspection_date", "violation_code", "address_id")


RESOLVE_ADDRESS_IDS_SQL = """
SELECT i.camis, i.inspection_date, i.violation_code, a.address_id
FROM inspections i JOIN address_dim a
  ON a.boro = i.boro AND a.building = i.building AND a.street = i.street
 AND a.zipcode = i.zipcode AND a.latitude = i.latitude AND a.longitude = i.longitude
"""


def unmatched_addresses_strict(typed: DataFrame, address_dim: DataFrame) -> DataFrame:
    """Distinct typed tuples that plain equality finds in no dimension row."""
    candidates = distinct_addresses(typed)
    d = address_dim.select(*[F.col(p).alias(f"_d_{p}") for p in ADDRESS_PARTS])
    cond = [candidates[p] == d[f"_d_{p}"] for p in ADDRESS_PARTS]
    return candidates.join(d, cond, "left_anti")


UNMATCHED_ADDRESSES_STRICT_SQL = """
SELECT DISTINCT boro, building, street, zipcode, latitude, longitude FROM inspections i
WHERE NOT EXISTS (SELECT 1 FROM address_dim a
  WHERE a.boro = i.boro AND a.building = i.building AND a.street = i.street
    AND a.zipcode = i.zipcode AND a.latitude = i.latitude AND a.longitude = i.longitude)
"""


def approx_restaurants_per_zipcode(typed: DataFrame) -> DataFrame:
    """Distinct establishments per zipcode.

    Counted exactly: sketches are off by one in five in small zipcodes. Pairs are
    made distinct before the shuffle, which then carries far fewer rows than the
    table has.
    """
    pairs = typed.where(F.col("camis").isNotNull()).select("zipcode", "camis").distinct()
    counts = pairs.groupBy("zipcode").agg(F.count(F.lit(1)).cast("double").alias("restaurants_est"))
    unnamed = typed.groupBy("zipcode").agg(F.count("camis").alias("_n")).where("_n = 0").select("zipcode", F.lit(0.0).alias("restaurants_est"))
    return counts.unionAll(unnamed)


def score_quantiles_by_boro(typed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact scored-row count and approximate median and 90th percentile per borough.

    Rank error is at most ``n / accuracy``; sketches merge map-side.
    """
    scored = typed.where(F.col("score").isNotNull())
    q = scored.groupBy("boro").agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.percentile_approx("score", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select(
        "boro", "scored_rows",
        F.col("_q")[0].cast("int").alias("median_score"),
        F.col("_q")[1].cast("int").alias("p90_score"),
    )


def preview_rows(typed: DataFrame, n: int = 100) -> DataFrame:
    """Any ``n`` rows for a quick look; the limit is the feature."""
    return typed.limit(n)


# --- Staged extract -------------------------------------------------------

def restaurant_name_history(extract: DataFrame) -> DataFrame:
    """First and last pull of every (camis, name) pair, and whether the pair
    occurs in the table's latest pull. Partial aggregates: a hot camis is
    combined map-side."""
    rows = drop_repeated_headers(extract)
    latest = extract.agg(F.max("pull_date").alias("_latest"))
    per = rows.groupBy("camis", "dba").agg(
        F.min("pull_date").alias("first_pull"), F.max("pull_date").alias("last_pull")
    )
    return per.crossJoin(F.broadcast(latest)).select(
        "camis", "dba", "first_pull", "last_pull", (F.col("last_pull") == F.col("_latest")).alias("is_current")
    )


RESTAURANT_NAME_HISTORY_SQL = f"""
SELECT camis, dba, min(pull_date) AS first_pull, max(pull_date) AS last_pull,
       max(pull_date) = (SELECT max(pull_date) FROM inspection_extract) AS is_current
FROM {data_rows_sql()} e GROUP BY 1, 2
"""

CHANGE_FIELDS = [k for k in SOURCE_KEYS if k != "record_date"]


def pull_to_pull_changes(earlier: DataFrame, later: DataFrame, fields=CHANGE_FIELDS) -> DataFrame:
    """Distinct tuples added in ``later`` and removed since ``earlier``, NULL equal to NULL.

    One aggregation over both pulls tagged by side replaces two distincts and
    two anti-joins: GROUP BY treats NULLs as equal, and a tuple seen on one
    side only is a change. Tuples are shuffled before they are folded: a pull
    repeats few of them, and folding first would hold all tuples that a task
    reads in its memory.
    """
    tagged = earlier.select(*fields, F.lit(1).alias("_in_earlier"), F.lit(0).alias("_in_later")).unionByName(
        later.select(*fields, F.lit(0).alias("_in_earlier"), F.lit(1).alias("_in_later"))
    )
    sides = tagged.repartition(*fields).groupBy(*fields).agg(F.max("_in_earlier").alias("_e"), F.max("_in_later").alias("_l"))
    return sides.where(F.col("_e") != F.col("_l")).select(
        F.when(F.col("_l") == 1, F.lit("added")).otherwise(F.lit("removed")).alias("change"), *fields
    )


def pull_to_pull_changes_sql(earlier: str, later: str) -> str:
    cols = ", ".join(CHANGE_FIELDS)
    return f"""
SELECT 'added' AS change, * FROM (SELECT {cols} FROM {data_rows_sql(later)} x
  EXCEPT SELECT {cols} FROM {data_rows_sql(earlier)} y)
UNION ALL
SELECT 'removed' AS change, * FROM (SELECT {cols} FROM {data_rows_sql(earlier)} x
  EXCEPT SELECT {cols} FROM {data_rows_sql(later)} y)
"""


LATE_KEYS = ["camis", "inspection_date", "violation_code"]


def late_arriving_rows(earlier: DataFrame, later: DataFrame, earlier_date: str) -> DataFrame:
    """Citations of ``later`` dated before the earlier pull that it did not hold."""
    old = later.where(F.col("inspection_date") < F.lit(earlier_date)).select(*LATE_KEYS).distinct()
    return null_safe_difference(old, earlier, LATE_KEYS)


def late_arriving_rows_sql(earlier: str, later: str) -> str:
    return f"""
SELECT camis, inspection_date, violation_code FROM {data_rows_sql(later)} x
WHERE inspection_date < '{earlier}'
EXCEPT
SELECT camis, inspection_date, violation_code FROM {data_rows_sql(earlier)} y
"""


# --- Fetched pages --------------------------------------------------------

def page_refetch_report(pages: DataFrame) -> DataFrame:
    """Pages fetched more than once, with how many different bodies came back."""
    return join_refetched(pages, "inner").groupBy("pull_date", "page_no").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct("body").alias("distinct_bodies"),
        F.min("fetch_id").alias("first_fetch_id"),
    )


PAGE_REFETCH_REPORT_SQL = """
SELECT pull_date, page_no, count(*) AS fetches, count(DISTINCT body) AS distinct_bodies,
       min(fetch_id) AS first_fetch_id
FROM csv_pages GROUP BY 1, 2 HAVING count(*) > 1
"""


# --- Source layout ----------------------------------------------------------

def header_layout_changes(pages: DataFrame) -> DataFrame:
    """Fields that appear or disappear in the page header from one pull to
    the next: pull_date, previous_pull, field_name, change ('added' or
    'removed'). The first pull has no previous pull and reports nothing.

    Headers come from every page of every pull (one per page, first line
    only); the pull order is a window over the distinct pull dates, one row
    per pull.
    """
    fields = page_headers(pages).select("pull_date", F.explode("header").alias("field_name")).distinct()
    pulls = fields.select("pull_date").distinct()
    order = pulls.select("pull_date", F.lag("pull_date").over(Window.orderBy("pull_date")).alias("previous_pull"))
    steps = order.where(F.col("previous_pull").isNotNull())
    now = steps.join(fields, "pull_date")
    before = steps.join(
        fields.select(F.col("pull_date").alias("previous_pull"), "field_name"), "previous_pull"
    )
    added = now.join(before, ["pull_date", "previous_pull", "field_name"], "left_anti").withColumn("change", F.lit("added"))
    removed = before.join(now, ["pull_date", "previous_pull", "field_name"], "left_anti").withColumn("change", F.lit("removed"))
    return added.unionByName(removed).select("pull_date", "previous_pull", "field_name", "change")


def page_layouts_within_pull(pages: DataFrame) -> DataFrame:
    """Pages whose header differs from the most common header of their pull:
    pull_date, page_no, fetch_id, header, common_header, missing_fields,
    extra_fields. A page whose header only orders the same fields differently
    is reported with two empty arrays.

    Only the first fetch of each page counts, as in a load. The most common
    header is the one on the most pages; a tie goes to the header seen on the
    lowest page number. Layouts are counted with a partial aggregate per
    (pull, header), so a pull with most of the pages costs one row per task,
    and the per-pull choice is a ``max_by``, never a collected group. Use it
    to name the offending pages before a staging schema rejects the pull.
    """
    headers = page_headers(first_fetches(pages))
    layouts = headers.groupBy("pull_date", "header").agg(
        F.count(F.lit(1)).alias("_pages"), F.min("page_no").alias("_first_page")
    )
    common = layouts.groupBy("pull_date").agg(
        F.max_by("header", F.struct("_pages", (-F.col("_first_page")).alias("_rank"))).alias("common_header")
    )
    odd = headers.join(common, "pull_date").where(F.col("header") != F.col("common_header"))
    return odd.select(
        "pull_date",
        "page_no",
        "fetch_id",
        "header",
        "common_header",
        F.array_except("common_header", "header").alias("missing_fields"),
        F.array_except("header", "common_header").alias("extra_fields"),
    )
