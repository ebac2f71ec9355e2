"""Analyses of visits and of establishments over time.

The typed table has one row per cited violation, so everything counted per
visit is first reduced to visits by partial aggregates; an establishment with
a large share of the rows then costs one row per visit date, not per citation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VISIT = ["camis", "inspection_date", "inspection_type", "action", "score", "grade", "grade_date"]
ESTABLISHMENT = ["dba", "cuisine_description", "boro", "building", "street", "zipcode"]
NEVER_INSPECTED = "1900-01-01"
CLOSINGS = ["Establishment closed by the agency.", "Establishment re-closed by the agency."]
REOPENING = "Establishment re-opened by the agency."


def actual_visits(typed: DataFrame) -> DataFrame:
    """Rows without those that stand for places never inspected."""
    return typed.where(~F.to_date("inspection_date").eqNullSafe(F.to_date(F.lit(NEVER_INSPECTED))))


def inspection_visits(typed: DataFrame) -> DataFrame:
    """One row per visit with its distinct violations and how many were critical."""
    critical = F.coalesce(F.col("critical_flag") == "Critical", F.lit(False)).cast("int")
    codes = actual_visits(typed).groupBy(*VISIT, "violation_code").agg(F.max(critical).alias("_critical"))
    return codes.groupBy(*VISIT).agg(
        F.count("violation_code").alias("violations"),
        F.count_if(F.col("violation_code").isNotNull() & (F.col("_critical") == 1)).alias("critical_violations"),
    )


INSPECTION_VISITS_SQL = """
SELECT camis, inspection_date, inspection_type, action, score, grade, grade_date,
       count(DISTINCT violation_code) AS violations,
       count(DISTINCT violation_code) FILTER (WHERE critical_flag = 'Critical') AS critical_violations
FROM inspections
WHERE CAST(inspection_date AS DATE) IS DISTINCT FROM DATE '1900-01-01'
GROUP BY ALL
"""


def recurring_violations(typed: DataFrame) -> DataFrame:
    """Violations cited at two visits in a row: how often, and when last.

    The window orders the distinct visit times of one establishment, whose
    number the calendar bounds, however many citations it has.
    """
    codes = actual_visits(typed).select("camis", "inspection_date", "violation_code").where("inspection_date IS NOT NULL").distinct()
    order = Window.partitionBy("camis").orderBy("inspection_date")
    visits = codes.select("camis", "inspection_date").distinct().withColumn("_previous", F.lag("inspection_date").over(order))
    cited = codes.where("violation_code IS NOT NULL")
    later = cited.join(visits.where("_previous IS NOT NULL"), ["camis", "inspection_date"])
    earlier = cited.select("camis", F.col("inspection_date").alias("_previous"), "violation_code")
    pairs = later.join(earlier, ["camis", "_previous", "violation_code"])
    return pairs.groupBy("camis", "violation_code").agg(
        F.count(F.lit(1)).alias("recurrences"), F.max("inspection_date").alias("last_recurrence")
    )


RECURRING_VIOLATIONS_SQL = """
WITH seen AS (SELECT DISTINCT camis, inspection_date, violation_code FROM inspections
              WHERE CAST(inspection_date AS DATE) <> DATE '1900-01-01'),
visits AS (SELECT camis, inspection_date,
                  lead(inspection_date) OVER (PARTITION BY camis ORDER BY inspection_date) AS following
           FROM (SELECT DISTINCT camis, inspection_date FROM seen))
SELECT a.camis, a.violation_code, count(*) AS recurrences, max(b.inspection_date) AS last_recurrence
FROM seen a JOIN visits v ON v.camis = a.camis AND v.inspection_date = a.inspection_date
JOIN seen b ON b.camis = a.camis AND b.inspection_date = v.following AND b.violation_code = a.violation_code
GROUP BY ALL
"""


def illogical_values(typed: DataFrame) -> DataFrame:
    """Establishments with rows that contradict themselves, per check, in one pass."""
    failed = {
        "placeholder_visit": F.to_date("inspection_date") == F.to_date(F.lit(NEVER_INSPECTED)),
        "zero_coordinates": (F.col("latitude") == 0) & (F.col("longitude") == 0),
        "phone_without_digits": ~F.col("phone").rlike("[0-9]"),
        "visit_after_refresh": F.col("inspection_date") > F.col("record_date"),
        "grade_before_visit": F.col("grade_date") < F.col("inspection_date"),
        "description_without_code": F.col("violation_description").isNotNull() & F.col("violation_code").isNull(),
    }
    names = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in failed.items()]))
    return typed.select("camis", F.explode(names).alias("check_name")).groupBy("check_name", "camis").agg(F.count(F.lit(1)).alias("row_count"))


ILLOGICAL_VALUES_SQL = """
SELECT check_name, camis, count(*) AS row_count FROM (
  SELECT 'placeholder_visit' AS check_name, camis FROM inspections WHERE CAST(inspection_date AS DATE) = DATE '1900-01-01'
  UNION ALL SELECT 'zero_coordinates', camis FROM inspections WHERE latitude = 0 AND longitude = 0
  UNION ALL SELECT 'phone_without_digits', camis FROM inspections WHERE NOT regexp_matches(phone, '[0-9]')
  UNION ALL SELECT 'visit_after_refresh', camis FROM inspections WHERE inspection_date > record_date
  UNION ALL SELECT 'grade_before_visit', camis FROM inspections WHERE grade_date < inspection_date
  UNION ALL SELECT 'description_without_code', camis FROM inspections
            WHERE violation_description IS NOT NULL AND violation_code IS NULL)
GROUP BY ALL
"""


def establishment_history(extract: DataFrame) -> DataFrame:
    """Periods in which an establishment kept its name, cuisine and address.

    Each pull gives an establishment the values of its newest visit; of several
    rows the lowest values, NULL last. ``valid_to`` is the next pull after the
    period and excluded; a period that reaches the latest pull is current. An
    establishment that a pull lacks is closed there.
    """
    rows = extract.where(~F.col("camis").eqNullSafe("camis"))
    lowest = F.min(F.struct(*[x for c in ESTABLISHMENT for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]))
    per_visit = rows.groupBy("pull_date", "camis", "inspection_date").agg(lowest.alias("_values"))
    states = per_visit.groupBy("pull_date", "camis").agg(F.max_by("_values", F.struct("inspection_date")).alias("_values"))
    # One row per pull, so this unpartitioned window stays small.
    calendar = Window.orderBy("pull_date")
    pulls = rows.select("pull_date").distinct().select(
        "pull_date", F.row_number().over(calendar).alias("_pull"), F.lead("pull_date").over(calendar).alias("_next")
    )
    order = Window.partitionBy("camis").orderBy("_pull")
    goes_on = (F.lag("_pull").over(order) == F.col("_pull") - 1) & F.lag("_values").over(order).eqNullSafe(F.col("_values"))
    marked = states.join(pulls, "pull_date").withColumn("_starts", F.when(goes_on, 0).otherwise(1))
    periods = marked.withColumn("_period", F.sum("_starts").over(order)).groupBy("camis", "_period").agg(
        F.first("_values").alias("_values"), F.min("pull_date").alias("valid_from"), F.max_by("_next", "_pull").alias("valid_to")
    )
    return periods.select(
        "camis", *[F.col("_values").getField(c).alias(c) for c in ESTABLISHMENT],
        "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
    )


ESTABLISHMENT_HISTORY_SQL = """
WITH data AS (SELECT * FROM inspection_extract WHERE camis IS DISTINCT FROM 'camis'),
pulls AS (SELECT pull_date, row_number() OVER (ORDER BY pull_date) AS n, lead(pull_date) OVER (ORDER BY pull_date) AS next_pull
          FROM (SELECT DISTINCT pull_date FROM data)),
states AS (SELECT d.*, p.n, p.next_pull FROM data d JOIN pulls p USING (pull_date)
  QUALIFY row_number() OVER (PARTITION BY pull_date, camis ORDER BY inspection_date DESC NULLS LAST, dba NULLS LAST,
    cuisine_description NULLS LAST, boro NULLS LAST, building NULLS LAST, street NULLS LAST, zipcode NULLS LAST) = 1),
runs AS (SELECT *, n - row_number() OVER (
           PARTITION BY camis, dba, cuisine_description, boro, building, street, zipcode ORDER BY n) AS run FROM states)
SELECT camis, dba, cuisine_description, boro, building, street, zipcode, min(pull_date) AS valid_from,
       arg_max_null(next_pull, n) AS valid_to, arg_max_null(next_pull, n) IS NULL AS is_current
FROM runs GROUP BY camis, dba, cuisine_description, boro, building, street, zipcode, run
"""


def closure_periods(typed: DataFrame) -> DataFrame:
    """When the agency closed each establishment, and for how many days.

    Only a change between open and closed counts: a closing during a closure and a
    reopening of an open establishment do nothing. The window orders the distinct
    closings and reopenings of an establishment, at most two for each visit time.
    """
    events = typed.where(F.col("action").isin(*CLOSINGS, REOPENING)).select(
        "camis", "inspection_date", (F.col("action") == REOPENING).alias("_opens")
    ).distinct()
    order = Window.partitionBy("camis").orderBy("inspection_date", "_opens")
    changes = events.withColumn("_was_open", F.lag("_opens", 1, True).over(order)).where("_opens <> _was_open")
    periods = changes.withColumn("reopened_at", F.lead("inspection_date").over(order)).where("NOT _opens")
    return periods.select(
        "camis", F.col("inspection_date").alias("closed_at"), "reopened_at",
        F.datediff(F.to_date("reopened_at"), F.to_date("inspection_date")).alias("days_closed"),
    )


CLOSURE_PERIODS_SQL = """
WITH closings AS (SELECT DISTINCT camis, inspection_date AS event_time FROM inspections
                  WHERE action IN ('Establishment closed by the agency.', 'Establishment re-closed by the agency.')),
reopenings AS (SELECT DISTINCT camis, inspection_date AS event_time FROM inspections
               WHERE action = 'Establishment re-opened by the agency.'),
ended AS (SELECT c.camis, c.event_time, (SELECT min(r.event_time) FROM reopenings r WHERE r.camis = c.camis AND r.event_time >= c.event_time) AS reopened_at
          FROM closings c)
SELECT camis, min(event_time) AS closed_at, reopened_at,
       CAST(date_diff('day', CAST(min(event_time) AS DATE), CAST(reopened_at AS DATE)) AS INTEGER) AS days_closed
FROM ended GROUP BY camis, reopened_at
"""
