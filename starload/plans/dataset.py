"""The restaurant-inspections dataset: its source fields and star schema.

Every other module is generic; this one names the inspection columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    source_key: str  # key in the API rows and raw JSON blobs
    column: str  # column name in the typed table
    target_type: str  # Spark SQL type of the typed column
    max_length: int | None = None  # declared text limit in the address dimension


# The 26 source fields in source order, with their typed column and type. The
# source key equals the column name except cuisine_description, read as cuisine.
# Text limits are those of the address dimension.
FIELDS: tuple[Field, ...] = (
    Field("camis", "camis", "bigint"),
    Field("dba", "dba", "string"),
    Field("boro", "boro", "string", 20),
    Field("building", "building", "string", 300),
    Field("street", "street", "string", 300),
    Field("zipcode", "zipcode", "string", 10),
    Field("phone", "phone", "string"),
    Field("cuisine_description", "cuisine", "string"),
    Field("inspection_date", "inspection_date", "timestamp"),
    Field("action", "action", "string"),
    Field("violation_code", "violation_code", "string"),
    Field("violation_description", "violation_description", "string"),
    Field("critical_flag", "critical_flag", "string"),
    Field("score", "score", "int"),
    Field("grade", "grade", "string"),
    Field("grade_date", "grade_date", "timestamp"),
    Field("record_date", "record_date", "timestamp"),
    Field("inspection_type", "inspection_type", "string"),
    Field("latitude", "latitude", "double"),
    Field("longitude", "longitude", "double"),
    Field("community_board", "community_board", "int"),
    Field("council_district", "council_district", "int"),
    Field("census_tract", "census_tract", "int"),
    Field("bin", "bin", "int"),
    Field("bbl", "bbl", "string"),
    Field("nta", "nta", "string"),
)

SOURCE_KEYS: list[str] = [f.source_key for f in FIELDS]
TYPED_COLUMNS: list[str] = [f.column for f in FIELDS]

# Extra field some pulls carry; kept in the raw blob and snapshot, not typed.
SNAPSHOT_KEYS: list[str] = SOURCE_KEYS + ["website"]

# Extract layout: pull metadata, then the 26 source fields as text.
EXTRACT_META = ["pull_date", "page_no"]

ADDRESS_PARTS = ["boro", "building", "street", "zipcode", "latitude", "longitude"]

FACT_COLUMNS = [
    "restaurant_id",
    "cuisine_id",
    "address_id",
    "inspection_date",
    "inspection_type",
    "action",
    "violation_code",
    "violation_description",
    "critical_flag",
    "grade",
]

_SPARK_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampNTZType(),
    "string": T.StringType(),
}


def spark_type(name: str) -> T.DataType:
    return _SPARK_TYPES[name]


TYPED_SCHEMA = T.StructType(
    [T.StructField(f.column, spark_type(f.target_type), True) for f in FIELDS]
)

ADDRESS_DIM_SCHEMA = T.StructType(
    [T.StructField("address_id", T.LongType(), True)]
    + [T.StructField(c, TYPED_SCHEMA[c].dataType, True) for c in ADDRESS_PARTS]
)
CUISINE_DIM_SCHEMA = T.StructType(
    [T.StructField("cuisine_id", T.LongType(), True), T.StructField("cuisine_desc", T.StringType(), True)]
)
RESTAURANT_DIM_SCHEMA = T.StructType(
    [T.StructField("restaurant_id", T.LongType(), True), T.StructField("restaurant_name", T.StringType(), True)]
)
FACT_SCHEMA = T.StructType(
    [
        T.StructField("restaurant_id", T.LongType(), True),
        T.StructField("cuisine_id", T.LongType(), True),
        T.StructField("address_id", T.LongType(), True),
        T.StructField("inspection_date", T.DateType(), True),
    ]
    + [T.StructField(c, T.StringType(), True) for c in FACT_COLUMNS[4:]]
)

STAR_SCHEMAS = {
    "address_dim": ADDRESS_DIM_SCHEMA,
    "cuisine_dim": CUISINE_DIM_SCHEMA,
    "restaurant_dim": RESTAURANT_DIM_SCHEMA,
    "inspection_fact": FACT_SCHEMA,
}

# Names of the tables a load reads and publishes.
TABLES = [
    "inspection_extract",
    "csv_pages",
    "inspection_blobs",
    "inspections",
    "address_dim",
    "restaurant_dim",
    "cuisine_dim",
    "inspection_fact",
    "field_catalog",
]
