"""Declared schemas of the input tables and readers that apply them.

Reading with a declared schema avoids inference, keeps municipality codes as
text (leading zeros survive) and lets Spark prune columns and push filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
POINTS = T.ArrayType(POINT)
PRICE = T.DecimalType(10, 2)

REGISTER_UNITS = T.StructType(
    [
        T.StructField("unit_id", T.LongType()),
        T.StructField("register_id", T.StringType()),
        T.StructField("building_id", T.StringType()),
        T.StructField("municipality", T.StringType()),
        T.StructField("points", POINTS),
        T.StructField("area_m2", T.IntegerType()),
        T.StructField("toilets_reported", T.IntegerType()),
        T.StructField("bathrooms_reported", T.IntegerType()),
        T.StructField("address", T.StringType()),
        T.StructField("usage", T.StringType()),
        T.StructField("toilet_status", T.StringType()),
        T.StructField("kitchen_status", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

SENSOR_TYPES = T.StructType(
    [
        T.StructField("sensor_id", T.IntegerType()),
        T.StructField("sensor", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("price_min", PRICE),
        T.StructField("price_max", PRICE),
        T.StructField("active", T.BooleanType()),
    ]
)

USE_CASES = T.StructType(
    [
        T.StructField("use_case_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("link2", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

SENSOR_RULES = T.StructType(
    [
        T.StructField("use_case_id", T.IntegerType()),
        T.StructField("sensor_id", T.IntegerType()),
        T.StructField("is_primary", T.BooleanType()),
        T.StructField("basis", T.StringType()),
    ]
)

USAGE_RULES = T.StructType(
    [
        T.StructField("usage", T.StringType()),
        T.StructField("use_case_id", T.IntegerType()),
        T.StructField("relevance", T.IntegerType()),
    ]
)

BUNDLES = T.StructType(
    [
        T.StructField("bundle_id", T.IntegerType()),
        T.StructField("bundle", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("price_min", PRICE),
        T.StructField("price_max", PRICE),
        T.StructField("active", T.BooleanType()),
    ]
)

BUNDLE_PARTS = T.StructType(
    [T.StructField("bundle_id", T.IntegerType()), T.StructField("sensor_id", T.IntegerType())]
)

MUNICIPALITIES = T.StructType(
    [T.StructField("municipality", T.StringType()), T.StructField("name", T.StringType())]
)

PRICE_OVERRIDES = T.StructType(
    [
        T.StructField("sensor", T.StringType()),
        T.StructField("price_min", PRICE),
        T.StructField("price_max", PRICE),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "register_units": REGISTER_UNITS,
    "sensor_types": SENSOR_TYPES,
    "use_cases": USE_CASES,
    "sensor_rules": SENSOR_RULES,
    "usage_rules": USAGE_RULES,
    "bundles": BUNDLES,
    "bundle_parts": BUNDLE_PARTS,
    "municipalities": MUNICIPALITIES,
    "price_overrides": PRICE_OVERRIDES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_register_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "register_units")
