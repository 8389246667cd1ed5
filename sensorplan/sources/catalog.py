"""The rule catalog: sensors, use cases, rules, bundles and municipality names.

The catalog is small and does not grow with the portfolio.  Jobs join the
register with its tables, or with tables derived from them.  A derived table is
written once per catalog content and read back, so Spark knows its true size
and chooses by it how to join: as a broadcast while it is small, by a shuffle
if a catalog should ever be large.  Nothing else depends on the catalog's size.
"""

from __future__ import annotations

import dataclasses
import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorplan.session import run_dir, shared_dir
from sensorplan.sources.tables import SCHEMAS, read_table

CATALOG_TABLES = (
    "sensor_types",
    "use_cases",
    "sensor_rules",
    "usage_rules",
    "bundles",
    "bundle_parts",
    "municipalities",
)

# Values a catalog row takes when its source leaves a column out entirely.
COLUMN_DEFAULTS = {
    "sensor_types": {"price_min": 0, "price_max": 0, "active": True, "description": None},
    "use_cases": {"description": None, "link": None, "link2": None, "category": None},
    "sensor_rules": {"is_primary": False, "basis": "unit"},
    "usage_rules": {"relevance": 5},
    "bundles": {"price_min": 0, "price_max": 0, "active": True, "description": None},
}


@dataclass(frozen=True)
class Catalog:
    """The rule tables one computation runs under.  Immutable: scenarios make new ones."""

    sensors: DataFrame
    use_cases: DataFrame
    sensor_rules: DataFrame
    usage_rules: DataFrame
    bundles: DataFrame
    bundle_parts: DataFrame
    municipalities: DataFrame

    def replace(self, **changes) -> "Catalog":
        return dataclasses.replace(self, **changes)

    @cached_property
    def version(self) -> str:
        """A fingerprint of the rows of all seven tables, whatever their order."""
        tables = [(f.name, getattr(self, f.name)) for f in dataclasses.fields(self)]
        row = lambda df: F.xxhash64(F.to_json(F.struct(*df.columns))).cast("decimal(38,0)")
        parts = [df.agg(F.lit(name).alias("name"), F.count(F.lit(1)).alias("n"), F.sum(row(df)).alias("rows")) for name, df in tables]
        found = sorted(map(tuple, reduce(DataFrame.unionByName, parts).collect()))
        return hashlib.sha256(repr(found).encode()).hexdigest()

    def stored(self, name: str, derive: Callable[["Catalog"], DataFrame]) -> DataFrame:
        """The table that ``derive`` makes of this catalog, written once per session and content.

        Tables joined from several others have no usable size estimate; a written one has.
        """
        spark = self.sensors.sparkSession
        key = (spark.sparkContext.applicationId, shared_dir(spark), self.version, name)
        if key not in _written:
            table, path = derive(self), run_dir(spark, f"catalog/{name}")
            table.write.parquet(path)
            _written[key] = path, table.schema
        path, schema = _written[key]
        return spark.read.schema(schema).parquet(path)


# Where derived tables lie, by session, shared folder, catalog content and name.
_written: dict[tuple[str, str, str, str], tuple[str, T.StructType]] = {}


def with_defaults(df: DataFrame, table: str) -> DataFrame:
    """Add absent columns with their defaults and order columns as declared."""
    schema = SCHEMAS[table]
    defaults = COLUMN_DEFAULTS.get(table, {})
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def catalog_from_frames(frames: dict[str, DataFrame]) -> Catalog:
    """Build a catalog from DataFrames keyed by table name (any source: Parquet, CSV, JDBC)."""
    tables = {name: with_defaults(frames[name], name) for name in CATALOG_TABLES}
    return Catalog(
        sensors=tables["sensor_types"],
        use_cases=tables["use_cases"],
        sensor_rules=tables["sensor_rules"],
        usage_rules=tables["usage_rules"],
        bundles=tables["bundles"],
        bundle_parts=tables["bundle_parts"],
        municipalities=tables["municipalities"],
    )


def load_catalog(spark: SparkSession, tables_dir: str) -> Catalog:
    """Read the catalog tables stored as Parquet beside the register."""
    frames = {name: read_table(spark, tables_dir, name) for name in CATALOG_TABLES}
    return catalog_from_frames(frames)


def read_price_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_overrides")
