"""Report filters and the lookups behind them: scope, building resolution, pick lists.

An address search is a case-insensitive substring match in which ``%`` and
``_`` act as wildcards and nothing is escaped.  Search texts are always passed
as literals, never spliced into SQL text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorplan.functions.text import contains_pattern

SCOPE_KINDS = ("all", "municipality", "building", "address")


def resolve_building(pot: DataFrame, kind: str, text: str | None) -> DataFrame:
    """The building an address search points to, only when it is exactly one.

    ``kind='building'`` passes ``text`` through unchecked.  For an address the
    matching units' non-NULL building ids are reduced to their minimum and
    maximum in one global aggregate (two values, whatever the number of
    matches); the id is returned when they agree.
    """
    spark = pot.sparkSession
    if kind == "building":
        return spark.createDataFrame([(text,)], "building_id string")
    if kind != "address":
        raise ValueError("kind must be 'building' or 'address'")
    if not text:
        return spark.createDataFrame([], "building_id string")
    hits = pot.filter(contains_pattern("address", text) & F.col("building_id").isNotNull())
    agg = hits.agg(F.min("building_id").alias("lo"), F.max("building_id").alias("hi"))
    return agg.filter(F.col("lo").isNotNull() & (F.col("lo") == F.col("hi"))).select(
        F.col("lo").alias("building_id")
    )


def scope(pot: DataFrame, kind: str = "all", value: str | None = None) -> DataFrame:
    """Narrow potential rows to all units, one municipality, one building, or an address search.

    An address that resolves to exactly one building selects that whole
    building.  The resolution is a small aggregate whose single value (or
    none) is read first; the scope is then a plain filter, which reaches the
    Parquet scan of a stored snapshot.
    """
    if kind not in SCOPE_KINDS:
        raise ValueError(f"kind must be one of {SCOPE_KINDS}")
    if kind == "all" or value is None or value == "":
        return pot
    if kind == "municipality":
        return pot.filter(F.col("municipality") == F.lit(value))
    if kind == "building":
        return pot.filter(F.col("building_id") == F.lower(F.lit(value)))
    one = resolve_building(pot, "address", value).first()
    if one is not None:
        return pot.filter(F.col("building_id") == F.lit(one["building_id"]))
    return pot.filter(contains_pattern("address", value))


def scope_units(pot: DataFrame, kind: str = "all", value: str | None = None) -> DataFrame:
    """Scope, returned as the key columns a caller joins back to any report."""
    return scope(pot, kind, value).select("unit_id", "building_id", "municipality", "address", "cost_max")


def municipality_list(pot: DataFrame, municipalities: DataFrame) -> DataFrame:
    codes = pot.filter(F.col("municipality").isNotNull()).select("municipality").distinct()
    names = municipalities.select("municipality", "name").dropDuplicates(["municipality"])
    return codes.join(names, "municipality", "left").select(
        "municipality",
        F.when(
            F.col("name").isNotNull(), F.format_string("%s (%s)", F.col("name"), F.col("municipality"))
        ).otherwise(F.concat(F.lit("Kommune "), F.col("municipality"))).alias("label"),
    )


def address_list(pot: DataFrame, n: int = 5000) -> DataFrame:
    """Smallest address per building for the ``n`` smallest building ids (an address picker)."""
    rows = pot.filter(F.col("building_id").isNotNull() & F.col("address").isNotNull())
    per_building = rows.groupBy("building_id").agg(F.min("address").alias("address"))
    return per_building.orderBy("building_id").limit(n)


def dimension_values(pot: DataFrame, use_cases: DataFrame, sensors: DataFrame) -> DataFrame:
    usages = pot.filter(F.col("usage").isNotNull()).select(F.lit("usage").alias("dimension"), F.col("usage").alias("value"))
    names = use_cases.select(F.lit("use_case").alias("dimension"), F.col("name").alias("value"))
    active = sensors.filter(F.col("active") == F.lit(True)).select(
        F.lit("sensor").alias("dimension"), F.col("sensor").alias("value")
    )
    categories = use_cases.select(F.lit("category").alias("dimension"), F.col("category").alias("value"))
    return (
        usages.distinct()
        .unionByName(names)
        .unionByName(active)
        .unionByName(categories)
        .filter(F.col("value").isNotNull())
        .distinct()
    )
