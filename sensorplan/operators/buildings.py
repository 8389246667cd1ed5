"""Building rollups: one row per building, statistics over buildings, and building counts.

A building exists only as a grouping key of its units.  Units without a
building are left out here.  A few estates hold thousands of units; all
aggregates here combine map-side (sums, maxima, and ``collect_set`` of the
few distinct usage texts), so such a building is reduced in every map task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorplan.functions.rounding import ratio
from sensorplan.functions.text import joined_sorted_distinct
from sensorplan.functions.tiers import building_tier

WIDE_COST = "decimal(22,2)"


def with_building(pot: DataFrame) -> DataFrame:
    return pot.filter(F.col("building_id").isNotNull())


def building_rollup(pot: DataFrame) -> DataFrame:
    rows = with_building(pot)
    agg = rows.groupBy("building_id").agg(
        F.count(F.lit(1)).alias("n_units"),
        F.sum("area_m2").alias("area_m2"),
        F.collect_set("usage").alias("_usages"),
        F.max("municipality").alias("municipality"),
        F.max("address").alias("address"),
        F.sum("toilets").alias("toilets"),
        F.sum("bathrooms").alias("bathrooms"),
        F.sum("kitchens").alias("kitchens"),
        F.sum("n_use_cases").alias("n_use_cases"),
        F.sum("n_sensors").alias("n_sensors"),
        F.sum("cost_min").cast(WIDE_COST).alias("cost_min"),
        F.sum("cost_max").cast(WIDE_COST).alias("cost_max"),
    )
    return agg.select(
        "building_id",
        "n_units",
        "area_m2",
        joined_sorted_distinct(F.col("_usages"), ", ").alias("usages"),
        "municipality",
        "address",
        "toilets",
        "bathrooms",
        "kitchens",
        "n_use_cases",
        "n_sensors",
        "cost_min",
        "cost_max",
        ratio(F.col("n_sensors"), F.col("n_units"), 1).alias("avg_sensors"),
        ratio(F.col("cost_max"), F.col("n_units"), 0, precision=22).alias("avg_cost_max"),
        building_tier("cost_max").alias("tier"),
    )


def building_statistics(pot: DataFrame) -> DataFrame:
    """One row; sums are 0 and ratios NULL when no unit has a building.

    The distinct building count is exact: units are first reduced to one row
    per building (map-side combined), then counted.
    """
    per_building = with_building(pot).groupBy("building_id").agg(
        F.count(F.lit(1)).alias("n_units"),
        F.sum("n_sensors").alias("n_sensors"),
        F.sum("cost_min").alias("cost_min"),
        F.sum("cost_max").alias("cost_max"),
    )
    agg = per_building.agg(
        F.count(F.lit(1)).alias("n_buildings"),
        F.coalesce(F.sum("n_units"), F.lit(0)).cast("bigint").alias("n_units"),
        F.coalesce(F.sum("n_sensors"), F.lit(0)).cast("bigint").alias("n_sensors"),
        F.coalesce(F.sum("cost_min"), F.lit(0)).cast(WIDE_COST).alias("cost_min"),
        F.coalesce(F.sum("cost_max"), F.lit(0)).cast(WIDE_COST).alias("cost_max"),
    )
    return agg.select(
        "n_buildings",
        "n_units",
        ratio(F.col("n_units"), F.col("n_buildings"), 1).alias("units_per_building"),
        "n_sensors",
        "cost_min",
        "cost_max",
        ratio(F.col("cost_max"), F.col("n_buildings"), 0, precision=22).alias("cost_max_per_building"),
    )


def _buildings_by(pot: DataFrame, key: str) -> DataFrame:
    """Per value of ``key``: distinct buildings, units and sums.

    Reduced first to one row per (key, building) so the building count is an
    exact plain count; both steps combine map-side.
    """
    rows = with_building(pot).filter(F.col(key).isNotNull())
    per = rows.groupBy(key, "building_id").agg(
        F.count(F.lit(1)).alias("n_units"),
        F.sum("n_sensors").alias("n_sensors"),
        F.sum("cost_min").alias("cost_min"),
        F.sum("cost_max").alias("cost_max"),
    )
    return per.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_buildings"),
        F.sum("n_units").cast("bigint").alias("n_units"),
        F.sum("n_sensors").cast("bigint").alias("n_sensors"),
        F.sum("cost_min").cast(WIDE_COST).alias("cost_min"),
        F.sum("cost_max").cast(WIDE_COST).alias("cost_max"),
    )


def buildings_by_usage(pot: DataFrame) -> DataFrame:
    agg = _buildings_by(pot, "usage")
    return agg.select(
        "usage",
        "n_buildings",
        "n_units",
        ratio(F.col("n_units"), F.col("n_buildings"), 1).alias("units_per_building"),
        "n_sensors",
        "cost_min",
        "cost_max",
    )


def buildings_by_municipality(pot: DataFrame) -> DataFrame:
    return _buildings_by(pot, "municipality").select(
        "municipality", "n_buildings", "n_units", "n_sensors", "cost_min", "cost_max"
    )


def largest_buildings(rollup: DataFrame, n: int = 100) -> DataFrame:
    return (
        rollup.orderBy(F.col("n_units").desc(), F.col("building_id").asc())
        .limit(n)
        .select("building_id", "n_units", "usages", "address", "municipality", "n_sensors", "cost_min", "cost_max")
    )


def top_buildings(locations: DataFrame, n: int = 20, located: bool = False) -> DataFrame:
    rows = locations.filter(F.col("latitude").isNotNull()) if located else locations
    return (
        rows.orderBy(F.col("cost_max").desc(), F.col("building_id").asc())
        .limit(n)
        .select(
            "building_id",
            "address",
            "municipality",
            "n_units",
            "n_sensors",
            "cost_min",
            "cost_max",
            "latitude",
            "longitude",
        )
    )


def usage_share(by_usage: DataFrame, n: int = 10) -> DataFrame:
    """Each of the ``n`` costliest usages' share of their summed building counts.

    The top-k leaves at most ``n`` rows; the total is a window over that
    bounded set rather than a join.
    """
    from pyspark.sql import Window

    top = by_usage.orderBy(F.col("cost_max").desc(), F.col("usage").asc()).limit(n)
    whole = Window.partitionBy()
    return top.select(
        "usage",
        "n_buildings",
        "cost_max",
        (F.col("n_buildings") / F.sum("n_buildings").over(whole)).cast("double").alias("share"),
    )
