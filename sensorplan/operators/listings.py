"""Unit listings: located units with their key figures, selected by a predicate.

Every listing drops units with NULL geometry and adds the unit's latitude and
longitude (NULL for an empty point array).  Predicates on plain columns are
applied before the projection math, so they reach the scan of a stored
snapshot; predicates on the nested arrays are higher-order ``exists`` tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorplan.functions.tiers import unit_tier
from sensorplan.operators.geo import located

BASE = ("unit_id", "address", "usage", "latitude", "longitude")
FIGURES = ("area_m2", "toilets", "bathrooms", "kitchens", "n_use_cases", "n_sensors", "cost_min", "cost_max")


def top_units(pot: DataFrame, n: int = 20) -> DataFrame:
    rows = pot.filter(F.col("points").isNotNull() & (F.col("n_sensors") > 0))
    top = rows.orderBy(F.col("cost_max").desc(), F.col("unit_id").asc()).limit(n)
    return located(top).select(*BASE, *FIGURES)


def units_with_use_case(pot: DataFrame, name: str = "Optælling af personer i lokaler") -> DataFrame:
    rows = pot.filter(F.col("points").isNotNull()).filter(
        F.exists("use_cases", lambda u: u["name"] == F.lit(name))
    )
    return located(rows).select(*BASE, "area_m2", "n_sensors", "cost_min", "cost_max")


def units_with_sensor(pot: DataFrame, sensor: str = "CO2-føler") -> DataFrame:
    rows = pot.filter(F.col("points").isNotNull()).filter(
        F.exists("sensors", lambda s: s["sensor"] == F.lit(sensor))
    )
    qty = F.aggregate(
        F.filter("sensors", lambda s: s["sensor"] == F.lit(sensor)), F.lit(0), lambda acc, s: acc + s["qty"]
    )
    return located(rows.withColumn("qty", qty.cast("int"))).select(*BASE, "area_m2", "qty", "n_sensors")


def units_by_usage(pot: DataFrame, usage: str = "Kontorenhed") -> DataFrame:
    rows = pot.filter(F.col("points").isNotNull() & (F.col("usage") == F.lit(usage)))
    return located(rows).select(*BASE, *FIGURES)


def units_in_municipality(pot: DataFrame, municipality: str = "0102") -> DataFrame:
    rows = pot.filter(F.col("points").isNotNull() & (F.col("municipality") == F.lit(municipality)))
    return located(rows).select(
        *BASE, "municipality", "area_m2", "n_sensors", "cost_min", "cost_max"
    ).orderBy(F.col("cost_max").desc(), F.col("unit_id").asc())


def units_with_facilities(pot: DataFrame) -> DataFrame:
    rows = pot.filter(
        F.col("points").isNotNull()
        & ((F.col("toilets") > 0) | (F.col("bathrooms") > 0) | (F.col("kitchens") > 0))
    )
    return located(rows).select(
        *BASE,
        "toilet_status",
        "kitchen_status",
        "toilets",
        "bathrooms",
        "kitchens",
        "n_sensors",
        "cost_min",
        "cost_max",
    )


def unit_tiers(pot: DataFrame) -> DataFrame:
    rows = pot.filter(F.col("points").isNotNull())
    return located(rows).select(
        "unit_id",
        "register_id",
        "address",
        "usage",
        "latitude",
        "longitude",
        "municipality",
        "area_m2",
        "toilets",
        "bathrooms",
        "kitchens",
        "n_use_cases",
        "n_sensor_types",
        "n_sensors",
        "cost_min",
        "cost_max",
        unit_tier("cost_max").alias("tier"),
    )
