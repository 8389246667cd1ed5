"""What each level of ambition costs: the investment if only use cases of some relevance are carried out.

A unit's need for a sensor is the largest quantity that any of its rules asks
for.  Taken from the most relevant rule down, the need grows in steps, and a step
counts for every ambition that includes its rule.  The steps of all units add up, so one
pass over the units prices all ten levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorplan.functions import facilities as fac
from sensorplan.operators.sizing import matched_rules, with_facilities
from sensorplan.sources.catalog import Catalog

WIDE_COST = "decimal(22,2)"
LEVELS = range(1, 11)
DEFAULT_RELEVANCE = 5


def relevance_plan(cat: Catalog) -> DataFrame:
    """Per usage text and sensor: its prices and its rules, the most relevant first.

    A rule's ``level`` is the highest of the ten levels that includes it.  Rules below the lowest level never apply.
    """
    level = F.least(F.coalesce("relevance", F.lit(DEFAULT_RELEVANCE)), F.lit(LEVELS[-1]))
    rules = matched_rules(cat).withColumn("level", level).where(F.col("level") >= LEVELS[0])
    return rules.groupBy("usage", "sensor_id").agg(
        F.first("price_min").alias("price_min"),
        F.first("price_max").alias("price_max"),
        F.sort_array(F.collect_set(F.struct("level", F.coalesce("basis", F.lit("")).alias("basis"))), asc=False).alias("rules"),
    ).groupBy("usage").agg(
        F.collect_list(F.struct("price_min", "price_max", "rules")).alias("sensors"), F.max(F.col("rules")[0]["level"]).alias("top_level")
    )


def cost_by_relevance(current_units: DataFrame, cat: Catalog) -> DataFrame:
    """Per municipality code (null is a group of its own) and least relevance: units that need sensors, sensors and costs."""
    profile = ["municipality", "usage", "toilets", "bathrooms", "kitchens", "area"]
    # Units of equal size and facilities need the same; an area of whole 100 m² steps sizes like the unit's own.
    area = (F.ceil(F.col("sizing_area") / 100) * 100).cast("int")
    profiles = with_facilities(current_units).withColumn("area", area).groupBy(*profile).agg(F.count(F.lit(1)).alias("n"))
    sized = profiles.join(cat.stored("relevance_plan", relevance_plan), "usage", "left")

    quantity = lambda basis: fac.rule_quantity(basis, F.col("toilets"), F.col("bathrooms"), F.col("kitchens"), F.col("area"))
    by_rule = F.transform("sensor.rules", lambda rule: F.struct(rule["level"].alias("level"), quantity(rule["basis"]).alias("qty")))
    lines = sized.select("*", F.posexplode_outer("sensors").alias("place", "sensor")).withColumn("rules", by_rule)
    need = lambda level: F.coalesce(F.array_max(F.transform(F.filter("rules", lambda r: r["level"] >= level), lambda r: r["qty"])), F.lit(0))
    price = lambda name: F.coalesce(F.col(f"sensor.{name}"), F.lit(0))
    pieces = lines.select(
        "municipality",
        F.when(F.col("place") == 0, F.col("n")).otherwise(0).alias("units"),  # once per profile
        "top_level",
        price("price_min").alias("low"),
        price("price_max").alias("high"),
        F.transform(F.array(*map(need, LEVELS)), lambda qty: qty * F.col("n")).alias("qty"),
    )

    def level_sums(place: int, level: int) -> Column:
        qty = F.col("qty")[place]
        cost = lambda name: F.sum(qty.cast("decimal(20,0)") * F.col(name)).cast(WIDE_COST)
        return F.struct(
            F.lit(level).alias("min_relevance"),
            F.sum(F.when(F.col("top_level") >= level, F.col("units")).otherwise(0)).alias("n_units"),
            F.sum(qty).alias("n_sensors"),
            cost("low").alias("cost_min"),
            cost("high").alias("cost_max"),
        )

    return pieces.groupBy("municipality").agg(F.array(*(level_sums(*at) for at in enumerate(LEVELS))).alias("levels")).select("municipality", F.inline("levels"))
