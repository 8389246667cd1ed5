"""How much of the portfolio's sensor cost hangs on each rule in force.

A sensor's quantity in a unit is the largest quantity any of its matched
rules asks for.  Deleting one (use case, sensor) rule therefore lowers a
unit's cost only where that rule alone asks for the most: the quantity drops
to the next largest rule's (or to none).  Summed over the portfolio, that is
exactly what re-costing without the rule would save, for every rule at once
and with one pass over the units instead of one re-costing per rule.

Quantities depend on a unit only through its usage, facility counts and its
area in steps of 100 m² (the 500 m² step follows from that one).  Units are
first counted per such *profile* with partial aggregation, so the fact table
is reduced map-side before its only shuffle; everything after works on the
profiles and the small rule table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorplan.functions import facilities as fac
from sensorplan.operators.sizing import matched_rules, with_facilities
from sensorplan.sources.catalog import Catalog

WIDE_COST = "decimal(22,2)"

IMPACT_COLUMNS = (
    "use_case_id",
    "use_case",
    "sensor_id",
    "sensor",
    "basis",
    "n_units",
    "n_units_binding",
    "qty_saved",
    "cost_min_saved",
    "cost_max_saved",
)

_PROFILE = ("usage", "toilets", "bathrooms", "kitchens", "area_steps")


def unit_profiles(current_units: DataFrame) -> DataFrame:
    """Units counted per (usage, toilets, bathrooms, kitchens, 100 m² steps) with a usage."""
    return (
        with_facilities(current_units)
        .filter(F.col("usage").isNotNull())
        .select("usage", "toilets", "bathrooms", "kitchens", F.ceil(F.col("sizing_area") / F.lit(100)).cast("int").alias("area_steps"))
        .groupBy(*_PROFILE)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def rule_cost_impact(current_units: DataFrame, cat: Catalog) -> DataFrame:
    """Per rule in force: units it applies to, units where it sets the quantity, and what deleting it saves."""
    matched = cat.stored("matched_rules", matched_rules)
    rules = matched.select("usage", "use_case_id", "sensor_id", "basis", "price_min", "price_max")
    profiles = unit_profiles(current_units)
    # An area of whole 100 m² steps sizes exactly like the unit's own area.
    qty = fac.rule_quantity(
        F.col("basis"), F.col("toilets"), F.col("bathrooms"), F.col("kitchens"), F.col("area_steps") * F.lit(100)
    )
    lines = profiles.join(rules, "usage").withColumn("qty", qty)

    applies = lines.groupBy("use_case_id", "sensor_id").agg(F.sum("n").alias("n_units"))

    ranked = lines.groupBy(*_PROFILE, "sensor_id").agg(
        F.sort_array(F.collect_list(F.struct("qty", "use_case_id")), asc=False).alias("r"),
        F.first("n").alias("n"),
        F.first("price_min").alias("price_min"),
        F.first("price_max").alias("price_max"),
    )
    # Only the rule asking for the most can matter, and only by its lead over the runner-up.
    lead = F.get("r", 0)["qty"] - F.coalesce(F.get("r", 1)["qty"], F.lit(0))
    binding = ranked.select(
        F.get("r", 0)["use_case_id"].alias("use_case_id"),
        "sensor_id",
        "n",
        lead.alias("lead"),
        "price_min",
        "price_max",
    ).filter(F.col("lead") > 0)
    saved_qty = (F.col("n") * F.col("lead")).cast("decimal(20,0)")
    saved = binding.groupBy("use_case_id", "sensor_id").agg(
        F.sum("n").alias("n_units_binding"),
        F.sum(F.col("n") * F.col("lead")).alias("qty_saved"),
        F.sum(saved_qty * F.coalesce("price_min", F.lit(0))).cast(WIDE_COST).alias("cost_min_saved"),
        F.sum(saved_qty * F.coalesce("price_max", F.lit(0))).cast(WIDE_COST).alias("cost_max_saved"),
    )

    in_force = (
        matched.select("use_case_id", "sensor_id", "basis", "sensor")
        .dropDuplicates(["use_case_id", "sensor_id"])
        .join(cat.use_cases.select("use_case_id", F.col("name").alias("use_case")).dropDuplicates(["use_case_id"]), "use_case_id", "left")
    )
    zero = F.lit(0).cast(WIDE_COST)
    return (
        in_force.join(applies, ["use_case_id", "sensor_id"], "left")
        .join(saved, ["use_case_id", "sensor_id"], "left")
        .select(
            "use_case_id",
            "use_case",
            "sensor_id",
            "sensor",
            "basis",
            F.coalesce("n_units", F.lit(0)).cast("bigint").alias("n_units"),
            F.coalesce("n_units_binding", F.lit(0)).cast("bigint").alias("n_units_binding"),
            F.coalesce("qty_saved", F.lit(0)).cast("bigint").alias("qty_saved"),
            F.coalesce("cost_min_saved", zero).alias("cost_min_saved"),
            F.coalesce("cost_max_saved", zero).alias("cost_max_saved"),
        )
    )
