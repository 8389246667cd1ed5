"""Portfolio reports over the potential table: investment by usage and municipality, demand, reach.

Every report is a grouped aggregation.  Sums, counts and maxima combine
map-side before the shuffle, so a usage or municipality holding a large share
of the units costs no more than its number of map tasks.  Exact distinct
counts of units need no ``count_distinct`` where a unit appears at most once
per group (one line per unit and sensor or use-case id); where a unit can
appear more than once in a group it is deduplicated per (group, unit) first,
which also combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorplan.functions.rounding import ratio
from sensorplan.functions.tiers import BUILDING_TIER_LABELS, UNIT_TIER_LABELS, building_tier, unit_tier

WIDE_COST = "decimal(22,2)"


def _top(df: DataFrame, n: int | None, *order) -> DataFrame:
    """The first ``n`` rows in ``order``; every row when ``n`` is None (a top-k report, not a cap)."""
    return df if n is None else df.orderBy(*order).limit(n)


def investment_by_usage(pot: DataFrame) -> DataFrame:
    rows = pot.filter(F.col("usage").isNotNull())
    agg = rows.groupBy("usage").agg(
        F.count(F.lit(1)).alias("n_units"),
        F.sum("area_m2").alias("area_m2"),
        F.sum("toilets").alias("toilets"),
        F.sum("bathrooms").alias("bathrooms"),
        F.sum("kitchens").alias("kitchens"),
        F.sum("n_use_cases").alias("_uc"),
        F.sum("n_sensors").alias("n_sensors"),
        F.sum("cost_min").cast(WIDE_COST).alias("cost_min"),
        F.sum("cost_max").cast(WIDE_COST).alias("cost_max"),
    )
    return agg.select(
        "usage",
        "n_units",
        "area_m2",
        "toilets",
        "bathrooms",
        "kitchens",
        ratio(F.col("_uc"), F.col("n_units"), 1).alias("avg_use_cases"),
        "n_sensors",
        "cost_min",
        "cost_max",
    )


def first_in_row(items: str, key) -> Column:
    """Each array element with a flag: true on the first element of its ``key`` within the row.

    A unit's lines all sit in its own row, so "distinct units per key" becomes
    a plain count of flagged elements: no (key, unit) shuffle is needed.
    """
    keys = F.transform(items, key)
    return F.transform(
        items, lambda x, i: F.struct(x.alias("item"), (F.array_position(keys, key(x)) == i + 1).alias("first"))
    )


def demand_by_sensor(pot: DataFrame, n: int | None = None) -> DataFrame:
    """Per sensor name: units needing it, total qty and costs over every unit's sensor lines.

    A single aggregation keyed by the sensor name; partial sums leave each
    map task with one row per sensor, whatever the number of units.
    """
    lines = pot.select(F.inline(first_in_row("sensors", lambda s: s["sensor"])))
    agg = lines.groupBy(F.col("item.sensor").alias("sensor")).agg(
        F.count_if("first").alias("n_units"),
        F.sum("item.qty").alias("qty"),
        F.sum("item.cost_min").cast(WIDE_COST).alias("cost_min"),
        F.sum("item.cost_max").cast(WIDE_COST).alias("cost_max"),
    )
    return _top(agg, n, F.col("qty").desc(), F.col("sensor").asc())


def use_case_popularity(pot: DataFrame, n: int | None = None) -> DataFrame:
    """Per (name, category) of assigned use cases: how many units it applies to."""
    pairs = pot.select(
        F.explode(F.array_distinct(F.transform("use_cases", lambda u: F.struct(u["name"].alias("name"), u["category"].alias("category"))))).alias("uc")
    )
    agg = pairs.groupBy(F.col("uc.name").alias("name"), F.col("uc.category").alias("category")).agg(
        F.count(F.lit(1)).alias("n_units")
    )
    return _top(agg, n, F.col("n_units").desc(), F.col("name").asc(), F.col("category").asc())


def investment_by_municipality(pot: DataFrame) -> DataFrame:
    rows = pot.filter(F.col("municipality").isNotNull())
    return rows.groupBy("municipality").agg(
        F.count(F.lit(1)).alias("n_units"),
        F.sum("n_sensors").alias("n_sensors"),
        F.sum("cost_min").cast(WIDE_COST).alias("cost_min"),
        F.sum("cost_max").cast(WIDE_COST).alias("cost_max"),
    )


def facilities_by_usage(pot: DataFrame, n: int | None = None) -> DataFrame:
    rows = pot.filter(F.col("usage").isNotNull())
    agg = rows.groupBy("usage").agg(
        F.count(F.lit(1)).alias("n_units"),
        F.sum("toilets").alias("toilets"),
        F.sum("bathrooms").alias("bathrooms"),
        F.sum("kitchens").alias("kitchens"),
    )
    agg = agg.withColumn("total_facilities", F.col("toilets") + F.col("bathrooms") + F.col("kitchens"))
    return _top(agg, n, F.col("total_facilities").desc(), F.col("usage").asc())


def category_reach(pot: DataFrame) -> DataFrame:
    """Per use-case category: units with at least one assigned use case of it."""
    cats = pot.select(
        F.explode(F.array_distinct(F.filter(F.transform("use_cases", lambda u: u["category"]), lambda c: c.isNotNull()))).alias("category")
    )
    return cats.groupBy("category").agg(F.count(F.lit(1)).alias("n_units"))


def portfolio_totals(pot: DataFrame) -> DataFrame:
    """One row over units that need sensors; with none, ``n_units`` is 0 and sums are NULL."""
    rows = pot.filter(F.col("n_sensors") > 0)
    return rows.agg(
        F.count(F.lit(1)).alias("n_units"),
        F.sum("n_sensors").alias("n_sensors"),
        F.sum("n_use_cases").alias("n_use_cases"),
        F.sum("cost_min").cast(WIDE_COST).alias("cost_min"),
        F.sum("cost_max").cast(WIDE_COST).alias("cost_max"),
        F.sum("toilets").alias("toilets"),
        F.sum("bathrooms").alias("bathrooms"),
        F.sum("kitchens").alias("kitchens"),
    )


def tier_distribution(pot: DataFrame) -> DataFrame:
    """Units and buildings per tier, every tier listed (0 when empty).

    One aggregate per building counts its units in each unit tier and sums its
    cost, so both scales come from a single pass over the potential.  Units
    without a building are counted as units only.
    """
    in_tier = {f"_units_{k}": unit_tier("cost_max") == label for k, label in enumerate(UNIT_TIER_LABELS)}
    per_building = pot.groupBy("building_id").agg(
        *[F.count_if(hit).alias(name) for name, hit in in_tier.items()],
        F.sum("cost_max").cast(WIDE_COST).alias("cost_max"),
    )
    is_building = F.col("building_id").isNotNull()
    counts = [("unit", label, F.sum(name)) for label, name in zip(UNIT_TIER_LABELS, in_tier, strict=True)] + [
        ("building", label, F.count_if(is_building & (building_tier("cost_max") == label))) for label in BUILDING_TIER_LABELS
    ]
    totals = per_building.agg(*[n.alias(f"_{k}") for k, (_, _, n) in enumerate(counts)])
    rows = [
        F.struct(F.lit(scale).alias("scale"), F.lit(label).alias("tier"), F.coalesce(F.col(f"_{k}"), F.lit(0)).cast("bigint").alias("n"))
        for k, (scale, label, _) in enumerate(counts)
    ]
    return totals.select(F.inline(F.array(*rows)))


def approx_buildings_by_municipality(pot: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per municipality: exact units and a HyperLogLog++ estimate of distinct buildings.

    The sketch merges map-side and has a fixed size per group, so the cost
    does not depend on how many buildings a municipality holds.
    """
    rows = pot.filter(F.col("building_id").isNotNull() & F.col("municipality").isNotNull())
    return rows.groupBy("municipality").agg(
        F.count(F.lit(1)).alias("n_units"),
        F.approx_count_distinct("building_id", rsd).cast("double").alias("n_buildings_approx"),
    )


def cost_quantiles_by_usage(pot: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per usage: exact units and approximate 50th, 90th and 99th percentiles of unit maximum cost.

    ``percentile_approx`` keeps a bounded summary per group (rank error at
    most n / ``accuracy``) and returns values that occur in the data.
    """
    rows = pot.filter(F.col("usage").isNotNull())
    agg = rows.groupBy("usage").agg(
        F.count(F.lit(1)).alias("n_units"),
        F.percentile_approx("cost_max", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "usage",
        "n_units",
        F.col("q")[0].cast("decimal(12,2)").alias("p50"),
        F.col("q")[1].cast("decimal(12,2)").alias("p90"),
        F.col("q")[2].cast("decimal(12,2)").alias("p99"),
    )
