"""Which sensors buildings need together: every pair and triple, as candidates for new bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorplan.operators.building_need import sensor_need
from sensorplan.operators.bundles import MOTION_SENSOR_ID, PRESENCE_SENSOR_ID
from sensorplan.sources.catalog import Catalog

WIDE_COST = "decimal(22,2)"


def equal_needs(pot: DataFrame, cat: Catalog | None = None) -> DataFrame:
    """Distinct building needs (sensor ids with quantities, by id) and how many buildings have each."""
    whole = sensor_need(pot, cat).select(F.filter("need", lambda s: s["qty"] > 0).alias("need")).where(F.size("need") > 0)
    return whole.groupBy("need").agg(F.count(F.lit(1)).alias("n"))


def sensor_sets(needs: DataFrame) -> DataFrame:
    """Per set of two or three sensors: the buildings that need all of them, and how many such sets they could use.

    Buildings with equal needs are listed once, with their number.  A building needs at most as many
    sensor types as the catalog has, and sets are added up within each map task, so a task sends at
    most one row per set.
    """
    after = lambda items, place: F.slice(items, F.col(place) + 2, F.size(items))
    pairs = (
        needs.select("n", "need", F.posexplode("need").alias("i", "a"))
        .select("n", "a", after("need", "i").alias("rest"))
        .select("n", "a", "rest", F.posexplode("rest").alias("j", "b"))
        .select("n", "a", "b", after("rest", "j").alias("rest"))
    )
    sets = pairs.select("n", "a", "b", F.explode(F.concat(F.array(F.lit(None)), "rest")).alias("c"))
    ids = F.array_compact(F.array("a.sensor_id", "b.sensor_id", "c.sensor_id"))
    least = F.least("a.qty", "b.qty", "c.qty")  # ignores the null of a pair
    counted = sets.groupBy(ids.alias("ids")).agg(F.sum("n").alias("n_buildings"), F.sum(F.col("n") * least).alias("qty"))
    return counted.where(~(F.array_contains("ids", PRESENCE_SENSOR_ID) & F.array_contains("ids", MOTION_SENSOR_ID)))


def bundle_candidates(pot: DataFrame, cat: Catalog) -> DataFrame:
    """Every set of sensors needed together, with its price bought separately and whether a bundle has it.

    Presence and motion sensor never share a set, since bundles count them as one part.
    """
    sets = sensor_sets(equal_needs(pot, cat))
    price = lambda name: F.sum(F.coalesce(name, F.lit(0)))
    prices = (
        sets.select("ids", F.explode("ids").alias("sensor_id"))
        .join(cat.sensors.select("sensor_id", "price_min", "price_max"), "sensor_id")
        .groupBy("ids")
        .agg(price("price_min").alias("price_min"), price("price_max").alias("price_max"))
    )
    # A bundle's parts, each needed once, contain the same pairs and triples as a building with that need.
    active = cat.bundles.where("active").select("bundle_id")
    one_each = F.sort_array(F.collect_set(F.struct("sensor_id", F.lit(1).cast("bigint").alias("qty"))))
    parts = cat.bundle_parts.join(active, "bundle_id").groupBy("bundle_id").agg(one_each.alias("need"))
    bundled = sensor_sets(parts.withColumn("n", F.lit(1))).select("ids", F.lit(True).alias("in_bundle"))
    pieces = F.col("qty").cast("decimal(20,0)")
    return sets.join(prices, "ids").join(bundled, "ids", "left").select(
        F.array_join(F.col("ids").cast("array<string>"), "+").alias("sensor_ids"),
        "n_buildings",
        "qty",
        (pieces * F.col("price_min")).cast(WIDE_COST).alias("separate_min"),
        (pieces * F.col("price_max")).cast(WIDE_COST).alias("separate_max"),
        F.coalesce("in_bundle", F.lit(False)).alias("in_bundle"),
    )
