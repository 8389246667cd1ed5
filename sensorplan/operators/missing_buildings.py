"""Find the building of units registered without one, from units at the same street address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def street(address: Column | str) -> Column:
    """The street part of an address: up to the first comma, in lower case, without outer spaces."""
    return F.trim(F.lower(F.substring_index(address, ",", 1)))


def building_evidence(units: DataFrame) -> DataFrame:
    """Per municipality and street address: how many buildings units there name, and the smallest of them.

    Ids are first reduced to distinct ones, which combines within each map task, so a street
    shared by a large estate sends one row per building and task.
    """
    named = units.where(F.col("building_id").isNotNull() & F.col("municipality").isNotNull()).select(
        "municipality", street("address").alias("street"), "building_id"
    )
    return (
        named.where(F.col("street") != "")
        .distinct()
        .groupBy("municipality", "street")
        .agg(F.count(F.lit(1)).alias("n_candidates"), F.min("building_id").alias("found"))
    )


def with_missing_buildings(units: DataFrame, evidence: DataFrame) -> DataFrame:
    """Fill in ``building_id`` where a unit has none and its address names exactly one building.

    Adds ``n_candidates``: the buildings at the unit's street address in its municipality, or null for
    units that had a building all along.  ``evidence`` comes from ``building_evidence``, stored first:
    both sides are then read straight into the join, so Spark can split a street that very many
    units share.
    """
    missing = F.col("building_id").isNull()
    at_home = units.where(~missing).withColumn("n_candidates", F.lit(None).cast("bigint"))
    found = (
        units.where(missing)
        .withColumn("street", street("address"))
        .join(evidence, ["municipality", "street"], "left")
        .withColumn("building_id", F.when(F.col("n_candidates") == 1, F.col("found")))
        .withColumn("n_candidates", F.coalesce("n_candidates", F.lit(0)))
    )
    return at_home.unionByName(found.select(at_home.columns))
