"""What register refreshes changed, which units need one, and how the potential developed over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorplan.operators import sizing
from sensorplan.sources.catalog import Catalog
from sensorplan.sources.register import change_time

FACTS = ("area_m2", "bathrooms", "kitchens", "toilets", "usage")
MEASURES = ("n_sensors", "cost_min", "cost_max")
_SIZED_BY = ("municipality", "area_m2", "toilets_reported", "bathrooms_reported", "usage", "toilet_status", "kitchen_status")


def versions_around(rows: DataFrame, cutoff) -> DataFrame:
    """Each unit's newest version of all (``after``) and its newest from before ``cutoff`` (``before``, or null).

    Both come from one aggregation that combines within each map task, so late and repeated rows
    change nothing and no task holds all versions of a unit.
    """
    version, time = F.struct(*_SIZED_BY), change_time()
    return rows.groupBy("unit_id").agg(
        F.max_by(version, time).alias("after"), F.max_by(version, F.when(time < F.lit(cutoff), time)).alias("before")
    )


def refresh_changes(rows: DataFrame, cat: Catalog, cutoff) -> DataFrame:
    """Units that are new since ``cutoff``, or whose sensor need or cost moved, with the facts that differ."""
    units = versions_around(rows, cutoff)
    kept = [*FACTS, *MEASURES]

    def sized(df: DataFrame, version: str) -> DataFrame:
        found = sizing.potential(df.select("*", f"{version}.*"), cat)
        return found.select(*df.columns, F.struct("municipality", *kept).alias(f"{version}_sized"))

    both = sized(sized(units, "after"), "before")
    now, then = (lambda name: F.col(f"after_sized.{name}")), (lambda name: F.when(F.col("before").isNotNull(), F.col(f"before_sized.{name}")))
    is_new = F.col("before").isNull()
    moved = F.array(*(F.when(~now(name).eqNullSafe(then(name)), F.lit(name)) for name in FACTS))
    result = both.select(
        "unit_id",
        F.when(is_new, "new").otherwise("changed").alias("change"),
        now("municipality").alias("municipality"),
        *(column for name in MEASURES for column in (then(name).alias(f"{name}_before"), now(name).alias(name))),
        F.when(is_new, F.array().cast("array<string>")).otherwise(F.array_compact(moved)).alias("facts"),
    )
    return result.where((F.col("change") == "new") | ~F.forall(F.array(*(F.col(m) == F.col(f"{m}_before") for m in MEASURES)), lambda same: same))


def stale_units(units: DataFrame, cat: Catalog, cutoff) -> DataFrame:
    """Units whose current version is older than ``cutoff``, with their share of the whole portfolio's maximum cost."""
    pot = sizing.potential(units, cat)
    whole = pot.agg(F.sum("cost_max").cast("double")).first()[0] or None
    return pot.where(F.col("changed_at").isNull() | (F.col("changed_at") < F.lit(cutoff))).select(
        "unit_id", "building_id", "municipality", "address", "changed_at", "n_sensors", "cost_max",
        (F.col("cost_max").cast("double") / F.lit(whole).cast("double")).alias("cost_share"),
    )


def _month(time: Column) -> Column:
    """The first day of the UTC month of a timestamp, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int")), "month")


def potential_history(rows: DataFrame, cat: Catalog, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Units, sensors and costs per municipality at the end of every month, as the register stood then.

    A unit's last version of each month adds to its municipality from that month on, and is taken
    out again in the month of the next one.  These changes are added up per month, so the work grows
    with the register's changes and not with units times months.
    """
    first, last = F.lit(first_month), F.lit(last_month)
    month = F.greatest(_month(change_time()), first)
    versions = (
        rows.withColumn("month", month)
        .where(F.col("month") <= last)
        .groupBy("unit_id", "month")
        .agg(F.max_by(F.struct(*_SIZED_BY), change_time()).alias("version"))
    )
    sums = {"n_units": "bigint", "n_sensors": "bigint", "cost_min": "decimal(22,2)", "cost_max": "decimal(22,2)"}
    sized = sizing.potential(versions.select("unit_id", "month", "version.*"), cat).withColumn("n_units", F.lit(1))
    until = F.lead("month").over(Window.partitionBy("unit_id").orderBy("month"))
    signed = lambda when, sign: F.struct(when.alias("month"), *((F.col(name).cast(kind) * sign).cast(kind).alias(name) for name, kind in sums.items()))
    changes = (
        sized.select("municipality", "month", *sums, until.alias("until"))
        .select("municipality", F.inline(F.array(signed(F.col("month"), 1), signed(F.col("until"), -1))))
        .where(F.col("month").isNotNull())
        .groupBy("municipality", "month")
        .agg(*(F.sum(name).alias(name) for name in sums))
    )
    # From here on there is at most one row per municipality and month.
    months = changes.select("municipality", F.explode(F.sequence("month", last, F.expr("interval 1 month"))).alias("at"), *sums)
    totals = months.groupBy("municipality", F.col("at").alias("month")).agg(*(F.sum(name).cast(kind).alias(name) for name, kind in sums.items()))
    return totals.where(F.col("n_units") > 0).select("month", "municipality", *sums)
