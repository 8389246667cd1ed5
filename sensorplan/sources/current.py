"""The current units and their potential as stored tables that register changes are merged into."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorplan.operators import sizing
from sensorplan.sources.catalog import Catalog
from sensorplan.sources.keyed_table import KeyedTable
from sensorplan.sources.register import change_time, normalise_ids
from sensorplan.sources.snapshots import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from sensorplan.sources.tables import REGISTER_UNITS


def units_table(spark: SparkSession, root: str) -> KeyedTable:
    """The newest version of every unit, below ``root``."""
    return KeyedTable(spark, f"{root}/units", "unit_id", REGISTER_UNITS)


def potential_table(spark: SparkSession, root: str) -> KeyedTable:
    """The potential of every current unit, below ``root``."""
    return KeyedTable(spark, f"{root}/potential", "unit_id", SNAPSHOT_SCHEMA)


def merge_units(units: KeyedTable, changes: DataFrame) -> DataFrame:
    """Merge register rows into the current units; returns the units they name, as now stored.

    The newest ``changed_at`` wins per unit, so late, repeated and already merged rows change nothing.
    """
    return units.upsert(normalise_ids(changes), change_time())


def refresh(units: KeyedTable, potential: KeyedTable, changes: DataFrame, cat: Catalog) -> None:
    """Merge register rows and recompute the potential of the units they name, and only of those.

    Both tables rewrite only the parts that hold such units.
    """
    recomputed = sizing.compute_potential(merge_units(units, changes), cat).withColumn("updated_at", F.current_timestamp())
    potential.upsert(recomputed.select(*SNAPSHOT_COLUMNS))
