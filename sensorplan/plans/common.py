"""Shared inputs of the ready jobs: current units, the catalog and the potential."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorplan.operators import sizing
from sensorplan.sources.catalog import Catalog, load_catalog
from sensorplan.sources.register import latest_unit_versions
from sensorplan.sources.tables import read_register_units


TASKS_A_SPLIT = 4  # a split is at most 128 MB of compressed register rows by default, too many to sort in one task


def register_tasks(register: DataFrame) -> int:
    """How many tasks to deal the register's rows to, so that a task's share stays small however large the register."""
    return TASKS_A_SPLIT * max(1, register.rdd.getNumPartitions())


def current_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The register's current unit versions (one row per unit)."""
    register = read_register_units(spark, tables_dir)
    return latest_unit_versions(register.repartition(register_tasks(register), "unit_id"))


def catalog(spark: SparkSession, tables_dir: str) -> Catalog:
    return load_catalog(spark, tables_dir)


def potential(spark: SparkSession, tables_dir: str, cat: Catalog | None = None, merge: str = "max") -> DataFrame:
    """The enriched potential of every current unit under the stored (or a given) catalog."""
    cat = cat if cat is not None else catalog(spark, tables_dir)
    return sizing.potential(current_units(spark, tables_dir), cat, merge)


def potential_by_building(spark: SparkSession, tables_dir: str, cat: Catalog) -> DataFrame:
    """The enriched potential of the current units that have a building, with a building's units in one task.

    Units move before they are sized, so that what is added up by building afterwards needs no further shuffle.
    """
    tasks = register_tasks(read_register_units(spark, tables_dir))
    units = current_units(spark, tables_dir).where(F.col("building_id").isNotNull())
    return sizing.potential(units.repartition(tasks, "building_id"), cat)
