"""Catalog scenarios: changed rules or prices applied to an immutable catalog.

A scenario never edits the stored catalog.  Each function returns a new
:class:`Catalog` whose tables are the stored ones with one change applied as
a filter, an anti join or a keyed replacement, so re-costing a portfolio
under a scenario is the ordinary sizing job with another (still small,
still stored once) usage plan.

The named profiles compare the catalog as stored with the effect of two
maintenance changes: ``effective`` (two wrong rules removed and one use case
withdrawn), ``intended`` (additionally, the CO2 sensor sized per 500 m²) and
``additive`` (as intended, with rule quantities summed rather than maxed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorplan.sources.catalog import Catalog

# The maintenance change behind the patched profiles: (use case, sensor) rules
# to remove, the use case to withdraw, and the CO2 sensor's new basis.
PATCH_REMOVED_RULES = ((2, 3), (2, 18))
PATCH_WITHDRAWN_USE_CASE = 22
CO2_SENSOR_ID = 12
CO2_BASIS = "area_500"

PROFILES = ("base", "effective", "intended", "additive")


def without_sensor(cat: Catalog, sensor_id: int) -> Catalog:
    """The sensor is withdrawn from sale (inactive); its use cases stay assigned."""
    sensors = cat.sensors.withColumn(
        "active", F.when(F.col("sensor_id") == F.lit(sensor_id), F.lit(False)).otherwise(F.col("active"))
    )
    return cat.replace(sensors=sensors)


def with_prices(cat: Catalog, overrides: DataFrame) -> Catalog:
    """New prices by exact sensor name; a NULL override price keeps the catalog's."""
    o = overrides.select(
        "sensor", F.col("price_min").alias("_new_min"), F.col("price_max").alias("_new_max")
    ).dropDuplicates(["sensor"])
    cols = [c for c in cat.sensors.columns]
    sensors = cat.sensors.join(o, "sensor", "left").select(
        *[
            F.coalesce(F.col("_new_min"), F.col("price_min")).cast("decimal(10,2)").alias("price_min")
            if c == "price_min"
            else F.coalesce(F.col("_new_max"), F.col("price_max")).cast("decimal(10,2)").alias("price_max")
            if c == "price_max"
            else F.col(c)
            for c in cols
        ]
    )
    return cat.replace(sensors=sensors)


def with_basis(cat: Catalog, sensor_id: int, basis: str) -> Catalog:
    """Every rule of the sensor takes the new quantity basis."""
    rules = cat.sensor_rules.withColumn(
        "basis", F.when(F.col("sensor_id") == F.lit(sensor_id), F.lit(basis)).otherwise(F.col("basis"))
    )
    return cat.replace(sensor_rules=rules)


def without_rules(cat: Catalog, pairs) -> Catalog:
    """The (use case, sensor) rules are deleted; use cases stay assigned."""
    spark = cat.sensor_rules.sparkSession
    gone = spark.createDataFrame([(int(u), int(s)) for u, s in pairs], "use_case_id int, sensor_id int")
    rules = cat.sensor_rules.join(gone, ["use_case_id", "sensor_id"], "left_anti")
    return cat.replace(sensor_rules=rules)


def without_use_case(cat: Catalog, use_case_id: int) -> Catalog:
    """The use case is withdrawn with its usage rules and sensor rules."""
    keep = F.col("use_case_id") != F.lit(use_case_id)
    return cat.replace(
        use_cases=cat.use_cases.filter(keep),
        usage_rules=cat.usage_rules.filter(keep),
        sensor_rules=cat.sensor_rules.filter(keep),
    )


def profile(cat: Catalog, name: str) -> tuple[Catalog, str]:
    """The catalog and quantity merge of a named profile."""
    if name not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}")
    if name == "base":
        return cat, "max"
    patched = without_use_case(without_rules(cat, PATCH_REMOVED_RULES), PATCH_WITHDRAWN_USE_CASE)
    if name == "effective":
        return patched, "max"
    intended = with_basis(patched, CO2_SENSOR_ID, CO2_BASIS)
    return intended, ("max" if name == "intended" else "sum")
