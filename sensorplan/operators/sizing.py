"""Sizing and pricing: which use cases and sensors each unit needs, how many, and at what cost.

Which use cases and sensors apply depends only on a unit's usage text; only
the quantities depend on the unit.  So the catalog is first folded into a
*usage plan* — one row per usage text holding its use cases, and per sensor
the prices, primary flag, use-case ids and one basis per rule — and that small
table, stored once per catalog content, is joined to the units as a broadcast.  Quantities and totals are
then array expressions on each row.  Sizing the whole portfolio therefore
never shuffles the fact table; the only exchange upstream is the one that
picks each unit's current version.

Two merges of rule quantities into one sensor quantity exist:

* ``max``  — a sensor serves all its use cases; its qty is the largest rule qty.
* ``sum``  — each matched (use case, sensor) rule adds its own qty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorplan.functions import facilities as fac
from sensorplan.sources.catalog import Catalog

MERGES = ("max", "sum")
COST = "decimal(12,2)"
WIDE_COST = "decimal(22,2)"

POTENTIAL_COLUMNS = (
    "unit_id",
    "register_id",
    "building_id",
    "municipality",
    "address",
    "points",
    "usage",
    "area_m2",
    "toilets",
    "bathrooms",
    "kitchens",
    "n_use_cases",
    "n_sensor_types",
    "n_sensors",
    "cost_min",
    "cost_max",
)


# --------------------------------------------------------------------------- catalog side


def active_sensors(cat: Catalog) -> DataFrame:
    """Sensors on sale: ``active`` true (a NULL flag counts as inactive)."""
    return cat.sensors.filter(F.col("active") == F.lit(True)).select(
        "sensor_id", "sensor", "price_min", "price_max"
    )


def matched_rules(cat: Catalog) -> DataFrame:
    """Every (usage, use case, sensor) rule in force: usage rule × sensor rule of an active sensor."""
    usage_rules = cat.usage_rules.select("usage", "use_case_id", "relevance").distinct()
    rules = (
        cat.sensor_rules.select("use_case_id", "sensor_id", "is_primary", "basis")
        .distinct()
        .join(active_sensors(cat), "sensor_id")
    )
    return usage_rules.join(rules, "use_case_id")


def usage_plan(cat: Catalog) -> DataFrame:
    """One row per usage text of the rules: its use cases and per-sensor sizing rules.

    Columns: ``usage``, ``n_use_cases``, ``use_cases`` (array sorted by
    relevance descending, then id), ``sensors`` (array sorted by sensor id, each
    with its rules' ``bases``) and ``groups`` (the sensors folded by identical
    basis lists, with summed prices, so totals need one term per distinct list).
    """
    usage_rules = cat.usage_rules.select("usage", "use_case_id", "relevance").distinct()
    counts = usage_rules.groupBy("usage").agg(
        F.count_distinct("use_case_id").cast("int").alias("n_use_cases")
    )

    uc = cat.use_cases.select("use_case_id", "name", "category", "link")
    ranked = usage_rules.join(uc, "use_case_id").groupBy("usage").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("relevance").isNull().alias("_k1"),
                    (-F.col("relevance")).alias("_k2"),
                    F.col("use_case_id"),
                    F.col("name"),
                    F.col("category"),
                    F.col("relevance"),
                    F.col("link"),
                )
            )
        ).alias("_uc")
    )
    ranked = ranked.select(
        "usage",
        F.transform(
            "_uc",
            lambda u: F.struct(
                u["use_case_id"].alias("use_case_id"),
                u["name"].alias("name"),
                u["category"].alias("category"),
                u["relevance"].alias("relevance"),
                u["link"].alias("link"),
            ),
        ).alias("use_cases"),
    )

    per_sensor = matched_rules(cat).groupBy("usage", "sensor_id").agg(
        F.first("sensor").alias("sensor"),
        F.first("price_min").alias("price_min"),
        F.first("price_max").alias("price_max"),
        F.coalesce(F.bool_or(F.coalesce("is_primary", F.lit(False))), F.lit(False)).alias("is_primary"),
        F.array_sort(F.collect_set("use_case_id")).alias("use_case_ids"),
        F.array_sort(F.collect_list(F.coalesce("basis", F.lit("")))).alias("bases"),
    )
    sensors = per_sensor.groupBy("usage").agg(
        F.sort_array(
            F.collect_list(
                F.struct("sensor_id", "sensor", "price_min", "price_max", "is_primary", "use_case_ids", "bases")
            )
        ).alias("sensors")
    )
    groups = (
        per_sensor.groupBy("usage", "bases")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n"),
            F.sum(F.coalesce("price_min", F.lit(0))).cast(WIDE_COST).alias("price_min"),
            F.sum(F.coalesce("price_max", F.lit(0))).cast(WIDE_COST).alias("price_max"),
        )
        .groupBy("usage")
        .agg(F.collect_list(F.struct("bases", "n", "price_min", "price_max")).alias("groups"))
    )
    return (
        counts.join(ranked, "usage", "left")
        .join(sensors, "usage", "left")
        .join(groups, "usage", "left")
    )


# --------------------------------------------------------------------------- unit side


def with_facilities(units: DataFrame) -> DataFrame:
    """Add ``toilets``, ``bathrooms``, ``kitchens`` and ``sizing_area``."""
    return units.withColumns(
        {
            "toilets": fac.toilets(),
            "bathrooms": fac.bathrooms(),
            "kitchens": fac.kitchens(),
            "sizing_area": fac.sizing_area(),
        }
    )


def _qty_of(basis: Column) -> Column:
    return fac.rule_quantity(
        basis, F.col("toilets"), F.col("bathrooms"), F.col("kitchens"), F.col("sizing_area")
    )


def _merged_qty(bases: Column, merge: str) -> Column:
    quantities = F.transform(bases, _qty_of)
    if merge == "max":
        return F.array_max(quantities)
    if merge == "sum":
        return F.aggregate(quantities, F.lit(0), lambda acc, q: acc + q)
    raise ValueError(f"merge must be one of {MERGES}, not {merge!r}")


def _empty(col: str, ddl: str) -> Column:
    return F.coalesce(F.col(col), F.array().cast(ddl))


_USE_CASES_DDL = "array<struct<use_case_id:int,name:string,category:string,relevance:int,link:string>>"
_SENSORS_DDL = (
    "array<struct<sensor_id:int,sensor:string,price_min:decimal(10,2),price_max:decimal(10,2),"
    "is_primary:boolean,use_case_ids:array<int>,bases:array<string>>>"
)
_GROUPS_DDL = "array<struct<bases:array<string>,n:int,price_min:decimal(22,2),price_max:decimal(22,2)>>"


def potential(units: DataFrame, cat: Catalog, merge: str = "max") -> DataFrame:
    """The enriched potential of every unit: one row out per row in.

    Keeps every input column and adds the facility counts, the counts and
    costs, the ``use_cases`` array and the ``sensors`` array (each entry with
    its merged ``qty`` and costs).  Columns a caller does not use are pruned by
    the optimizer, so reports that only need totals never build the arrays.
    """
    if merge not in MERGES:
        raise ValueError(f"merge must be one of {MERGES}, not {merge!r}")
    df = with_facilities(units).join(cat.stored("usage_plan", usage_plan), "usage", "left")
    df = df.withColumns(
        {
            "use_cases": _empty("use_cases", _USE_CASES_DDL),
            "_sensors": _empty("sensors", _SENSORS_DDL),
            "groups": _empty("groups", _GROUPS_DDL),
            "n_use_cases": F.coalesce(F.col("n_use_cases"), F.lit(0)).cast("int"),
        }
    ).drop("sensors")
    # Each quantity is computed once per element; costs are derived from it in a second pass.
    group_qty = F.transform(
        "groups",
        lambda g: F.struct(
            g["n"].alias("n"), _merged_qty(g["bases"], merge).alias("qty"), g["price_min"].alias("pmin"), g["price_max"].alias("pmax")
        ),
    )
    group_terms = F.transform(
        group_qty,
        lambda g: F.struct(
            g["n"].alias("n"),
            (g["qty"] * g["n"]).alias("q"),
            (g["qty"].cast("decimal(10,0)") * g["pmin"]).cast(WIDE_COST).alias("cmin"),
            (g["qty"].cast("decimal(10,0)") * g["pmax"]).cast(WIDE_COST).alias("cmax"),
        ),
    )
    df = df.withColumn("_terms", group_terms)
    zero = F.lit(0).cast(WIDE_COST)
    df = df.withColumns(
        {
            "n_sensor_types": F.aggregate("_terms", F.lit(0), lambda acc, t: acc + t["n"]).cast("int"),
            "n_sensors": F.aggregate("_terms", F.lit(0), lambda acc, t: acc + t["q"]).cast("int"),
            "cost_min": F.aggregate("_terms", zero, lambda acc, t: (acc + t["cmin"]).cast(WIDE_COST)).cast(COST),
            "cost_max": F.aggregate("_terms", zero, lambda acc, t: (acc + t["cmax"]).cast(WIDE_COST)).cast(COST),
            "sensors": F.transform(
                F.transform("_sensors", lambda s: F.struct(s.alias("s"), _merged_qty(s["bases"], merge).alias("qty"))),
                _sized_sensor,
            ),
        }
    )
    return df.drop("_sensors", "_terms", "groups")


def _sized_sensor(e: Column) -> Column:
    s, qty = e["s"], e["qty"]
    return F.struct(
        s["sensor_id"].alias("sensor_id"),
        s["sensor"].alias("sensor"),
        qty.alias("qty"),
        s["price_min"].alias("price_min"),
        s["price_max"].alias("price_max"),
        (qty.cast("decimal(10,0)") * F.coalesce(s["price_min"], F.lit(0))).cast(COST).alias("cost_min"),
        (qty.cast("decimal(10,0)") * F.coalesce(s["price_max"], F.lit(0))).cast(COST).alias("cost_max"),
        s["is_primary"].alias("is_primary"),
        s["use_case_ids"].alias("use_case_ids"),
        s["bases"].alias("bases"),
    )


def compute_potential(current_units: DataFrame, cat: Catalog, merge: str = "max") -> DataFrame:
    """The potential table's documented columns for every current unit."""
    return potential(current_units, cat, merge).select(*POTENTIAL_COLUMNS)


def facility_counts(current_units: DataFrame) -> DataFrame:
    return with_facilities(current_units).select("unit_id", "toilets", "bathrooms", "kitchens", "sizing_area")


# --------------------------------------------------------------------------- line views


def unit_sensor_lines(pot: DataFrame) -> DataFrame:
    """One line per unit and needed sensor (explodes the ``sensors`` array)."""
    return pot.select("unit_id", F.inline("sensors")).select(
        "unit_id",
        "sensor_id",
        "sensor",
        "qty",
        "price_min",
        "price_max",
        "cost_min",
        "cost_max",
        "is_primary",
        "use_case_ids",
    )


def unit_use_case_lines(pot: DataFrame) -> DataFrame:
    """One line per unit and assigned use case, with its rank by relevance."""
    return pot.select("unit_id", F.posexplode("use_cases").alias("pos", "uc")).select(
        "unit_id",
        F.col("uc.use_case_id").alias("use_case_id"),
        F.col("uc.name").alias("name"),
        F.col("uc.category").alias("category"),
        F.col("uc.link").alias("link"),
        F.col("uc.relevance").alias("relevance"),
        (F.col("pos") + 1).cast("int").alias("rank"),
    )


def sensor_demand_lines(current_units: DataFrame, cat: Catalog) -> DataFrame:
    """Per unit, matched use case and rule of an active sensor: the basis and the rule's qty.

    The rules are a small table keyed by usage, so the explosion into rule lines
    happens map-side with no shuffle.
    """
    rules = cat.stored("matched_rules", matched_rules).select("usage", "use_case_id", "sensor_id", "basis")
    units = with_facilities(current_units).select(
        "unit_id", "usage", "toilets", "bathrooms", "kitchens", "sizing_area"
    )
    return units.join(rules, "usage").select(
        "unit_id",
        "use_case_id",
        "sensor_id",
        "basis",
        _qty_of(F.col("basis")).alias("qty"),
    )


def usage_sensor_plan(cat: Catalog) -> DataFrame:
    """The rule set in force, one row per usage rule and active sensor rule of its use case."""
    usage_rules = cat.usage_rules.select("usage", "use_case_id", "relevance").distinct()
    uc = cat.use_cases.select("use_case_id", F.col("name").alias("use_case"), "category")
    rules = cat.sensor_rules.select("use_case_id", "sensor_id", "is_primary", "basis").distinct()
    return (
        usage_rules.join(uc, "use_case_id")
        .join(rules, "use_case_id")
        .join(active_sensors(cat), "sensor_id")
        .select(
            "usage",
            "use_case_id",
            "relevance",
            "use_case",
            "category",
            "sensor_id",
            "sensor",
            "is_primary",
            "basis",
            "price_min",
            "price_max",
        )
    )
