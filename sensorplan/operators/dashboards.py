"""All overview reports for the country and every municipality, from one pass over the potential.

Every unit yields one line per report item it counts for.  Lines are added up per
municipality and usage within each map task, which leaves a small table whatever
the number of units.  Only the exact numbers of buildings need a row per building:
a unit's items follow from its usage, so a building's items are a few bit sets,
one bit an item, joined over its units.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorplan.operators.reports import first_in_row
from sensorplan.session import run_dir

WIDE_COST = "decimal(22,2)"
COUNTRY = "all"
KEYS = ("scope", "report", "item", "category")
SUMS = ("n_units", "quantity", "cost_min", "cost_max")
BITS = 62  # items in one number of a bit set
REPORT_COLUMNS = (*KEYS, "n_buildings", "n_units", "quantity", "cost_min", "cost_max")

#: The columns of the potential that the reports read.
INPUT_COLUMNS = (
    "unit_id", "building_id", "municipality", "address", "usage", "toilets", "bathrooms", "kitchens",
    "n_sensors", "cost_min", "cost_max", "sensors", "use_cases",
)


def _line(report: str, item: Column, n_units: Column, quantity: Column | None, costs: tuple[Column, Column] | None, category: Column | None = None) -> Column:
    none = F.lit(None)
    low, high = costs or (none, none)
    return F.struct(
        F.lit(report).alias("report"),
        item.alias("item"),
        (none if category is None else category).cast("string").alias("category"),
        n_units.cast("bigint").alias("n_units"),
        (none if quantity is None else quantity).cast("bigint").alias("quantity"),
        low.cast(WIDE_COST).alias("cost_min"),
        high.cast(WIDE_COST).alias("cost_max"),
    )


def report_lines(pot: DataFrame) -> DataFrame:
    """One line per unit and item of the reports 'total', 'usage', 'facility', 'sensor' and 'use_case'.

    A unit without a building counts only as a facility; its line in 'total' is zero, which keeps
    the total of a municipality that has no other units.
    """
    housed = F.col("building_id").isNotNull()
    one, costs = F.lit(1), (F.col("cost_min"), F.col("cost_max"))
    counted = lambda value: F.when(housed, value).otherwise(0)
    facilities = F.col("toilets") + F.col("bathrooms") + F.col("kitchens")
    sensors = F.transform(
        first_in_row("sensors", lambda s: s["sensor"]),
        lambda s: _line("sensor", s["item"]["sensor"], s["first"].cast("int"), s["item"]["qty"], (s["item"]["cost_min"], s["item"]["cost_max"])),
    )
    names = F.array_distinct(F.transform("use_cases", lambda u: F.struct(u["name"].alias("name"), u["category"].alias("category"))))
    use_cases = F.transform(names, lambda u: _line("use_case", u["name"], one, None, None, u["category"]))
    whole = F.array(
        _line("total", F.lit(""), counted(one), counted(F.col("n_sensors")), tuple(map(counted, costs))),
        _line("usage", F.when(housed, F.col("usage")), one, F.col("n_sensors"), costs),
        _line("facility", F.col("usage"), one, facilities, None),
    )
    lines = [rows.select("municipality", F.col("usage").alias("of_usage"), F.inline(part)) for rows, part in ((pot, whole), (pot.where(housed), sensors), (pot.where(housed), use_cases))]
    return reduce(DataFrame.unionByName, lines).where(F.col("item").isNotNull())


def _scopes() -> Column:
    """The country and, if known, the municipality."""
    return F.explode(F.array_compact(F.array(F.lit(COUNTRY), "municipality"))).alias("scope")


def _added_up(lines: DataFrame) -> DataFrame:
    """The lines' sums per municipality, usage and item, written once since totals and items both start from them."""
    sums = lines.groupBy("municipality", "of_usage", *KEYS[1:]).agg(*(F.sum(c).alias(c) for c in SUMS))
    path = run_dir(lines.sparkSession, "dashboard_lines")
    sums.write.parquet(path)
    return lines.sparkSession.read.schema(sums.schema).parquet(path)


def _building_counts(pot: DataFrame, sums: DataFrame) -> DataFrame:
    """The exact number of buildings of every scope and item."""
    spark = pot.sparkSession
    known = sums.where("of_usage is not null and report != 'total'").select("of_usage", *KEYS[1:]).distinct().collect()
    items = {item: k for k, item in enumerate(dict.fromkeys((row.report, row["item"], row.category) for row in known))}
    n = len(items) // BITS + 1
    of_usage: dict[str, list[int]] = {}
    for row in known:
        word, bit = divmod(items[row.report, row["item"], row.category], BITS)
        of_usage.setdefault(row.of_usage, [0] * n)[word] |= 1 << bit
    words = [f"items_{k}" for k in range(n)]
    sets = spark.createDataFrame([(usage, *found) for usage, found in of_usage.items()], ", ".join(["usage string", *(f"{w} long" for w in words)]))
    either = [F.bit_or(F.coalesce(w, F.lit(0).cast("long"))).alias(w) for w in words]
    housed = pot.where(F.col("building_id").isNotNull()).select("building_id", "municipality", "usage")
    parts = housed.join(F.broadcast(sets), "usage", "left").groupBy("building_id", "municipality").agg(*either)
    buildings = parts.select("building_id", *words, _scopes()).groupBy("scope", "building_id").agg(*either)
    alike = buildings.groupBy("scope", *words).agg(F.count(F.lit(1)).alias("n_buildings"))
    # Every building counts in 'total', which has no bit.
    listed = [("total", "", None, 0, None)] + [(*item, k // BITS, 1 << k % BITS) for item, k in items.items()]
    listed = spark.createDataFrame(listed, "report string, item string, category string, word int, bit long")
    has = F.col("bit").isNull() | (F.get(F.array(*words), F.col("word")).bitwiseAND(F.col("bit")) != 0)
    return alike.join(F.broadcast(listed), has).groupBy(*KEYS).agg(F.sum("n_buildings").alias("n_buildings"))


def _totals(pot: DataFrame, lines: DataFrame) -> DataFrame:
    """The lines of every scope added up per item, with exact numbers of buildings."""
    sums = _added_up(lines)
    scoped = sums.select(_scopes(), *KEYS[1:], F.lit(0).cast("long").alias("n_buildings"), *SUMS)
    counts = _building_counts(pot, sums).select(*KEYS, "n_buildings", *(F.lit(None).cast(scoped.schema[c].dataType).alias(c) for c in SUMS))
    return scoped.unionByName(counts).groupBy(*KEYS).agg(*(F.sum(c).alias(c) for c in ("n_buildings", *SUMS)))


def _top_buildings(pot: DataFrame, n: int) -> DataFrame:
    """The ``n`` costliest buildings of every scope; a building belongs to its rollup's municipality."""
    buildings = pot.where(F.col("building_id").isNotNull()).groupBy("building_id").agg(
        F.max("municipality").alias("municipality"),
        F.count(F.lit(1)).alias("n_units"),
        F.sum("n_sensors").alias("quantity"),
        F.sum("cost_min").alias("cost_min"),
        F.sum("cost_max").alias("cost_max"),
    )
    scoped = buildings.withColumn("scope", F.explode(F.array_compact(F.array(F.lit(COUNTRY), "municipality"))))
    place = F.row_number().over(Window.partitionBy("scope").orderBy(F.desc("cost_max"), F.asc("building_id")))
    return scoped.withColumn("place", place).where(F.col("place") <= n).select(
        "scope", F.lit("building").alias("report"), F.col("building_id").alias("item"), F.lit(None).cast("string").alias("category"),
        F.lit(1).cast("bigint").alias("n_buildings"), "n_units", "quantity", "cost_min", "cost_max",
    )


def dashboard_reports(pot: DataFrame, top: int = 20) -> DataFrame:
    """Every overview report for the country (scope 'all') and each municipality: one row per scope, report and item."""
    spark = pot.sparkSession
    lines = report_lines(pot)
    empty = spark.range(1).select(F.lit(None).cast("string").alias("municipality"), F.lit(None).cast("string").alias("of_usage"), F.inline(
        F.array(_line("total", F.lit(""), F.lit(0), F.lit(0), (F.lit(0), F.lit(0))))
    ))
    rows = _totals(pot, lines.unionByName(empty)).unionByName(_top_buildings(pot, top))
    money = {name: F.col(name).cast(WIDE_COST) for name in ("cost_min", "cost_max")}
    return rows.withColumns(money).select(*REPORT_COLUMNS)
