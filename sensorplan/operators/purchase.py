"""Purchase plans: the cheapest mix of bundles and separate sensors that covers a building's need.

A building needs ``q`` pieces of each sensor type (the sum over its units).
An active bundle with both prices set is a *candidate* when the building
needs every one of its parts (the presence and motion sensors together form
the PIR part, as in bundle matching).  Buying it covers, per piece, one piece
of each listed part sensor the building needs; its quantity is the smallest
need among those sensors, so a bundle never covers more than is needed.

A plan buys a set of candidates whose parts do not overlap, each at its full
quantity, and the rest of the need as separate sensors.  Plan cost is linear
in a bundle's quantity, so buying a chosen bundle at less than full quantity
is never cheaper than either full quantity or none; and with disjoint parts
the gains of the chosen bundles simply add.  Choosing the plan is therefore
a maximum-weight set packing over the building's candidates, solved exactly.

Objective, in this order: lowest cost at maximum prices (the budget figure
the reports rank by), then lowest cost at minimum prices, then fewest
bundles, then the set with the smallest bundle ids.  A candidate whose
gain is not positive in that order can be left out of every plan without
making it worse, so only positive-gain candidates enter the search.

Everything is built-in column expressions.  The need of a building is at
most one entry per sensor type and its candidates at most one per active
bundle, so the per-building arrays are bounded by the catalog, never by the
number of units.  Bundles are matched within a building's row.  The search enumerates only sets of pairwise disjoint
candidates, which, because most bundles share a sensor, are few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorplan.operators.building_need import sensor_need
from sensorplan.operators.bundles import bundle_parts, bundle_terms
from sensorplan.operators.sizing import active_sensors
from sensorplan.sources.catalog import Catalog

WIDE_COST = "decimal(22,2)"

PLAN_COLUMNS = (
    "building_id",
    "bundles",
    "separate",
    "n_bundles",
    "bundle_cost_min",
    "bundle_cost_max",
    "separate_cost_min",
    "separate_cost_max",
    "plan_cost_min",
    "plan_cost_max",
    "all_separate_cost_min",
    "all_separate_cost_max",
    "saving_min",
    "saving_max",
)

_PACKING_DDL = "array<struct<ids:array<int>,parts:array<string>,gmax:decimal(22,2),gmin:decimal(22,2)>>"


def _wide(c: Column) -> Column:
    return c.cast(WIDE_COST)


def building_need(pot: DataFrame, cat: Catalog) -> DataFrame:
    """Per building: ``need``, the sensor types on sale that it needs, with the summed qty and per-piece prices.

    A building's quantities are added up in one row.  Names and prices come from the small
    sensor table afterwards.
    """
    on_sale = cat.stored("active_sensors", active_sensors).select("sensor_id", "sensor", "price_min", "price_max")
    listed = on_sale.agg(F.sort_array(F.collect_list(F.struct(*on_sale.columns))).alias("on_sale"))

    def priced(n: Column) -> Column:
        return F.transform(
            F.filter("on_sale", lambda s: s["sensor_id"] == n["sensor_id"]),
            lambda s: F.struct(
                s["sensor_id"].alias("sensor_id"),
                s["sensor"].alias("sensor"),
                n["qty"].alias("qty"),
                s["price_min"].alias("price_min"),
                s["price_max"].alias("price_max"),
            ),
        )

    need = sensor_need(pot, cat).crossJoin(F.broadcast(listed))
    return need.select("building_id", F.flatten(F.transform("need", priced)).alias("need")).where(F.size("need") > 0)


def with_candidates(needs: DataFrame, cat: Catalog) -> DataFrame:
    """Add ``options``: every active, priced bundle whose parts the building all needs and that saves money.

    ``covered`` lists the sensor ids one piece replaces; ``gain_max`` and
    ``gain_min`` are what buying it at full qty saves at maximum and at minimum
    prices against buying the covered sensors separately.  Bundles are matched
    within the building's row, so nothing is spread over rows or shuffled.
    """
    both_prices = F.col("bundle_min").isNotNull() & F.col("bundle_max").isNotNull()
    terms = cat.stored("bundle_terms", bundle_terms).filter(both_prices).select("bundle_id", "bundle", "bundle_min", "bundle_max", "required")
    parts = cat.stored("bundle_parts", bundle_parts).groupBy("bundle_id").agg(F.collect_list(F.struct("sensor_id", "part")).alias("parts"))
    offered = terms.join(parts, "bundle_id").agg(
        F.sort_array(F.collect_list(F.struct("bundle_id", "bundle", "bundle_min", "bundle_max", "required", "parts"))).alias("offered")
    )

    def match(b: Column) -> Column:
        needed = lambda p: F.transform(F.filter("need", lambda s: s["sensor_id"] == p["sensor_id"]), lambda s: F.struct(p["part"].alias("part"), s.alias("s")))
        return F.struct(b.alias("b"), F.flatten(F.transform(b["parts"], needed)).alias("found"))

    def separately(found: Column, price: str) -> Column:
        return F.aggregate(found, F.lit(0).cast(WIDE_COST), lambda acc, f: _wide(acc + F.coalesce(f["s"][price], F.lit(0))))

    def with_sums(m: Column) -> Column:
        return F.struct(
            m["b"].alias("b"),
            F.array_sort(F.array_distinct(m["found"]["part"])).alias("parts"),
            F.array_min(m["found"]["s"]["qty"]).alias("qty"),
            F.array_sort(m["found"]["s"]["sensor_id"]).alias("covered"),
            F.array_sort(F.array_compact(m["found"]["s"]["sensor"])).alias("replaces"),
            separately(m["found"], "price_min").alias("covered_min"),
            separately(m["found"], "price_max").alias("covered_max"),
        )

    def option(m: Column) -> Column:
        q = m["qty"].cast("decimal(20,0)")
        return F.struct(
            m["b"]["bundle_id"].alias("bundle_id"),
            m["b"]["bundle"].alias("bundle"),
            m["qty"].alias("qty"),
            m["parts"].alias("parts"),
            m["covered"].alias("covered"),
            m["replaces"].alias("replaces"),
            _wide(m["b"]["bundle_min"] * q).alias("cost_min"),
            _wide(m["b"]["bundle_max"] * q).alias("cost_max"),
            _wide((m["covered_min"] - m["b"]["bundle_min"]) * q).alias("gain_min"),
            _wide((m["covered_max"] - m["b"]["bundle_max"]) * q).alias("gain_max"),
        )

    complete = lambda m: (F.size(m["parts"]) == m["b"]["required"]) & (m["qty"] > 0)
    matched = F.filter(F.transform(F.transform("offered", match), with_sums), complete)
    gains = lambda o: (o["gain_max"] > 0) | ((o["gain_max"] == 0) & (o["gain_min"] > 0))
    return needs.crossJoin(F.broadcast(offered)).select("building_id", "need", F.filter(F.transform(matched, option), gains).alias("options"))


def _disjoint_sets(options: Column) -> Column:
    """Every set of pairwise disjoint options, with its summed gains.

    Folds the options one by one: each option extends every set it does not
    overlap.  Only disjoint sets are ever formed, so the work is the number
    of such sets, not 2^n.
    """
    zero = F.lit(0).cast(WIDE_COST)
    start = F.array(
        F.struct(
            F.array().cast("array<int>").alias("ids"),
            F.array().cast("array<string>").alias("parts"),
            zero.alias("gmax"),
            zero.alias("gmin"),
        )
    ).cast(_PACKING_DDL)

    def extend(acc: Column, o: Column) -> Column:
        grown = F.transform(
            F.filter(acc, lambda p: ~F.arrays_overlap(p["parts"], o["parts"])),
            lambda p: F.struct(
                F.concat(p["ids"], F.array(o["bundle_id"])).alias("ids"),
                F.concat(p["parts"], o["parts"]).alias("parts"),
                _wide(p["gmax"] + o["gain_max"]).alias("gmax"),
                _wide(p["gmin"] + o["gain_min"]).alias("gmin"),
            ),
        )
        return F.concat(acc, grown).cast(_PACKING_DDL)

    return F.aggregate(options, start, extend)


def _best_of(sets: Column) -> Column:
    """The ids of the best set: largest gains, then fewest bundles, then the smallest ids."""

    def rank(p: Column) -> Column:
        # Negated ids compare the other way, so the largest rank holds the smallest ids.
        return F.struct(
            p["gmax"], p["gmin"], (-F.size(p["ids"])).alias("fewer"), F.transform(p["ids"], lambda i: -i).alias("ids")
        )

    return F.array_max(F.transform(sets, rank))["ids"]


def purchase_plan(pot: DataFrame, cat: Catalog) -> DataFrame:
    """One row per building with sensor need: the chosen bundles, the separate rest and the costs.

    ``bundles`` holds the chosen bundles with qty, costs and the sensors they
    replace; ``separate`` the sensors still bought one by one.  Costs of the
    plan are compared with buying everything separately; the saving is never
    negative at maximum prices.
    """
    df = with_candidates(building_need(pot, cat), cat)
    df = df.withColumn("_sets", _disjoint_sets(F.col("options")))
    df = df.withColumn("_best", F.transform(_best_of(F.col("_sets")), lambda i: -i))
    # The one-element array has the search run once a building; inside the filter it would run for every option.
    picked = lambda best: F.filter("options", lambda o: F.array_contains(best, o["bundle_id"]))
    df = df.withColumn("_chosen", F.transform(F.array("_best"), picked)[0])

    def rest(s: Column) -> Column:
        covering = F.filter("_chosen", lambda o: F.array_contains(o["covered"], s["sensor_id"]))
        left = s["qty"] - F.aggregate(covering, F.lit(0).cast("bigint"), lambda acc, o: acc + o["qty"])
        return F.struct(
            s["sensor_id"].alias("sensor_id"),
            s["sensor"].alias("sensor"),
            left.alias("qty"),
            _wide(left.cast("decimal(20,0)") * F.coalesce(s["price_min"], F.lit(0))).alias("cost_min"),
            _wide(left.cast("decimal(20,0)") * F.coalesce(s["price_max"], F.lit(0))).alias("cost_max"),
        )

    def total(arr: str | Column, field: str) -> Column:
        return F.aggregate(arr, F.lit(0).cast(WIDE_COST), lambda acc, x: _wide(acc + x[field]))

    def all_separate(price: str) -> Column:
        return F.aggregate(
            "need",
            F.lit(0).cast(WIDE_COST),
            lambda acc, s: _wide(acc + s["qty"].cast("decimal(20,0)") * F.coalesce(s[price], F.lit(0))),
        )

    df = df.withColumn("separate", F.filter(F.transform("need", rest), lambda s: s["qty"] > 0))
    df = df.select(
        "building_id",
        F.transform(
            "_chosen",
            lambda o: F.struct(
                o["bundle_id"].alias("bundle_id"),
                o["bundle"].alias("bundle"),
                o["qty"].alias("qty"),
                o["cost_min"].alias("cost_min"),
                o["cost_max"].alias("cost_max"),
                o["replaces"].alias("replaces"),
            ),
        ).alias("bundles"),
        "separate",
        F.size("_chosen").alias("n_bundles"),
        total("_chosen", "cost_min").alias("bundle_cost_min"),
        total("_chosen", "cost_max").alias("bundle_cost_max"),
        total("separate", "cost_min").alias("separate_cost_min"),
        total("separate", "cost_max").alias("separate_cost_max"),
        all_separate("price_min").alias("all_separate_cost_min"),
        all_separate("price_max").alias("all_separate_cost_max"),
    )
    return df.select(
        "building_id",
        "bundles",
        "separate",
        "n_bundles",
        "bundle_cost_min",
        "bundle_cost_max",
        "separate_cost_min",
        "separate_cost_max",
        _wide(F.col("bundle_cost_min") + F.col("separate_cost_min")).alias("plan_cost_min"),
        _wide(F.col("bundle_cost_max") + F.col("separate_cost_max")).alias("plan_cost_max"),
        "all_separate_cost_min",
        "all_separate_cost_max",
        _wide(F.col("all_separate_cost_min") - F.col("bundle_cost_min") - F.col("separate_cost_min")).alias("saving_min"),
        _wide(F.col("all_separate_cost_max") - F.col("bundle_cost_max") - F.col("separate_cost_max")).alias("saving_max"),
    )


def building_municipality(pot: DataFrame) -> DataFrame:
    """Each building's municipality: the binary maximum of its units' non-NULL codes, as in the rollup."""
    return (
        pot.filter(F.col("building_id").isNotNull())
        .groupBy("building_id")
        .agg(F.max("municipality").alias("municipality"))
    )


def plans_by_municipality(plans: DataFrame, pot: DataFrame) -> DataFrame:
    """Per municipality of the buildings: the summed purchase plans against buying everything separately.

    Plans and building municipalities are both one row per building, so the
    join is keyed by building; the totals are a partial aggregation, so a
    municipality with a large share of the buildings sends one row per task.
    A building whose units carry no municipality is summed under NULL.
    """
    joined = plans.join(building_municipality(pot), "building_id", "left")
    bundles_bought = F.aggregate("bundles", F.lit(0).cast("bigint"), lambda acc, b: acc + b["qty"])
    sums = [
        "bundle_cost_min",
        "bundle_cost_max",
        "plan_cost_min",
        "plan_cost_max",
        "all_separate_cost_min",
        "all_separate_cost_max",
        "saving_min",
        "saving_max",
    ]
    return joined.groupBy("municipality").agg(
        F.count(F.lit(1)).alias("n_buildings"),
        F.count(F.when(F.col("n_bundles") > 0, F.lit(1))).alias("n_buildings_with_bundles"),
        F.sum(bundles_bought).alias("bundles_bought"),
        *[_wide(F.sum(c)).alias(c) for c in sums],
    )
