"""In which order to introduce use cases, so that each new one reuses the sensors already bought.

A unit's need for a sensor is the largest quantity that any introduced use case asks for, and that
depends only on which bases (toilets, area, ...) their rules name.  So one pass over the units sums
the largest quantity for every set of bases, per usage text.  These sums price any set of use cases
exactly, and the order is found from them alone, without another look at the units.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorplan.functions import facilities as fac
from sensorplan.operators.sizing import matched_rules, with_facilities
from sensorplan.sources.catalog import Catalog

#: Bases whose quantity differs between units; every other basis asks for one sensor a unit.
BASES = ("toilet", "bathroom", "kitchen", "area_100", "area_500")
STEPS = (
    "step int, use_case_id int, name string, n_units bigint, extra_sensors bigint, "
    "extra_cost_min decimal(22,2), extra_cost_max decimal(22,2), alone_cost_max decimal(22,2)"
)


def usage_needs(current_units: DataFrame, cat: Catalog) -> DataFrame:
    """Per usage text of the rules: for every set of ``BASES``, the sum over its units of the largest quantity.

    The place of a set in ``sums`` has one bit for each of its bases; the empty set counts the units.
    """
    size = [F.col(name) for name in ("toilets", "bathrooms", "kitchens", "sizing_area")]

    def largest(places: int) -> Column:
        named = [f"in_{basis}" for k, basis in enumerate(BASES) if places >> k & 1]
        return F.sum(F.greatest(F.lit(1), *named) if named else F.lit(1))

    sized = with_facilities(current_units.join(cat.usage_rules.select("usage").distinct(), "usage", "left_semi"))
    quantities = sized.select("usage", *(fac.rule_quantity(F.lit(basis), *size).alias(f"in_{basis}") for basis in BASES))
    return quantities.groupBy("usage").agg(F.array(*map(largest, range(1 << len(BASES)))).alias("sums"))


def use_case_rollout(current_units: DataFrame, cat: Catalog) -> DataFrame:
    """One row per use case that applies to a unit, in the order of least added cost per unit it applies to.

    Each step adds the use case that raises the portfolio's maximum cost least for each of its units,
    the smallest id on ties.  The order is sequential by nature; what it looks at has the size of the
    catalog, however many units there are.
    """
    sums = {row.usage: row.sums for row in usage_needs(current_units, cat).collect()}
    places = sum((F.coalesce(F.col("basis") == basis, F.lit(False)).cast("int") * (1 << k) for k, basis in enumerate(BASES)), F.lit(0))
    rules = matched_rules(cat).groupBy("usage", "use_case_id", "sensor_id").agg(
        F.bit_or(places).alias("places"), *(F.coalesce(F.first(name), F.lit(0)).alias(name) for name in ("price_min", "price_max"))
    )
    assigned = cat.usage_rules.where("use_case_id is not null").select("usage", "use_case_id").distinct()
    names = {row.use_case_id: row.name for row in cat.use_cases.select("use_case_id", "name").collect()}

    units: dict[int, int] = {}
    needs: dict[int, list] = {}
    for row in assigned.join(rules, ["usage", "use_case_id"], "left").orderBy("use_case_id", "usage", "sensor_id").collect():
        if row.usage in sums:
            needs.setdefault(row.use_case_id, []).append(row)
    for use_case, rows in needs.items():
        units[use_case] = sum(sums[usage][0] for usage in {row.usage for row in rows})

    def rise(use_case: int, bought: dict) -> tuple[int, Decimal, Decimal]:
        """Sensors and costs that a use case adds to what is bought (sets of bases by usage and sensor)."""
        sensors, low, high = 0, Decimal(0), Decimal(0)
        for row in needs[use_case]:
            if row.sensor_id is not None:
                before = bought.get((row.usage, row.sensor_id))
                own = sums[row.usage]
                extra = own[row.places] if before is None else own[before | row.places] - own[before]
                sensors, low, high = sensors + extra, low + extra * row.price_min, high + extra * row.price_max
        return sensors, low, high

    steps, bought = [], {}
    while len(steps) < len(needs):
        rises = {use_case: rise(use_case, bought) for use_case in needs.keys() - {step[1] for step in steps}}
        chosen = min(rises, key=lambda use_case: (Fraction(rises[use_case][2]) / units[use_case], use_case))
        steps.append((len(steps) + 1, chosen, names.get(chosen), units[chosen], *rises[chosen], rise(chosen, {})[2]))
        for row in needs[chosen]:
            if row.sensor_id is not None:
                bought[row.usage, row.sensor_id] = bought.get((row.usage, row.sensor_id), 0) | row.places
    return current_units.sparkSession.createDataFrame(steps, STEPS)
