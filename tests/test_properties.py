"""Laws the jobs obey whatever the data: partitioning, monotonicity and totals that reconcile."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import spark_rows
from sensorplan.operators import sizing
from sensorplan.plans import potential
from sensorplan.plans.common import catalog, current_units
from sensorplan.plans.common import potential as enriched
from sensorplan.sources.register import latest_unit_versions
from sensorplan.sources.tables import read_register_units


def test_result_does_not_depend_on_partitioning(spark, odd_dir):
    cat = catalog(spark, odd_dir)
    rows = read_register_units(spark, odd_dir)
    one = sizing.compute_potential(latest_unit_versions(rows.coalesce(1)), cat)
    many = sizing.compute_potential(latest_unit_versions(rows.repartition(7, F.rand(seed=3))), cat)
    assert spark_rows(one) == spark_rows(many)


def test_additive_never_below_max(spark, odd_dir):
    mx = potential.compute_potential(spark, odd_dir).alias("m")
    add = potential.compute_potential_additive(spark, odd_dir).alias("a")
    joined = mx.join(add, "unit_id")
    assert joined.count() == mx.count()
    below = joined.filter(
        (F.col("a.n_sensors") < F.col("m.n_sensors"))
        | (F.col("a.cost_min") < F.col("m.cost_min"))
        | (F.col("a.cost_max") < F.col("m.cost_max"))
        | (F.col("a.n_sensor_types") != F.col("m.n_sensor_types"))
    )
    assert below.count() == 0


def test_more_area_never_means_fewer_sensors(spark, odd_dir):
    cat = catalog(spark, odd_dir)
    units = current_units(spark, odd_dir)
    bigger = units.withColumn("area_m2", F.coalesce(F.col("area_m2"), F.lit(100)) + F.lit(137))
    before = sizing.compute_potential(units, cat).select("unit_id", F.col("n_sensors").alias("n0"))
    after = sizing.compute_potential(bigger, cat).select("unit_id", F.col("n_sensors").alias("n1"))
    assert before.join(after, "unit_id").filter(F.col("n1") < F.col("n0")).count() == 0


def test_sensor_lines_add_up_to_unit_totals(spark, odd_dir):
    pot = enriched(spark, odd_dir)
    lines = sizing.unit_sensor_lines(pot).groupBy("unit_id").agg(F.sum("qty").alias("q"), F.count(F.lit(1)).alias("k"))
    joined = pot.select("unit_id", "n_sensors", "n_sensor_types").join(lines, "unit_id", "left")
    bad = joined.filter(
        (F.coalesce("q", F.lit(0)) != F.col("n_sensors")) | (F.coalesce("k", F.lit(0)) != F.col("n_sensor_types"))
    )
    assert bad.count() == 0


def test_min_cost_never_above_max_cost_when_prices_are_ordered(spark, small_dir):
    prices = catalog(spark, small_dir).sensors.filter(F.col("price_min") > F.col("price_max")).count()
    pot = potential.compute_potential(spark, small_dir)
    if prices == 0:
        assert pot.filter(F.col("cost_min") > F.col("cost_max")).count() == 0
