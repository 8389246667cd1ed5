"""Planning jobs on small made-up registers, and laws that their results obey."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import functions as F

from compare import spark_rows
from sensorplan.operators import bundle_sets, missing_buildings, refreshes
from sensorplan.plans import planning
from sensorplan.plans.common import catalog, potential
from sensorplan.sources.register import latest_unit_versions
from sensorplan.sources.tables import REGISTER_UNITS

UNITS = "unit_id long, municipality string, address string, building_id string"


def test_an_address_names_a_building_only_if_it_is_the_only_one(spark):
    rows = [
        (1, "0101", "Østergade 1, 1. tv", "a"), (2, "0101", "ØSTERGADE 1 ", "a"), (3, "0101", " østergade 1,st", None),
        (4, "0101", "Vej 2", "b"), (5, "0101", "vej 2, kld", "c"), (6, "0101", "Vej 2", None),
        (7, "0202", "Vej 2", None), (8, None, "Vej 2", None), (9, "0101", " , 3", None), (10, "0101", None, None), (11, "0101", ", 4", "d"),
    ]
    units = spark.createDataFrame(rows, UNITS)
    filled = missing_buildings.with_missing_buildings(units, missing_buildings.building_evidence(units))
    found = {row.unit_id: (row.building_id, row.n_candidates) for row in filled.collect()}
    assert {k: found[k] for k in (3, 6, 7, 8, 9, 10)} == {3: ("a", 1), 6: (None, 2), 7: (None, 0), 8: (None, 0), 9: (None, 0), 10: (None, 0)}
    assert {k: found[k] for k in (1, 2, 4, 5, 11)} == {row[0]: (row[3], None) for row in rows if row[3]}


def test_a_street_that_many_units_share_is_joined_in_several_tasks(spark, tmp_path):
    units = spark.range(60_000).select(
        F.col("id").alias("unit_id"), F.lit("0101").alias("municipality"), F.lit("Parken 1").alias("address"),
        F.when(F.col("id") == 0, "park").alias("building_id"),
    )
    units.repartition(8).write.parquet(f"{tmp_path}/units")  # read back, so that the texts are no constants of the plan
    units = spark.read.parquet(f"{tmp_path}/units")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        missing_buildings.building_evidence(units).write.parquet(f"{tmp_path}/evidence")
        filled = missing_buildings.with_missing_buildings(units, spark.read.parquet(f"{tmp_path}/evidence"))
        assert filled.where("building_id = 'park'").count() == 60_000
        joined = filled.where("n_candidates is not null")
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_sets_match_listing_every_building(spark):
    needs = [{1: 2, 3: 5, 7: 1, 23: 4}, {1: 1, 3: 1}, {1: 1, 3: 1}, {9: 3}, {3: 2, 7: 2, 9: 9}]
    lines = [(f"b{k}", [(sensor, "", qty, None, None, [])]) for k, need in enumerate(needs) for sensor, qty in need.items()]
    item = "struct<sensor_id:int,sensor:string,qty:int,cost_min:decimal(12,2),cost_max:decimal(12,2),use_case_ids:array<int>>"
    found = bundle_sets.sensor_sets(bundle_sets.equal_needs(spark.createDataFrame(lines, f"building_id string, sensors array<{item}>")))
    expected: dict[tuple, list[int]] = {}
    for need in needs:
        for size in (2, 3):
            for ids in combinations(sorted(need), size):
                if not {7, 23} <= set(ids):
                    expected.setdefault(ids, []).append(min(need[sensor] for sensor in ids))
    assert {tuple(row.ids): (row.n_buildings, row.qty) for row in found.collect()} == {ids: (len(pieces), sum(pieces)) for ids, pieces in expected.items()}


def test_costs_never_rise_with_ambition_and_start_at_the_whole_potential(spark, medium_dir):
    rows = {(row.municipality, row.min_relevance): row for row in planning.cost_by_relevance(spark, medium_dir).collect()}
    for (code, level), row in rows.items():
        above = rows.get((code, level + 1), row)
        assert above.n_units <= row.n_units and above.n_sensors <= row.n_sensors and above.cost_max <= row.cost_max
    whole = potential(spark, medium_dir).agg(F.sum("n_sensors"), F.sum("cost_min"), F.sum("cost_max")).first()
    first = [row for (_, level), row in rows.items() if level == 1]
    assert tuple(whole) == (sum(r.n_sensors for r in first), sum(r.cost_min for r in first), sum(r.cost_max for r in first))


def test_a_late_row_does_not_count_as_a_change(spark, small_dir):
    cat = catalog(spark, small_dir)
    time = lambda year: dt.datetime(year, 1, 1)
    unit = lambda area, changed: (1, None, "b", "0101", None, area, 1, 1, "Vej 1", "Kontorenhed", None, None, None, changed)
    made = lambda *rows: refreshes.refresh_changes(spark.createDataFrame(list(rows), REGISTER_UNITS), cat, time(2026)).collect()
    assert made(unit(100, time(2024)), unit(900, time(2023)), unit(100, time(2024))) == []
    (grown,) = made(unit(100, None), unit(900, time(2026)), unit(900, time(2026)))
    assert grown.change == "changed" and grown.facts == ["area_m2"] and grown.n_sensors > grown.n_sensors_before
    (new,) = made(unit(100, time(2027)))
    assert (new.change, new.facts, new.n_sensors_before) == ("new", [], None)


def test_the_last_month_is_the_whole_potential(spark, odd_dir):
    history = planning.potential_history(spark, odd_dir, dt.date(2025, 3, 1), dt.date(2027, 2, 1))
    last = history.where("month = '2027-02-01'").agg(F.sum("n_units"), F.sum("n_sensors"), F.sum("cost_max")).first()
    assert tuple(last) == tuple(potential(spark, odd_dir).agg(F.count("unit_id"), F.sum("n_sensors"), F.sum("cost_max")).first())
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        elsewhere = spark_rows(planning.potential_history(spark, odd_dir, dt.date(2025, 3, 1), dt.date(2027, 2, 1)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert elsewhere == spark_rows(history)


def test_all_cell_sizes_have_equal_totals(spark, medium_dir):
    cells = planning.map_grid(spark, medium_dir)
    sums = cells.groupBy("cell_size").agg(*(F.sum(name) for name in ("n_buildings", "n_units", "n_sensors", "cost_min", "cost_max")))
    assert sums.count() == 4 and sums.drop("cell_size").distinct().count() == 1


def test_shares_of_stale_units_add_up(spark, small_dir):
    everything = planning.stale_units(spark, small_dir, dt.datetime(2100, 1, 1, tzinfo=dt.UTC))
    assert abs(everything.agg(F.sum("cost_share")).first()[0] - 1) < 1e-9
    assert planning.stale_units(spark, small_dir, dt.datetime(1900, 1, 1, tzinfo=dt.UTC)).where("changed_at is not null").count() == 0
