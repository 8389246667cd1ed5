"""Hand-worked cases on a tiny catalog and register built here.

The catalog, units and prices below are made up for the test.  Every
expected number was worked out by hand from the sizing and bundle rules,
independently of both the Spark jobs and the SQL statements.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from sensorplan.operators import sizing
from sensorplan.operators.purchase import purchase_plan
from sensorplan.sources.catalog import catalog_from_frames
from sensorplan.sources.register import latest_unit_versions
from sensorplan.sources.tables import SCHEMAS

FLUSH = "Vandskyllende toilet i enheden"
KITCHEN = "Eget køkken med afløb"
T0 = dt.datetime(2025, 1, 1)
T1 = dt.datetime(2025, 6, 1)


@pytest.fixture(scope="module")
def cat(spark):
    rows = {
        "sensor_types": [
            (1, "Temp", None, D("100.00"), D("200.00"), True),
            (2, "CO2", None, D("350.00"), D("800.00"), True),
            (3, "Leak", None, D("50.00"), D("80.00"), False),
            (4, "Door", None, None, None, True),
            (7, "Presence", None, D("400.00"), D("600.00"), True),
            (23, "Motion", None, D("400.00"), D("600.00"), True),
        ],
        "use_cases": [
            (10, "Indeklima", None, None, None, "Klima"),
            (11, "Vand", None, None, None, "Drift"),
            (12, "Sikring", None, None, None, "Tryghed"),
        ],
        "sensor_rules": [
            (10, 1, True, "area_100"),
            (10, 2, False, "area_500"),
            (11, 1, False, "unit"),
            (11, 3, True, "toilet"),
            (12, 4, False, "unit"),
            (12, 7, False, "unit"),
            (12, 23, False, "toilet"),
        ],
        "usage_rules": [("Kontor", 10, 9), ("Kontor", 11, 5), ("Kontor", 12, 3), ("Bolig", 11, 7)],
        "bundles": [
            (1, "Klima", None, D("250.00"), D("400.00"), True),
            (2, "PIR-pakke", None, D("500.00"), D("700.00"), True),
            (3, "Gammel", None, D("10.00"), D("20.00"), False),
        ],
        "bundle_parts": [(1, 1), (1, 2), (2, 1), (2, 7), (2, 23), (3, 1)],
        "municipalities": [("0101", "Made-up")],
    }
    frames = {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()}
    return catalog_from_frames(frames)


def unit(uid, usage, area, toilets, toilet_status, kitchen_status, building, changed):
    return (uid, None, building, "0101", None, area, toilets, 1, f"Vej {uid}", usage, toilet_status, kitchen_status, None, changed)


@pytest.fixture(scope="module")
def units(spark):
    rows = [
        unit(1, "Bolig", 90, 0, None, None, "b1", T0),  # an older version of unit 1
        unit(1, "Kontor", 250, 2, FLUSH, KITCHEN, "b1", T1),
        unit(2, "Bolig", None, 3, "Toilet uden for bygningen", None, "b1", T0),
        unit(2, "Bolig", None, 3, "Toilet uden for bygningen", None, "b1", T0),  # a repeated copy
        unit(3, "Garage", 40, 0, None, None, "b2", T0),
        unit(4, "Kontor", 0, None, None, None, None, T0),
        unit(5, "Kontor", 501, 2, None, None, None, T0),
        unit(6, "Kontor", 500, 0, None, None, None, T0),
    ]
    return latest_unit_versions(spark.createDataFrame(rows, SCHEMAS["register_units"]))


def by_unit(df):
    return {r.unit_id: r for r in df.collect()}


def test_current_versions(units):
    rows = by_unit(units)
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    assert rows[1].usage == "Kontor" and rows[1].area_m2 == 250


def test_sizing_by_hand(units, cat):
    p = by_unit(sizing.compute_potential(units, cat))
    # unit 1: Temp max(ceil(250/100)=3, 1)=3, CO2 1, Door 1, Presence 1, Motion max(2 toilets, 1)=2.
    assert (p[1].toilets, p[1].bathrooms, p[1].kitchens) == (2, 1, 1)
    assert (p[1].n_use_cases, p[1].n_sensor_types, p[1].n_sensors) == (3, 5, 8)
    assert (p[1].cost_min, p[1].cost_max) == (D("1850.00"), D("3200.00"))
    # unit 2: a non-flush status zeroes the toilets; only Temp (1) from Vand, Leak is inactive.
    assert (p[2].toilets, p[2].n_use_cases, p[2].n_sensor_types, p[2].n_sensors) == (0, 1, 1, 1)
    assert (p[2].cost_min, p[2].cost_max) == (D("100.00"), D("200.00"))
    # unit 3: a usage no rule knows.
    assert (p[3].n_use_cases, p[3].n_sensors, p[3].cost_max) == (0, 0, D("0.00"))
    # unit 4: area 0 and no toilets still ask for one of each sensor.
    assert (p[4].n_sensors, p[4].cost_min, p[4].cost_max) == (5, D("1250.00"), D("2200.00"))
    # unit 5: 501 m² is 6 steps of 100 and 2 of 500; Motion 2 by toilets.
    assert (p[5].n_sensors, p[5].cost_min, p[5].cost_max) == (12, D("2500.00"), D("4600.00"))
    # unit 6: 500 m² is exactly 5 steps of 100 and 1 of 500.
    assert (p[6].n_sensors, p[6].cost_min, p[6].cost_max) == (9, D("1650.00"), D("3000.00"))


def test_unpriced_sensor_counts_but_costs_nothing(units, cat):
    lines = sizing.unit_sensor_lines(sizing.potential(units, cat)).filter("unit_id = 1 AND sensor_id = 4").collect()
    assert len(lines) == 1
    assert (lines[0].qty, lines[0].price_max, lines[0].cost_max) == (1, None, D("0.00"))


def test_additive_sizing_by_hand(units, cat):
    p = by_unit(sizing.compute_potential(units, cat, merge="sum"))
    # Temp now adds its two rules: 3 + 1.
    assert (p[1].n_sensors, p[1].cost_min, p[1].cost_max) == (9, D("1950.00"), D("3400.00"))
    assert p[2].n_sensors == 1


def test_purchase_plan_by_hand(units, cat):
    plans = {r.building_id: r for r in purchase_plan(sizing.potential(units, cat), cat).collect()}
    assert sorted(plans) == ["b1"]
    b1 = plans["b1"]
    # Both bundles share Temp.  PIR-pakke replaces Temp, Presence and Motion (1400 at max prices) for 700;
    # Klima replaces Temp and CO2 (1000) for 400.  The larger gain wins.
    assert [b.bundle_id for b in b1.bundles] == [2]
    assert {s.sensor: s.qty for s in b1.separate} == {"Temp": 3, "CO2": 1, "Door": 1, "Motion": 1}
    assert (b1.plan_cost_min, b1.plan_cost_max) == (D("1550.00"), D("2700.00"))
    assert (b1.all_separate_cost_min, b1.all_separate_cost_max) == (D("1950.00"), D("3400.00"))
    assert (b1.saving_min, b1.saving_max) == (D("400.00"), D("700.00"))


def test_rule_cost_impact_by_hand(units, cat):
    from sensorplan.operators.rule_impact import rule_cost_impact

    rules = {(r.use_case_id, r.sensor_id): r for r in rule_cost_impact(units, cat).collect()}
    # Leak is inactive, so its rule is not in force.
    assert (11, 3) not in rules
    # Indeklima -> Temp (per 100 m²) leads the Vand rule by 2, 5 and 4 in units 1, 5 and 6 and ties in unit 4.
    t = rules[(10, 1)]
    assert (t.n_units, t.n_units_binding, t.qty_saved, t.cost_min_saved, t.cost_max_saved) == (4, 3, 11, D("1100.00"), D("2200.00"))
    # Vand -> Temp only sets the quantity in unit 2, where it is Temp's only rule.
    v = rules[(11, 1)]
    assert (v.n_units, v.n_units_binding, v.qty_saved, v.cost_max_saved) == (5, 1, 1, D("200.00"))
    # Motion's only rule, by toilets (at least one): 2 + 1 + 2 + 1.
    m = rules[(12, 23)]
    assert (m.n_units_binding, m.qty_saved, m.cost_min_saved, m.cost_max_saved) == (4, 6, D("2400.00"), D("3600.00"))
    # Door has no price: deleting its rule saves sensors but no money.
    door = rules[(12, 4)]
    assert (door.qty_saved, door.cost_max_saved) == (4, D("0.00"))


def test_output_columns_are_the_documented_ones(units, cat):
    from sensorplan.operators.purchase import PLAN_COLUMNS
    from sensorplan.operators.rule_impact import IMPACT_COLUMNS, rule_cost_impact

    assert purchase_plan(sizing.potential(units, cat), cat).columns == list(PLAN_COLUMNS)
    assert rule_cost_impact(units, cat).columns == list(IMPACT_COLUMNS)
    assert sizing.compute_potential(units, cat).columns == list(sizing.POTENTIAL_COLUMNS)
