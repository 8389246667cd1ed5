"""Parameters of filters, listings and positions, against plain searches over the same rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from sensorplan.operators import buildings, filters, geo

SCHEMA = "unit_id long, building_id string, municipality string, address string, cost_max decimal(12,2)"
UNITS = [
    (1, "a", "0101", "Østergade 1, 1. tv", 1), (2, "a", "0202", "Baghuset 9", 2), (3, "b", "0101", "Vestergade 1", 3),
    (4, None, "0101", "østergade 1, st", 4), (5, None, None, None, 5), (6, "c", None, "Torvet 5_a", 6),
]


@pytest.mark.parametrize(
    ("kind", "value", "kept"),
    [
        ("all", "ignored", {1, 2, 3, 4, 5, 6}), ("municipality", None, {1, 2, 3, 4, 5, 6}), ("address", "", {1, 2, 3, 4, 5, 6}),
        ("municipality", "0101", {1, 3, 4}), ("municipality", "101", set()),
        ("building", "A", {1, 2}), ("building", "x", set()),
        ("address", "ØSTERGADE", {1, 2}),  # one building matches, so all of its units are kept
        ("address", "gade 1", {1, 3, 4}), ("address", "t%5", {6}), ("address", "nowhere", set()),
        ("address", ", st", {4}),  # only a unit without a building matches
    ],
)
def test_scope_keeps_the_units_of_its_filter(spark, kind, value, kept):
    found = filters.scope_units(spark.createDataFrame([(*row[:4], None) for row in UNITS], SCHEMA), kind, value)
    assert {row.unit_id for row in found.collect()} == kept


def test_top_buildings_can_leave_out_those_without_a_position(spark):
    rows = [(f"b{k}", "", "", 1, 1, 0, k, None if k % 2 else 55.0, None if k % 2 else 9.0) for k in range(6)]
    table = spark.createDataFrame(rows, "building_id string, address string, municipality string, n_units int, n_sensors int, cost_min int, cost_max int, latitude double, longitude double")
    top = lambda **options: [row.building_id for row in buildings.top_buildings(table, 2, **options).orderBy(F.desc("cost_max")).collect()]
    assert top() == ["b5", "b4"] and top(located=True) == ["b4", "b2"]


def test_a_known_point_has_its_known_position(spark):
    points = spark.createDataFrame([(1, [(574000.0, 6224000.0), (576000.0, 6226000.0)]), (2, []), (3, None)], "unit_id long, points array<struct<x:double,y:double>>")
    found = {row.unit_id: tuple(row)[1:] for row in geo.locate_units(points).collect()}
    assert found == {1: (575000.0, 6225000.0, pytest.approx(56.164097, abs=1e-6), pytest.approx(10.207699, abs=1e-6)), 2: (None,) * 4}
