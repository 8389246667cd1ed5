"""The order of use cases against a search that prices every set of them from the units' own demand."""

from __future__ import annotations

from fractions import Fraction

import pytest

from compare import duck
from sensorplan.plans import planning
from sensorplan.plans.potential import POTENTIAL_CTES

SET_TOTALS_SQL = """
WITH need AS (SELECT unit_id, sensor_id, max(qty) AS qty FROM demand WHERE list_contains(?, use_case_id) GROUP BY ALL)
SELECT CAST(coalesce(sum(qty), 0) AS BIGINT), coalesce(sum(qty * coalesce(price_min, 0)), 0), coalesce(sum(qty * coalesce(price_max, 0)), 0)
FROM need JOIN prices USING (sensor_id)
"""


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_every_step_adds_least_per_unit(spark, request, tables):
    folder = request.getfixturevalue(tables)
    db = duck(folder)
    db.execute("CREATE TEMP TABLE demand AS WITH " + POTENTIAL_CTES + "SELECT DISTINCT unit_id, use_case_id, sensor_id, qty FROM demand")
    db.execute("CREATE TEMP TABLE prices AS SELECT DISTINCT sensor_id, price_min, price_max FROM sensor_types WHERE active")
    applies = "SELECT use_case_id, count(DISTINCT unit_id) FROM cur JOIN usage_rules USING (usage) WHERE use_case_id IS NOT NULL GROUP BY ALL"
    units = dict(db.execute("WITH " + POTENTIAL_CTES + applies).fetchall())
    names = dict(db.execute("SELECT use_case_id, name FROM use_cases").fetchall())
    totals = lambda chosen: db.execute(SET_TOTALS_SQL, [chosen]).fetchone()

    expected, chosen, before = [], [], (0, 0, 0)
    while len(chosen) < len(units):
        after = {use_case: totals([*chosen, use_case]) for use_case in units.keys() - set(chosen)}
        best = min(after, key=lambda use_case: (Fraction(after[use_case][2] - before[2]) / units[use_case], use_case))
        extra = [new - old for new, old in zip(after[best], before, strict=True)]
        chosen.append(best)
        expected.append((len(chosen), best, names.get(best), units[best], *extra, totals([best])[2]))
        before = after[best]
    assert [tuple(row) for row in planning.use_case_rollout(spark, folder).orderBy("step").collect()] == expected
    assert len(expected) > 20
