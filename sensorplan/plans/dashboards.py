"""Publish all dashboard reports from one stored potential, and read them for any filter.

A run has a root folder with four things in it: the current units, their
potential, the reports, and pointers to the newest complete version of each.  A
run that is given the root of an earlier one merges its register rows into that
run's units.  A run that stops leaves the last published reports in place, and
running again replaces them; nothing is ever appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sensorplan.operators import dashboards, sizing
from sensorplan.operators.filters import scope
from sensorplan.plans.common import catalog
from sensorplan.plans.potential import POTENTIAL_CTES
from sensorplan.session import run_dir
from sensorplan.sources.current import merge_units, units_table
from sensorplan.sources.snapshots import current_snapshot_path, publish, write_table
from sensorplan.sources.tables import read_register_units

# Every report of every scope: units repeated per scope, then one plain aggregate per report.
PUBLISH_DASHBOARDS_SQL = "WITH " + POTENTIAL_CTES + """,
scopes AS (
  SELECT 'all' AS scope UNION SELECT municipality FROM potential WHERE municipality IS NOT NULL
),
scoped AS (
  SELECT s.scope, p.* FROM scopes s JOIN potential p ON s.scope = 'all' OR s.scope = p.municipality
),
housed AS (SELECT * FROM scoped WHERE building_id IS NOT NULL),
buildings AS (
  SELECT building_id, max(municipality) AS municipality, count(*) AS n_units, sum(n_sensors) AS quantity,
         sum(cost_min) AS cost_min, sum(cost_max) AS cost_max
  FROM potential WHERE building_id IS NOT NULL GROUP BY building_id
),
placed AS (
  SELECT s.scope, b.*, row_number() OVER (PARTITION BY s.scope ORDER BY cost_max DESC, building_id COLLATE "binary") AS place
  FROM scopes s JOIN buildings b ON s.scope = 'all' OR s.scope = b.municipality
),
reports AS (
  SELECT s.scope, 'total' AS report, '' AS item, NULL AS category, count(DISTINCT building_id) AS n_buildings,
         count(unit_id) AS n_units, coalesce(sum(n_sensors), 0) AS quantity,
         coalesce(sum(cost_min), 0) AS cost_min, coalesce(sum(cost_max), 0) AS cost_max
  FROM scopes s LEFT JOIN housed h USING (scope) GROUP BY s.scope
  UNION ALL
  SELECT scope, 'usage', usage, NULL, count(DISTINCT building_id), count(*), sum(n_sensors), sum(cost_min), sum(cost_max)
  FROM housed WHERE usage IS NOT NULL GROUP BY scope, usage
  UNION ALL
  SELECT scope, 'facility', usage, NULL, count(DISTINCT building_id), count(*), sum(toilets + bathrooms + kitchens), NULL, NULL
  FROM scoped WHERE usage IS NOT NULL GROUP BY scope, usage
  UNION ALL
  SELECT scope, 'sensor', sensor, NULL, count(DISTINCT building_id), count(DISTINCT unit_id), sum(qty), sum(l.cost_min), sum(l.cost_max)
  FROM housed JOIN sensor_lines l USING (unit_id) GROUP BY scope, sensor
  UNION ALL
  SELECT scope, 'use_case', name, category, count(DISTINCT building_id), count(DISTINCT unit_id), NULL, NULL, NULL
  FROM housed JOIN usage_rules USING (usage) JOIN use_cases USING (use_case_id) GROUP BY scope, name, category
  UNION ALL
  SELECT scope, 'building', building_id, NULL, 1, n_units, quantity, cost_min, cost_max FROM placed WHERE place <= 20
)
SELECT scope, report, item, category, n_buildings, n_units, CAST(quantity AS BIGINT) AS quantity,
       CAST(cost_min AS DECIMAL(22,2)) AS cost_min, CAST(cost_max AS DECIMAL(22,2)) AS cost_max
FROM reports
"""


def _replace(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Write a complete new version of a table, make it the current one, and read it back."""
    path = f"{root}/{uuid.uuid4().hex}"
    write_table(rows, path)
    publish(spark, root, path)
    return spark.read.schema(rows.schema).parquet(path)


def publish_dashboards(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Bring the current units up to date, store their potential once, and publish every report from it.

    Returns the reports as stored: one row per scope ('all' or a municipality code), report and item.
    Prices and rules may have changed since the last run, so the potential of all current units is
    computed anew.  Without a ``root``, the run starts a new one below the shared folder.
    """
    root = root or run_dir(spark, "dashboards")
    units = units_table(spark, root)
    merge_units(units, read_register_units(spark, tables_dir))
    pot = sizing.potential(units.read(), catalog(spark, tables_dir)).select(*dashboards.INPUT_COLUMNS)
    stored = _replace(spark, pot, f"{root}/report_potential")
    return _replace(spark, dashboards.dashboard_reports(stored), f"{root}/reports")


def scoped_reports(spark: SparkSession, root: str, kind: str, value: str) -> DataFrame:
    """All reports of one municipality, building or address search, from the potential last stored below ``root``.

    They have the scope 'all', which here means all units that the filter keeps.
    """
    path = current_snapshot_path(spark, f"{root}/report_potential")
    if path is None:
        raise ValueError(f"no potential has been published below {root}")
    reports = dashboards.dashboard_reports(scope(spark.read.parquet(path), kind, value))
    return reports.where(reports.scope == dashboards.COUNTRY)
