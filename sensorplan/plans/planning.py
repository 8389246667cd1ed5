"""Planning jobs: budgets by ambition, new bundles, register refreshes, missing buildings and the map grid.

Each job takes ``(spark, tables_dir)`` and works on the whole register.  The ``*_SQL`` constants
state the same results in DuckDB SQL over the tables; the tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorplan.operators import bundle_sets, geo, missing_buildings, refreshes, relevance, rollout, sizing
from sensorplan.plans.common import catalog, current_units, potential, potential_by_building
from sensorplan.plans.potential import POTENTIAL_CTES
from sensorplan.session import run_dir
from sensorplan.sources.current import merge_units, units_table
from sensorplan.sources.register import UNIT_COLUMNS
from sensorplan.sources.snapshots import write_table
from sensorplan.sources.tables import read_register_units

LAST_REFRESH = dt.datetime(2026, 7, 1, tzinfo=dt.UTC)
STALE_BEFORE = dt.datetime(2025, 1, 1, tzinfo=dt.UTC)

# ----------------------------------------------------------------- reference SQL

ASSIGN_MISSING_BUILDINGS_SQL = "WITH " + POTENTIAL_CTES + """,
street AS (SELECT *, trim(lower(split_part(address, ',', 1)), ' ') AS street FROM potential)
SELECT u.unit_id, u.municipality, u.address, count(DISTINCT c.building_id) AS n_candidates,
       CASE WHEN count(DISTINCT c.building_id) = 1 THEN min(c.building_id) END AS building_id, u.n_sensors, u.cost_max
FROM street u LEFT JOIN street c ON c.building_id IS NOT NULL AND c.municipality = u.municipality AND c.street = u.street AND u.street != ''
WHERE u.building_id IS NULL GROUP BY ALL
"""

STALE_UNITS_SQL = "WITH " + POTENTIAL_CTES + """
SELECT unit_id, p.building_id, p.municipality, p.address, changed_at, n_sensors, cost_max,
       CAST(cost_max AS DOUBLE) / nullif((SELECT CAST(sum(cost_max) AS DOUBLE) FROM potential), 0) AS cost_share
FROM potential p JOIN cur USING (unit_id) WHERE changed_at IS NULL OR changed_at < '2025-01-01'
"""

# The potential before the cut-off is the same chain of statements over the older rows only.
REFRESH_CHANGES_SQL = "WITH after AS (WITH " + POTENTIAL_CTES + """ SELECT * FROM potential),
before AS (WITH old_rows AS (SELECT * FROM register_units WHERE changed_at IS NULL OR changed_at < '2026-07-01'),
""" + POTENTIAL_CTES.replace("FROM register_units)", "FROM old_rows)") + """ SELECT * FROM potential)
SELECT a.unit_id, CASE WHEN b.unit_id IS NULL THEN 'new' ELSE 'changed' END AS change, a.municipality,
       b.n_sensors AS n_sensors_before, a.n_sensors, b.cost_min AS cost_min_before, a.cost_min,
       b.cost_max AS cost_max_before, a.cost_max,
       CASE WHEN b.unit_id IS NULL THEN [] ELSE list_filter([
         CASE WHEN a.area_m2 IS DISTINCT FROM b.area_m2 THEN 'area_m2' END,
         CASE WHEN a.bathrooms IS DISTINCT FROM b.bathrooms THEN 'bathrooms' END,
         CASE WHEN a.kitchens IS DISTINCT FROM b.kitchens THEN 'kitchens' END,
         CASE WHEN a.toilets IS DISTINCT FROM b.toilets THEN 'toilets' END,
         CASE WHEN a.usage IS DISTINCT FROM b.usage THEN 'usage' END], lambda x: x IS NOT NULL) END AS facts
FROM after a LEFT JOIN before b USING (unit_id)
WHERE b.unit_id IS NULL OR (a.n_sensors, a.cost_min, a.cost_max) != (b.n_sensors, b.cost_min, b.cost_max)
"""

BUNDLE_CANDIDATES_SQL = "WITH " + POTENTIAL_CTES + """,
need AS (
  SELECT building_id, sensor_id, sum(qty) AS qty FROM sensor_lines JOIN cur USING (unit_id)
  WHERE building_id IS NOT NULL GROUP BY building_id, sensor_id
),
sets AS (
  SELECT [a.sensor_id, b.sensor_id] AS ids, least(a.qty, b.qty) AS qty
  FROM need a JOIN need b ON a.building_id = b.building_id AND a.sensor_id < b.sensor_id
  UNION ALL
  SELECT [a.sensor_id, b.sensor_id, c.sensor_id], least(a.qty, b.qty, c.qty)
  FROM need a JOIN need b ON a.building_id = b.building_id AND a.sensor_id < b.sensor_id
  JOIN need c ON b.building_id = c.building_id AND b.sensor_id < c.sensor_id
),
counted AS (
  SELECT ids, count(*) AS n_buildings, CAST(sum(qty) AS BIGINT) AS qty FROM sets
  WHERE NOT list_has_all(ids, [7, 23]) GROUP BY ids
),
active AS (SELECT list(sensor_id) AS parts FROM bundle_parts JOIN bundles USING (bundle_id) WHERE active GROUP BY bundle_id)
SELECT array_to_string(ids, '+') AS sensor_ids, n_buildings, qty,
  CAST(qty * (SELECT sum(coalesce(price_min, 0)) FROM sensor_types WHERE list_contains(ids, sensor_id)) AS DECIMAL(22,2)) AS separate_min,
  CAST(qty * (SELECT sum(coalesce(price_max, 0)) FROM sensor_types WHERE list_contains(ids, sensor_id)) AS DECIMAL(22,2)) AS separate_max,
  EXISTS (SELECT 1 FROM active WHERE list_has_all(parts, ids)) AS in_bundle
FROM counted
"""

COST_BY_RELEVANCE_SQL = "WITH " + POTENTIAL_CTES + """,
levels AS (SELECT unnest(range(1, 11)) AS min_relevance),
quantities AS (
  SELECT l.min_relevance, d.unit_id, d.sensor_id, max(d.qty) AS qty
  FROM demand d JOIN fac f USING (unit_id)
  JOIN usage_rules u ON u.usage = f.usage AND u.use_case_id = d.use_case_id
  JOIN levels l ON coalesce(u.relevance, 5) >= l.min_relevance
  GROUP BY ALL
)
SELECT c.municipality, l.min_relevance, count(DISTINCT q.unit_id) AS n_units, coalesce(sum(q.qty), 0) AS n_sensors,
       CAST(coalesce(sum(q.qty * coalesce(s.price_min, 0)), 0) AS DECIMAL(22,2)) AS cost_min,
       CAST(coalesce(sum(q.qty * coalesce(s.price_max, 0)), 0) AS DECIMAL(22,2)) AS cost_max
FROM cur c CROSS JOIN levels l
LEFT JOIN quantities q ON q.unit_id = c.unit_id AND q.min_relevance = l.min_relevance
LEFT JOIN sensor_types s ON s.sensor_id = q.sensor_id
GROUP BY c.municipality, l.min_relevance
"""

MAP_GRID_SQL = "WITH " + POTENTIAL_CTES + """,
buildings AS (
  SELECT building_id, count(*) AS n_units, sum(n_sensors) AS n_sensors, sum(cost_min) AS cost_min, sum(cost_max) AS cost_max,
         arg_min(points, unit_id) FILTER (points IS NOT NULL) AS points
  FROM potential WHERE building_id IS NOT NULL GROUP BY building_id
),
sizes AS (SELECT unnest([100, 1000, 10000, 100000]) AS cell_size)
SELECT cell_size, CAST(floor(list_avg([p.x for p in points]) / cell_size) * cell_size AS BIGINT) AS cell_x,
       CAST(floor(list_avg([p.y for p in points]) / cell_size) * cell_size AS BIGINT) AS cell_y,
       count(*) AS n_buildings, sum(n_units) AS n_units, sum(n_sensors) AS n_sensors,
       CAST(sum(cost_min) AS DECIMAL(22,2)) AS cost_min, CAST(sum(cost_max) AS DECIMAL(22,2)) AS cost_max
FROM buildings CROSS JOIN sizes WHERE len(points) > 0 GROUP BY ALL
"""

# Every month's register in turn: the sizing statements over the rows up to its end, for all months at once.
POTENTIAL_HISTORY_SQL = """
WITH months AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2026-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
versions AS (
  SELECT month, u.*, row_number() OVER (PARTITION BY month, unit_id ORDER BY changed_at DESC NULLS LAST) AS place
  FROM months JOIN register_units u ON changed_at IS NULL OR changed_at < month + INTERVAL 1 MONTH
),
numbered AS (SELECT *, row_number() OVER () AS id FROM versions WHERE place = 1),
register AS (SELECT * REPLACE (id AS unit_id) FROM numbered),
""" + POTENTIAL_CTES.replace("FROM register_units)", "FROM register)") + """
SELECT n.month, n.municipality, count(*) AS n_units, sum(p.n_sensors) AS n_sensors,
       CAST(sum(p.cost_min) AS DECIMAL(22,2)) AS cost_min, CAST(sum(p.cost_max) AS DECIMAL(22,2)) AS cost_max
FROM numbered n JOIN potential p ON p.unit_id = n.id GROUP BY n.month, n.municipality
"""

# ----------------------------------------------------------------- jobs


def assign_missing_buildings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the building of every unit registered without one, by its street address.

    The current units are written with the found buildings filled in, and the units that had none are
    returned from that table, with their number of candidate buildings and their sensor need.
    """
    root = run_dir(spark, "missing_buildings")
    units = units_table(spark, root)
    merge_units(units, read_register_units(spark, tables_dir))
    evidence = missing_buildings.building_evidence(units.read())
    write_table(evidence, f"{root}/evidence")
    filled = missing_buildings.with_missing_buildings(units.read(), spark.read.schema(evidence.schema).parquet(f"{root}/evidence"))
    filled = filled.select(*UNIT_COLUMNS, "n_candidates")
    write_table(filled, f"{root}/filled_units")
    found = spark.read.schema(filled.schema).parquet(f"{root}/filled_units").where(F.col("n_candidates").isNotNull())
    return sizing.potential(found, catalog(spark, tables_dir)).select(
        "unit_id", "municipality", "address", "n_candidates", "building_id", "n_sensors", "cost_max"
    )


def stale_units(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = STALE_BEFORE) -> DataFrame:
    """Units not changed since ``cutoff``, with their sensor need and their share of the portfolio's cost."""
    return refreshes.stale_units(current_units(spark, tables_dir), catalog(spark, tables_dir), cutoff)


def refresh_changes(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = LAST_REFRESH) -> DataFrame:
    """What the register rows since ``cutoff`` changed: new units, and units whose sensor need or cost moved."""
    return refreshes.refresh_changes(read_register_units(spark, tables_dir), catalog(spark, tables_dir), cutoff)


def potential_history(
    spark: SparkSession, tables_dir: str, first_month: dt.date = dt.date(2024, 1, 1), last_month: dt.date = dt.date(2026, 12, 1)
) -> DataFrame:
    """Per month and municipality: units, sensors and costs as the register stood at the month's end."""
    return refreshes.potential_history(read_register_units(spark, tables_dir), catalog(spark, tables_dir), first_month, last_month)


def bundle_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair and triple of sensors that buildings need together, with pieces and separate prices."""
    cat = catalog(spark, tables_dir)
    return bundle_sets.bundle_candidates(potential_by_building(spark, tables_dir, cat), cat)


def cost_by_relevance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per municipality, the investment if only use cases of at least relevance 1, 2, ... 10 are carried out."""
    return relevance.cost_by_relevance(current_units(spark, tables_dir), catalog(spark, tables_dir))


def use_case_rollout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In which order to introduce the use cases, and what each step adds to the investment."""
    return rollout.use_case_rollout(current_units(spark, tables_dir), catalog(spark, tables_dir))


def map_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All located buildings as grid cells of 100 m, 1, 10 and 100 km with their totals."""
    return geo.map_grid(potential(spark, tables_dir))
