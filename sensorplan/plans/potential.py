"""Jobs that size and price every current unit, and their line-level views.

Each job takes ``(spark, tables_dir)`` — the folder holding the register and
catalog tables — and returns a lazy DataFrame.  The ``*_SQL`` constants state
the same results as flat joins and aggregates in DuckDB SQL over the tables,
registered as views under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorplan.operators import geo, sizing
from sensorplan.plans.common import catalog, current_units, potential
from sensorplan.session import run_dir
from sensorplan.sources.current import merge_units, units_table
from sensorplan.sources.register import latest_unit_versions as newest_versions
from sensorplan.sources.tables import read_register_units

# ----------------------------------------------------------------- reference SQL

# The current version of every unit, its facilities, its rule lines and totals.
POTENTIAL_CTES = """
cur AS (
  SELECT unit_id, lower(register_id) AS register_id, lower(building_id) AS building_id,
         municipality, points, area_m2, toilets_reported, bathrooms_reported, address, usage,
         toilet_status, kitchen_status, registered_at, changed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY changed_at DESC) AS rn
        FROM register_units) WHERE rn = 1
),
fac AS (
  SELECT cur.*,
    CAST(CASE WHEN toilet_status IS NOT NULL
              AND toilet_status NOT IN ('Vandskyllende toilet i enheden', 'Vandskyllende toilet uden for enheden')
         THEN 0 ELSE coalesce(toilets_reported, 0) END AS INTEGER) AS toilets,
    CAST(coalesce(bathrooms_reported, 0) AS INTEGER) AS bathrooms,
    CAST(CASE WHEN kitchen_status IN ('Eget køkken med afløb', 'Adgang til fælles køkken') THEN 1 ELSE 0 END AS INTEGER) AS kitchens,
    CAST(coalesce(area_m2, 100) AS INTEGER) AS sizing_area
  FROM cur
),
demand AS (
  SELECT f.unit_id, ur.use_case_id, sr.sensor_id, sr.basis, sr.is_primary,
    CAST(CASE sr.basis
      WHEN 'unit' THEN 1
      WHEN 'toilet' THEN greatest(f.toilets, 1)
      WHEN 'bathroom' THEN greatest(f.bathrooms, 1)
      WHEN 'kitchen' THEN greatest(f.kitchens, 1)
      WHEN 'area_100' THEN greatest(CAST(ceil(f.sizing_area / 100.0) AS INTEGER), 1)
      WHEN 'area_500' THEN greatest(CAST(ceil(f.sizing_area / 500.0) AS INTEGER), 1)
      ELSE 1 END AS INTEGER) AS qty
  FROM fac f
  JOIN (SELECT DISTINCT usage, use_case_id FROM usage_rules) ur ON ur.usage = f.usage
  JOIN (SELECT DISTINCT use_case_id, sensor_id, is_primary, basis FROM sensor_rules) sr ON sr.use_case_id = ur.use_case_id
  JOIN sensor_types st ON st.sensor_id = sr.sensor_id AND st.active = true
),
sensor_lines AS (
  SELECT d.unit_id, d.sensor_id, st.sensor, CAST(max(d.qty) AS INTEGER) AS qty,
         st.price_min, st.price_max,
         CAST(max(d.qty) * coalesce(st.price_min, 0) AS DECIMAL(12,2)) AS cost_min,
         CAST(max(d.qty) * coalesce(st.price_max, 0) AS DECIMAL(12,2)) AS cost_max
  FROM demand d JOIN sensor_types st ON st.sensor_id = d.sensor_id
  GROUP BY d.unit_id, d.sensor_id, st.sensor, st.price_min, st.price_max
),
unit_totals AS (
  SELECT unit_id, count(*) AS n_sensor_types, sum(qty) AS n_sensors,
         sum(cost_min) AS cost_min, sum(cost_max) AS cost_max
  FROM sensor_lines GROUP BY unit_id
),
unit_uc AS (
  SELECT f.unit_id, count(DISTINCT ur.use_case_id) AS n
  FROM fac f JOIN usage_rules ur ON ur.usage = f.usage GROUP BY f.unit_id
),
potential AS (
  SELECT f.unit_id, f.register_id, f.building_id, f.municipality, f.address, f.points, f.usage,
         f.area_m2, f.toilets, f.bathrooms, f.kitchens, f.toilet_status, f.kitchen_status,
         CAST(coalesce(u.n, 0) AS INTEGER) AS n_use_cases,
         CAST(coalesce(t.n_sensor_types, 0) AS INTEGER) AS n_sensor_types,
         CAST(coalesce(t.n_sensors, 0) AS INTEGER) AS n_sensors,
         CAST(coalesce(t.cost_min, 0) AS DECIMAL(12,2)) AS cost_min,
         CAST(coalesce(t.cost_max, 0) AS DECIMAL(12,2)) AS cost_max
  FROM fac f LEFT JOIN unit_totals t ON t.unit_id = f.unit_id LEFT JOIN unit_uc u ON u.unit_id = f.unit_id
)
"""

LATEST_UNIT_VERSIONS_SQL = (
    "WITH " + POTENTIAL_CTES + """
SELECT unit_id, register_id, building_id, municipality, points, area_m2, toilets_reported,
       bathrooms_reported, address, usage, toilet_status, kitchen_status, registered_at, changed_at
FROM cur
"""
)

FACILITY_COUNTS_SQL = "WITH " + POTENTIAL_CTES + """
SELECT unit_id, toilets, bathrooms, kitchens, sizing_area FROM fac
"""

COMPUTE_POTENTIAL_SQL = "WITH " + POTENTIAL_CTES + """
SELECT unit_id, register_id, building_id, municipality, address, points, usage, area_m2,
       toilets, bathrooms, kitchens, n_use_cases, n_sensor_types, n_sensors, cost_min, cost_max
FROM potential
"""

STREAM_POTENTIAL_SNAPSHOT_SQL = "WITH " + POTENTIAL_CTES + """
SELECT unit_id, municipality, usage, n_use_cases, n_sensor_types, n_sensors, cost_min, cost_max FROM potential
"""

SENSOR_DEMAND_LINES_SQL = "WITH " + POTENTIAL_CTES + """
SELECT unit_id, use_case_id, sensor_id, basis, qty FROM demand
"""

UNIT_SENSOR_LINES_SQL = "WITH " + POTENTIAL_CTES + """
SELECT l.unit_id, l.sensor_id, l.sensor, l.qty, l.price_min, l.price_max, l.cost_min, l.cost_max,
       coalesce(bool_or(coalesce(d.is_primary, false)), false) AS is_primary,
       list_sort(list(DISTINCT d.use_case_id)) AS use_case_ids
FROM sensor_lines l
JOIN demand d ON d.unit_id = l.unit_id AND d.sensor_id = l.sensor_id
GROUP BY l.unit_id, l.sensor_id, l.sensor, l.qty, l.price_min, l.price_max, l.cost_min, l.cost_max
"""

UNIT_USE_CASE_LINES_SQL = "WITH " + POTENTIAL_CTES + """
SELECT f.unit_id, uc.use_case_id, uc.name, uc.category, uc.link, ur.relevance,
       CAST(row_number() OVER (PARTITION BY f.unit_id
            ORDER BY ur.relevance DESC NULLS LAST, uc.use_case_id) AS INTEGER) AS rank
FROM fac f
JOIN (SELECT DISTINCT usage, use_case_id, relevance FROM usage_rules) ur ON ur.usage = f.usage
JOIN use_cases uc ON uc.use_case_id = ur.use_case_id
"""

USAGE_SENSOR_PLAN_SQL = """
SELECT ur.usage, ur.use_case_id, ur.relevance, uc.name AS use_case, uc.category,
       sr.sensor_id, st.sensor, sr.is_primary, sr.basis, st.price_min, st.price_max
FROM (SELECT DISTINCT usage, use_case_id, relevance FROM usage_rules) ur
JOIN use_cases uc ON uc.use_case_id = ur.use_case_id
JOIN (SELECT DISTINCT * FROM sensor_rules) sr ON sr.use_case_id = ur.use_case_id
JOIN sensor_types st ON st.sensor_id = sr.sensor_id AND st.active = true
"""

COMPUTE_POTENTIAL_ADDITIVE_SQL = "WITH " + POTENTIAL_CTES + """,
add_lines AS (
  SELECT d.unit_id, d.sensor_id, sum(d.qty) AS qty,
         sum(d.qty) * coalesce(st.price_min, 0) AS cmin, sum(d.qty) * coalesce(st.price_max, 0) AS cmax
  FROM demand d JOIN sensor_types st ON st.sensor_id = d.sensor_id GROUP BY d.unit_id, d.sensor_id, st.price_min, st.price_max
),
add_totals AS (
  SELECT unit_id, count(*) AS n_sensor_types, sum(qty) AS n_sensors, sum(cmin) AS cost_min, sum(cmax) AS cost_max
  FROM add_lines GROUP BY unit_id
)
SELECT p.unit_id, p.n_use_cases,
       CAST(coalesce(a.n_sensor_types, 0) AS INTEGER) AS n_sensor_types,
       CAST(coalesce(a.n_sensors, 0) AS INTEGER) AS n_sensors,
       CAST(coalesce(a.cost_min, 0) AS DECIMAL(12,2)) AS cost_min,
       CAST(coalesce(a.cost_max, 0) AS DECIMAL(12,2)) AS cost_max
FROM potential p LEFT JOIN add_totals a ON a.unit_id = p.unit_id
"""

def _locate_sql() -> str:
    from sensorplan.functions.geo import utm32_sql

    cx, cy = "list_avg([p.x for p in points])", "list_avg([p.y for p in points])"
    lat, lon = utm32_sql(cx, cy)
    return "WITH " + POTENTIAL_CTES + f"""
SELECT unit_id, {cx} AS centroid_x, {cy} AS centroid_y, {lat} AS latitude, {lon} AS longitude
FROM cur WHERE points IS NOT NULL
"""


LOCATE_UNITS_SQL = _locate_sql()

# ----------------------------------------------------------------- jobs


def latest_unit_versions(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge the register rows into the stored current-units table: one row per unit, its newest change winning.

    The table lies below ``root``; only the parts that hold units of the register are rewritten.
    Without a root the run starts a new table below the shared folder.  Merging the same rows
    again, as after a stop, changes nothing.  Returns the table as stored.
    """
    units = units_table(spark, root or run_dir(spark, "current_units"))
    merge_units(units, read_register_units(spark, tables_dir))
    return units.read()


def facility_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toilets, bathrooms, kitchens and the sizing area of every current unit."""
    return sizing.facility_counts(current_units(spark, tables_dir))


def compute_potential(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sized and priced sensor need of every current unit under the stored catalog."""
    return potential(spark, tables_dir).select(*sizing.POTENTIAL_COLUMNS)


def compute_potential_additive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``compute_potential``, but a sensor's qty is the sum of its rules' quantities."""
    return potential(spark, tables_dir, merge="sum").select(
        "unit_id", "n_use_cases", "n_sensor_types", "n_sensors", "cost_min", "cost_max"
    )


def sensor_demand_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit, use case and sensor rule: the basis and the quantity the rule asks for."""
    return sizing.sensor_demand_lines(current_units(spark, tables_dir), catalog(spark, tables_dir))


def unit_sensor_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit and needed sensor: merged qty, prices, costs, primary flag and use cases."""
    return sizing.unit_sensor_lines(potential(spark, tables_dir))


def unit_use_case_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit and assigned use case: name, category, link, relevance and rank."""
    return sizing.unit_use_case_lines(potential(spark, tables_dir))


def usage_sensor_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usage text with its use cases and the active sensors they need."""
    return sizing.usage_sensor_plan(catalog(spark, tables_dir))


def recompute_unit(spark: SparkSession, tables_dir: str, unit_id: int | None = None) -> DataFrame:
    """The potential of one unit, recomputed from its register rows alone.

    The filter on ``unit_id`` sits below the dedup aggregation, so it reaches
    the Parquet scan and only that unit's rows are read and shuffled.  Without
    an id the job picks the smallest unit id of the register.
    """
    rows = read_register_units(spark, tables_dir)
    if unit_id is None:
        unit_id = rows.agg(F.min("unit_id")).first()[0]
    one = newest_versions(rows.filter(F.col("unit_id") == F.lit(unit_id)))
    return sizing.compute_potential(one, catalog(spark, tables_dir))


def locate_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centroid and latitude/longitude of every current unit with geometry."""
    return geo.locate_units(current_units(spark, tables_dir))
