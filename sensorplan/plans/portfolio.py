"""Portfolio jobs: investment reports, building rollups, positions, unit listings and filters.

Each job takes ``(spark, tables_dir)`` and optional parameters and returns a
lazy DataFrame over the whole register.  The ``*_SQL`` constants state the
same results in DuckDB SQL over the tables registered as views; the tests
compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorplan.operators import buildings as b
from sensorplan.operators import filters as flt
from sensorplan.operators import geo, listings, reports
from sensorplan.functions.geo import utm32_sql
from sensorplan.plans.common import catalog, potential
from sensorplan.plans.potential import POTENTIAL_CTES

# Positions in the reference SQL: centroid of a point list, then the inverse projection.
_CX = "list_avg([p.x for p in {0}])"
_CY = "list_avg([p.y for p in {0}])"


def _latlon(points: str) -> str:
    lat, lon = utm32_sql(_CX.format(points), _CY.format(points))
    return f"{lat} AS latitude, {lon} AS longitude"


def _round1(num: str, den: str) -> str:
    """SQL for num / den (whole numbers, num >= 0) rounded half up to one decimal, exactly."""
    return f"CAST((20 * ({num}) + ({den})) // (2 * ({den})) AS DECIMAL(18,0)) * 0.1"


def _round0_cost(cost: str, den: str) -> str:
    """SQL for cost / den (a 2-decimal amount >= 0) rounded half up to a whole number, exactly."""
    cents = f"CAST(({cost}) * 100 AS HUGEINT)"
    return f"({cents} * 2 + 100 * ({den})) // (200 * ({den}))"

# ----------------------------------------------------------------- reference SQL

# Rollup of the potential per building, shared by the building reports.
BUILDING_CTES = POTENTIAL_CTES + """,
bpot AS (SELECT * FROM potential WHERE building_id IS NOT NULL),
rollup AS (
  SELECT building_id, count(*) AS n_units, sum(area_m2) AS area_m2,
         string_agg(DISTINCT usage, ', ' ORDER BY usage) AS usages,
         max(municipality) AS municipality, max(address) AS address,
         sum(toilets) AS toilets, sum(bathrooms) AS bathrooms, sum(kitchens) AS kitchens,
         sum(n_use_cases) AS n_use_cases, sum(n_sensors) AS n_sensors,
         CAST(sum(cost_min) AS DECIMAL(22,2)) AS cost_min, CAST(sum(cost_max) AS DECIMAL(22,2)) AS cost_max
  FROM bpot GROUP BY building_id
),
tiered AS (
  SELECT *, CASE WHEN cost_max >= 100000 THEN 'Meget høj (100.000+ kr)'
                 WHEN cost_max >= 50000 THEN 'Høj (50.000-100.000 kr)'
                 WHEN cost_max >= 20000 THEN 'Medium (20.000-50.000 kr)'
                 WHEN cost_max > 0 THEN 'Lav (< 20.000 kr)' ELSE 'Ingen' END AS tier
  FROM rollup
),
first_geo AS (
  SELECT building_id, arg_min(points, unit_id) AS points
  FROM bpot WHERE points IS NOT NULL GROUP BY building_id
),
located AS (
  SELECT t.*, g.points AS first_points FROM tiered t LEFT JOIN first_geo g USING (building_id)
)
"""

BUILDING_ROLLUP_SQL = "WITH " + BUILDING_CTES + """
SELECT building_id, n_units, area_m2, usages, municipality, address, toilets, bathrooms, kitchens,
       n_use_cases, n_sensors, cost_min, cost_max,
       """ + _round1("n_sensors", "n_units") + """ AS avg_sensors,
       """ + _round0_cost("cost_max", "n_units") + """ AS avg_cost_max, tier
FROM tiered
"""

BUILDING_STATISTICS_SQL = "WITH " + BUILDING_CTES + """
SELECT count(*) AS n_buildings, coalesce(sum(n_units), 0) AS n_units,
       CASE WHEN count(*) > 0 THEN """ + _round1("sum(n_units)", "count(*)") + """ END AS units_per_building,
       coalesce(sum(n_sensors), 0) AS n_sensors, coalesce(sum(cost_min), 0) AS cost_min,
       coalesce(sum(cost_max), 0) AS cost_max,
       CASE WHEN count(*) > 0 THEN """ + _round0_cost("sum(cost_max)", "count(*)") + """ END AS cost_max_per_building
FROM rollup
"""

BUILDINGS_BY_USAGE_SQL = "WITH " + BUILDING_CTES + """
SELECT usage, count(DISTINCT building_id) AS n_buildings, count(*) AS n_units,
       """ + _round1("count(*)", "count(DISTINCT building_id)") + """ AS units_per_building,
       sum(n_sensors) AS n_sensors, sum(cost_min) AS cost_min, sum(cost_max) AS cost_max
FROM bpot WHERE usage IS NOT NULL GROUP BY usage
"""

BUILDINGS_BY_MUNICIPALITY_SQL = "WITH " + BUILDING_CTES + """
SELECT municipality, count(DISTINCT building_id) AS n_buildings, count(*) AS n_units,
       sum(n_sensors) AS n_sensors, sum(cost_min) AS cost_min, sum(cost_max) AS cost_max
FROM bpot WHERE municipality IS NOT NULL GROUP BY municipality
"""

LARGEST_BUILDINGS_SQL = "WITH " + BUILDING_CTES + """
SELECT building_id, n_units, usages, address, municipality, n_sensors, cost_min, cost_max
FROM rollup ORDER BY n_units DESC, building_id LIMIT 100
"""

# A building takes the position of its lowest-numbered unit with geometry.
BUILDING_LOCATIONS_SQL = "WITH " + BUILDING_CTES + """
SELECT building_id, n_units, area_m2, usages, municipality, address, toilets, bathrooms, kitchens,
       n_sensors, cost_min, cost_max, tier, """ + _latlon("first_points") + """
FROM located
"""

MAP_EXTRACT_SQL = "WITH " + BUILDING_CTES + """,
pos AS (SELECT building_id, n_units, cost_max, """ + _latlon("first_points") + """ FROM located),
kept AS (SELECT * FROM pos WHERE latitude IS NOT NULL ORDER BY building_id LIMIT 2000)
SELECT building_id, latitude, longitude, n_units, cost_max,
       avg(latitude) OVER () AS center_latitude, avg(longitude) OVER () AS center_longitude
FROM kept
"""

TOP_BUILDINGS_SQL = "WITH " + BUILDING_CTES + """
SELECT building_id, address, municipality, n_units, n_sensors, cost_min, cost_max, """ + _latlon("first_points") + """
FROM located ORDER BY cost_max DESC, building_id LIMIT 20
"""

USAGE_SHARE_SQL = "WITH " + BUILDING_CTES + """,
by_usage AS (
  SELECT usage, count(DISTINCT building_id) AS n_buildings, sum(cost_max) AS cost_max
  FROM bpot WHERE usage IS NOT NULL GROUP BY usage
),
top AS (SELECT * FROM by_usage ORDER BY cost_max DESC, usage LIMIT 10)
SELECT usage, n_buildings, cost_max, n_buildings / sum(n_buildings) OVER () AS share FROM top
"""

LOCATION_HEATMAP_SQL = "WITH " + POTENTIAL_CTES + """,
pts AS (
  SELECT *, list_avg([p.x for p in points]) AS centroid_x, list_avg([p.y for p in points]) AS centroid_y
  FROM potential WHERE len(points) > 0
)
SELECT centroid_x, centroid_y, """ + ", ".join(utm32_sql("centroid_x", "centroid_y")[i] + a for i, a in ((0, " AS latitude"), (1, " AS longitude"))) + """, count(*) AS n_units, sum(n_sensors) AS n_sensors,
       sum(cost_min) AS cost_min, sum(cost_max) AS cost_max, sum(toilets) AS toilets,
       sum(bathrooms) AS bathrooms, sum(kitchens) AS kitchens, count(DISTINCT usage) AS n_usages
FROM pts GROUP BY centroid_x, centroid_y HAVING sum(n_sensors) > 0
"""

TIER_DISTRIBUTION_SQL = "WITH " + BUILDING_CTES + """,
unit_tiers AS (
  SELECT CASE WHEN cost_max >= 50000 THEN 'Høj (50.000+ kr)'
              WHEN cost_max >= 20000 THEN 'Medium (20.000-50.000 kr)'
              WHEN cost_max > 0 THEN 'Lav (< 20.000 kr)' ELSE 'Ingen' END AS tier
  FROM potential
),
scales AS (
  SELECT * FROM (VALUES ('unit', 'Høj (50.000+ kr)'), ('unit', 'Medium (20.000-50.000 kr)'),
                        ('unit', 'Lav (< 20.000 kr)'), ('unit', 'Ingen'),
                        ('building', 'Meget høj (100.000+ kr)'), ('building', 'Høj (50.000-100.000 kr)'),
                        ('building', 'Medium (20.000-50.000 kr)'), ('building', 'Lav (< 20.000 kr)'),
                        ('building', 'Ingen')) v(scale, tier)
)
SELECT s.scale, s.tier,
  CASE WHEN s.scale = 'unit' THEN (SELECT count(*) FROM unit_tiers u WHERE u.tier = s.tier)
       ELSE (SELECT count(*) FROM tiered t WHERE t.tier = s.tier) END AS n
FROM scales s
"""

INVESTMENT_BY_USAGE_SQL = "WITH " + POTENTIAL_CTES + """
SELECT usage, count(*) AS n_units, sum(area_m2) AS area_m2, sum(toilets) AS toilets,
       sum(bathrooms) AS bathrooms, sum(kitchens) AS kitchens,
       """ + _round1("sum(n_use_cases)", "count(*)") + """ AS avg_use_cases,
       sum(n_sensors) AS n_sensors, sum(cost_min) AS cost_min, sum(cost_max) AS cost_max
FROM potential WHERE usage IS NOT NULL GROUP BY usage
"""

INVESTMENT_BY_MUNICIPALITY_SQL = "WITH " + POTENTIAL_CTES + """
SELECT municipality, count(*) AS n_units, sum(n_sensors) AS n_sensors,
       sum(cost_min) AS cost_min, sum(cost_max) AS cost_max
FROM potential WHERE municipality IS NOT NULL GROUP BY municipality
"""

FACILITIES_BY_USAGE_SQL = "WITH " + POTENTIAL_CTES + """
SELECT usage, count(*) AS n_units, sum(toilets) AS toilets, sum(bathrooms) AS bathrooms,
       sum(kitchens) AS kitchens, sum(toilets) + sum(bathrooms) + sum(kitchens) AS total_facilities
FROM potential WHERE usage IS NOT NULL GROUP BY usage
"""

PORTFOLIO_TOTALS_SQL = "WITH " + POTENTIAL_CTES + """
SELECT count(*) AS n_units, sum(n_sensors) AS n_sensors, sum(n_use_cases) AS n_use_cases,
       sum(cost_min) AS cost_min, sum(cost_max) AS cost_max, sum(toilets) AS toilets,
       sum(bathrooms) AS bathrooms, sum(kitchens) AS kitchens
FROM potential WHERE n_sensors > 0
"""

DEMAND_BY_SENSOR_SQL = "WITH " + POTENTIAL_CTES + """
SELECT sensor, count(DISTINCT unit_id) AS n_units, sum(qty) AS qty,
       sum(cost_min) AS cost_min, sum(cost_max) AS cost_max
FROM sensor_lines GROUP BY sensor
"""

# Use-case lines of units joined to the use-case table.
UC_LINES_CTE = """,
uc_lines AS (
  SELECT f.unit_id, f.building_id, uc.use_case_id, uc.name, uc.category
  FROM fac f
  JOIN (SELECT DISTINCT usage, use_case_id FROM usage_rules) ur ON ur.usage = f.usage
  JOIN use_cases uc ON uc.use_case_id = ur.use_case_id
)
"""

USE_CASE_POPULARITY_SQL = "WITH " + POTENTIAL_CTES + UC_LINES_CTE + """
SELECT name, category, count(DISTINCT unit_id) AS n_units FROM uc_lines GROUP BY name, category
"""

CATEGORY_REACH_SQL = "WITH " + POTENTIAL_CTES + UC_LINES_CTE + """
SELECT category, count(DISTINCT unit_id) AS n_units FROM uc_lines WHERE category IS NOT NULL GROUP BY category
"""

# Unit listings: located units with their centroid's latitude and longitude.
TOP_UNITS_SQL = "WITH " + POTENTIAL_CTES + """
SELECT unit_id, address, usage, area_m2, toilets, bathrooms, kitchens, n_use_cases, n_sensors, cost_min, cost_max, """ + _latlon("points") + """
FROM potential WHERE points IS NOT NULL AND n_sensors > 0 ORDER BY cost_max DESC, unit_id LIMIT 20
"""

UNITS_WITH_USE_CASE_SQL = "WITH " + POTENTIAL_CTES + UC_LINES_CTE + """
SELECT unit_id, address, usage, area_m2, n_sensors, cost_min, cost_max, """ + _latlon("points") + """ FROM potential
WHERE points IS NOT NULL
  AND unit_id IN (SELECT unit_id FROM uc_lines WHERE name = 'Optælling af personer i lokaler')
"""

UNITS_WITH_SENSOR_SQL = "WITH " + POTENTIAL_CTES + """
SELECT p.unit_id, p.address, p.usage, p.area_m2, l.qty, p.n_sensors, """ + _latlon("p.points") + """
FROM potential p JOIN sensor_lines l ON l.unit_id = p.unit_id AND l.sensor = 'CO2-føler'
WHERE p.points IS NOT NULL
"""

UNITS_BY_USAGE_SQL = "WITH " + POTENTIAL_CTES + """
SELECT unit_id, address, usage, area_m2, toilets, bathrooms, kitchens, n_use_cases, n_sensors, cost_min, cost_max, """ + _latlon("points") + """
FROM potential WHERE points IS NOT NULL AND usage = 'Kontorenhed'
"""

UNITS_IN_MUNICIPALITY_SQL = "WITH " + POTENTIAL_CTES + """
SELECT unit_id, address, usage, municipality, area_m2, n_sensors, cost_min, cost_max, """ + _latlon("points") + """
FROM potential WHERE points IS NOT NULL AND municipality = '0102'
"""

UNITS_WITH_FACILITIES_SQL = "WITH " + POTENTIAL_CTES + """
SELECT unit_id, address, usage, toilet_status, kitchen_status, toilets, bathrooms, kitchens,
       n_sensors, cost_min, cost_max, """ + _latlon("points") + """
FROM potential WHERE points IS NOT NULL AND (toilets > 0 OR bathrooms > 0 OR kitchens > 0)
"""

UNIT_TIERS_SQL = "WITH " + POTENTIAL_CTES + """
SELECT unit_id, register_id, address, usage, municipality, area_m2, toilets, bathrooms, kitchens,
       n_use_cases, n_sensor_types, n_sensors, cost_min, cost_max,
       CASE WHEN cost_max >= 50000 THEN 'Høj (50.000+ kr)'
            WHEN cost_max >= 20000 THEN 'Medium (20.000-50.000 kr)'
            WHEN cost_max > 0 THEN 'Lav (< 20.000 kr)' ELSE 'Ingen' END AS tier, """ + _latlon("points") + """
FROM potential WHERE points IS NOT NULL
"""

MUNICIPALITY_LIST_SQL = "WITH " + POTENTIAL_CTES + """
SELECT DISTINCT p.municipality,
  CASE WHEN m.name IS NOT NULL THEN m.name || ' (' || p.municipality || ')' ELSE 'Kommune ' || p.municipality END AS label
FROM potential p LEFT JOIN municipalities m ON m.municipality = p.municipality
WHERE p.municipality IS NOT NULL
"""

ADDRESS_LIST_SQL = "WITH " + POTENTIAL_CTES + """
SELECT building_id, min(address COLLATE "binary") AS address FROM potential
WHERE building_id IS NOT NULL AND address IS NOT NULL
GROUP BY building_id ORDER BY building_id LIMIT 5000
"""

DIMENSION_VALUES_SQL = "WITH " + POTENTIAL_CTES + """
SELECT DISTINCT 'usage' AS dimension, usage AS value FROM potential WHERE usage IS NOT NULL
UNION SELECT 'use_case', name FROM use_cases WHERE name IS NOT NULL
UNION SELECT 'sensor', sensor FROM sensor_types WHERE active = true
UNION SELECT 'category', category FROM use_cases WHERE category IS NOT NULL
"""

SCOPE_UNITS_SQL = "WITH " + POTENTIAL_CTES + """
SELECT unit_id, building_id, municipality, address, cost_max FROM potential
"""

# ----------------------------------------------------------------- reports


def investment_by_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, area, facilities, mean use cases, sensors and costs per usage text."""
    return reports.investment_by_usage(potential(spark, tables_dir))


def investment_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, sensors and costs per municipality code."""
    return reports.investment_by_municipality(potential(spark, tables_dir))


def facilities_by_usage(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """Toilets, bathrooms, kitchens and their total per usage text."""
    return reports.facilities_by_usage(potential(spark, tables_dir), n)


def portfolio_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row over the units that need sensors."""
    return reports.portfolio_totals(potential(spark, tables_dir))


def demand_by_sensor(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """Units, quantity and costs per sensor name."""
    return reports.demand_by_sensor(potential(spark, tables_dir), n)


def use_case_popularity(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """Units per assigned use-case name and category."""
    return reports.use_case_popularity(potential(spark, tables_dir), n)


def category_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units reached per use-case category."""
    return reports.category_reach(potential(spark, tables_dir))


# ----------------------------------------------------------------- buildings


def building_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per building: units, area, usages, facilities, sensors, costs, means and tier."""
    return b.building_rollup(potential(spark, tables_dir))


def building_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row over all buildings."""
    return b.building_statistics(potential(spark, tables_dir))


def buildings_by_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buildings, units and costs per usage text."""
    return b.buildings_by_usage(potential(spark, tables_dir))


def buildings_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buildings, units and costs per municipality code."""
    return b.buildings_by_municipality(potential(spark, tables_dir))


def largest_buildings(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` buildings with the most units."""
    return b.largest_buildings(b.building_rollup(potential(spark, tables_dir)), n)


def usage_share(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Each of the ``n`` costliest usages' share of their combined building count."""
    return b.usage_share(b.buildings_by_usage(potential(spark, tables_dir)), n)


def tier_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and buildings per investment tier."""
    return reports.tier_distribution(potential(spark, tables_dir))


# ----------------------------------------------------------------- positions


def building_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Building rollup plus the position of its lowest-numbered unit with geometry."""
    return geo.building_locations(potential(spark, tables_dir))


def top_buildings(spark: SparkSession, tables_dir: str, n: int = 20, located: bool = False) -> DataFrame:
    """The ``n`` buildings with the largest maximum cost, with their position."""
    return b.top_buildings(geo.building_locations(potential(spark, tables_dir)), n, located)


def location_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units on the same point, totalled, for a heat map."""
    return geo.location_heatmap(potential(spark, tables_dir))


def map_extract(spark: SparkSession, tables_dir: str, n: int = 2000) -> DataFrame:
    """The ``n`` smallest located building ids and the centre of that set."""
    return geo.map_extract(geo.building_locations(potential(spark, tables_dir)), n)


# ----------------------------------------------------------------- unit listings


def top_units(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` located units with the largest maximum cost."""
    return listings.top_units(potential(spark, tables_dir), n)


def units_with_use_case(spark: SparkSession, tables_dir: str, name: str = "Optælling af personer i lokaler") -> DataFrame:
    """Located units to which a named use case applies."""
    return listings.units_with_use_case(potential(spark, tables_dir), name)


def units_with_sensor(spark: SparkSession, tables_dir: str, sensor: str = "CO2-føler") -> DataFrame:
    """Located units that need a named sensor, with that sensor's quantity."""
    return listings.units_with_sensor(potential(spark, tables_dir), sensor)


def units_by_usage(spark: SparkSession, tables_dir: str, usage: str = "Kontorenhed") -> DataFrame:
    """Located units of one usage text."""
    return listings.units_by_usage(potential(spark, tables_dir), usage)


def units_in_municipality(spark: SparkSession, tables_dir: str, municipality: str = "0102") -> DataFrame:
    """Located units of one municipality, costliest first."""
    return listings.units_in_municipality(potential(spark, tables_dir), municipality)


def units_with_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located units with at least one toilet, bathroom or kitchen."""
    return listings.units_with_facilities(potential(spark, tables_dir))


def unit_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every located unit with its investment tier."""
    return listings.unit_tiers(potential(spark, tables_dir))


# ----------------------------------------------------------------- filters and pick lists


def scope_units(spark: SparkSession, tables_dir: str, kind: str = "all", value: str | None = None) -> DataFrame:
    """The units a report filter keeps."""
    return flt.scope_units(potential(spark, tables_dir), kind, value)


# Stands for "no text given": search the address of the unit with the lowest id.
FIRST_UNIT_ADDRESS = object()


def resolve_building(spark: SparkSession, tables_dir: str, kind: str = "address", text=FIRST_UNIT_ADDRESS) -> DataFrame:
    """The one building an address search points to, if exactly one.

    Called without a text, the job searches the address of the current unit
    with the lowest id (read with one aggregate), so an unattended run still
    searches the whole portfolio.  An explicit NULL or empty text gives no row.
    """
    pot = potential(spark, tables_dir)
    if text is FIRST_UNIT_ADDRESS:
        text = pot.filter(F.col("address").isNotNull()).agg(F.min_by("address", "unit_id")).first()[0]
    return flt.resolve_building(pot, kind, text)


def municipality_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality codes present with display labels."""
    return flt.municipality_list(potential(spark, tables_dir), catalog(spark, tables_dir).municipalities)


def address_list(spark: SparkSession, tables_dir: str, n: int = 5000) -> DataFrame:
    """Smallest address per building for the ``n`` smallest building ids."""
    return flt.address_list(potential(spark, tables_dir), n)


def dimension_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of the four filter dimensions."""
    cat = catalog(spark, tables_dir)
    return flt.dimension_values(potential(spark, tables_dir, cat), cat.use_cases, cat.sensors)
