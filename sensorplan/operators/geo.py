"""Geographic jobs: unit positions, building positions, a point heat map and a map extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorplan.functions import geo as g
from sensorplan.functions.text import joined_sorted_distinct
from sensorplan.functions.tiers import building_tier

WIDE_COST = "decimal(22,2)"


def with_position(df: DataFrame) -> DataFrame:
    """Add ``centroid_x``, ``centroid_y``, ``latitude`` and ``longitude`` from ``points``.

    The centroid is taken first, in projected metres; only that one point is
    converted to degrees.  An empty array gives NULL in all four.
    """
    df = df.withColumns({"centroid_x": g.centroid_x("points"), "centroid_y": g.centroid_y("points")})
    return df.withColumns(
        {
            "latitude": g.utm32_latitude(F.col("centroid_x"), F.col("centroid_y")),
            "longitude": g.utm32_longitude(F.col("centroid_x"), F.col("centroid_y")),
        }
    )


def locate_units(units: DataFrame) -> DataFrame:
    """Position of every unit with non-NULL geometry."""
    located = units.filter(F.col("points").isNotNull()).select("unit_id", "points")
    return with_position(located).select("unit_id", "centroid_x", "centroid_y", "latitude", "longitude")


def located(pot: DataFrame) -> DataFrame:
    """Potential rows with non-NULL geometry and their latitude and longitude (unit listings)."""
    return with_position(pot.filter(F.col("points").isNotNull()))


def building_locations(pot: DataFrame) -> DataFrame:
    """Per building: the rollup totals plus the position of its lowest-id unit that has geometry.

    One aggregation: ``min_by`` picks that unit's points in the same pass as
    the sums, so no second scan, sort or join is needed, and the projection to
    degrees runs once per building on the aggregated rows.
    """
    rows = pot.filter(F.col("building_id").isNotNull())
    agg = rows.groupBy("building_id").agg(
        F.count(F.lit(1)).alias("n_units"),
        F.sum("area_m2").alias("area_m2"),
        F.collect_set("usage").alias("_usages"),
        F.max("municipality").alias("municipality"),
        F.max("address").alias("address"),
        F.sum("toilets").alias("toilets"),
        F.sum("bathrooms").alias("bathrooms"),
        F.sum("kitchens").alias("kitchens"),
        F.sum("n_sensors").alias("n_sensors"),
        F.sum("cost_min").cast(WIDE_COST).alias("cost_min"),
        F.sum("cost_max").cast(WIDE_COST).alias("cost_max"),
        F.min_by("points", F.when(F.col("points").isNotNull(), F.col("unit_id"))).alias("points"),
    )
    agg = with_position(agg.withColumn("usages", joined_sorted_distinct(F.col("_usages"), ", ")))
    return agg.select(
        "building_id",
        "n_units",
        "area_m2",
        "usages",
        "municipality",
        "address",
        "toilets",
        "bathrooms",
        "kitchens",
        "n_sensors",
        "cost_min",
        "cost_max",
        building_tier("cost_max").alias("tier"),
        "latitude",
        "longitude",
    )


def location_heatmap(pot: DataFrame) -> DataFrame:
    """Units on exactly the same centroid, totalled; only points whose units need sensors.

    Grouping is on the projected centroid; degrees are computed once per group
    after the aggregation.
    """
    rows = pot.filter(F.size("points") > 0).withColumns(
        {"centroid_x": g.centroid_x("points"), "centroid_y": g.centroid_y("points")}
    )
    agg = (
        rows.groupBy("centroid_x", "centroid_y")
        .agg(
            F.count(F.lit(1)).alias("n_units"),
            F.sum("n_sensors").alias("n_sensors"),
            F.sum("cost_min").cast(WIDE_COST).alias("cost_min"),
            F.sum("cost_max").cast(WIDE_COST).alias("cost_max"),
            F.sum("toilets").alias("toilets"),
            F.sum("bathrooms").alias("bathrooms"),
            F.sum("kitchens").alias("kitchens"),
            F.count_distinct("usage").alias("n_usages"),
        )
        .filter(F.col("n_sensors") > 0)
    )
    agg = agg.withColumns(
        {
            "latitude": g.utm32_latitude(F.col("centroid_x"), F.col("centroid_y")),
            "longitude": g.utm32_longitude(F.col("centroid_x"), F.col("centroid_y")),
        }
    )
    return agg.select(
        "centroid_x",
        "centroid_y",
        "latitude",
        "longitude",
        "n_units",
        "n_sensors",
        "cost_min",
        "cost_max",
        "toilets",
        "bathrooms",
        "kitchens",
        "n_usages",
    )


GRID_SIZES = (100, 1_000, 10_000, 100_000)  # metres, each ten times the one before


def map_grid(pot: DataFrame, sizes: tuple[int, ...] = GRID_SIZES) -> DataFrame:
    """Located buildings totalled per square cell, for each cell size; ``sizes`` are multiples of the first.

    A cell is named by its south-west corner, and a point on an edge belongs to the cell east or
    north of it.  Buildings are added up once, into the smallest cells; larger cells are sums of
    those, so a crowded city reaches the last step as a bounded number of rows.
    """
    sums = ("n_units", "n_sensors", "cost_min", "cost_max")
    buildings = pot.filter(F.col("building_id").isNotNull()).groupBy("building_id").agg(
        F.count(F.lit(1)).alias("n_units"),
        *(F.sum(name).alias(name) for name in sums[1:]),
        F.min_by("points", F.when(F.col("points").isNotNull(), F.col("unit_id"))).alias("points"),
    )
    corner = lambda metres, size: F.floor(metres / size) * size
    finest = (
        buildings.withColumns({"cell_x": corner(g.centroid_x("points"), sizes[0]), "cell_y": corner(g.centroid_y("points"), sizes[0])})
        .filter(F.col("cell_x").isNotNull())
        .groupBy("cell_x", "cell_y")
        .agg(F.count(F.lit(1)).alias("n_buildings"), *(F.sum(name).alias(name) for name in sums))
    )
    cells = F.array(
        *(F.struct(F.lit(size).alias("cell_size"), corner(F.col("cell_x"), size).alias("cell_x"), corner(F.col("cell_y"), size).alias("cell_y")) for size in sizes)
    )
    totals = finest.select(F.inline(cells), "n_buildings", *sums).groupBy("cell_size", "cell_x", "cell_y").agg(
        *(F.sum(name).alias(name) for name in ("n_buildings", *sums))
    )
    return totals.withColumns({name: F.col(name).cast(WIDE_COST) for name in ("cost_min", "cost_max")})


def map_extract(locations: DataFrame, n: int = 2000) -> DataFrame:
    """The ``n`` smallest located building ids, with the mean position of that extract.

    A top-k on the building id (each task keeps only its ``n`` best), then the
    centre is an aggregate over those at most ``n`` rows, attached with a
    window over the bounded extract.
    """
    from pyspark.sql import Window

    top = (
        locations.filter(F.col("latitude").isNotNull())
        .select("building_id", "latitude", "longitude", "n_units", "cost_max")
        .orderBy("building_id")
        .limit(n)
    )
    whole = Window.partitionBy()
    return top.withColumns(
        {
            "center_latitude": F.avg("latitude").over(whole),
            "center_longitude": F.avg("longitude").over(whole),
        }
    )
