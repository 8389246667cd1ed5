"""The register feed: current unit versions, ingest with quarantine, and export quality.

Register exports repeat rows, send corrected versions of a unit later and
arrive out of order.  ``unit_id`` plus ``changed_at`` decide a row; the
current version of a unit is its row with the greatest ``changed_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorplan.functions.text import is_uuid
from sensorplan.sources.tables import REGISTER_UNITS

UNIT_COLUMNS = tuple(f.name for f in REGISTER_UNITS.fields)
_OLDEST_TEXT = "0001-01-01 00:00:00"


def normalise_ids(df: DataFrame) -> DataFrame:
    """Register and building ids in canonical lower case."""
    return df.withColumns(
        {"register_id": F.lower("register_id"), "building_id": F.lower("building_id")}
    )


def change_time() -> Column:
    """When a row's change was made; a missing time counts as older than any other."""
    return F.coalesce(F.col("changed_at"), F.lit(_OLDEST_TEXT).cast("timestamp"))


def version_order() -> Column:
    """The order of a unit's versions: change time (none counts as oldest), then a hash of the row.

    Equal change times only occur on identical copies, so the hash merely
    makes the choice deterministic; batch and streaming jobs share it.
    """
    others = [c for c in UNIT_COLUMNS if c != "unit_id"]
    return F.struct(
        change_time().alias("t"),
        F.xxhash64(*others).alias("h"),
    )


def latest_unit_versions(rows: DataFrame) -> DataFrame:
    """One row per ``unit_id``: the version with the greatest ``changed_at``.

    A single hash-partitioned aggregation on ``unit_id`` with one ``max_by``
    per column.  ``max_by`` keeps only the newest values, so no task ever holds
    all versions of a hot key.  Rows already dealt out by ``unit_id`` are not
    shuffled again; others are merged map-side first.  Keeping one aggregate per column, rather than one over a struct of
    the whole row, lets the optimizer drop the columns a job never reads, so
    a report over two columns scans only those (plus ``unit_id`` and
    ``changed_at``).  Ties on ``changed_at`` are exact copies by the
    register's guarantee, so every column comes from the same version; a
    missing ``changed_at`` counts as oldest.  The result does not depend on
    row order or batching, which makes re-applying the same rows idempotent.
    """
    others = [c for c in UNIT_COLUMNS if c != "unit_id"]
    latest = rows.groupBy("unit_id").agg(*[F.max_by(c, change_time()).alias(c) for c in others])
    return normalise_ids(latest.select("unit_id", *others))


def export_outcomes(rows: DataFrame, known_usages: DataFrame) -> DataFrame:
    """Per row of an export: its ingest outcome (kept, quarantined, dropped) and reason."""
    usages = known_usages.select("usage").distinct().withColumn("_known", F.lit(True))
    reg_bad = F.col("register_id").isNotNull() & ~is_uuid("register_id")
    bld_bad = F.col("building_id").isNotNull() & ~is_uuid("building_id")
    return (
        rows.join(usages, "usage", "left")
        .withColumn(
            "outcome",
            F.when(F.col("_known").isNull(), F.lit("dropped"))
            .when(reg_bad | bld_bad, F.lit("quarantined"))
            .otherwise(F.lit("kept")),
        )
        .withColumn(
            "reason",
            F.when(F.col("usage").isNull(), F.lit("usage_null"))
            .when(F.col("_known").isNull(), F.lit("usage_unknown"))
            .when(reg_bad, F.lit("bad_uuid"))
            .when(bld_bad, F.lit("bad_uuid"))
            .otherwise(F.lit("ok")),
        )
        .withColumn(
            "column",
            F.when(F.col("_known").isNull(), F.lit("usage"))
            .when(reg_bad, F.lit("register_id"))
            .when(bld_bad, F.lit("building_id")),
        )
    )


def quarantine_reason(outcomes: DataFrame) -> Column:
    """``bad_uuid:<column>`` for a quarantined row."""
    return F.concat(F.col("reason"), F.lit(":"), F.col("column"))


def ingest_to(rows: DataFrame, known_usages: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Ingest an export into ``path``: the units table and the quarantine table, in one pass.

    Kept and quarantined rows are written together, partitioned by outcome,
    with overwrite, so a rerun after a stop replaces the folder instead of
    appending to it.  Dropped rows (NULL or unknown usage) are not written.
    Returns both tables as read back.
    """
    outcomes = export_outcomes(rows, known_usages).filter(F.col("outcome") != F.lit("dropped"))
    tagged = outcomes.select(
        *[
            F.when(F.col("outcome") == F.lit("kept"), F.lower(c)).otherwise(F.col(c)).alias(c)
            if c in ("register_id", "building_id")
            else F.col(c)
            for c in UNIT_COLUMNS
        ],
        F.when(F.col("outcome") == F.lit("quarantined"), quarantine_reason(outcomes)).alias("reason"),
        "outcome",
    )
    tagged.write.mode("overwrite").partitionBy("outcome").parquet(path)
    spark = rows.sparkSession
    schema = T.StructType(
        list(REGISTER_UNITS.fields)
        + [T.StructField("reason", T.StringType()), T.StructField("outcome", T.StringType())]
    )
    stored = spark.read.schema(schema).parquet(path)
    kept = stored.filter(F.col("outcome") == F.lit("kept")).select(*UNIT_COLUMNS)
    quarantined = stored.filter(F.col("outcome") == F.lit("quarantined")).select(*UNIT_COLUMNS, "reason")
    return kept, quarantined


def export_quality(rows: DataFrame, known_usages: DataFrame) -> DataFrame:
    """Rows per ingest outcome, reason and column of one export (a handful of groups)."""
    return (
        export_outcomes(rows, known_usages)
        .groupBy("outcome", "reason", "column")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
