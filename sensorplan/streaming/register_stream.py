"""Keep the potential and municipality totals current while register rows stream in.

Register exports land as Parquet files in a folder; rows come in any order
and batches, late and repeated.  A unit's state is its newest version by
``changed_at`` (ties are identical copies), so a late older row or a repeat
changes nothing.

* :func:`run_potential_stream` keeps the newest version per unit in Spark's
  streaming state (a JVM aggregation with ``max_by``, update mode).  Each
  micro-batch sizes the units it touched with the broadcast usage plan and
  writes them to a change log folder named by batch id, with overwrite, so
  a batch replayed after a restart replaces its own output.  Compaction
  takes each unit's row from its newest batch, starting from the last
  published snapshot and reading only newer batches, and publishes a new one.
* :func:`run_municipality_stream` needs to withdraw a unit's old
  contribution when a newer version arrives.  A stored table split by unit
  holds the contribution last counted of every unit.  Each micro-batch is joined
  with the parts of it that hold its units, and the differences are added to a
  small, versioned totals table (one row per municipality).

Both write their checkpoint and tables below a root folder in the shared
folder; restarting with the same root resumes without losing or repeating rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorplan.session import path_status
from sensorplan.operators import sizing
from sensorplan.sources import snapshots
from sensorplan.sources.catalog import Catalog
from sensorplan.sources.keyed_table import KeyedTable
from sensorplan.sources.register import UNIT_COLUMNS, normalise_ids, version_order
from sensorplan.sources.tables import REGISTER_UNITS

SNAPSHOT_STREAM_COLUMNS = (
    "unit_id",
    "municipality",
    "usage",
    "n_use_cases",
    "n_sensor_types",
    "n_sensors",
    "cost_min",
    "cost_max",
)
WIDE_COST = "decimal(22,2)"


def read_register_stream(
    spark: SparkSession, source: str, files_per_batch: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """The register export folder as a stream, with the declared schema.

    ``file_glob`` selects the export files when the folder holds other tables too.
    """
    reader = spark.readStream.schema(REGISTER_UNITS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(query_builder, available_now: bool = True):
    writer = query_builder.trigger(availableNow=True) if available_now else query_builder
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ----------------------------------------------------------------- potential snapshot


def run_potential_stream(
    spark: SparkSession,
    source: str,
    cat: Catalog,
    root: str,
    files_per_batch: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Process all register rows available under ``source`` and return the compacted snapshot."""
    rows = read_register_stream(spark, source, files_per_batch, file_glob)
    others = [c for c in UNIT_COLUMNS if c != "unit_id"]
    newest = rows.groupBy("unit_id").agg(F.max_by(F.struct(*others), version_order()).alias("v"))
    log = f"{root}/changes"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        units = normalise_ids(batch.select("unit_id", *[F.col(f"v.{c}").alias(c) for c in others]))
        sized = sizing.potential(units, cat).select(*SNAPSHOT_STREAM_COLUMNS)
        snapshots.write_table(sized, f"{log}/batch={batch_id}")

    _run(
        newest.writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(write_batch)
    )
    return compact_potential_log(spark, root)


def compact_potential_log(spark: SparkSession, root: str) -> DataFrame:
    """Each unit's row from its newest batch, written to a new folder and published as current.

    Compaction is incremental: it starts from the snapshot last published
    under ``root`` and reads only the change-log batches written after the
    newest batch that snapshot holds (the log is partitioned by batch, so
    older batches are pruned), so its cost follows the units and the new
    changes, not the stream's whole history.  The new snapshot goes to a new
    folder and the pointer moves only once it is complete.
    """
    schema = (
        "unit_id bigint, municipality string, usage string, n_use_cases int, n_sensor_types int, "
        "n_sensors int, cost_min decimal(12,2), cost_max decimal(12,2), batch bigint"
    )
    log = spark.read.schema(schema).parquet(f"{root}/changes")
    previous = snapshots.current_snapshot_path(spark, root)
    rows = log
    if previous is not None:
        before = spark.read.schema(schema).parquet(previous)
        done = before.agg(F.max("batch")).first()[0]
        if done is not None:
            rows = before.unionByName(log.filter(F.col("batch") > F.lit(done)))
    cols = [*SNAPSHOT_STREAM_COLUMNS[1:], "batch"]
    latest = rows.groupBy("unit_id").agg(F.max_by(F.struct(*cols), F.col("batch")).alias("r"))
    table = latest.select("unit_id", *[F.col(f"r.{c}").alias(c) for c in cols])
    path = f"{root}/snapshot-{uuid.uuid4().hex}"
    snapshots.write_table(table, path)
    snapshots.publish(spark, root, path)
    return spark.read.schema(schema).parquet(path).drop("batch")


# ----------------------------------------------------------------- municipality totals

CONTRIBUTION = T.StructType(
    [
        T.StructField("unit_id", T.LongType()),
        T.StructField("version", T.StructType([T.StructField("t", T.TimestampType()), T.StructField("h", T.LongType())])),
        T.StructField("municipality", T.StringType()),
        T.StructField("n_sensors", T.IntegerType()),
        T.StructField("cost_min", T.DecimalType(12, 2)),
        T.StructField("cost_max", T.DecimalType(12, 2)),
    ]
)
_FIGURES = ("municipality", "n_sensors", "cost_min", "cost_max")


def contributions(rows: DataFrame, cat: Catalog) -> DataFrame:
    """What each unit's newest version among ``rows`` adds to its municipality."""
    others = [c for c in UNIT_COLUMNS if c != "unit_id"]
    newest = rows.groupBy("unit_id").agg(F.max_by(F.struct(*others), version_order()).alias("v"), F.max(version_order()).alias("version"))
    return sizing.potential(newest.select("unit_id", "version", "v.*"), cat).select("unit_id", "version", *_FIGURES)


def total_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Per municipality, what newer contributions add and the ones they replace take away."""
    both = changes.alias("new").join(stored.alias("old"), "unit_id", "left")
    newer = both.where(F.col("old.version").isNull() | (F.col("new.version") > F.col("old.version")))
    signed = lambda side, sign: F.struct(
        F.col(f"{side}.municipality").alias("municipality"),
        F.when(F.col(f"{side}.version").isNotNull(), sign).otherwise(0).cast("long").alias("n_units"),
        *((F.coalesce(f"{side}.{name}", F.lit(0)).cast(WIDE_COST) * sign).cast(WIDE_COST).alias(name) for name in _FIGURES[1:]),
    )
    return _added(newer.select(F.inline(F.array(signed("new", 1), signed("old", -1)))))


def _added(totals: DataFrame) -> DataFrame:
    figures = {"n_units": "long", "n_sensors": "long", "cost_min": WIDE_COST, "cost_max": WIDE_COST}
    return totals.groupBy("municipality").agg(*(F.sum(name).cast(kind).alias(name) for name, kind in figures.items()))


def run_municipality_stream(
    spark: SparkSession,
    source: str,
    cat: Catalog,
    root: str,
    files_per_batch: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Process all register rows available under ``source`` and return the running totals."""
    counted = KeyedTable(spark, f"{root}/contributions", "unit_id", CONTRIBUTION)
    versions = f"{root}/totals"

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        # New totals are complete before the contributions move on.  A batch that is replayed after a
        # stop in between finds its totals there, and must not compare itself with its own contributions.
        changes = contributions(batch, cat).persist()
        if path_status(spark, f"{versions}/v={batch_id}/_SUCCESS") is None:
            change = total_changes(counted.touched_by(changes), changes)
            previous = _latest_totals(spark, versions, before=batch_id)
            snapshots.write_table(_added(previous.unionByName(change)), f"{versions}/v={batch_id}")
        counted.upsert(changes, F.col("version"))
        changes.unpersist()

    rows = read_register_stream(spark, source, files_per_batch, file_glob)
    _run(rows.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(merge_batch))
    return municipality_totals(spark, versions)


_TOTALS_SCHEMA = f"municipality string, n_units long, n_sensors long, cost_min {WIDE_COST}, cost_max {WIDE_COST}, v long"


def _latest_totals(spark: SparkSession, versions: str, before: int) -> DataFrame:
    """The totals table as of the newest version written before batch ``before``."""
    newest = None
    if path_status(spark, versions) is not None:
        table = spark.read.schema(_TOTALS_SCHEMA).parquet(versions)
        newest = table.filter(F.col("v") < before).agg(F.max("v")).first()[0]
    if newest is None:
        return spark.createDataFrame([], _TOTALS_SCHEMA).drop("v")
    return table.filter(F.col("v") == F.lit(newest)).drop("v")


def municipality_totals(spark: SparkSession, versions: str) -> DataFrame:
    """The newest totals version, per municipality that still holds units."""
    table = spark.read.schema(_TOTALS_SCHEMA).parquet(versions)
    newest = table.agg(F.max("v")).first()[0]
    current = table.filter(F.col("v") == F.lit(newest))
    return current.filter(F.col("municipality").isNotNull() & (F.col("n_units") > 0)).drop("v")
