"""Stored tables split by a hash of their key, so that an upsert rewrites only the parts it touches.

A table lives below a root folder.  Its manifest names, for every part, the
folder that holds it.  A change writes new folders for the parts it touches and
then publishes a new manifest that names them beside the old folders of all
other parts.  A run that stops half-way publishes nothing, so readers keep the
previous state and a rerun starts from it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorplan.sources.snapshots import current_snapshot_path, publish

MANIFEST = "parts int, part int, path string"
ROWS_PER_PART = 500_000


@dataclass(frozen=True)
class KeyedTable:
    """A stored table with at most one row per key; ``key`` is one of the columns of ``schema``."""

    spark: SparkSession
    root: str
    key: str
    schema: T.StructType

    def _manifest(self) -> tuple[int, dict[int, str]]:
        """The number of parts (0 before the first write) and the folder of each part that has rows."""
        path = current_snapshot_path(self.spark, self.root)
        if path is None:
            return 0, {}
        rows = self.spark.read.schema(MANIFEST).json(path).collect()
        return rows[0].parts, {row.part: row.path for row in rows}

    def _part(self, parts: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(parts)).cast("int")

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """All rows as of the last complete change."""
        return self._read(list(self._manifest()[1].values()))

    def touched_by(self, changes: DataFrame) -> DataFrame:
        """The stored rows of all parts that hold keys of ``changes``."""
        parts, folders = self._manifest()
        return self._read([folders[part] for part in self._parts_of(changes, parts) if part in folders])

    def _parts_of(self, changes: DataFrame, parts: int) -> list[int]:
        return [row.part for row in changes.select(self._part(parts).alias("part")).distinct().collect()] if parts else []

    def upsert(self, changes: DataFrame, order: Column | None = None) -> DataFrame:
        """Merge ``changes`` into the parts that hold their keys; return the rows now stored for those keys.

        Of all rows of a key, stored or new, the one with the greatest ``order`` stays; without an order
        a new row replaces the stored one.  The first change sets the number of parts, about one per
        ``ROWS_PER_PART`` rows and one per core at least.  It stays, so the manifest is small enough for
        the driver.  Rows are shuffled once, to their part, and both merged and written there.
        """
        parts, folders = self._manifest()
        if not parts:
            parts = max(self.spark.sparkContext.defaultParallelism, changes.count() // ROWS_PER_PART)
        touched = self._parts_of(changes, parts)
        if not touched:
            return self._read([])
        columns = [field.name for field in self.schema.fields]
        stored = self._read([folders[part] for part in touched if part in folders])
        both = stored.select(*columns, F.lit(False).alias("_new")).unionByName(changes.select(*columns, F.lit(True).alias("_new")))
        in_parts = both.withColumn("_part", self._part(parts)).repartitionById(parts, "_part")
        last = F.max_by(F.struct(*columns), F.col("_new") if order is None else order)
        merged = in_parts.groupBy("_part", self.key).agg(last.alias("_row"), F.max("_new").alias("_new"))
        data = f"{self.root}/data-{uuid.uuid4().hex}"
        merged.select("_row.*", "_new", "_part").write.partitionBy("_part").parquet(data)
        written = {part: f"{data}/_part={part}" for part in touched}
        manifest = f"{self.root}/manifest-{uuid.uuid4().hex}"
        entries = [(parts, part, path) for part, path in sorted({**folders, **written}.items())]
        self.spark.createDataFrame(entries, MANIFEST).coalesce(1).write.json(manifest)
        publish(self.spark, self.root, manifest)
        return self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("_new", T.BooleanType())])).parquet(*written.values()).where("_new").drop("_new")
