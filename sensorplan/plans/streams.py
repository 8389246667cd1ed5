"""Streaming jobs over the register export, run until every available row is processed.

A stopped stream is resumed by running it again with the same ``root``, the folder
of its checkpoint and results.  Without one, a run starts a new stream below the
shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorplan.plans.common import catalog
from sensorplan.session import path_status, run_dir
from sensorplan.streaming import register_stream as rs

REGISTER = "register_units.parquet"


def _register_source(spark: SparkSession, tables_dir: str) -> dict[str, str | None]:
    """Where to stream the register from: its folder of part files, or its one file among the other tables."""
    status = path_status(spark, f"{tables_dir}/{REGISTER}")
    if status is not None and status.isDirectory():
        return {"source": f"{tables_dir}/{REGISTER}", "file_glob": None}
    return {"source": tables_dir, "file_glob": REGISTER}


def stream_potential_snapshot(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The potential snapshot kept current from the register stream, once all rows have arrived."""
    root = root or run_dir(spark, "stream_potential_snapshot")
    return rs.run_potential_stream(spark, cat=catalog(spark, tables_dir), root=root, **_register_source(spark, tables_dir))


def stream_municipality_totals(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Running investment totals per municipality from the register stream, corrections retracted."""
    root = root or run_dir(spark, "stream_municipality_totals")
    return rs.run_municipality_stream(spark, cat=catalog(spark, tables_dir), root=root, **_register_source(spark, tables_dir))
