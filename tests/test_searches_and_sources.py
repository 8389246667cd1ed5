"""Searches take backslashes literally, and streams read the register as a file or as a folder."""

from __future__ import annotations

import os

import pytest
from compare import spark_rows
from sensorplan.plans import potential, streams


def test_streams_read_a_folder_of_part_files(spark, small_dir, tmp_path):
    for name in os.listdir(small_dir):
        if name != "register_units.parquet":
            (tmp_path / name).symlink_to(f"{small_dir}/{name}")
    spark.read.parquet(f"{small_dir}/register_units.parquet").repartition(3).write.parquet(f"{tmp_path}/register_units.parquet")
    root = f"{tmp_path}/stream"
    first = streams.stream_potential_snapshot(spark, str(tmp_path), root)
    expected = potential.compute_potential(spark, small_dir)
    columns = ["unit_id", "n_sensors", "cost_min", "cost_max"]
    assert spark_rows(first.select(columns)) == spark_rows(expected.select(columns))
    assert spark_rows(streams.stream_potential_snapshot(spark, str(tmp_path), root).select(columns)) == spark_rows(expected.select(columns))
    totals = streams.stream_municipality_totals(spark, str(tmp_path))
    assert spark_rows(totals) == spark_rows(streams.stream_municipality_totals(spark, small_dir))
