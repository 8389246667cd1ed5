"""Jobs whose result is defined by another job: streams, snapshots, round trips and estimates.

Each is checked against the job or SQL that states the same result, or
against the bound its purpose promises (relative error, rank error).
"""

from __future__ import annotations

import json
import math
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck, spark_rows
from sensorplan.operators import sizing
from sensorplan.plans import  portfolio, potential
from sensorplan.plans.common import catalog
from sensorplan.plans.common import potential as enriched
from sensorplan.plans.potential import POTENTIAL_CTES
from sensorplan.sources import current, interchange, keyed_table
from sensorplan.sources.tables import REGISTER_UNITS, read_register_units
from sensorplan.streaming import register_stream as rs

# ----------------------------------------------------------------- helpers


def split_export(tables_dir: str, parts: int):
    """The register as ``parts`` slices, newest changes first, and a fresh folder for them.

    Later slices then carry older versions of units already seen, so the
    streams meet late rows, repeats and corrections across micro-batches.
    """
    table = pq.read_table(os.path.join(tables_dir, "register_units.parquet"))
    order = pc.sort_indices(table, sort_keys=[("changed_at", "descending"), ("unit_id", "ascending")])
    table = table.take(order)
    size = math.ceil(table.num_rows / parts)
    folder = tempfile.mkdtemp(prefix="run-export-", dir="/tmp")
    return folder, [table.slice(i * size, size) for i in range(parts)]


def deliver(folder: str, slices, first: int) -> None:
    """Write slices as export files numbered from ``first``."""
    for i, part in enumerate(slices, start=first):
        pq.write_table(part, os.path.join(folder, f"register_units-{i}.parquet"))


def fresh_root() -> str:
    return tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")


# ----------------------------------------------------------------- streams


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_potential_stream_resumes_and_ends_equal_to_batch(spark, request, which):
    tables = request.getfixturevalue(which)
    source, slices = split_export(tables, 3)
    deliver(source, slices[:2], 0)
    root = fresh_root()
    cat = catalog(spark, tables)
    rs.run_potential_stream(spark, source, cat, root, files_per_batch=1, file_glob="register_units*.parquet")
    deliver(source, slices[2:], 2)
    result = rs.run_potential_stream(spark, source, cat, root, files_per_batch=1, file_glob="register_units*.parquet")
    assert_same(result, duck(tables), potential.STREAM_POTENTIAL_SNAPSHOT_SQL)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_municipality_stream_retracts_and_resumes(spark, request, which):
    tables = request.getfixturevalue(which)
    source, slices = split_export(tables, 3)
    deliver(source, slices[:2], 0)
    root = fresh_root()
    cat = catalog(spark, tables)
    rs.run_municipality_stream(spark, source, cat, root, files_per_batch=1, file_glob="register_units*.parquet")
    deliver(source, slices[2:], 2)
    result = rs.run_municipality_stream(spark, source, cat, root, files_per_batch=1, file_glob="register_units*.parquet")
    assert_same(result, duck(tables), portfolio.INVESTMENT_BY_MUNICIPALITY_SQL)


def test_municipality_stream_counts_once_after_a_stop_within_a_batch(spark, odd_dir, monkeypatch):
    source, slices = split_export(odd_dir, 2)
    deliver(source, slices, 0)
    root, cat = fresh_root(), catalog(spark, odd_dir)
    run = lambda: rs.run_municipality_stream(spark, source, cat, root, files_per_batch=1, file_glob="register_units*.parquet")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:  # the totals of the batch are written, its contributions are not
        patched.setattr(keyed_table.KeyedTable, "upsert", stop)
        with pytest.raises(Exception, match="stopped"):
            run()
    assert_same(run(), duck(odd_dir), portfolio.INVESTMENT_BY_MUNICIPALITY_SQL)


# ----------------------------------------------------------------- snapshots


def test_changes_in_any_order_and_repeated_end_equal_to_one_merge(spark, odd_dir):
    source, slices = split_export(odd_dir, 3)
    deliver(source, slices, 0)
    root = fresh_root()
    units, stored, cat = current.units_table(spark, root), current.potential_table(spark, root), catalog(spark, odd_dir)
    for number in (0, 2, 1, 2, 0):
        current.refresh(units, stored, spark.read.schema(REGISTER_UNITS).parquet(f"{source}/register_units-{number}.parquet"), cat)
    assert_same(units.read(), duck(odd_dir), potential.LATEST_UNIT_VERSIONS_SQL)
    assert_same(stored.read().select(*sizing.POTENTIAL_COLUMNS), duck(odd_dir), potential.COMPUTE_POTENTIAL_SQL)


def test_a_change_rewrites_only_the_parts_it_touches(spark, odd_dir):
    root = fresh_root()
    potential.latest_unit_versions(spark, odd_dir, root)
    units = current.units_table(spark, root)
    before, rows = set(units.read().inputFiles()), spark_rows(units.read())
    one = units.read().orderBy("unit_id").limit(1).withColumn("changed_at", F.lit("2030-01-01").cast("timestamp")).withColumn("area_m2", F.lit(7))
    current.merge_units(units, one)
    after = set(units.read().inputFiles())
    assert len(before) > 1 and len(before - after) == len(after - before) == 1
    assert {row.area_m2 for row in units.read().where("changed_at = '2030-01-01'").collect()} == {7}
    assert len(set(spark_rows(units.read())) ^ set(rows)) == 2
    current.merge_units(units, one.limit(0))
    assert set(units.read().inputFiles()) == after


def test_a_merge_returns_only_the_units_it_names(spark, odd_dir):
    root = fresh_root()
    potential.latest_unit_versions(spark, odd_dir, root)
    units = current.units_table(spark, root)
    one = units.read().orderBy("unit_id").limit(1)
    assert spark_rows(current.merge_units(units, one)) == spark_rows(one)


def test_a_stopped_change_leaves_the_table_as_it_was(spark, odd_dir, monkeypatch):
    root = fresh_root()
    potential.latest_unit_versions(spark, odd_dir, root)
    units = current.units_table(spark, root)
    before = set(units.read().inputFiles())

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(keyed_table, "publish", stop)
    with pytest.raises(KeyboardInterrupt):
        potential.latest_unit_versions(spark, odd_dir, root)
    assert set(units.read().inputFiles()) == before


# ----------------------------------------------------------------- interchange


def test_json_round_trip_loses_nothing(spark, odd_dir):
    pot = enriched(spark, odd_dir)
    docs = interchange.to_documented_json(pot)
    back = interchange.from_documented_json(docs)
    original = pot.select(
        "unit_id",
        "use_cases",
        F.transform("sensors", lambda s: s.dropFields("bases")).alias("sensors"),
    )
    assert back.exceptAll(original).count() == 0
    assert original.exceptAll(back).count() == 0
    sample = docs.filter(F.col("iot_sensors") != "[]").select("use_cases", "iot_sensors").first()
    assert list(json.loads(sample.use_cases)[0]) == list(interchange.USE_CASE_KEYS)
    assert list(json.loads(sample.iot_sensors)[0]) == list(interchange.SENSOR_KEYS)


# ----------------------------------------------------------------- publication


# ----------------------------------------------------------------- estimates

EXACT_BUILDINGS_SQL = "WITH " + POTENTIAL_CTES + """
SELECT municipality, count(*) AS n_units, count(DISTINCT building_id) AS n_buildings
FROM potential WHERE municipality IS NOT NULL AND building_id IS NOT NULL GROUP BY municipality
"""

COSTS_BY_USAGE_SQL = "WITH " + POTENTIAL_CTES + """
SELECT usage, list(cost_max ORDER BY cost_max) AS costs FROM potential WHERE usage IS NOT NULL GROUP BY usage
"""


# ----------------------------------------------------------------- single units and searches


def test_recompute_unit_matches_the_portfolio_row(spark, odd_dir):
    full = potential.compute_potential(spark, odd_dir)
    repeated = (
        read_register_units(spark, odd_dir).groupBy("unit_id").count().filter("count > 1").orderBy("unit_id").first()
    )
    for unit in (repeated.unit_id, full.agg(F.max("unit_id")).first()[0]):
        one = potential.recompute_unit(spark, odd_dir, unit)
        assert spark_rows(one) == spark_rows(full.filter(F.col("unit_id") == unit))
    assert potential.recompute_unit(spark, odd_dir, -1).count() == 0


RESOLVE_SQL = "WITH " + POTENTIAL_CTES + """
SELECT CASE WHEN count(DISTINCT building_id) = 1 THEN min(building_id) END
FROM potential WHERE building_id IS NOT NULL AND address ILIKE '%' || $text || '%'
"""


def test_resolve_building_agrees_with_a_pattern_search(spark, odd_dir):
    con = duck(odd_dir)
    addresses = [r[0] for r in con.sql("SELECT DISTINCT address FROM register_units WHERE address IS NOT NULL ORDER BY 1 LIMIT 40").fetchall()]
    texts = {a[:n] for a in addresses for n in (4, 12)} | {a.upper() for a in addresses[:5]} | {"ø", "Ø", "%", "_", "no such street"}
    for text in sorted(texts):
        want = con.execute(RESOLVE_SQL, {"text": text}).fetchone()[0]
        got = [r.building_id for r in portfolio.resolve_building(spark, odd_dir, "address", text).collect()]
        assert got == ([want] if want is not None else []), text
    assert portfolio.resolve_building(spark, odd_dir, "address", "").count() == 0
    assert [r[0] for r in portfolio.resolve_building(spark, odd_dir, "building", "x-1").collect()] == ["x-1"]


# ----------------------------------------------------------------- catalog changes


# ----------------------------------------------------------------- ingest and export quality
