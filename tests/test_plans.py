"""Plan checks: the jobs stay on the JVM, shuffle the register once, and read only what they use."""

from __future__ import annotations

import re

import pytest

from sensorplan.plans import portfolio, potential

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.fixture()
def plain_plans(spark):
    """Plans without adaptive re-planning, so every exchange shows in the physical plan."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    length = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", before)
    spark.conf.set("spark.sql.maxMetadataStringLength", length)


def _depth(line: str) -> int:
    return len(re.match(r"^([ :|]*(?:\+- )?)", line).group(1))


def register_scans(df):
    """For each scan of the register: its read schema and the shuffles above it."""
    lines = df._jdf.queryExecution().executedPlan().toString().split("\n")
    found = []
    for i, line in enumerate(lines):
        if "FileScan" not in line or "register_units" not in line:
            continue
        depth, shuffles = _depth(line), []
        for above in reversed(lines[:i]):
            if _depth(above) < depth:
                depth = _depth(above)
                if "Exchange" in above and "BroadcastExchange" not in above:
                    shuffles.append(above.strip())
        schema = re.search(r"ReadSchema: (struct<.*>)", line)
        found.append((schema.group(1) if schema else "", shuffles))
    return found, "\n".join(lines)


def test_potential_shuffles_the_register_once_and_runs_no_python(spark, small_dir, plain_plans):
    scans, text = register_scans(potential.compute_potential(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)
    assert len(scans) == 1
    _, shuffles = scans[0]
    assert len(shuffles) == 1 and "hashpartitioning(unit_id" in shuffles[0]


def test_report_reads_only_the_columns_it_uses(spark, small_dir, plain_plans):
    scans, text = register_scans(portfolio.investment_by_municipality(spark, small_dir))
    assert scans
    assert not any(node in text for node in PYTHON_NODES)
    for schema, shuffles in scans:
        assert schema.startswith("struct<unit_id")
        assert "points" not in schema and "address" not in schema and "register_id" not in schema
        assert len(shuffles) == 2


def test_tiers_of_units_and_buildings_come_from_one_scan(spark, small_dir, plain_plans):
    scans, text = register_scans(portfolio.tier_distribution(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)
    assert len(scans) == 1


@pytest.fixture()
def small_splits(spark):
    """The register read in many splits, as a large one is."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
