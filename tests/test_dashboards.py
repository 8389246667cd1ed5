"""Published dashboards: reruns, filters other than country and municipality, and totals that agree."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from compare import spark_rows
from sensorplan.operators import dashboards as reports
from sensorplan.plans import dashboards
from sensorplan.plans.common import potential


def test_a_rerun_replaces_the_reports(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="run-dashboards-", dir="/tmp")
    first = spark_rows(dashboards.publish_dashboards(spark, odd_dir, root))
    assert spark_rows(dashboards.publish_dashboards(spark, odd_dir, root)) == first


def test_filters_read_the_stored_potential(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="run-dashboards-", dir="/tmp")
    published = dashboards.publish_dashboards(spark, odd_dir, root)
    code = published.where("scope != 'all' and report = 'total'").orderBy(F.desc("n_units")).first().scope
    same = lambda df: spark_rows(df.where("report != 'building'").drop("scope"))
    assert same(dashboards.scoped_reports(spark, root, "municipality", code)) == same(published.where(F.col("scope") == code))
    building = published.where("scope = 'all' and report = 'building'").orderBy(F.desc("cost_max")).first()
    one = {row.report: row for row in dashboards.scoped_reports(spark, root, "building", building.item).collect() if row.report in ("total", "building")}
    assert one["total"].cost_max == one["building"].cost_max == building.cost_max and one["total"].n_buildings == 1


def test_sensor_quantities_add_up_and_no_units_give_a_zero_total(spark, small_dir):
    pot = potential(spark, small_dir)
    found = reports.dashboard_reports(pot).where("report in ('total', 'sensor')").groupBy("scope", "report").agg(F.sum("quantity").alias("n"))
    sums = {(row.scope, row.report): row.n for row in found.collect()}
    assert all(sums.get((scope, "sensor"), 0) == n for (scope, report), n in sums.items() if report == "total")
    assert [tuple(row)[:7] for row in reports.dashboard_reports(pot.limit(0)).collect()] == [("all", "total", "", None, 0, 0, 0)]
