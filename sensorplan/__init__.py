"""IoT sensor investment planning over building-register portfolios, on Spark.

The package turns building-register units and a small rule catalog into a
sized and priced sensor need per unit, and rolls that need up by building,
usage, municipality and location.  Every job is a composition of Spark
DataFrame operations:

* ``sources``   — reading the register and the catalog, ingest, snapshots, JSON.
* ``functions`` — column expressions shared by the jobs (facilities, tiers,
  projection, identifier checks, rounding).
* ``operators`` — DataFrame-to-DataFrame operators (sizing, reports, bundles …).
* ``plans``     — ready jobs that take ``(spark, tables_dir)`` and return a DataFrame.
* ``streaming`` — Structured Streaming jobs over the register feed.
"""

from sensorplan.sources.catalog import Catalog, load_catalog
from sensorplan.operators.sizing import compute_potential, potential

__all__ = ["Catalog", "load_catalog", "compute_potential", "potential"]
