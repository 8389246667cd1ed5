"""The potential's nested lists as the documented JSON, and back.

Use cases are written as objects with the keys ``id``, ``navn``,
``kategori``, ``relevans`` and ``link``; sensors with ``id``, ``type``,
``antal``, ``pris_min``, ``pris_max``, ``pris_total_min``,
``pris_total_max``, ``er_primaer`` and ``for_use_cases``.  An empty list is
``[]`` and a NULL value stays ``null``.  Both directions are column
expressions (``to_json`` / ``from_json``), so they run inside the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON keys of one use case and of one sensor, in documented order.
USE_CASE_KEYS = ("id", "navn", "kategori", "relevans", "link")
SENSOR_KEYS = (
    "id",
    "type",
    "antal",
    "pris_min",
    "pris_max",
    "pris_total_min",
    "pris_total_max",
    "er_primaer",
    "for_use_cases",
)

USE_CASES_JSON_SCHEMA = "array<struct<id:int,navn:string,kategori:string,relevans:int,link:string>>"
SENSORS_JSON_SCHEMA = (
    "array<struct<id:int,type:string,antal:int,pris_min:decimal(10,2),pris_max:decimal(10,2),"
    "pris_total_min:decimal(12,2),pris_total_max:decimal(12,2),er_primaer:boolean,for_use_cases:array<int>>>"
)
_OPTIONS = {"ignoreNullFields": "false"}


def use_cases_json(use_cases: Column) -> Column:
    docs = F.transform(
        use_cases,
        lambda u: F.struct(
            u["use_case_id"].alias("id"),
            u["name"].alias("navn"),
            u["category"].alias("kategori"),
            u["relevance"].alias("relevans"),
            u["link"].alias("link"),
        ),
    )
    return F.to_json(docs, _OPTIONS)


def sensors_json(sensors: Column) -> Column:
    docs = F.transform(
        sensors,
        lambda s: F.struct(
            s["sensor_id"].alias("id"),
            s["sensor"].alias("type"),
            s["qty"].alias("antal"),
            s["price_min"].alias("pris_min"),
            s["price_max"].alias("pris_max"),
            s["cost_min"].alias("pris_total_min"),
            s["cost_max"].alias("pris_total_max"),
            s["is_primary"].alias("er_primaer"),
            s["use_case_ids"].alias("for_use_cases"),
        ),
    )
    return F.to_json(docs, _OPTIONS)


def to_documented_json(pot: DataFrame) -> DataFrame:
    """Per unit: ``use_cases`` and ``iot_sensors`` as JSON text."""
    return pot.select(
        "unit_id",
        use_cases_json(F.col("use_cases")).alias("use_cases"),
        sensors_json(F.col("sensors")).alias("iot_sensors"),
    )


def with_parsed_lists(docs: DataFrame) -> DataFrame:
    """Add the typed lists ``read_use_cases`` and ``read_sensors``, with the internal field names."""
    ucs = F.from_json("use_cases", USE_CASES_JSON_SCHEMA)
    sens = F.from_json("iot_sensors", SENSORS_JSON_SCHEMA)
    return docs.withColumns(
        {
            "read_use_cases": F.transform(
                ucs,
                lambda u: F.struct(
                    u["id"].alias("use_case_id"),
                    u["navn"].alias("name"),
                    u["kategori"].alias("category"),
                    u["relevans"].alias("relevance"),
                    u["link"].alias("link"),
                ),
            ),
            "read_sensors": F.transform(
                sens,
                lambda s: F.struct(
                    s["id"].alias("sensor_id"),
                    s["type"].alias("sensor"),
                    s["antal"].alias("qty"),
                    s["pris_min"].alias("price_min"),
                    s["pris_max"].alias("price_max"),
                    s["pris_total_min"].alias("cost_min"),
                    s["pris_total_max"].alias("cost_max"),
                    s["er_primaer"].alias("is_primary"),
                    s["for_use_cases"].alias("use_case_ids"),
                ),
            ),
        }
    )


def from_documented_json(docs: DataFrame) -> DataFrame:
    """Parse the JSON text columns back into typed arrays with the internal field names."""
    return with_parsed_lists(docs).select(
        "unit_id", F.col("read_use_cases").alias("use_cases"), F.col("read_sensors").alias("sensors")
    )
