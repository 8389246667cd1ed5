"""Clean a corpus in five stages, each written as Parquet and read back for the next.

``run`` applies the stages to the table ``documents``.  Every stage takes the documents that the
one before it kept and returns the same columns.  Columns that no stage needs travel in one
field, so their names never clash with those of the operators.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorplan.llm import decontamination, mixing, near_duplicates, personal_data, quality_classifier
from sensorplan.llm.storage import stored


NEEDED = ("doc_id", "text", "lang", "source")


def _applied(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    named = lambda name: F.col(f"`{name}`")
    others = [name for name in docs.columns if name not in NEEDED]
    rest = [F.struct(*map(named, others)).alias("rest")] if others else []
    done = stage(docs.select(*NEEDED, *rest))
    return done.select(*(named(c) if c in NEEDED else F.col("rest").getField(c).alias(c) for c in docs.columns))


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _applied(docs, lambda rows: quality_classifier.judged_documents(rows, labels).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return _applied(docs, near_duplicates.without_near_duplicates)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _applied(docs, lambda rows: decontamination.without_benchmark_texts(rows, items))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a placeholder for every piece of personal data."""
    return _applied(docs, personal_data.without_personal_data)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every document as often as its source's target weight asks for."""
    return _applied(docs, mixing.mixed)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cleaned and mixed corpus made from ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
