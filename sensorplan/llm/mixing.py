"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorplan.llm.columns import words

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2
SLOTS = 64  # parts of each size class, so that no source is counted out in one task
STEP = 1 << 20  # rates are whole multiples of 1/STEP, which keeps the running sums exact


def source_targets(sizes: DataFrame) -> DataFrame:
    """Share ``SHARE`` times all words among sources by weight, none above ``MOST`` times its size.

    ``sizes`` has ``source`` and ``size``.  A source is at its limit if its limit per weight is
    at most the level that the words and weights left over give it; all others get the same level.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    listed = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*map(F.lit, WEIGHTS)), F.pmod(F.row_number().over(listed) - 1, F.lit(len(WEIGHTS))))
    limit = MOST * F.col("source_size")
    filled = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before = F.coalesce(F.sum(limit).over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    levels = totals.withColumn("weight", weight).withColumn(
        "level", (SHARE * F.sum("source_size").over(every) - before) / left
    )
    shared = F.max(F.when(F.col("level") * F.col("weight") < limit, F.col("level"))).over(every)
    target = F.least(limit.cast("double"), F.coalesce(shared * F.col("weight"), limit.cast("double")))
    return levels.withColumn("target", target).select("source", "source_size", "target")


def planned_copies(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and the number of ``copies`` that the mix takes.

    Within a source every document is expected equally often.  Going through the source in
    order of size, the expected copies add up from one random offset, and a document is
    taken once for each whole number that the sum passes.  Documents of each size therefore
    get their share, and the words taken come near the target.  Positions come from counts
    of small cells, so a large source is spread over many tasks.

    Null texts have size 0; a null source is a source of its own, listed last.  Repeated rows
    count one by one.  The choice depends on the rows and the seed only.  Own columns with the names
    of added ones are replaced.  No rows give no rows.
    """
    drawn = F.xxhash64(F.lit(seed), "doc_id", "text")
    size_class = F.floor(8 * F.log2(F.col("size") + 1)).cast("int")
    rows = docs.withColumn("size", F.size(words(F.col("text"))).cast("long")).withColumns(
        {"size_class": size_class, "slot": F.pmod(drawn, F.lit(SLOTS)), "drawn": drawn}
    )
    light = docs.select("source", "doc_id", "text").withColumn("size", F.size(words(F.col("text"))).cast("long"))
    cells = (
        light.withColumns({"size_class": size_class, "slot": F.pmod(drawn, F.lit(SLOTS))})
        .groupBy("source", "size_class", "slot")
        .agg(F.count("*").alias("rows"), F.sum("size").alias("size"))
    )
    earlier = Window.partitionBy("source").orderBy("size_class", "slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        cells.withColumn("offset", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
        .join(source_targets(cells.select("source", "size")).withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select(F.col("source").alias("of"), F.col("size_class").alias("in_class"), F.col("slot").alias("in_slot"), "offset", "source_size", "target")
    )
    same_cell = F.col("source").eqNullSafe(F.col("of")) & (F.col("size_class") == F.col("in_class")) & (F.col("slot") == F.col("in_slot"))
    cell = Window.partitionBy("source", "size_class", "slot").orderBy("size", "drawn")
    rate = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") * STEP)).otherwise(0)
    begin = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(STEP))
    passed = lambda position: F.floor((position * F.col("rate") + begin) / F.lit(STEP))
    return (
        rows.join(placed, same_cell)
        .withColumns({"position": F.col("offset") + F.row_number().over(cell), "rate": rate})
        .withColumn("copies", passed(F.col("position")) - passed(F.col("position") - 1))
        .select(*docs.columns, "size", "source_size", "target", "copies")
    )


def mixed(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The mix itself: every document as often as :func:`planned_copies` says, numbered in ``copy``."""
    taken = planned_copies(docs, seed).where("copies > 0")
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document of ``documents`` the mix takes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return planned_copies(docs.select("doc_id", "source", "text")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
