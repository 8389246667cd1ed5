"""Find benchmark items inside documents by size-partitioned MinHash containment search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorplan.llm.columns import bound, runs, words
from sensorplan.llm.storage import stored

SHINGLE = 5  # words
CONTAINED = 75  # per cent of an item's shingles
MOST_MINIMA = 20  # an item three quarters contained is missed with probability 0.25 ** 20 at most


def _runs(text: Column, width: int) -> Column:
    """The distinct hashed runs of ``width`` words of a lower-cased text; none if it has fewer words."""
    hashed = F.transform(words(F.lower(text)), lambda word: F.xxhash64(word))
    return bound(hashed, lambda h: F.array_distinct(runs(h, width)))


def _signatures(items: DataFrame) -> DataFrame:
    """The smallest shingle hashes of every item, as many as its size class needs.

    Items are partitioned by size, in powers of two.  A document that holds the required share
    of an item lacks at most a quarter of its shingles, so one more than a quarter of the
    class's largest size always meets it; large classes stop at ``MOST_MINIMA``.
    """
    size = F.size("item_set")
    largest = F.pow(F.lit(2), F.ceil(F.log2(size)))
    needed = F.least(F.lit(MOST_MINIMA), F.floor(largest * (100 - CONTAINED) / 100) + 1).cast("int")
    return items.select("item_key", F.explode(F.slice(F.array_sort("item_set"), F.lit(1), needed)).alias("shingle"))


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a text and a benchmark item of whose word shingles it holds 75 % or more.

    Shingles have five words; an item of fewer words is one shingle of its own length, and is found
    wherever a text has these words in a row.  The MinHash signature of a long document would say
    nothing about a short item in it, so only items have signatures, and every shingle of a document
    is looked up among them.  Candidates are confirmed on the full sets.  Returns ``text_key`` (the
    text's MD5), ``item_id``, ``n_shared`` and ``n_item`` shingles.

    Letter case does not matter.  Null or empty texts and items match nothing.  An item without an id
    is found like any other, under a null ``item_id``.  Repeated texts give one pair, as do repeated items.
    """
    keyed = items.select("item_id", F.md5("text").alias("item_key"), "text")
    width = F.least(F.size(words(F.col("text"))), F.lit(SHINGLE))
    sized = keyed.select("item_key", "text", width.alias("width")).where(F.col("width") > 0).dropDuplicates(["item_key"])
    widths = sorted(row.width for row in sized.select("width").distinct().collect()) or [SHINGLE]  # five at most
    sets = F.array(*(_runs(F.col("text"), size) for size in widths))
    of_width = lambda found: F.get(found, F.array_position(F.array(*map(F.lit, widths)), F.col("width")).cast("int") - 1)
    items = stored(sized.select("item_key", "width", of_width(sets).alias("item_set")), "items")
    signatures = stored(_signatures(items), "signatures")
    key = F.md5("text").alias("text_key")
    met = (
        docs.where("text is not null")
        .select(key, F.explode(F.flatten(sets)).alias("shingle"))
        .join(signatures, "shingle")
        .groupBy("text_key")
        .agg(F.collect_set("item_key").alias("items"))
    )
    texts = docs.where("text is not null").select(key, "text").join(stored(met, "candidates"), "text_key")
    checked = (
        texts.dropDuplicates(["text_key"])
        .select("text_key", "items", sets.alias("text_sets"))
        .select("text_key", "text_sets", F.explode("items").alias("item_key"))
        .join(items, "item_key")
        .select("text_key", "item_key", F.size(F.array_intersect(of_width(F.col("text_sets")), "item_set")).alias("n_shared"), F.size("item_set").alias("n_item"))
        .where(100 * F.col("n_shared") >= CONTAINED * F.col("n_item"))
    )
    return checked.join(keyed.select("item_id", "item_key").distinct(), "item_key").select("text_key", "item_id", "n_shared", "n_item")


def without_benchmark_texts(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Drop the documents that hold a benchmark item; all others stay, those without text too."""
    found = stored(contaminated(docs, items).select("text_key").distinct(), "contaminated")
    return docs.join(found, F.md5(docs["text"]) == found["text_key"], "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents`` that holds an item of ``benchmark``, with the shared share."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    found = stored(contaminated(docs, items), "contaminated")
    return (
        docs.select("doc_id", F.md5("text").alias("text_key"))
        .join(found, "text_key")
        .select("doc_id", "item_id", "n_shared", "n_item", (F.col("n_shared") / F.col("n_item")).alias("containment"))
    )
