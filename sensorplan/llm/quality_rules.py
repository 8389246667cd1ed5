"""Quality rules whose cut-offs limit the share of good documents they reject."""

from __future__ import annotations

from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorplan.llm.columns import WORD, bound, runs, words
from sensorplan.llm.storage import stored

WINDOW = 8
MOST_FALSE = 0.01  # share of good documents that one cut-off may reject
ERROR = 0.05  # chance that any cut-off of any stratum breaks that promise
MEASURES = {
    "symbols": "n_symbols / n_words",
    "capitals": "n_capitals / word_chars",
    "repeated_lines": "n_dup_lines / n_words",
    "repeated_words": "n_repeat_words / n_words",
}
STEPS = 40  # cut-offs tried per measure, each 1.2 times the last, from 0.005


def _repeat_words(hashes: Column) -> Column:
    """Words inside windows that occur twice or more in a text."""

    def covered(found: Column) -> Column:
        twins = F.filter(found, lambda x, i: F.coalesce(F.when(i > 0, F.get(found, i - 1)["run"] == x["run"]), F.lit(False)) | F.coalesce(F.get(found, i + 1)["run"] == x["run"], F.lit(False)))
        places = F.array_sort(F.transform(twins, lambda x: x["at"]))
        reach = lambda p: F.transform(p, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - at, F.lit(WINDOW))))
        return bound(places, lambda p: F.aggregate(reach(p), F.lit(0), lambda total, n: total + n))

    ordered = lambda w: F.array_sort(F.transform(w, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    return bound(
        runs(hashes, WINDOW),
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(bound(ordered(w), covered)),
    )


def measured(docs: DataFrame) -> DataFrame:
    """Add word and line counts to every document: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_capitals``, ``n_dup_lines`` and ``n_repeat_words``.  A null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    without = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": without("[#*$%&|<>]"),
        "n_capitals": without("[A-Z]"),
        "n_dup_lines": bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": bound(F.transform("words", lambda word: F.xxhash64(word)), _repeat_words),
    }
    counted = docs.withColumn("words", words(F.col("text")))
    return counted.select(*docs.columns, *(value.cast("long").alias(name) for name, value in counts.items()))


def _surely_below(rejected: Column, good: Column, tests: int) -> Column:
    """Whether at most ``rejected`` of ``good`` would be this few with probability ``ERROR / tests`` or less,
    if the true share were ``MOST_FALSE``: the exact binomial test, summed in logarithms."""
    odds = log(MOST_FALSE / (1 - MOST_FALSE))
    none = good * log(1 - MOST_FALSE)

    def add(state: Column, k: Column) -> Column:
        term = state["term"] + F.ln((good - k + 1) / k) + odds
        larger, smaller = F.greatest(state["total"], term), F.least(state["total"], term)
        return F.struct(term.alias("term"), (larger + F.log1p(F.exp(smaller - larger))).alias("total"))

    steps = F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), rejected)).otherwise(F.array().cast("array<bigint>"))
    tail = F.aggregate(steps, F.struct(none.alias("term"), none.alias("total")), add, lambda state: state["total"])
    return tail <= log(ERROR / tests)


def cutoffs(measures: DataFrame, labels: DataFrame) -> DataFrame:
    """Per language and measure, the cut-off that rejects most bad documents among the safe ones.

    A cut-off is safe if the labelled good documents show, at a joint error of ``ERROR`` over all
    measures and all languages with labels (Bonferroni), that it rejects at most ``MOST_FALSE``
    of them.  Cut-offs are tested from the mildest on, so their number needs no correction.
    Too few labels leave a language without cut-offs.
    """
    judged = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("good"))
    steps = lambda name: F.least(F.lit(STEPS), F.floor(F.ln(F.col(name) / 0.005) / log(1.2)) + 1)
    level = lambda name: F.when(F.col(name) >= 0.005, steps(name)).otherwise(0)
    tried = F.explode(
        F.array(*(F.struct(F.lit(name).alias("measure"), level(name).alias("level")) for name in MEASURES))
    ).alias("tried")
    counts = stored(
        measures.join(judged, "doc_id")
        .select("lang", "good", tried)
        .groupBy("lang", "tried.measure", "tried.level")
        .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")),
        "label_counts",
    )
    strata = max(counts.select("lang").distinct().count(), 1)
    sums = counts.select("lang", "measure", "good", "bad", F.explode(F.sequence(F.lit(1), F.lit(STEPS))).alias("cut"), "level")
    above = lambda c: F.sum(F.when(F.col("level") >= F.col("cut"), F.col(c)).otherwise(0))
    tests = sums.groupBy("lang", "measure", "cut").agg(
        F.sum("good").alias("all_good"), above("good").alias("rejected"), above("bad").alias("caught")
    )
    safe = tests.where("caught > rejected").where(_surely_below(F.col("rejected"), F.col("all_good"), strata * len(MEASURES)))
    best = safe.groupBy("lang", "measure").agg(F.max_by("cut", F.struct("caught", "cut")).alias("cut"))
    edge = 0.005 * F.pow(F.lit(1.2), F.col("cut") - 1)
    return best.groupBy("lang").agg(*(F.max(F.when(F.col("measure") == name, edge)).alias(f"most_{name}") for name in MEASURES))


def judged_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measure and judge every document.

    ``base_failed`` documents have under 20 words, or over 30 % of their words in repeated
    windows.  ``kept`` ones pass that and all the cut-offs of their language.  A null language
    is a stratum of its own; labels with null fields do not count, and the lowest of repeated
    labels does.  Returns the counts of :func:`measured` in place of the text.
    """
    values = measured(docs.select("doc_id", "lang", "text")).drop("text")
    values = stored(values.withColumns({name: F.coalesce(F.expr(f"try_divide({rule.replace(' / ', ', ')})"), F.lit(0.0)) for name, rule in MEASURES.items()}), "measures")
    limits = stored(cutoffs(values, labels), "cutoffs").withColumnRenamed("lang", "of")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    over = reduce(Column.__or__, (F.coalesce(F.col(name) >= F.col(f"most_{name}"), F.lit(False)) for name in MEASURES))
    judged = values.join(limits, F.col("lang").eqNullSafe(F.col("of")), "left")
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & ~over).drop("of")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document of ``documents``, with cut-offs from ``labels``."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    return judged_quality(docs, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
