"""Judge documents by a text classifier and by how the rest of their site does."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorplan.llm.storage import stored
from sensorplan.llm.texthash import buffers, row_groups, word_hashes

MOST_LABELLED = 20_000  # labelled documents that the classifier is fitted on; this bounds its word lists too
TELLING = 15.0  # likelihood ratio from which a word tells: chance gives it once in ten thousand words
FAULTS = ("poor", "toxic")
SHAPES = 5  # features that need no word list


class Fault(NamedTuple):
    """What the classifier learned about one fault."""

    words: np.ndarray  # sorted hashes of telling words
    weights: np.ndarray
    slopes: np.ndarray

    def evidence(self, words: np.ndarray) -> float:
        """The length of the vector of all telling words' weights: strong words decide, not many weak ones."""
        if not len(self.words):
            return 0.0
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return float(np.linalg.norm(self.weights[at[self.words[at] == words]]))

    def chance(self, shapes: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
        values = np.column_stack([shapes, [self.evidence(own) for own in words]])
        return 1 / (1 + np.exp(-np.clip(values @ self.slopes, -30, 30)))


def _shapes(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Features of each text's form, and its distinct words as hashes."""
    data, at = buffers(column)
    values, found = np.zeros((len(at) - 1, SHAPES)), []
    values[:, 0] = 1
    symbol = np.zeros(256, bool)
    symbol[list(b"#*$%&|<>!=_~^{}[]\\")] = True
    for first, last in row_groups(at, 1 << 20):
        words, begin = word_hashes(data, at[first : last + 1])
        for row in range(first, last):
            text = data[at[row] : at[row + 1]]
            own = words[begin[row - first] : begin[row - first + 1]]
            found.append(np.unique(own.view(np.int64)))
            if len(own):
                values[row, 1] = min(symbol[text].sum() / len(own), 1)
                values[row, 2] = min(((text >= 65) & (text <= 90)).sum() / len(own), 1)
                values[row, 3] = 1 - len(found[-1]) / len(own)
                values[row, 4] = np.log(len(found[-1])) / 10  # the more words, the more of them tell by chance
    return values, found


def _slopes(values: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a small ridge."""
    weights = np.zeros(values.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(values @ weights, -30, 30)))
        slope = values.T @ (bad - chance) - 0.1 * weights
        curve = (values * (chance * (1 - chance))[:, None]).T @ values + 0.1 * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def _telling_words(rows: DataFrame, fault: str) -> tuple[np.ndarray, np.ndarray]:
    """Words that texts with a fault hold more often than others, and by how much (log odds)."""
    total, bad = rows.agg(F.count("*"), F.coalesce(F.sum(fault), F.lit(0))).first()
    with_bad, with_good = F.col("bad") + 0.5, F.col("n") - F.col("bad") + 0.5
    share = (bad + 1) / (total + 2)
    both = with_bad + with_good
    ratio = 2 * (with_bad * F.ln(with_bad / (both * share)) + with_good * F.ln(with_good / (both * (1 - share))))
    odds = F.ln(with_bad / (bad + 1)) - F.ln(with_good / (total - bad + 1))
    counts = rows.select(F.explode("words").alias("word"), fault).groupBy("word").agg(F.count("*").alias("n"), F.sum(fault).alias("bad"))
    found = (
        counts.where("bad >= 3")
        .select("word", odds.alias("odds"), ratio.alias("ratio"))
        .where((F.col("odds") > 0) & (F.col("ratio") >= TELLING))
        .toArrow()
    )
    order = np.argsort(found["word"].to_numpy())
    return found["word"].to_numpy()[order], found["odds"].to_numpy()[order]


def fit_classifier(docs: DataFrame, labels: DataFrame) -> list[Fault]:
    """Learn each fault, low quality and toxicity, from at most ``MOST_LABELLED`` labelled documents.

    The two have different signs, so each has its own words and weights.  A document has a fault if
    any of its labels says so.  Words are learned from one half of the sample and weights from the
    other, so the words' evidence is not overrated.  Equal texts count once.  A fault that no label
    shows is left out.
    """
    judged = (
        labels.where("doc_id is not null")
        .groupBy("doc_id")
        .agg(
            F.max(F.when(F.col("quality") == 0, 1).otherwise(0)).alias("poor"),
            F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"),
        )
    )
    chosen = judged.orderBy(F.xxhash64("doc_id")).limit(MOST_LABELLED)  # so many short rows at most, hence the broadcast
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    texts = sample.groupBy(F.xxhash64("text").alias("key")).agg(F.first("text").alias("text"), *(F.max(fault).alias(fault) for fault in FAULTS))

    def prepared(batches):
        for batch in batches:
            shapes, words = _shapes(batch.column("text"))
            columns = {"shapes": pa.array(list(shapes), pa.list_(pa.float64())), "words": pa.array(words, pa.list_(pa.int64()))}
            yield pa.RecordBatch.from_pydict({name: batch.column(name) for name in ("key", *FAULTS)} | columns)

    rows = stored(texts.mapInArrow(prepared, "key long, poor int, toxic int, shapes array<double>, words array<long>"), "labelled")
    lists = {fault: _telling_words(rows.where("key % 2 = 0"), fault) for fault in FAULTS}
    words = [Fault(*lists[fault], np.zeros(0)) for fault in FAULTS]

    def weighed(batches):
        for batch in batches:
            own = [row.values.to_numpy() for row in batch.column("words")]
            evidence = {f"{fault}_words": pa.array([known.evidence(w) for w in own], pa.float64()) for fault, known in zip(FAULTS, words, strict=True)}
            yield pa.RecordBatch.from_pydict({name: batch.column(name) for name in ("key", *FAULTS, "shapes")} | evidence)

    other = rows.where("key % 2 != 0").mapInArrow(weighed, "key long, poor int, toxic int, shapes array<double>, poor_words double, toxic_words double")
    table = other.orderBy("key").toArrow()
    shapes = np.array(table["shapes"].to_pylist(), dtype=float).reshape(-1, SHAPES)
    return [
        Fault(*lists[fault], _slopes(np.column_stack([shapes, table[f"{fault}_words"].to_numpy()]), table[fault].to_numpy().astype(float)))
        for fault in FAULTS
        if table[fault].to_numpy().any()
    ]


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``text_good``: how likely a document is good, by its text alone."""
    faults = docs.sparkSession.sparkContext.broadcast(fit_classifier(docs, labels))

    def score(text: pa.Array) -> pa.Array:
        shapes, words = _shapes(text)
        good = np.ones(len(text))
        for fault in faults.value:
            good *= 1 - fault.chance(shapes, words)
        return pa.array(good)

    return docs.withColumn("text_good", F.arrow_udf(score, "double")("text"))


def site_posteriors(scored: DataFrame, site: str, path: str) -> tuple[DataFrame, float]:
    """The shrunken mean of ``text_good`` for every site and path, and the mean over all rows.

    A nested analysis of variance splits the spread of ``text_good`` into that within paths, between
    the paths of a site and between sites.  A site moves from the overall mean toward its own by the
    share of its variance that noise does not explain, and a path from its site's mean likewise.
    """
    n, mean = F.col("n"), F.col("mean")
    value = F.col("text_good")
    spread = F.coalesce(F.var_pop(value), F.lit(0.0)) * F.count("*")
    groups = scored.groupBy(F.col(site).alias("site"), F.col(path).alias("path"))
    paths = stored(groups.agg(F.count("*").alias("n"), F.avg(value).alias("mean"), spread.alias("within")), "paths")
    squares, total = F.sum(n * mean * mean), F.sum(n * mean)
    sites = paths.groupBy("site").agg(
        F.sum("n").alias("site_n"),
        (total / F.sum("n")).alias("site_mean"),
        (squares - total * total / F.sum("n")).alias("between"),
        F.sum("within").alias("within"),
        F.count("*").alias("paths"),
        (F.sum(n * n) / F.sum("n")).alias("path_rows"),  # rows of the path that a row of the site lies in, on average
    )
    whole = sites.agg(
        F.sum("site_n").alias("n"),
        F.count("*").alias("sites"),
        F.sum("paths").alias("paths"),
        F.sum("within").alias("within"),
        F.sum("between").alias("between"),
        F.sum("path_rows").alias("path_rows"),
        F.sum(F.col("site_n") * F.col("path_rows")).alias("path_squares"),
        F.sum(F.col("site_n") * F.col("site_n")).alias("site_squares"),
        F.sum(F.col("site_n") * F.col("site_mean")).alias("sum"),
        F.sum(F.col("site_n") * F.col("site_mean") * F.col("site_mean")).alias("squares"),
    ).first()
    if not whole.n:
        return paths.select("site", "path", mean.alias("path_good")), 0.5
    overall = whole.sum / whole.n
    share = lambda part, size: max(part, 0.0) / size if size > 1e-9 else 0.0
    noise = share(whole.within, whole.n - whole.paths)
    of_paths = share(whole.between - (whole.paths - whole.sites) * noise, whole.n - whole.path_rows)
    by_paths = of_paths * (whole.path_rows - whole.path_squares / whole.n)
    between = whole.squares - whole.sum * overall
    of_sites = share(between - (whole.sites - 1) * noise - by_paths, whole.n - whole.site_squares / whole.n)

    def shrunk(own: Column, prior: Column, variance: float, error: Column) -> Column:
        return prior + (own - prior) * (variance / (variance + error)) if variance else prior

    site_error = (noise + of_paths * F.col("path_rows")) / F.col("site_n")
    sites = sites.select(F.col("site").alias("of_site"), shrunk(F.col("site_mean"), F.lit(overall), of_sites, site_error).alias("site_good"))
    joined = paths.join(sites, F.col("site").eqNullSafe(F.col("of_site")))
    return stored(joined.select("site", "path", shrunk(mean, F.col("site_good"), of_paths, noise / n).alias("path_good")), "posteriors"), overall


def _logit(p: Column) -> Column:
    kept = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.ln(kept / (1 - kept))


def with_site_evidence(scored: DataFrame, site: str = "source", path: str = "lang") -> DataFrame:
    """Add ``path_good``, ``good`` and ``kept`` to stored rows with ``text_good``; see ``judged_documents``."""
    posteriors, overall = site_posteriors(scored, site, path)
    own = [F.col(f"row.`{name}`") for name in scored.columns if name not in ("path_good", "good", "kept")]
    row = lambda name: F.col("row").getField(name)
    joined = scored.select(F.struct("*").alias("row")).join(posteriors, row(site).eqNullSafe(F.col("site")) & row(path).eqNullSafe(F.col("path")))
    good = 1 / (1 + F.exp(-(_logit(row("text_good")) + _logit(F.col("path_good")) - _logit(F.lit(overall)))))
    return joined.select(*own, "path_good", good.alias("good"), (good >= 0.5 - 1e-9).alias("kept"))


def judged_documents(docs: DataFrame, labels: DataFrame, site: str = "source", path: str = "lang") -> DataFrame:
    """Add ``good``, the probability that a document is good, and ``kept`` (one half or more).

    The classifier's mean over all documents is the global prior.  Each site's mean shrinks toward
    it, and the mean of each path in a site toward the site's: the more, the fewer documents they
    have and the less sites and paths differ beyond chance.  The path's posterior then replaces the
    prior inside the document's own odds.

    Null sites and paths are groups of their own.  Texts without words carry no evidence of their
    own beyond the classifier's constants.  Without labels all documents count as good.  Repeated
    rows are judged each, no rows give no rows, and own columns with the names of added ones
    (``text_good`` and ``path_good`` too) are replaced.
    """
    return with_site_evidence(stored(scored_documents(docs, labels), "scored"), site, path)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality verdict on every document of ``documents``, learned from ``labels``."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    scored = scored_documents(docs.select("doc_id", "text", "source", "lang"), labels)
    return with_site_evidence(stored(scored.drop("text"), "scored"))
