"""Whiten embeddings: rotate them to uncorrelated components of variance one.

The centred scatter matrix is added up in Spark.  It has one row per dimension, whatever the
number of vectors, so the driver factorises it: a pivoted Cholesky factor of the covariance,
then one-sided Jacobi rotations of that factor's columns.  Working on the factor keeps small
eigenvalues accurate that would drown in the rounding of the covariance itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK = 8192  # vectors multiplied at a time
EXACT = np.finfo(np.float64).eps


@dataclass(frozen=True)
class Whitening:
    """What was learned from the fit list: its size, sums and principal components."""

    n: int
    sums: np.ndarray  # of each dimension
    eigenvalues: np.ndarray  # of the covariance, falling
    components: np.ndarray  # unit eigenvectors, one per column
    trace: float


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T == matrix`` for a covariance; as many columns as the matrix has rank.

    The dimension with the largest remaining variance comes next, until only rounding is left.
    """
    rest = matrix.astype(np.float64)
    least = len(rest) * EXACT * max(rest.diagonal().max(initial=0.0), 0.0)
    columns = []
    while len(columns) < len(rest):
        pivot = int(np.argmax(rest.diagonal()))
        if not rest[pivot, pivot] > least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest = rest - np.outer(column, column)
        rest[pivot] = rest[:, pivot] = 0.0
        columns.append(column)
    return np.stack(columns, axis=1) if columns else np.zeros((len(matrix), 0))


def jacobi(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and unit eigenvectors of ``factor @ factor.T``.

    Pairs of columns are rotated until all are orthogonal.  In each step of a sweep every column
    has one partner, as in a round-robin tournament, so all pairs of a step turn at once.
    """
    size = factor.shape[1]
    turned = np.hstack([factor, np.zeros((len(factor), size % 2))])
    order = np.arange(turned.shape[1])
    rotated = size > 1
    while rotated:
        rotated = False
        for _ in range(len(order) - 1):
            left, right = order[: len(order) // 2], order[len(order) // 2 :][::-1]
            a, b = turned[:, left], turned[:, right]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            open_ = np.abs(ab) > 4 * len(factor) * EXACT * np.sqrt(aa * bb)
            if open_.any():
                rotated = True
                slope = (bb - aa) / np.where(open_, 2 * ab, 1.0)
                tangent = np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope))
                cosine = np.where(open_, 1 / np.hypot(1.0, tangent), 1.0)
                sine = np.where(open_, cosine * tangent, 0.0)
                turned[:, left], turned[:, right] = cosine * a - sine * b, sine * a + cosine * b
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
    turned = turned[:, np.linalg.norm(turned, axis=0) > 0]
    norms = np.linalg.norm(turned, axis=0)
    falling = np.argsort(-norms, kind="stable")
    return norms[falling] ** 2, (turned / norms)[:, falling]


def _blocks(column: pa.Array) -> Iterator[np.ndarray]:
    """The vectors of a column without nulls, as matrices of up to ``BLOCK`` rows."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    vectors = values.reshape(len(column), -1)
    yield from (vectors[k : k + BLOCK] for k in range(0, len(vectors), BLOCK))


def _total(vectors: DataFrame, column: str, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure`` over all blocks of vectors; its size must not depend on their number.

    Every task adds up its own blocks; the few numbers that leave it are added by place in Spark.
    """

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in _blocks(batch.column(0)):
                total = measure(block) if total is None else total + measure(block)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size, dtype=np.int64), "value": total.ravel()})

    parts = vectors.select(column).mapInArrow(part, f"place long, value {kind}")
    rows = parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()
    return np.array([row.value for row in rows])


def fit(vectors: DataFrame, column: str = "vector") -> Whitening | None:
    """Learn the whitening of a column of equally long arrays of whole numbers; None if there are no rows.

    One pass adds up the vectors, a second one the products of their distances from the mean.
    Repeated vectors count each time.
    """
    counted = _total(vectors, column, lambda block: np.append(block.sum(axis=0), len(block)), "long")
    if not len(counted):
        return None
    sums, n = counted[:-1], int(counted[-1])
    upper = np.triu_indices(len(sums))

    def products(block: np.ndarray) -> np.ndarray:
        centred = block - sums / n
        return (centred.T @ centred)[upper]

    covariance = np.zeros((len(sums), len(sums)))
    covariance[upper] = _total(vectors, column, products, "double") / n
    covariance += np.triu(covariance, 1).T
    eigenvalues, components = jacobi(pivoted_cholesky(covariance))
    return Whitening(n, sums, eigenvalues, components, float(np.trace(covariance)))


def projection(model: Whitening, most: int) -> Callable[[str], Column]:
    """A column function from a vector to its first ``most`` whitened components, or as many as there are."""
    mean, turn = model.sums / model.n, (model.components / np.sqrt(model.eigenvalues))[:, :most]

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        values = np.concatenate([np.zeros((0, turn.shape[1])), *((block - mean) @ turn for block in _blocks(vectors))])
        offsets = np.arange(len(values) + 1, dtype=np.int32) * np.int32(turn.shape[1])
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))

    return project


def identity_error(rows: DataFrame, column: str, n: int) -> float:
    """How far the covariance of whitened vectors, whose mean is zero, is from the identity: its largest entry."""
    products = _total(rows, column, lambda block: block.T @ block, "double") / n
    size = int(np.sqrt(len(products)))
    return float(np.abs(products.reshape(size, size) - np.eye(size)).max(initial=0.0))


def whole_numbers(rows: DataFrame, column: str, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """Keep the rows with a complete vector, and put ``floor(scale * entry) + shift`` in place of each entry.

    Whole numbers add up exactly, so a rerun learns the same components from the same rows.  Rows are
    dropped whose vector is null or empty, holds a null, NaN or infinite entry (or one beyond the range
    of whole numbers), or has fewer entries than the longest: the missing ones count as null.
    """
    usable = lambda entry: entry.isNotNull() & (F.abs(entry) < 2.0**62 / scale)  # NaN is above every number
    whole = rows.where(F.size(column) > 0).where(F.forall(column, usable))
    longest = whole.agg(F.max(F.size(column))).first()[0]
    numbers = F.transform(column, lambda entry: F.floor(entry.cast("double") * scale) + shift)
    return whole.where(F.size(column) == F.lit(longest)).withColumn(column, numbers)


def _deviation(column: str, model: Whitening) -> Column:
    """The squared distance from the mean times ``n`` squared, exact; null where it exceeds a long."""
    apart = F.zip_with(column, F.lit(model.sums), lambda entry, total: F.try_subtract(F.try_multiply(F.lit(model.n), entry), total))
    return F.aggregate(apart, F.lit(0).cast("long"), lambda sum_, d: F.try_add(sum_, F.try_multiply(d, d)))


def with_whitening(rows: DataFrame, column: str, most: int = 32) -> DataFrame:
    """Whiten a column of whole-number vectors of one length, as ``whole_numbers`` returns them.

    Adds ``whitened``, a struct: ``n`` vectors in the fit list (all rows), ``deviation`` (squared distance
    from the mean, times ``n`` squared), ``identity_error`` (one value) and ``components``, an array
    with ``value`` and ``explained`` share of the variance for the ``most`` strongest components.  A
    component without variance has no whitened value and is left out, so equal vectors have none.  Other
    columns stay; an own column ``whitened`` is replaced.  No rows give no rows.
    """
    model = fit(rows, column)
    if model is None:
        model = Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0)
    explained = [float(value) for value in model.eigenvalues[:most] / (model.trace or 1.0)]
    values = projection(model, most)(column)
    error = identity_error(rows.select(values.alias("value")), "value", model.n) if explained else 0.0
    pairs = F.zip_with(values, F.array(*map(F.lit, explained)).cast("array<double>"), lambda value, share: F.struct(value.alias("value"), share.alias("explained")))
    result = F.struct(
        F.lit(model.n).cast("long").alias("n"), _deviation(column, model).alias("deviation"), F.lit(error).alias("identity_error"), pairs.alias("components")
    )
    return rows.withColumn("whitened", result)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every complete vector of ``embeddings``, one row each."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    found = with_whitening(whole_numbers(rows, "embedding"), "embedding")
    return found.select("vec_id", "whitened.*").select(
        "vec_id", "n", "deviation", "identity_error", F.posexplode("components").alias("place", "of")
    ).select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", F.col("of.value").alias("whitened"), "of.explained", "identity_error")
