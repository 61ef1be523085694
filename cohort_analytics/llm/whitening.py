"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

Each component of an embedding becomes a whole number, so means and deviations are exact. The
principal components of the centred rows X come from alternating products Xv and X'u: they build an
orthonormal basis V of directions and one U of rows with XV = UB, where B has two diagonals. The
singular value decomposition of the small B then gives components and deviations.

Each pair of products is one Spark job over the stored rows; what it sends back has the size of an
embedding. A column of U has one entry a row, so it is never stored: as u = Xw, its entries are worked
out from w wherever they are needed. Every new u and v is made orthogonal to all earlier ones, twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import materialize

STEP = 64
SHIFT = 1_000_000
COMPONENTS = 16
CONVERGED = 1e-13


@dataclass
class Whitening:
    """Means, unit components (one a row) and their variances, learned on ``rows`` distinct vectors."""

    rows: int
    sums: np.ndarray
    total: float
    components: np.ndarray
    variances: np.ndarray
    identity_error: float


def whole_numbers(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """(vec_id, x): 64 steps a unit, shifted to stay positive.

    Rows are dropped if the vector is null, empty or holds null or non-finite entries, and if its length is
    not the most frequent one (the longest of equally frequent ones).
    """
    # A whole number times zero is zero; of an infinite or missing entry it is not.
    finite = F.forall(column, lambda c: F.coalesce(c * 0 == 0, F.lit(False)) & ~F.isnan(c))
    usable = vectors.where(F.coalesce(finite & (F.size(column) > 0), F.lit(False)))
    length = usable.groupBy(F.size(column).alias("length")).count().agg(F.max_by("length", F.struct("count", "length"))).first()[0]
    scaled = F.transform(column, lambda c: F.floor(c.cast("double") * STEP).cast("bigint") + SHIFT)
    return usable.where(F.size(column) == F.lit(length)).select("vec_id", scaled.alias("x"))


def matrix(batch: pa.RecordBatch, column: str = "x") -> np.ndarray:
    """A list column of equal lengths as a matrix."""
    return batch[column].flatten().to_numpy().reshape(len(batch), -1)


def summed(rows: DataFrame, compute: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum over all rows of the array that ``compute`` returns for a matrix of some of them.

    Each task adds up its own batches; sums of the same place are then added across tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = compute(matrix(batch))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    parts = rows.select("x").mapInArrow(run, f"place bigint, value {kind}")
    found = parts.groupBy("place").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(found)])


class CentredRows:
    """The centred rows X, which stay on the executors."""

    def __init__(self, rows: DataFrame, mean: np.ndarray):
        self.rows, self.mean = rows, mean

    def forth_and_back(self, w: np.ndarray, earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """For u = Xw: X'u, the inner products of u with each column of X ``earlier``, and with itself.

        A row's entry of u depends on that row alone, so both products take one pass.
        """
        mean = self.mean

        def compute(x: np.ndarray) -> np.ndarray:
            x = x - mean
            u = x @ w
            return np.concatenate((x.T @ u, (x @ earlier).T @ u, [u @ u]))

        found = summed(self.rows, compute)
        return found[:len(w)], found[len(w):-1], found[-1]


def orthogonal(v: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        v = v - basis @ (basis.T @ v)
    return v


def principal_components(x: CentredRows, wanted: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors (one a row) and singular values of X, largest first.

    One start vector reveals only one direction of each repeated singular value. So once the wanted values
    have settled, the process starts anew from a random direction orthogonal to all found so far, and it ends
    when such a start changes none of them. Values that are zero up to rounding are left out.
    """
    rng, size = np.random.default_rng(seed), len(x.mean)
    v = rng.standard_normal(size)
    v /= np.linalg.norm(v)
    right, left, back = (np.zeros((size, 0)) for _ in range(3))  # V, W with U = XW, and X'U
    alphas, betas, settled = [], [], None
    while True:
        right = np.column_stack((right, v))
        # u is what Xv adds to the earlier columns of U: first by their known products, then by measured ones.
        w = v - left @ (back.T @ v)
        z, shares, norm = x.forth_and_back(w, left)
        w, z, alpha = w - left @ shares, z - back @ shares, np.sqrt(max(0.0, norm - shares @ shares))
        scale = max([alpha, *alphas])
        if alpha <= 1e-12 * scale:  # Xv lies in the span of U
            alpha, w, z = 0.0, np.zeros(size), np.zeros(size)
        else:
            w, z = w / alpha, z / alpha
        left, back, alphas = np.column_stack((left, w)), np.column_stack((back, z)), [*alphas, alpha]
        rest = orthogonal(z, right)
        beta = float(np.linalg.norm(rest))
        small = np.diag(alphas) + np.diag(betas, 1)
        outer, values, inner = np.linalg.svd(small)
        top = min(wanted, len(values))
        complete = right.shape[1] == size
        if complete or beta <= 1e-12 * scale or np.all(beta * np.abs(outer[-1, :top]) <= CONVERGED * values[0]):
            known = np.pad(values[:wanted], (0, wanted - top))
            if complete or settled is not None and np.allclose(known, settled, rtol=0, atol=1e-12 * max(values[0], 1e-300)):
                found = values[:top] > 1e-12 * max(values[0], 1e-300) * np.sqrt(size)
                return (right @ inner.T[:, :top]).T[found], values[:top][found]
            settled, beta = known, 0.0
            rest = orthogonal(rng.standard_normal(size), right)
        betas.append(beta)
        v = orthogonal(rest / np.linalg.norm(rest), right)
        v /= np.linalg.norm(v)


def learn_whitening(numbers: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learn from each distinct ``x`` of ``numbers`` once. Without rows or variance there are no components."""
    rows = materialize(numbers.select("x").distinct(), "distinct_vectors")
    count = rows.count()
    if not count:
        return Whitening(0, np.zeros(0, np.int64), 0.0, np.zeros((0, 0)), np.zeros(0), 0.0)
    sums = summed(rows, lambda x: x.sum(axis=0), "bigint")
    mean = sums / count
    total = summed(rows, lambda x: np.array([((x - mean) ** 2).sum()]))[0] / count
    if not total:
        return Whitening(count, sums, 0.0, np.zeros((0, len(sums))), np.zeros(0), 0.0)
    found, values = principal_components(CentredRows(rows, mean), components)
    variances = values ** 2 / count
    scaled = (found / np.sqrt(variances)[:, None]).T

    def products(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return np.concatenate(((white.T @ white).ravel(), white.sum(axis=0)))

    parts, size = summed(rows, products) / count, len(values)
    offsets = parts[size * size:]
    covariance = parts[:size * size].reshape(size, size) - np.outer(offsets, offsets)
    return Whitening(count, sums, total, found, variances, float(np.abs(covariance - np.eye(size)).max()))


def whiten(numbers: DataFrame, model: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened) of every row of ``numbers(vec_id, x)``, repeated ids included.

    ``whitened`` has one entry a component. ``deviation`` is the exact squared distance from the mean, times the
    square of the number of distinct vectors.
    """
    mean, scaled = model.sums / max(1, model.rows), (model.components / np.sqrt(model.variances)[:, None]).T

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                white = (matrix(batch) - mean) @ scaled
                offsets = np.arange(len(batch) + 1, dtype=np.int32) * scaled.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], batch["deviation"], pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel()))],
                    names=["vec_id", "deviation", "whitened"])

    return numbers.select("vec_id", "x", deviation(model).alias("deviation")).mapInArrow(
        project, f"vec_id {numbers.schema['vec_id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>")


def deviation(model: Whitening) -> Column:
    """Sum of squares of rows * x - sums, in whole numbers."""
    sums = F.array(*[F.lit(int(s)) for s in model.sums]).cast("array<bigint>")
    apart = F.zip_with("x", sums, lambda x, s: (x * F.lit(model.rows) - s).cast("decimal(19,0)"))
    return F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))


def whitened_components(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and component, numbered from 1 by falling variance.

    Columns: vec_id, component, n (distinct vectors), deviation, whitened, explained (share of all variance) and
    identity_error (largest entry of the whitened covariance minus the identity). Equal vectors get equal
    values. There are fewer components than asked for where the vectors have fewer directions, and no
    rows if there is no variance.
    """
    numbers = materialize(whole_numbers(vectors, column), "whole_numbers")
    model = learn_whitening(numbers, components)
    if not len(model.variances):
        shape = "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
        return vectors.sparkSession.createDataFrame([], shape)
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances])
    return (whiten(numbers, model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.rows).cast("bigint").alias("n"), "deviation",
                    "whitened", explained[F.col("place")].alias("explained"), F.lit(model.identity_error).alias("identity_error")))
