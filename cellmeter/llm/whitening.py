"""Embedding whitening by shifted Cholesky QR.

Whitening turns vectors so that their components are uncorrelated and have unit
variance. The directions come from a QR factorisation of all centred vectors, one
below the other. A pass over the data adds up their products, a Cholesky
factorisation of the sum gives a triangular factor R, and the next pass solves each
row against it, which brings the rows nearer to orthogonal. The first sum is shifted
by a small multiple of the identity, so that nearly dependent dimensions cannot break
the factorisation; the passes after it remove the shift's effect. The product of the
factors has the singular values and right singular vectors of the data itself.

Vectors hold whole numbers, so sums and distances from the mean are exact. Spark
adds the products; the driver only sees matrices of the vectors' width.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.partials import matrix, summed

PASSES = 3
COMPONENTS = 32
ROUNDING = np.finfo(float).eps / 2


def solved(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """The rows q for which q times the upper triangular ``factor`` gives ``rows``."""
    q = np.empty_like(rows)
    for j in range(len(factor)):
        q[:, j] = (rows[:, j] - q[:, :j] @ factor[:j, j]) / factor[j, j]
    return q


@dataclass
class Whitening:
    """The fitted turn: ``n`` vectors with ``sums`` per dimension, and a column of ``turn`` for each component."""

    n: int
    sums: np.ndarray
    factors: list[np.ndarray] = field(default_factory=list)
    turn: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    explained: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def spread(self, batch: pa.RecordBatch) -> np.ndarray:
        """``n`` times each vector's distance from the mean: a whole number."""
        return self.n * matrix(batch.column("x"), len(self.sums)) - self.sums

    def products(self, batch: pa.RecordBatch) -> np.ndarray:
        rows = self.spread(batch) / self.n
        for factor in self.factors:
            rows = solved(rows, factor)
        return rows.T @ rows

    def apply(self, spread: np.ndarray) -> np.ndarray:
        return (spread / self.n) @ self.turn


def usual_width(vectors: DataFrame) -> int:
    """The length that most vectors have, the longer one at a tie; 0 without vectors."""
    row = vectors.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return row["width"] if row else 0


def fit_whitening(vectors: DataFrame, width: int, components: int = COMPONENTS, passes: int = PASSES) -> Whitening:
    """Fits at most ``components`` components to all ``vectors``, whose column ``x`` holds ``width`` whole numbers.

    Components without variance, as when there are fewer vectors than dimensions, are left out.
    """
    sums = summed(vectors, (width + 1,), lambda batch: np.append(
        matrix(batch.column("x"), width).sum(axis=0), len(batch)), "long")
    fit = Whitening(int(sums[-1]), sums[:-1])
    composed = np.eye(width)
    for _ in range(passes):
        products = summed(vectors, (width, width), fit.products)
        size = np.trace(products)
        if not size:  # all vectors are equal
            composed = np.zeros((width, width))
            break
        # enough to make up for rounding in the first sum; the later ones are near the identity
        shift = ROUNDING * size * (width if fit.factors else 11 * width * (fit.n + width + 1))
        factor = np.linalg.cholesky(products + shift * np.eye(width)).T
        fit.factors.append(factor)
        composed = factor @ composed
    _, lengths, directions = np.linalg.svd(composed)
    lasting = lengths > max(fit.n, width) * 2 * ROUNDING * lengths.max(initial=0)
    lasting[components:] = False
    fit.turn = directions[lasting].T / (lengths[lasting] / np.sqrt(fit.n or 1))
    fit.explained = lengths[lasting] ** 2 / (lengths @ lengths or 1)
    return fit


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    k = fit.turn.shape[1]

    def part(batch: pa.RecordBatch) -> np.ndarray:
        rows = np.column_stack([fit.apply(fit.spread(batch)), np.ones(len(batch))])
        return rows.T @ rows

    products = summed(vectors, (k + 1, k + 1), part) / (fit.n or 1)
    means = products[:k, k]
    return float(np.abs(products[:k, :k] - np.outer(means, means) - np.eye(k)).max(initial=0))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    ``vectors`` has ``vec_id`` and ``x``, a list of whole numbers without nulls; it is
    read once per pass, so it should be a stored table. ``deviation`` is the sum of
    (n * x - sums) squared over the dimensions, null beyond the range of a long.
    ``explained`` is the component's share of the variance. Vectors of another length
    than most are left out. Equal rows get equal results; without vectors, or when all
    are equal, there are no components and no rows.
    """
    width = usual_width(vectors)
    same = vectors.where(F.size("x") == width).select(F.col("vec_id").cast("long"), F.col("x").cast("array<long>"))
    fit = fit_whitening(same, width, components)
    error = identity_error(same, fit)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = fit.turn.shape[1]
        for batch in batches:
            spread = fit.spread(batch)
            fits = (spread.astype(float) ** 2).sum(axis=1) < 2.0 ** 62
            deviation = pa.array((spread * spread).sum(axis=1), mask=~fits)
            each, count = np.repeat(np.arange(len(batch)), k), len(batch)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), count)),
                pa.array(np.full(count * k, fit.n)), deviation.take(pa.array(each)), pa.array(fit.apply(spread).ravel()),
                pa.array(np.tile(fit.explained, count)), pa.array(np.full(count * k, error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return same.mapInArrow(rows, "vec_id long, component int, n long, deviation long, whitened double, "
                                 "explained double, identity_error double")
