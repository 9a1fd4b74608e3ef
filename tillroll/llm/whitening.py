"""Whitened embeddings: components with unit variance that are not correlated.

The covariance of the distinct vectors is summed in the tasks, one small matrix
each.  Its eigenvectors come from spectral divide and conquer: the polar factor
of the covariance less a shift tells the directions above the shift from those
below it, and both invariant subspaces are split again until single directions
are left.  The resulting matrix has one column per component and goes to all
tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import saved

COMPONENTS = 16
SCALE = 64
OFFSET = 1_000_000
# Larger components can't be told from their neighbours as doubles.
LARGEST = 2.0**53
_EPS = np.finfo(float).eps


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector of ``vectors`` (vec_id, embedding) on the main components, whitened.

    A component c of a vector counts as x = floor(64 * c) + 1000000.  The n
    distinct vectors x are fitted, so repeated vectors weigh no more than one.
    Returns one row for each vector and component, the one with the highest
    variance being 1: vec_id, component, n, deviation (the exact sum of
    (n * x - S)**2, S being the sums over the distinct vectors; null if it
    exceeds a long), whitened, explained (the component's share of the variance)
    and identity_error (how far the whitened covariance is from the identity).

    Vectors that are null or empty, or hold a null, non-finite or huge
    (2**53 / 64) component, are left out, as are those that don't have the most
    frequent length.  A null vec_id is kept.  Components without variance give no
    rows, so equal vectors alone give none.  Other columns are not read.
    """
    rows = _scaled(vectors)
    fit = saved(rows.select("x").distinct(), "distinct_vectors")
    lengths = fit.groupBy(F.size("x").alias("length")).count().orderBy(
        F.desc("count"), F.desc("length")).first()
    length, n = lengths or (0, 0)
    fit, rows = (df.where(F.size("x") == length) for df in (fit, rows))
    centre = Centre(fit, length, n)
    covariance = _summed_products(fit, centre, np.eye(length)) / max(n, 1)
    axes, variances = principal_axes(covariance, components)
    onto = axes / np.sqrt(variances)
    error = float(np.abs(_summed_products(fit, centre, onto) / max(n, 1)
                         - np.eye(len(variances))).max(initial=0))
    explained = variances / max(np.trace(covariance), np.finfo(float).tiny)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(variances)
        for batch in batches:
            whole = _matrix(batch, length)
            deviations = np.repeat(centre.deviations(whole), k)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(whole)), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(whole))),
                pa.array(np.full(len(whole) * k, n)),
                pa.array(deviations, mask=deviations < 0),
                pa.array((centre.centred(whole) @ onto).ravel()),
                pa.array(np.tile(explained, len(whole))),
                pa.array(np.full(len(whole) * k, error))], names=columns)

    columns = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    return rows.mapInArrow(project, "vec_id long, component int, n long, deviation long, "
                                    "whitened double, explained double, identity_error double")


def _scaled(vectors: DataFrame) -> DataFrame:
    """(vec_id, x) for each usable vector."""
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (
        F.abs(c.cast("double") * SCALE) < LARGEST))
    return vectors.where(usable & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE) + OFFSET).alias("x"))


def _matrix(batch: pa.RecordBatch, length: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), length)


class Centre:
    """The mean of whole-numbered vectors, kept exactly: S / n = whole + rest / n."""

    def __init__(self, fit: DataFrame, length: int, n: int):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Halves of the numbers, so that no sum within a task exceeds a long.
            high, low = np.zeros((2, length), np.int64)
            for batch in batches:
                whole = _matrix(batch, length)
                high += (whole >> 32).sum(axis=0)
                low += (whole & 0xFFFFFFFF).sum(axis=0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(length)), pa.array(high), pa.array(low)],
                names=["i", "high", "low"])

        sums = [0] * length
        exact = [F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in ("high", "low")]
        for i, high, low in fit.mapInArrow(add, "i long, high long, low long").groupBy(
                "i").agg(*exact).collect():
            sums[i] = (int(high) << 32) + int(low)
        whole = [round(Fraction(s, max(n, 1))) for s in sums]
        self.n = n
        self.whole = np.array(whole, np.int64)
        self.rest = np.array([s - n * w for s, w in zip(sums, whole)], np.int64)

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.whole) - self.rest / max(self.n, 1)

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """The sum of (n * x - S)**2 for each vector, -1 where it exceeds a long."""
        about = ((self.centred(vectors) * self.n)**2).sum(axis=1)
        apart = self.n * (vectors - self.whole) - self.rest
        return np.where(about < 2.0**63 * (1 - 1e-9), (apart * apart).sum(axis=1), -1)


def _summed_products(fit: DataFrame, centre: Centre, onto: np.ndarray) -> np.ndarray:
    """The sum of w w' over all vectors of ``fit``, w being a centred vector times ``onto``."""
    length, width = onto.shape
    i, j = np.triu_indices(width)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            apart = centre.centred(_matrix(batch, length)) @ onto
            total += apart.T @ apart
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])],
                                         names=["i", "j", "total"])

    result = np.zeros((width, width))
    if width:
        sums = fit.mapInArrow(add, "i long, j long, total double").groupBy("i", "j").agg(
            F.sum("total").alias("total")).toPandas()
        result[sums["i"], sums["j"]] = result[sums["j"], sums["i"]] = sums["total"]
    return result


def principal_axes(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` unit eigenvectors, as columns, and their eigenvalues, highest first.

    Directions whose variance is nothing but rounding error are left out.
    """
    axes = eigenvectors(covariance, np.linalg.norm(covariance))
    values = np.einsum("ij,ij->j", axes, covariance @ axes)
    order = np.argsort(-values, kind="stable")[:most]
    order = order[values[order] > 8 * len(values) * _EPS * values.max(initial=0)]
    return axes[:, order], values[order]


def eigenvectors(matrix: np.ndarray, scale: float) -> np.ndarray:
    """Orthonormal eigenvectors of a symmetric matrix, by spectral divide and conquer.

    Entries beside the diagonal count as zero below the rounding error of ``scale``.
    """
    n = len(matrix)
    if np.linalg.norm(matrix - np.diag(np.diag(matrix))) <= _EPS * scale:
        return np.eye(n)
    basis, rank = _split(matrix)
    inner = basis.T @ matrix @ basis
    inner = (inner + inner.T) / 2
    return np.hstack([basis[:, :rank] @ eigenvectors(inner[:rank, :rank], scale),
                      basis[:, rank:] @ eigenvectors(inner[rank:, rank:], scale)])


def _split(matrix: np.ndarray) -> tuple[np.ndarray, int]:
    """An orthonormal basis whose first columns span the eigenvectors above some shift.

    The mean of the eigenvalues has some on either side.  A shift that meets an
    eigenvalue gives no projector, so others beside it are tried.
    """
    n, diagonal = len(matrix), np.diag(matrix)
    spread = np.linalg.norm(matrix - diagonal.mean() * np.eye(n)) / n
    nearby = diagonal.mean() + spread * np.array([0, 1, -1, 3, -3, 7, -7, 19, -19]) / 64
    for shift in [np.median(diagonal), *nearby]:
        above = (polar_factor(matrix - shift * np.eye(n)) + np.eye(n)) / 2
        rank = round(np.trace(above))
        if 0 < rank < n and np.linalg.norm(above @ above - above) < 1e-10 * n:
            start = np.random.default_rng(n).standard_normal((n, rank))
            for _ in range(2):
                start = np.linalg.qr(above @ start)[0]
            return np.linalg.qr(start, mode="complete")[0], rank
    raise ArithmeticError("no shift separates the eigenvalues")


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, by dynamically weighted Halley steps.

    ``low`` bounds the smallest singular value from below; each step's weights
    raise it as far as they can, so seven steps or so reach 1 from any start.
    """
    n = len(matrix)
    factor, low = matrix / np.linalg.norm(matrix), _EPS
    for _ in range(12):
        before = factor
        d = np.cbrt(4 * (1 - low**2) / low**4)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        b = (a - 1)**2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(n)]))[0]
        factor = b / c * factor + (a - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        factor = (factor + factor.T) / 2
        low = min(1.0, low * (a + b * low**2) / (1 + c * low**2))
        if 1 - low < 4 * _EPS and np.linalg.norm(factor - before) < 1e-7:
            break
    return factor
