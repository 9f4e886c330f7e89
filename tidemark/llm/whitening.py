"""Whitened vectors: the strongest principal components, each scaled to unit variance.

The components come from a subspace iteration. Each round multiplies a small block of directions by
a Chebyshev polynomial of the covariance. The polynomial stays small over the spectrum that isn't
wanted and grows steeply above it. The block is then made orthonormal (QR) and turned to the best
eigenvectors it holds (Rayleigh-Ritz). Rounds go on until the residuals certify the eigenvectors.

The covariance itself is never formed. It is applied by passes over the centred vectors, which stay in
their partitions: a task sends one row of block width per dimension, and these are added up before they
reach Spark's driver, which holds only the block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.tables import staged

SPARE_DIRECTIONS = 40  # beyond the wanted ones; more of them take fewer rounds
GROWTH = 1e10  # most that a round amplifies the first component over the unwanted ones
TOLERANCE = 1e-13  # residual norm, as a part of the largest eigenvalue
MAX_ROUNDS = 200


@dataclass(frozen=True)
class Components:
    """Principal components of a table of vectors: ``axes[:, i]`` has variance ``values[i]``, falling."""

    rows: int
    sums: list  # per dimension, of the type of the entries
    trace: float
    values: np.ndarray
    axes: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([float(s) for s in self.sums]) / max(self.rows, 1)


def usable_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is not null and has only finite entries, and as many as most others."""
    entry = F.col(vector_col)
    whole = vectors.where(entry.isNotNull() & (F.size(entry) > 0) & F.forall(
        entry, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))))
    common = (whole.groupBy(F.size(entry).alias("n")).count()
              .orderBy(F.desc("count"), F.desc("n")).select("n").first())
    return whole.where(F.size(entry) == (common.n if common else 0))


def _matrix(column: pa.Array, mean: np.ndarray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), len(mean)) - mean


def _summed(vectors: DataFrame, width: int, part: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """The sum of ``part(vectors of a batch)``, a matrix of ``width`` columns, over all batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(batch.column(0)) for batch in batches if len(batch))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, total.T)],
                                             names=["line", *map(str, range(width))])

    kinds = ", ".join(["line long", *(f"`{i}` double" for i in range(width))])
    lines = vectors.mapInArrow(run, kinds).groupBy("line").agg(
        *[F.sum(str(i)).alias(str(i)) for i in range(width)]).collect()
    return np.array([line[1:] for line in sorted(lines)])


def _chebyshev(apply: Callable, block: np.ndarray, applied: np.ndarray, top: float, cut: float) -> np.ndarray:
    """``block`` under the polynomial that stays within 1 for eigenvalues from 0 to ``cut``.

    ``applied`` is the covariance times ``block``. The degree follows from how fast ``top`` grows. The columns are
    scaled down on the way, all alike, so that nothing overflows.
    """
    half = cut / 2
    speed = np.arccosh(max(top / half - 1, 1 + 1e-12))
    degree = int(np.clip(np.log(GROWTH) / speed, 2, 30))
    last, now = block, applied / half - block
    for _ in range(degree - 1):
        last, now = now, 2 * (apply(now) / half - now) - last
        scale = np.abs(now).max()
        last, now = last / scale, now / scale
    return now


def principal_components(vectors: DataFrame, vector_col: str, count: int = 8, seed: int = 0) -> Components:
    """The ``count`` strongest principal components of all ``vectors``, which must be usable.

    Directions without variance are left out, so there can be fewer. Sums are exact for whole numbers.
    Every pass reads ``vectors``, so store them first. An eigenvector whose eigenvalue has an equal
    is any unit vector of their common space.
    """
    only = vectors.select(vector_col)
    entries = only.select(F.posexplode(vector_col).alias("place", "entry"))
    sums = [r.total for r in entries.groupBy("place").agg(F.sum("entry").alias("total")).orderBy("place").collect()]
    rows, size = only.count(), len(sums)
    none = Components(rows, sums, 0.0, np.zeros(0), np.zeros((size, 0)))
    if not rows:
        return none
    mean = none.mean

    def apply(block: np.ndarray) -> np.ndarray:
        def part(column: pa.Array) -> np.ndarray:
            centred = _matrix(column, mean)
            return centred.T @ (centred @ block)
        return _summed(only, block.shape[1], part) / rows

    trace = float(_summed(only, 1, lambda column: np.square(_matrix(column, mean)).sum().reshape(1, 1))[0, 0]) / rows
    if trace <= 0:
        return none
    width = min(size, count + SPARE_DIRECTIONS)
    block = np.random.default_rng(seed).standard_normal((size, width))
    worst = np.inf
    for _ in range(MAX_ROUNDS):
        block = np.linalg.qr(block)[0]
        applied = apply(block)
        values, turn = np.linalg.eigh((block.T @ applied + applied.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, applied = block @ turn, applied @ turn
        before, worst = worst, np.linalg.norm(applied - block * values, axis=0)[:count].max() / values[0]
        # Rounding sets a floor to the residuals, which are final once they no longer fall there.
        if worst <= TOLERANCE or before <= 100 * TOLERANCE and worst > before / 2:
            break
        block = _chebyshev(apply, block, applied, values[0], max(values[-1], values[0] * 1e-3))
    else:
        raise ArithmeticError(f"residuals are still {worst:.1e} of the largest eigenvalue")
    kept = values[:count] > values[0] * 1e-12
    return Components(rows, sums, trace, values[:count][kept], block[:, :count][:, kept])


def whiten(vectors: DataFrame, found: Components, id_col: str, vector_col: str) -> DataFrame:
    """``(id, deviation, whitened)``: every vector on the components, each scaled to unit variance.

    ``deviation`` is the squared distance from the mean, times the number of fitted rows squared. For
    vectors of whole numbers it is an exact decimal.
    """
    scaled, mean = found.axes / np.sqrt(found.values), found.mean
    whole = isinstance(vectors.schema[vector_col].dataType.elementType, T.IntegralType)
    rows, sums = found.rows, np.array(found.sums, dtype=np.int64 if whole else float)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            column = batch.column("vector")
            out = _matrix(column, mean) @ scaled
            gap = column.flatten().to_numpy().astype(sums.dtype).reshape(len(out), -1) * rows - sums
            if whole and float(np.abs(gap).max()) ** 2 * gap.shape[1] > 2 ** 62:
                gap = gap.astype(object)  # squares outgrow 64 bits
            far = (gap * gap).sum(axis=1).tolist()
            ends = np.arange(len(out) + 1, dtype=np.int32) * out.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"),
                 pa.array(map(Decimal, far), pa.decimal128(38, 0)) if whole else pa.array(far, pa.float64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(out.ravel()))],
                names=["id", "deviation", "whitened"])

    kinds = T.StructType([T.StructField("id", vectors.schema[id_col].dataType),
                          T.StructField("deviation", T.DecimalType(38, 0) if whole else T.DoubleType()),
                          T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    return vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).mapInArrow(run, kinds)


def identity_error(vectors: DataFrame, found: Components, vector_col: str) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    scaled, mean, width = found.axes / np.sqrt(found.values), found.mean, len(found.values)

    def part(column: pa.Array) -> np.ndarray:
        out = _matrix(column, mean) @ scaled
        return np.vstack([out.T @ out, out.sum(axis=0)])

    total = _summed(vectors.select(vector_col), width, part) / found.rows
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(width)).max())


def whitened_components(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                        count: int = 8) -> DataFrame:
    """One row per vector and component, from the strongest component, number 1.

    - ``n``: vectors that the components are fitted on, which are all usable ones
    - ``deviation``: squared distance of the vector from the mean, times ``n`` squared
    - ``whitened``: the vector on this component, in standard deviations
    - ``explained``: part of the total variance that lies along this component
    - ``identity_error``: see :func:`identity_error`

    Vectors that are null, hold null or non-finite entries, or differ in length from most others are left out. Repeated
    rows count each time. Without any variance there are no components, hence no rows.
    """
    usable = staged(usable_vectors(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")),
                                   "vector"))
    usable.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = principal_components(usable, "vector", count)
        error = identity_error(usable, found, "vector") if len(found.values) else 0.0
    finally:
        usable.unpersist()
    # One number per component.
    explained = F.array(*[F.lit(v) for v in (found.values / (found.trace or 1)).tolist()]).cast("array<double>")
    return (whiten(usable, found, "id", "vector")
            .select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select(F.col("id").alias(id_col), (F.col("place") + 1).alias("component"),
                    F.lit(found.rows).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, "place").alias("explained"), F.lit(error).alias("identity_error")))
