"""Whiten vectors with components found by shifted CholeskyQR.

The centred vectors A are too many for a QR decomposition in one place, but
their Gram matrix is small. Its Cholesky factor R makes the rows of A times the
inverse of R nearly orthonormal; doing the same with these rows mends what
rounding left, and the factors multiply to the R of A itself. The singular
value decomposition of R then gives the principal components without the loss
of accuracy of working on the covariance matrix.

The first Gram matrix may be singular, so a small multiple of the identity is
added to it. That equals adding a few rows to A, which later passes keep; their
part is taken off the variances in the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHIFT = 1e-12  # of the sum of variances
PASSES = 3
MERGERS = 32


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of whole numbers; short vectors end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def total(vectors: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``measure`` over blocks of all vectors, as a square or flat array.

    Tasks add up their own blocks and a few mergers those of the tasks, so the
    driver receives at most ``MERGERS`` arrays.
    """
    def summed(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        result = None
        for a in arrays:
            result = a if result is None else result + a
        if result is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId() % MERGERS], pa.int32()), pa.array([result.tobytes()])], ["merger", "part"])

    kind = measure(np.zeros((1, width), np.int64))
    read = lambda batch: (np.frombuffer(b, kind.dtype).reshape(kind.shape) for b in batch.column(1).to_pylist())
    parts = (vectors.select("vector")
             .mapInArrow(lambda batches: summed(measure(_matrix(b.column(0), width)) for b in batches if len(b)), "merger int, part binary")
             .repartition(MERGERS, "merger")
             .mapInArrow(lambda batches: summed(a for b in batches for a in read(b)), "merger int, part binary"))
    return sum((np.frombuffer(r.part, kind.dtype).reshape(kind.shape) for r in parts.collect()), np.zeros_like(kind))


def _whole(rows: np.ndarray) -> pa.Array:
    """Sums of squares of each row, exact beyond 64 bits."""
    if rows.size and float(np.abs(rows).max()) ** 2 * rows.shape[1] >= 2**63:
        rows = rows.astype(object)
    sums = (rows * rows).sum(axis=1)
    return pa.array(sums.tolist(), pa.decimal128(38, 0))


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Coordinates of all vectors along the components of largest variance, scaled to variance 1.

    Reads ``vec_id`` and ``vector``, a list of whole numbers; rows with a null
    vector take no part. Returns per vector and component: ``vec_id``;
    ``component``, from 1 by falling variance; ``n``, the number of vectors;
    ``deviation``, the sum over dimensions of the squares of n times the entry
    less the dimension's sum, exact; ``whitened``; ``explained``, the component's
    part of all variance; and ``identity_error``, the largest gap between the
    covariance of ``whitened`` over all rows and the identity matrix.

    Repeated rows count as often as they occur. Where vectors vary in fewer
    directions than ``components``, only those are returned: none for an empty
    table or if all vectors are alike.
    """
    vectors = vectors.where("vector is not null").select("vec_id", "vector")
    n, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = width or 1
    sums = total(vectors, width, lambda x: x.sum(axis=0))

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n  # one rounding

    r, shift = np.eye(width), None
    for _ in range(PASSES if n else 0):
        def gram(x: np.ndarray, r: np.ndarray = r) -> np.ndarray:
            q = np.linalg.solve(r.T, centred(x).T)
            return q @ q.T
        g = total(vectors, width, gram)
        if shift is None:
            shift = SHIFT * np.trace(g)
            if not shift:
                break
        rest = np.linalg.solve(r.T, np.eye(width))
        r = np.linalg.cholesky(g + shift * rest @ rest.T).T @ r
    _, singular, axes = np.linalg.svd(r)
    variances = (np.square(singular) - (shift or 0)) / max(n, 1)
    top = np.flatnonzero(variances[:components] > (shift or np.inf) / max(n, 1))  # less is rounding
    project = axes[top].T / np.sqrt(variances[top])
    explained = variances[top] / max(variances.sum(), np.finfo(float).tiny)

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column(1), width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), _whole(n * x - sums), pa.array(list(centred(x) @ project), pa.list_(pa.float64()))],
                    ["vec_id", "deviation", "along"])

    ids = vectors.schema["vec_id"].dataType.simpleString()
    rows = vectors.mapInArrow(coordinates, f"vec_id {ids}, deviation decimal(38,0), along array<double>")
    pairs = list(combinations_with_replacement(range(len(top)), 2))
    error = 0.0
    if pairs:
        covariances = rows.agg(*[F.covar_pop(F.get("along", F.lit(i)), F.get("along", F.lit(j))) for i, j in pairs]).first()
        error = max(abs(c - (i == j)) for c, (i, j) in zip(covariances, pairs))
    shares = F.array(*map(F.lit, explained.tolist())).cast("array<double>")
    return (rows.select("vec_id", "deviation", F.posexplode("along").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(float(error)).alias("identity_error")))
