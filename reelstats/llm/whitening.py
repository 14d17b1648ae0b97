"""Whitening: vectors projected on the principal components of all of them, at unit variance.

Vectors are fixed-point, arrays of whole numbers, so sums over any number of
rows are exact. Three distributed sums are taken: entries, products of centred
entries, and the covariance of the result, which shows how far it is from the
identity. Tasks multiply matrices and hand on one partial sum each.

The eigenvectors start in single precision and are corrected by Ogita-Aishima
steps, which need matrix products only and double the number of correct digits
each time. Such a step cannot tell apart eigenvalues that lie too close
together; the space they span is then rotated by a small eigenproblem of its
own, shifted so that their differences stand out.

The driver holds a few matrices of dimension x dimension, whatever the number of
rows.

Defined cases: rows whose vector is null, holds a null, or is of another length
than most vectors are left out; of lengths equally frequent the longest counts.
Repeated rows count and are returned as often as they occur. Directions without
variance have no whitened value and give no component, so equal vectors, a single
vector and an empty table give no rows. Extra columns are ignored.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows multiplied at once.
BLOCK = 4096


def fixed_point(vector: Column, scale: float, offset: int = 0) -> Column:
    """``floor(scale * entry) + offset`` of every entry; null for vectors with missing or non-finite entries."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    return F.when(usable, F.transform(
        vector, lambda c: F.floor(c.cast("double") * scale).cast("bigint") + F.lit(offset).cast("bigint")))


def _matrices(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[np.ndarray]:
    """The vectors of equal length in a column of arrays, a block of rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.column(column).slice(at, BLOCK)
            yield part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def _total(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], size: int, kind: str) -> np.ndarray:
    """The sum of ``of(block)``, an array of ``size`` numbers, over all blocks of rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(x) for x in _matrices(batches))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total.ravel())], names=["at", "part"])

    sums = np.zeros(size, dtype="int64" if kind == "bigint" else "float64")
    for at, value in (vectors.mapInArrow(run, f"at bigint, part {kind}").groupBy("at")
                      .agg(F.sum("part")).collect()):
        sums[at] = value
    return sums


def _correct(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One Ogita-Aishima step: better eigenvectors, eigenvalues, and the gap between these that it could tell apart."""
    r = np.eye(len(a), dtype=a.dtype) - x.T @ x
    s = x.T @ (a @ x)
    s, r = (s + s.T) / 2, (r + r.T) / 2
    values = np.diag(s) / (1 - np.diag(r))
    rest, left_over, size = (np.linalg.norm(m.astype(float)) for m in (s - np.diag(values), r, a))
    gap = 2 * (rest + size * left_over)
    apart = values[None, :] - values[:, None]
    close = np.abs(apart) <= gap
    # The turn is antisymmetric to the last digit, so the vectors stay at right angles.
    turn = np.where(close, 0, (s + (values[None, :] + values[:, None]) / 2 * r) / np.where(close, 1, apart))
    return x + x @ (r / 2 + turn), values, gap


def _split_clusters(a: np.ndarray, x: np.ndarray, values: np.ndarray, gap: float) -> np.ndarray:
    """Rotate each group of eigenvectors whose eigenvalues lie within ``gap`` of the next by its own eigenproblem."""
    order = np.argsort(values)
    cuts = np.flatnonzero(np.diff(values[order]) > gap) + 1
    for members in np.split(order, cuts):
        if len(members) > 1:
            basis = np.linalg.qr(x[:, members].astype(float))[0].astype(a.dtype)
            basis += basis @ (np.eye(len(members), dtype=a.dtype) - basis.T @ basis) / 2
            shifted = basis.T @ (a @ basis - values[members].mean() * basis)
            x[:, members] = basis @ np.linalg.eigh(((shifted + shifted.T) / 2).astype(float))[1]
    return x


def eigenvectors(covariance: np.ndarray, max_steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (columns) of a symmetric matrix, to double precision.

    Each vector's entry of largest size is positive.
    """
    scale = np.abs(covariance).max(initial=0) or 1.0
    a = covariance.astype(np.longdouble) / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(max_steps):
        x, values, gap = _correct(a, x)
        if gap <= np.finfo(float).eps * np.linalg.norm(a.astype(float)):
            break
        x = _split_clusters(a, x, values, gap)
    order = np.argsort(-values)
    x = x[:, order]
    x = x * np.sign(x[np.abs(x).argmax(axis=0), np.arange(len(a))])
    return (values[order] * scale).astype(float), x.astype(float)


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "vector", components: int = 32) -> DataFrame:
    """Whitened values of every vector on the first principal components.

    Returns ``key``, ``component`` (from 1, largest variance first), ``n`` (number
    of vectors), ``deviation`` (exact sum over dimensions of (n * entry - sum of
    entries) squared), ``whitened``, ``explained`` (share of the total variance) and
    ``identity_error`` (largest difference between the covariance of the whitened
    values and the identity).
    """
    rows = vectors.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").cast("array<bigint>").alias("x"))
    rows = rows.filter(F.col("x").isNotNull() & F.forall("x", lambda c: c.isNotNull()) & (F.size("x") > 0))
    found = (rows.groupBy(F.size("x").alias("d")).agg(F.count(F.lit(1)).alias("n"))
             .orderBy(F.desc("n"), F.desc("d")).first())
    schema = (f"key {vectors.schema[key].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>")
    d, n = found or (0, 0)
    rows = rows.filter(F.size("x") == d)
    xs = rows.select("x")
    sums = _total(xs, lambda x: x.sum(axis=0), d, "bigint")

    def centred(x: np.ndarray) -> np.ndarray:
        return (x * n - sums) / n

    def products(x: np.ndarray) -> np.ndarray:
        return x.T @ x

    covariance = _total(xs, lambda x: products(centred(x)), d * d, "double").reshape(d, d) / max(n, 1)
    values, axes = eigenvectors(covariance) if d else (np.zeros(0), np.zeros((0, 0)))
    kept = int((values[:components] > values.max(initial=0) * d * np.finfo(float).eps).sum())
    projection = axes[:, :kept] / np.sqrt(values[:kept])
    outcome = _total(xs, lambda x: products(centred(x) @ projection), kept * kept, "double").reshape(kept, kept)
    error = float(np.abs(outcome / max(n, 1) - np.eye(kept)).max(initial=0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, x in enumerate(_matrices([batch], 1)):
                far = x * n - sums
                if float(np.abs(far).max()) ** 2 * d >= 2.0 ** 63:
                    far = far.astype(object)
                projected = (centred(x) @ projection).ravel()
                ends = np.arange(len(x) + 1, dtype=np.int32) * kept
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i * BLOCK, BLOCK),
                     pa.array([int(v) for v in (far * far).sum(axis=1)], pa.decimal128(38, 0)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(projected))], names=["key", "deviation", "whitened"])

    explained = F.array(*[F.lit(float(v)) for v in values[:kept] / (np.trace(covariance) or 1)]) if kept else F.array().cast("array<double>")
    return (rows.mapInArrow(run, schema).select("key", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select(F.col("key").alias(key), (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(error).alias("identity_error")))
