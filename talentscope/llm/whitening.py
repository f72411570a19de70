"""Whitening of vectors by shifted Cholesky QR.

Whitened vectors have uncorrelated components of variance one.  The components come from the singular
value decomposition of the centred rows.  Rows are too many to gather, so they are made orthogonal
where they lie: each pass over them sums up their Gram matrix, whose Cholesky factor is undone from
the rows by a triangular solve in the next pass.  A small shift lets the first factor exist however
dependent the columns are, and further passes remove what it and rounding left.  The product of the
factors is R of a QR decomposition, small enough to decompose here.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentscope.llm.common import store

STEPS = 256  # grid steps for each unit


class Whitening(NamedTuple):
    """``scale`` turns centred vectors into components of variance one."""
    rows: int
    sums: np.ndarray
    variances: np.ndarray
    total: float
    scale: np.ndarray
    error: float


def grid(vector: Column) -> Column:
    """The vector's numbers as whole grid steps, or null if it is null or holds a null or non-finite one."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS)))


def _rows(batch: pa.RecordBatch, length: int) -> np.ndarray:
    """The vectors of a batch, filled up with zeros to ``length``."""
    column = batch.column("x")
    flat, sizes = column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())
    if (sizes == length).all():
        return flat.reshape(-1, length)
    out = np.zeros((len(sizes), length), np.int64)
    out[np.arange(length) < sizes[:, None]] = flat
    return out


def _gram(vectors: DataFrame, length: int, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the outer products of all ``change``d rows; a task sends one matrix at most."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                x = change(_rows(batch.slice(at, 4096), length))
                total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "part"])

    cells = (vectors.select("x").mapInArrow(sums, "at long, part double").groupBy("at").agg(F.sum("part").alias("sum"))
             .toPandas().sort_values("at"))
    side = int(len(cells) ** 0.5)
    return cells["sum"].to_numpy(float).reshape(side, side)


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper Cholesky factor of ``gram``, with more shift as long as rounding prevents one."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * np.trace(gram))


def fit(vectors: DataFrame, components: int = 4, tolerance: float = 1e-12, passes: int = 12) -> Whitening | None:
    """Find the ``components`` of greatest variance of the distinct vectors ``x`` (whole numbers).

    Components without variance are left out.  ``error`` is how far the whitened rows' covariance,
    measured in a last pass, is from the identity.  Returns null without any rows.  A Gram matrix
    must fit a task, so vectors may have some thousand numbers.
    """
    sums = {r.i: r for r in vectors.select(F.posexplode("x").alias("i", "v")).groupBy("i")
            .agg(F.sum("v").alias("sum")).collect()}
    rows, length = vectors.count(), len(sums)
    if not length:
        return None
    total = np.array([sums[i].sum for i in range(length)], np.int64)
    mean, whole, factors = total / rows, np.eye(length), []

    def orthogonal(x: np.ndarray) -> np.ndarray:
        x = (x - mean).T
        for f in factors:
            x = np.linalg.solve(f.T, x)
        return x.T

    for _ in range(passes):
        gram = _gram(vectors, length, orthogonal)
        if not factors:
            trace = float(np.trace(gram))
            if not trace:
                return Whitening(rows, total, np.zeros(0), 0.0, np.zeros((length, 0)), 0.0)
            shift = min(1e-3, 11 * np.finfo(float).eps * (rows * length + length * (length + 1))) * np.linalg.norm(gram, 2)
        # Columns are orthonormal, or zero where the rows have no variance, once the matrix is its own square.
        elif np.abs(gram @ gram - gram).max() <= tolerance:
            break
        factors = [*factors, _factor(gram, 0.0 if factors else shift)]
        whole = factors[-1] @ whole
    else:
        raise RuntimeError(f"columns are still not orthogonal after {passes} passes")
    _, values, axes = np.linalg.svd(whole)
    real = values[:components] > 1e-10 * values[0]
    variances = values[:components][real] ** 2 / rows
    scale = axes[:components][real].T / np.sqrt(variances)
    covariance = _gram(vectors, length, lambda x: (x - mean) @ scale) / rows
    return Whitening(rows, total, variances, trace / rows, scale, float(np.abs(covariance - np.eye(len(variances))).max()))


def whiten(table: DataFrame, vector_column: str, keep: list[str], components: int = 4) -> DataFrame:
    """Whiten a column of vectors: one row for each vector and component.

    Numbers are rounded down to a grid of ``1 / STEPS`` and components learned from the distinct
    vectors on it, so that copies carry no weight.  Returns the columns ``keep`` with ``component``
    (from 1, by falling variance), ``n`` (distinct vectors), ``deviation`` (exact sum of the squares
    of ``n`` times a number less its column's sum; null if it exceeds a long), ``whitened``,
    ``explained`` (share of the variance) and ``identity_error``.  Vectors that are null or hold a
    null or non-finite number are left out; shorter ones count as filled up with zeros.  A table
    whose vectors are all equal has no components and so no rows.
    """
    rows = table.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), grid(F.col(f"`{vector_column}`")).alias("x"))
    rows = rows.where("x is not null")
    found = fit(store(rows.select("x").distinct(), "grid-vectors"), components)
    result = "array<struct<component:int,n:long,deviation:long,whitened:double,explained:double,identity_error:double>>"
    if found is None:
        found = Whitening(0, np.zeros(0, np.int64), np.zeros(0), 0.0, np.zeros((0, 0)), 0.0)
    length, sums, mean = len(found.sums), found.sums, found.sums / max(1, found.rows)
    shares = (found.variances / (found.total or 1)).tolist()

    @F.pandas_udf(result)
    def apply(vectors: pd.Series) -> pd.Series:
        x = np.zeros((len(vectors), length), np.int64)
        for row, v in zip(x, vectors, strict=True):
            row[:len(v)] = v
        apart = found.rows * x.astype(float) - sums
        fits = (apart**2).sum(1) < 2.0**63
        exact = np.where(fits[:, None], found.rows * x - sums, 0)
        deviations = [int(d) if f else None for d, f in zip((exact**2).sum(1), fits, strict=True)]
        return pd.Series([[{"component": i + 1, "n": found.rows, "deviation": d, "whitened": w, "explained": e,
                            "identity_error": found.error} for i, (w, e) in enumerate(zip(ws, shares, strict=True))]
                          for d, ws in zip(deviations, ((x - mean) @ found.scale).tolist(), strict=True)], dtype=object)

    return rows.select("row", F.inline(apply("x"))).select(*[F.col("row").getField(c).alias(c) for c in keep],
                                                          "component", "n", "deviation", "whitened", "explained", "identity_error")
