"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors are first rounded down to whole 64ths, which makes repeats equal and
sums exact. Equal vectors are grouped: each distinct vector is fitted once,
with its number of rows or one as its weight, and whitened once, and the rows
take its result by a join. A vector that a third of all rows share so costs as
much as any other.

The mean comes from whole-number sums. Vectors are centred on it before they
are multiplied, each task adds up the products of its own vectors, and only one
number per pair of dimensions reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemart.sinks.scratch import Scratch

SCALE = 64
#: Added to every rounded component, so that usual ones are positive.
SHIFT = 1_000_000
#: Variance below this share of the greatest counts as none.
LEAST_VARIANCE = 1e-12


class Whitening(NamedTuple):
    """A fitted transformation; ``directions`` has one column per component."""

    weight: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """Distance of each entry from the mean, times the total weight, exact."""
        return vectors * self.weight - self.sums

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.deviations(vectors) / self.weight @ self.directions


def rounded_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``x``, the vector in whole 64ths; unusable vectors are left out."""
    entries = F.col(vector_col).cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False)))
    x = F.transform(entries, lambda c: F.floor(c * SCALE) + F.lit(SHIFT))
    return table.where(usable & (F.size(entries) > 0)).select(F.col(id_col).alias("id"), x.alias("x"))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(vectors: DataFrame, per_batch, shape: tuple[int, ...], kind: str) -> np.ndarray:
    """Add up an array of numbers that ``per_batch`` makes of vectors and weights."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + per_batch(matrix(batch.column(0)), batch.column(1).to_numpy())
        values = np.ravel(total) if np.ndim(total) else np.zeros(0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(values))), pa.array(values).cast(kind)], names=["place", "value"])

    parts = vectors.select("x", "weight").mapInArrow(
        add, f"place long, value {'long' if kind == 'int64' else 'double'}")
    found = np.zeros(int(np.prod(shape)), kind)
    for row in parts.groupBy("place").agg(F.sum("value").alias("value")).collect():
        found[row.place] = row.value
    return found.reshape(shape)


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit on distinct vectors ``x`` with their ``weight``; None without any.

    Components come by falling variance. Those without variance are left out,
    as nothing could scale them to one. A direction's largest entry is positive.
    """
    weight, least, most = vectors.agg(
        F.sum("weight"), F.min(F.size("x")), F.max(F.size("x"))).first()
    if not weight:
        return None
    if least != most:
        raise ValueError(f"vectors have from {least} to {most} entries")
    sums = summed(vectors, lambda x, w: w @ x, (most,), "int64")

    def products(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        centred = (x * weight - sums) / weight
        return (centred * w[:, None]).T @ centred

    covariance = summed(vectors, products, (most, most), "float64") / weight
    variances, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    variances, directions = variances[::-1], directions[:, ::-1]
    kept = np.flatnonzero(variances > variances[0] * LEAST_VARIANCE)[:components]
    directions = directions[:, kept]
    largest = np.take_along_axis(directions, np.abs(directions).argmax(axis=0)[None], axis=0)
    return Whitening(weight, sums, directions * np.sign(largest) / np.sqrt(variances[kept]),
                     variances[kept] / np.trace(covariance))


def whiten(
    table: DataFrame,
    scratch: Scratch,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    components: int = 16,
    weigh_rows: bool = False,
) -> DataFrame:
    """Whitened components of every vector, one row for each vector and component.

    Returns ``id_col``, ``component`` (from 1, by falling variance), ``n`` (total
    weight of the fit), ``deviation`` (squared distance from the mean, times
    ``n`` squared, in rounded units), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (how far the
    whitened vectors' covariance is from the identity at most). With
    ``weigh_rows`` a vector weighs as many as its rows, else one.

    Rows whose vector is null, empty, or holds a null or non-finite entry are
    left out. Repeated rows and null ids stay, other columns are ignored. An
    empty table, or one with a single distinct vector, gives an empty result.
    Vectors of several lengths, and deviations beyond a long, raise an error.
    """
    rows = rounded_vectors(table, id_col, vector_col)
    weight = F.count("*") if weigh_rows else F.lit(1).cast("long")
    distinct = scratch.save(rows.groupBy("x").agg(weight.alias("weight")))
    model = fit(distinct, components)
    width = len(model.explained) if model else 0

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not width or not batch.num_rows:
                continue
            x = matrix(batch.column(0))
            apart = model.deviations(x)
            if (np.square(apart.astype(float)).sum(axis=1) >= 2.0 ** 63).any():
                raise OverflowError("a vector's deviation does not fit a long")
            ends = pa.array(np.arange(len(x) + 1) * width, pa.int32())
            whitened = pa.ListArray.from_arrays(ends, pa.array(model.apply(x).ravel()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.square(apart).sum(axis=1)), whitened],
                names=["x", "weight", "deviation", "values"])

    done = scratch.save(distinct.mapInArrow(
        transform, "x array<long>, weight long, deviation long, values array<double>"))
    error = 0.0
    if width:
        of_values = done.select(F.col("values").alias("x"), "weight")
        spread = summed(of_values, lambda v, w: (v * w[:, None]).T @ v, (width, width), "float64")
        error = float(np.abs(spread / model.weight - np.eye(width)).max())
    shares = F.array(*[F.lit(float(share)) for share in (model.explained if model else [])])
    each = rows.join(done, "x").select(
        F.col("id").alias(id_col), "deviation", F.posexplode("values").alias("at", "whitened"))
    return each.select(
        id_col, (F.col("at") + 1).alias("component"),
        F.lit(model.weight if model else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares.cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
