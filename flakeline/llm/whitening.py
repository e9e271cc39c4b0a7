"""Whitening of embeddings: uncorrelated components of equal variance.

The vectors' scatter matrix is summed up by the executors around the exact mean. Its pivoted Cholesky
factor is then turned by one-sided Jacobi rotations until its columns are orthogonal: their squared
lengths are the eigenvalues, the columns scaled to length one the components. Only matrices of the
vectors' width reach the driver, whatever the number of rows.

Vectors that are null, or hold a null or non-finite entry, are left out, and so are those of another
length than most (the longer one in a tie). Repeated vectors count as often as they occur. Components
without variance do not exist: constant vectors, a single one or an empty table give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flakeline.session import materialize

COMPONENTS = 32


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf")))
    return F.coalesce(~bad, F.lit(False))


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Columns whose outer products add up to ``matrix``, the largest remaining pivot first.

    The factor is triangular once its rows are put in pivot order. It has as many columns as the
    matrix has rank.
    """
    rest = matrix.copy()
    least = len(matrix) * np.finfo(float).eps * max(rest.diagonal().max(initial=0), 0)
    columns: list[np.ndarray] = []
    while len(columns) < len(matrix):
        pivot = int(np.argmax(rest.diagonal()))
        if rest[pivot, pivot] <= least:
            break
        columns.append(rest[:, pivot] / np.sqrt(rest[pivot, pivot]))
        rest -= np.outer(columns[-1], columns[-1])
        rest[pivot] = rest[:, pivot] = 0
    return np.array(columns).reshape(len(columns), len(matrix)).T


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal to working precision, longest column first.

    Every sweep meets each pair once, in rounds of pairs that share no column.
    """
    columns = factor.T.copy()
    n = len(columns)
    if n % 2:
        columns = np.vstack([columns, np.zeros((1, columns.shape[1]))])
    order = np.arange(len(columns))
    half = len(order) // 2
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(order) - 1):
            left, right = order[:half], order[half:][::-1]
            x, y = columns[left], columns[right]
            xx, yy, xy = (np.einsum("ij,ij->i", a, b) for a, b in ((x, x), (y, y), (x, y)))
            lengths = np.sqrt(xx * yy)
            turn = np.abs(xy) > np.finfo(float).eps * lengths
            worst = max(worst, (np.abs(xy[turn]) / lengths[turn]).max(initial=0))
            slope = np.where(turn, (yy - xx) / np.where(turn, 2 * xy, 1), 0)
            tangent = np.where(turn, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)[:, None]
            cosine = 1 / np.hypot(1, tangent)
            columns[left], columns[right] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if worst <= len(factor) * np.finfo(float).eps:
            break
    longest = np.argsort(-np.einsum("ij,ij->i", columns, columns), kind="stable")[:n]
    return columns[longest].T


def _matrix(vectors: pa.Array) -> np.ndarray:
    width = len(vectors[0]) if len(vectors) else 0
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def _scatter(vectors: DataFrame, width: int, prepare) -> np.ndarray:
    """Sum of the outer products of all prepared vectors (one array column) with themselves."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                rows = prepare(_matrix(batch.column(0)))
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["cell", "value"])

    cells = vectors.mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(width * width)
    for cell in cells:
        total[cell.cell] = cell.value
    return total.reshape(width, width)


@dataclass
class Whitening:
    """``rows`` vectors with the exact ``sums`` of each dimension, and what turns a vector white."""

    rows: int
    sums: list[int | float]
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray

    def transform(self, vectors: np.ndarray) -> np.ndarray:
        """The white components of each row of ``vectors``."""
        return self.centred(vectors) @ (self.components / np.sqrt(self.eigenvalues))

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Subtract the mean, whole part first, so that large common offsets cost no precision."""
        whole = [int(s // self.rows) for s in self.sums]
        rest = [(s - self.rows * w) / self.rows for s, w in zip(self.sums, whole)]
        return (vectors - np.array(whole)) - np.array(rest)

    def applied(self, vector: Column) -> Column:
        """An array of the white components of each vector; null stays null."""
        return F.arrow_udf(self._apply, "array<double>")(vector)

    def _apply(self, vectors: pa.Array) -> pa.Array:
        there = vectors.drop_null()
        white = self.transform(_matrix(there)) if len(there) else np.zeros((0, len(self.eigenvalues)))
        ends = np.concatenate([[0], np.cumsum(np.array(vectors.is_valid()))]) * white.shape[1]
        mask = pa.array(np.array(vectors.is_null()))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(white.ravel()), mask=mask)

    def identity_error(self, vectors: DataFrame) -> float:
        """How far the covariance of the white vectors is from the identity, at its worst entry."""
        width = len(self.eigenvalues)
        if not width:
            return 0.0
        return float(np.abs(_scatter(vectors, width, self.transform) / self.rows - np.eye(width)).max())


def fit(vectors: DataFrame, most: int = COMPONENTS) -> tuple[Whitening, DataFrame]:
    """Fit on one array column; also return its vectors that were used, as column ``vector``."""
    column = vectors.columns[0]
    good = vectors.select(F.col(column).alias("vector")).where(usable(F.col("vector")))
    sums = materialize(good.select(F.size("vector").alias("width"), F.posexplode("vector"))
                       .groupBy("width", "pos").agg(F.sum("col").alias("sum"), F.count("*").alias("rows")), "vector-sums")
    usual = sums.where("pos = 0").orderBy(F.desc("rows"), F.desc("width")).first()
    width, rows = (usual.width, usual.rows) if usual else (0, 0)
    totals = [r["sum"] for r in sums.where(F.col("width") == width).orderBy("pos").collect()]
    used = good.where(F.size("vector") == width)
    model = Whitening(rows, totals, np.zeros((width, 0)), np.zeros(0), np.zeros(0))
    if not rows:
        return model, used
    covariance = _scatter(used, width, model.centred) / rows
    columns = orthogonal_columns(pivoted_cholesky(covariance))[:, :most]
    model.eigenvalues = np.einsum("ij,ij->j", columns, columns)
    model.components = columns / np.sqrt(model.eigenvalues)
    model.explained = model.eigenvalues / covariance.trace()
    return model, used


def whiten(table: DataFrame, vector_column: str, model: Whitening) -> DataFrame:
    """One row per usable vector and component: the input's columns in the struct ``row``, the component's
    number from 1, the white value and the share of the variance that the component explains."""
    vector = F.col(vector_column)
    used = table.where(usable(vector) & (F.size(vector) == len(model.sums)))
    explained = F.element_at(F.lit([float(e) for e in model.explained] or [0.0]), F.col("pos") + 1)
    return (used.select(F.struct("*").alias("row"), F.posexplode(model.applied(vector)))
            .select("row", (F.col("pos") + 1).alias("component"), F.col("col").alias("whitened"), explained.alias("explained")))
