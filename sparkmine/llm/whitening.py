"""Whiten embeddings: principal components with unit variance and no correlation.

The vectors are the rows of a tall matrix that only exists in pieces. Each pass
adds up the products of its columns (a small square matrix), whose Cholesky factor
R then makes the rows more nearly orthonormal: row * inverse(R). A small shift on
the diagonal keeps the factor real where columns depend on each other. After three
passes the composed factors hold the matrix's singular values and directions to
full precision, though the products alone would lose half of the digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.storage import map_batches, written

COMPONENTS = 32
PASSES = 3
SCALE, OFFSET = 64, 1_000_000

_ROUNDING = np.finfo(np.float64).eps
# Rows of a task worked on at once.
_ROWS = 4096


def shifted_vectors(table: DataFrame, scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """(vec_id, vector): each component c as floor(scale * c) + offset. Null vectors
    and those with null, infinite or undefined components are left out."""
    c = F.transform("embedding", lambda value: value.cast("double"))
    sound = F.forall(c, lambda value: value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf")))
    return table.where(F.coalesce(sound, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(c, lambda value: F.floor(value * scale) + F.lit(offset)).alias("vector"),
    )


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), _ROWS):
            some = batch.slice(at, _ROWS)
            yield some["vec_id"], some["vector"].flatten().to_numpy().reshape(len(some), size)


class Centring:
    """Subtracts the mean of ``n`` vectors without rounding it first."""

    def __init__(self, n: int, sums: list[int]):
        self.n, self._sums = n, np.array(sums, dtype=object)
        # Around a whole number near the mean, everything stays small.
        self._near = np.array([total // n for total in sums], dtype=np.int64)
        self._rest = self._sums - self._near.astype(object) * n

    def rows(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self._near) - self._rest.astype(np.float64) / self.n

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """For each vector x the sum of (n * x - sums) ** 2, exactly."""
        apart = vectors - self._near
        most = self.n * (int(np.abs(apart).max(initial=0)) + 1)
        if most * most * max(1, vectors.shape[1]) < 1 << 63:
            return ((self.n * apart - self._rest.astype(np.int64)) ** 2).sum(axis=1).tolist()
        return ((self.n * apart.astype(object) - self._rest) ** 2).sum(axis=1).tolist()


def column_products(vectors: DataFrame, size: int, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The products of every two columns over all vectors, after ``change``.

    Tasks add up their own rows; Spark adds up the tasks, one sum for each place of
    the square matrix, so no more than the matrix itself comes back.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, matrix in _matrices(batches, size):
            rows = change(matrix)
            total = rows.T @ rows if total is None else total + rows.T @ rows
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "product": total.ravel()})

    found = map_batches(vectors, products, "place long, product double").groupBy("place").agg(F.sum("product").alias("product")).toArrow()
    total = np.zeros(len(found))
    total[found["place"].to_numpy()] = found["product"].to_numpy()
    side = int(len(total) ** 0.5)
    return total.reshape(side, side)


def triangular_factor(vectors: DataFrame, size: int, centring: Centring) -> np.ndarray:
    """R of the centred vectors' QR decomposition."""
    factor = np.eye(size)
    for _ in range(PASSES):
        inverse = np.linalg.inv(factor)
        products = column_products(vectors, size, lambda matrix, inverse=inverse: centring.rows(matrix) @ inverse)
        # Large enough to outweigh the rounding of a sum over all rows.
        shift = 11 * (size * (size + 1) + size * min(centring.n, 1 << 20)) * _ROUNDING * np.linalg.norm(products, 2)
        if not shift:
            return np.zeros((size, size))
        factor = np.linalg.cholesky(products + shift * np.eye(size)).T @ factor
    return factor


def _whiten(vectors: DataFrame, size: int, components: int) -> DataFrame:
    sums = vectors.select(F.posexplode("vector")).groupBy("pos").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("col").cast("decimal(38,0)")).alias("total"),
    ).orderBy("pos").collect()
    centring = Centring(sums[0]["n"], [int(row["total"]) for row in sums])
    _, singular, directions = np.linalg.svd(triangular_factor(vectors, size, centring))
    # Directions in which the vectors do not differ have no variance to divide by.
    real = int((singular > singular[0] * size * _ROUNDING * 16).sum()) if singular[0] > 0 else 0
    kept = min(components, real)
    explained = singular[:kept] ** 2 / (singular ** 2).sum() if kept else singular[:0]
    projection = directions[:kept].T / singular[:kept] * np.sqrt(centring.n)
    covariance = column_products(vectors, size, lambda matrix: centring.rows(matrix) @ projection) / centring.n if kept else np.zeros((0, 0))
    error = float(np.abs(covariance - np.eye(kept)).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in _matrices(batches, size):
            rows, whole = centring.rows(matrix) @ projection, len(matrix) * kept
            yield pa.RecordBatch.from_pydict({
                "vec_id": ids.take(pa.array(np.repeat(np.arange(len(matrix)), kept))),
                "component": pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(matrix))),
                "n": np.full(whole, centring.n),
                "deviation": pa.array([one for one in map(str, centring.deviations(matrix)) for _ in range(kept)], pa.string()),
                "whitened": rows.ravel(),
                "explained": np.tile(explained, len(matrix)),
                "identity_error": np.full(whole, error),
            })

    found = map_batches(
        vectors, project,
        "vec_id long, component int, n long, deviation string, whitened double, explained double, identity_error double",
    )
    return found.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project ``vectors`` (vec_id, vector: array of longs) on their principal
    components, each scaled to variance 1.

    One row for each vector and component (from 1, most variance first): n (vectors
    fitted on), deviation (sum over dimensions of (n * x - sum of x) ** 2, exact),
    whitened, explained (the component's share of all variance) and identity_error
    (the largest distance of the whitened covariance from the identity).

    All vectors are fitted on, repeated ones and those without an id included.
    Vectors of different lengths are whitened apart from each other. Components
    without variance are left out, so equal vectors give no row.
    """
    stored = written(vectors.select("vec_id", "vector", F.size("vector").alias("size")).where("size > 0"), "shifted")
    sizes = sorted(row["size"] for row in stored.select("size").distinct().collect())
    found = [_whiten(stored.where(F.col("size") == size).select("vec_id", "vector"), size, components) for size in sizes]
    if not found:
        return _empty(stored)
    whole = found[0]
    for some in found[1:]:
        whole = whole.unionByName(some)
    return whole


def _empty(stored: DataFrame) -> DataFrame:
    return stored.sparkSession.createDataFrame(
        [], "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double",
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 32 whitened components of every sound embedding."""
    found = whiten(shifted_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet")))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
