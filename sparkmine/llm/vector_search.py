"""Exact top-k search by inner product over integer vectors.

Vectors are stored in blocks of neighbouring ids. A block keeps its vectors as a
matrix and, for every dimension (a term of the query), the largest and smallest
value. A query's products with these, summed, bound every score in the block. Each
query takes blocks by falling bound and stops when the bound falls below its k-th
score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.ranking import top_n_per_group
from sparkmine.llm.storage import map_batches, written

# Vectors in a block, vectors held by a task at once (a row of blocks), and
# queries searched together.
BLOCK = 256
ROW_VECTORS = 8192
QUERIES = 256
SCALE = 256
# Integers up to this are exact in the floating-point products.
EXACT = 1 << 53
# Stands for the score of no vector.
NOTHING = np.iinfo(np.int64).min + 1


def integer_vectors(table: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector): each component x as floor(scale * x). Null vectors and
    those with null, infinite or undefined components are left out."""
    x = F.transform("embedding", lambda value: value.cast("double"))
    sound = F.col("embedding").isNotNull() & F.forall(x, lambda value: value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf")))
    return table.where(F.coalesce(sound, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda value: F.floor(value * scale)).alias("vector"),
    )


def packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Matrices of up to ``rows`` vectors of neighbouring ids and equal length:
    size (of a vector), ids and values (int64, row by row)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {}

        def block(size: int) -> pa.RecordBatch:
            ids, values = held.pop(size)
            return pa.RecordBatch.from_pydict({
                "size": [size], "ids": [np.array(ids, dtype=np.int64).tobytes()], "values": [np.array(values, dtype=np.int64).tobytes()],
            })

        for batch in batches:
            for vec_id, vector in zip(batch["vec_id"].to_pylist(), batch["vector"].to_pylist(), strict=True):
                ids, values = held.setdefault(len(vector), ([], []))
                ids.append(vec_id)
                values.append(vector)
                if len(ids) == rows:
                    yield block(len(vector))
        for size in list(held):
            yield block(size)

    ordered = vectors.where("vec_id is not null").repartitionByRange("vec_id").sortWithinPartitions("vec_id")
    return map_batches(ordered, pack, "size long, ids binary, values binary")


def _matrix(ids: bytes, values: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, dtype=np.int64)
    return ids, np.frombuffer(values, dtype=np.int64).reshape(len(ids), size)


def _scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products; by floating-point only where that cannot round."""
    most = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if most < EXACT:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


def search_blocks(
    queries: tuple[np.ndarray, np.ndarray], blocks: list[tuple[np.ndarray, np.ndarray]], k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """The ids and scores (queries, k) of each query's best vectors, ties to the
    smaller id. Places without a vector hold the score ``NOTHING``. A query does
    not meet its own id."""
    query_ids, vectors = queries
    high, low = (np.stack([f(matrix, axis=0) for _, matrix in blocks]) for f in (np.max, np.min))
    bounds = _scores(np.maximum(vectors, 0), high) + _scores(np.minimum(vectors, 0), low)
    order = np.argsort(-bounds, axis=1, kind="stable")
    best = np.full((len(query_ids), k), NOTHING)
    best_ids = np.full((len(query_ids), k), -1)
    going = np.arange(len(query_ids))
    for turn in range(len(blocks)):
        # A bound equal to the k-th score may hide a tie with a smaller id.
        going = going[bounds[going, order[going, turn]] >= best[going, -1]]
        for at in np.unique(order[going, turn]):
            rows = going[order[going, turn] == at]
            ids, matrix = blocks[at]
            scores = _scores(vectors[rows], matrix)
            scores[query_ids[rows][:, None] == ids] = NOTHING
            every = np.concatenate([best[rows], scores], axis=1)
            names = np.concatenate([best_ids[rows], np.broadcast_to(ids, scores.shape)], axis=1)
            first = np.lexsort((names, -every), axis=1)[:, :k]
            best[rows] = np.take_along_axis(every, first, axis=1)
            best_ids[rows] = np.take_along_axis(names, first, axis=1)
    return best_ids, best


def top_vectors(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """For each of ``queries`` the ``k`` highest inner products in ``vectors``
    (both vec_id and vector).

    Returns query_id, rank (from 1), vec_id and score; fewer rows if fewer
    vectors are left. Ties go to the smaller vec_id. Vectors only meet queries of
    their own length, and rows without an id take no part. Scores must fit a long.
    """
    stored, asked = written(packed(vectors, ROW_VECTORS), "vectors"), written(packed(queries, QUERIES), "queries")
    # Each row of vectors is in one lane and each block of queries in all of them,
    # so that every two meet once. There are no more lanes than tasks, so the copies of
    # the queries grow with the queries only.
    lanes = max(1, min(stored.count(), int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    stored = stored.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int"))
    asked = asked.select("size", F.col("ids").alias("query_ids"), F.col("values").alias("query_values"), F.explode(
        F.sequence(F.lit(0), F.lit(lanes - 1)),
    ).alias("lane"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                size, *parts = (batch[name][row].as_py() for name in ("size", "query_ids", "query_values", "ids", "values"))
                query, (ids, matrix) = _matrix(*parts[:2], size), _matrix(*parts[2:], size)
                blocks = [(ids[at:at + BLOCK], matrix[at:at + BLOCK]) for at in range(0, len(ids), BLOCK)]
                found, scores = search_blocks(query, blocks, k)
                real = scores != NOTHING
                yield pa.RecordBatch.from_pydict({
                    "query_id": np.repeat(query[0], real.sum(axis=1)), "vec_id": found[real], "score": scores[real],
                })

    # Files of small integers look small to Spark, which would send all copies through the driver.
    met = map_batches(asked.join(stored.hint("merge"), ["lane", "size"]), search, "query_id long, vec_id long, score long")
    return top_n_per_group(met, "query_id", [F.desc("score"), F.asc("vec_id")], k)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best other vectors for every fiftieth embedding."""
    vectors = integer_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return top_vectors(vectors.where("vec_id % 50 = 0"), vectors, 5).select("query_id", "rank", "vec_id", "score")
