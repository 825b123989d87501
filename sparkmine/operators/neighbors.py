"""Exact and hash-based (LSH) nearest-neighbour search over
``(id, vector array<int|double>)`` rows.

Exact search compares every probe with every vector. The probe vectors are a
caller-chosen set, fetched in chunks of bounded size; each task streams its
vectors in Arrow batches, computes the distances to the chunk with NumPy, a slice
of vectors at a time, and keeps its own best ``k`` per probe, so the shuffle carries at most ``k`` rows
per probe and task before the final per-probe ranking.

Hash search builds an index ``(table_id, id, bucket)``. A table's hash
parameters are drawn from a generator seeded by ``(seed, table_id)``, inside
the tasks, so nothing is broadcast and a table can be added later without
rehashing the others. Two families are offered:

- L1 (coordinate thresholds, after Gionis, Indyk and Motwani): key bit ``b``
  tests ``v[c_b] > t_b`` for a random coordinate ``c_b`` and a threshold
  ``t_b`` uniform in the value range.
- L2 (p-stable projections, after Datar et al.): key part ``j`` is
  ``floor((a_j . v + b_j) / width)`` with Gaussian ``a_j`` and ``b_j`` uniform
  in ``[0, width)``; the parts are folded into one 64-bit bucket id.

Candidates of a probe are the vectors sharing its bucket in at least one
table; they are ranked by true distance, computed in Spark.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.functions.ranking import top_n_per_group
from sparkmine.session import stored_once

DEFAULT_K = 10
# Probe vectors fetched per pass of exact search; bounds what each task holds.
PROBE_CHUNK = 2048
# Hash keys of probes that are sent to all tasks; more of them are joined.
KEYS_SENT = 200_000
# Vectors compared with a chunk at once, whatever the size of the batches.
SLICE_ROWS = 1024


def _matrix(column: pa.Array, dim: int, dtype=np.float64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(-1, dim)


def _is_integer(column: pa.Array) -> bool:
    return pa.types.is_integer(column.type.value_type)


def _l1_rows(X: np.ndarray, P: np.ndarray, block: int = 8) -> np.ndarray:
    """L1 distances between every row of ``P`` and every row of ``X``."""
    D = np.empty((P.shape[0], X.shape[0]))
    for start in range(0, P.shape[0], block):
        diff = np.abs(X[None, :, :] - P[start:start + block, None, :])
        D[start:start + block] = diff.sum(axis=2, dtype=np.int64 if X.dtype.kind == "i" else np.float64)
    return D


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's parallelism when it has fewer
    partitions than that, so a small but compute-heavy input still uses every
    core; a large input keeps its file splits and is not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def _probe_vectors(vectors: DataFrame, probes: Sequence[int], id_col: str, vec_col: str):
    rows = vectors.where(F.col(id_col).isin(list(probes))).select(id_col, vec_col).collect()
    return [r[id_col] for r in rows], [list(r[vec_col]) for r in rows]


def _partial_knn(probe_ids, probe_vecs, k: int, p: int, dim: int):
    P = np.asarray(probe_vecs, dtype=np.float64)
    pid = np.asarray(probe_ids, dtype=np.int64)
    p_sq = (P * P).sum(axis=1)
    P_int = P.astype(np.int32) if np.all(P == np.round(P)) and np.abs(P).max(initial=0) < 2**30 else P

    def distances(vectors: pa.Array) -> np.ndarray:
        if p == 2:
            X = _matrix(vectors, dim)
            # Integer-valued inputs keep these sums exact in float64.
            return p_sq[:, None] + (X * X).sum(axis=1)[None, :] - 2.0 * (P @ X.T)
        if _is_integer(vectors):
            return _l1_rows(_matrix(vectors, dim, np.int32), P_int)
        return _l1_rows(_matrix(vectors, dim), P)

    def fn(batches):
        best, best_ids = np.full((len(pid), k), np.inf), np.zeros((len(pid), k), dtype=np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                ids = part.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
                D = distances(part.column(1))
                D[pid[:, None] == ids[None, :]] = np.inf
                # An equal distance may belong to a lower id.
                rows = np.flatnonzero(D.min(axis=1) <= best[:, -1])
                every = np.concatenate([best[rows], D[rows]], axis=1)
                names = np.concatenate([best_ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
                order = np.lexsort((names, every), axis=1)[:, :k]
                best[rows], best_ids[rows] = np.take_along_axis(every, order, axis=1), np.take_along_axis(names, order, axis=1)
        real = np.isfinite(best)
        yield pa.RecordBatch.from_pydict({"probe_id": np.repeat(pid, real.sum(axis=1)), "id": best_ids[real], "d": best[real]})

    return fn


def exact_knn(
    vectors: DataFrame, probes: Iterable[int], k: int = DEFAULT_K, p: int = 1,
    id_col: str = "id", vec_col: str = "vector", chunk: int = PROBE_CHUNK,
) -> DataFrame:
    """``(probe_id, rank, id, distance)``: the ``k`` nearest other vectors of
    each existing probe by L1 (``p=1``) or Euclidean (``p=2``) distance, ties
    to the lower id. Euclidean ranks compare squared sums."""
    probe_list = sorted({int(x) for x in probes})
    first = vectors.select(F.size(vec_col).alias("n")).limit(1).collect()
    if not first:
        return vectors.sparkSession.createDataFrame([], "probe_id bigint, rank int, id bigint, distance double")
    dim = first[0]["n"]
    parts = []
    for start in range(0, len(probe_list), chunk):
        ids, vecs = _probe_vectors(vectors, probe_list[start:start + chunk], id_col, vec_col)
        if not ids:
            continue
        fn = _partial_knn(ids, vecs, k, p, dim)
        parts.append(spread(vectors.select(id_col, vec_col)).mapInArrow(fn, "probe_id bigint, id bigint, d double"))
    if not parts:
        return vectors.sparkSession.createDataFrame([], "probe_id bigint, rank int, id bigint, distance double")
    found = parts[0]
    for more in parts[1:]:
        found = found.unionByName(more)
    ranked = top_n_per_group(found, "probe_id", [F.col("d").asc(), F.col("id").asc()], k)
    distance = F.sqrt(F.greatest(F.col("d"), F.lit(0.0))) if p == 2 else F.col("d")
    return ranked.select("probe_id", F.col("rank").cast("int"), "id", distance.alias("distance"))


def coordinate_thresholds(
    seed: int, table_id: int, bits: int, dim: int, low: float, high: float,
) -> tuple[np.ndarray, np.ndarray]:
    """The coordinates and thresholds that one hash table tests, a key bit each."""
    rng = np.random.default_rng([seed, table_id, 1])
    return rng.integers(0, dim, size=bits), rng.uniform(low, high, size=bits)


def threshold_keys(X: np.ndarray, coords: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """The key of every row of ``X``: bit b is set where coordinate b exceeds its threshold."""
    weights = np.int64(1) << np.arange(len(coords), dtype=np.int64)
    return ((X[:, coords] > thresholds).astype(np.int64) * weights).sum(axis=1)


def _l2_params(seed: int, table_id: int, projections: int, dim: int, width: float):
    rng = np.random.default_rng([seed, table_id, 2])
    a = rng.standard_normal((dim, projections))
    b = rng.uniform(0.0, width, size=projections)
    mult = rng.integers(1, 1 << 62, size=projections, dtype=np.int64) | 1
    return a, b, mult


def _index(vectors: DataFrame, table_ids: Sequence[int], keyer, id_col: str, vec_col: str, dim: int) -> DataFrame:
    schema = pa.schema([("table_id", pa.int32()), ("id", pa.int64()), ("bucket", pa.int64())])

    def fn(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            X = _matrix(batch.column(1), dim)
            for t in table_ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(ids.shape[0], t, dtype=np.int32)), pa.array(ids), pa.array(keyer(t, X))],
                    schema=schema,
                )

    return vectors.select(id_col, vec_col).mapInArrow(fn, "table_id int, id bigint, bucket bigint")


def _dim(vectors: DataFrame, vec_col: str) -> int:
    first = vectors.select(F.size(vec_col).alias("n")).limit(1).collect()
    return first[0]["n"] if first else 0


def lsh_index_l1(
    vectors: DataFrame, tables: int = 20, bits: int = 24, value_range: tuple[float, float] = (0, 255),
    seed: int = 42, id_col: str = "id", vec_col: str = "vector", first_table: int = 0,
) -> DataFrame:
    """``(table_id, id, bucket)`` for ``tables`` coordinate-threshold tables
    with ``bits``-bit keys (at most 62)."""
    if not 0 < bits <= 62:
        raise ValueError("bits must be between 1 and 62")
    dim = _dim(vectors, vec_col)
    low, high = value_range

    def keyer(t, X):
        return threshold_keys(X, *coordinate_thresholds(seed, t, bits, dim, low, high))

    return _index(vectors, range(first_table, first_table + tables), keyer, id_col, vec_col, dim)


def lsh_index_l2(
    vectors: DataFrame, width: float, tables: int = 50, projections: int = 30, seed: int = 42,
    id_col: str = "id", vec_col: str = "vector", first_table: int = 0,
) -> DataFrame:
    """``(table_id, id, bucket)`` for ``tables`` projection tables of
    ``projections`` parts ``floor((a . v + b) / width)`` each."""
    if width <= 0:
        raise ValueError("width must be positive")
    dim = _dim(vectors, vec_col)

    def keyer(t, X):
        a, b, mult = _l2_params(seed, t, projections, dim, width)
        parts = np.floor((X @ a + b) / width).astype(np.int64)
        with np.errstate(over="ignore"):
            return (parts * mult).sum(axis=1)

    return _index(vectors, range(first_table, first_table + tables), keyer, id_col, vec_col, dim)


def bucket_stats(index: DataFrame) -> DataFrame:
    """``(table_id, buckets, elements)`` per hash table."""
    return index.groupBy("table_id").agg(
        F.count_distinct("bucket").alias("buckets"), F.count(F.lit(1)).alias("elements"),
    )


def _probe_keys(index: DataFrame, probes: Iterable[int] | DataFrame) -> DataFrame:
    if isinstance(probes, DataFrame) and "bucket" in probes.columns:
        chosen = probes
    elif isinstance(probes, DataFrame):
        chosen = index.join(probes.select(F.col(probes.columns[0]).alias("id")), "id", "left_semi")
    else:
        chosen = index.where(F.col("id").isin([int(x) for x in probes]))
    return chosen.select("table_id", "bucket", F.col("id").alias("probe_id"))


def candidates(index: DataFrame, probes: Iterable[int] | DataFrame, include_self: bool = False) -> DataFrame:
    """``(probe_id, id)``: distinct vectors sharing a bucket with the probe in
    at least one table.

    ``probes`` are ids, a table of ids, or an index of the probes alone, built
    with the same parameters; with an index that is not stored, the last saves
    hashing all vectors a second time. Up to :data:`KEYS_SENT` keys of probes are sent to
    all tasks, so that the index is not shuffled."""
    keys = stored_once(_probe_keys(index, probes))
    if keys.count() <= KEYS_SENT:
        keys = F.broadcast(keys)
    pairs = index.join(keys, ["table_id", "bucket"]).select("probe_id", "id")
    if not include_self:
        pairs = pairs.where(F.col("probe_id") != F.col("id"))
    # A vector's probes are shuffled as one set, not as a pair for each table.
    return pairs.groupBy("id").agg(F.collect_set("probe_id").alias("_probes")).select(F.explode("_probes").alias("probe_id"), "id")


def candidate_stats(index: DataFrame, probes: Iterable[int] | DataFrame, min_candidates: int = 2) -> DataFrame:
    """``(probes, mean, max, failures)``: distinct candidates per probe over all
    tables (the probe itself included), and how many probes get fewer than
    ``min_candidates``."""
    per_probe = candidates(index, probes, include_self=True).groupBy("probe_id").agg(F.count(F.lit(1)).alias("n"))
    return per_probe.agg(
        F.count(F.lit(1)).alias("probes"),
        F.avg("n").alias("mean"),
        F.max("n").alias("max"),
        F.count_if(F.col("n") < min_candidates).alias("failures"),
    )


def pair_distances(pairs: DataFrame, a_col: str, b_col: str, p: int, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``d``: the L1 distance (``p=1``) or the squared
    Euclidean distance (``p=2``) between two array columns, row by row."""
    schema = pa.schema([(c, pa.int64()) for c in keep] + [("d", pa.float64())])

    def fn(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            a, b = batch.column(len(keep)), batch.column(len(keep) + 1)
            dim = len(a[0])
            dtype = np.int64 if _is_integer(a) and _is_integer(b) else np.float64
            diff = _matrix(a, dim, dtype) - _matrix(b, dim, dtype)
            d = np.abs(diff).sum(axis=1) if p == 1 else np.einsum("ij,ij->i", diff, diff)
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(len(keep))] + [pa.array(d.astype(np.float64))], schema=schema,
            )

    types = ", ".join(f"{c} bigint" for c in keep)
    return pairs.select(*keep, a_col, b_col).mapInArrow(fn, f"{types}, d double")


def lsh_knn(
    index: DataFrame, vectors: DataFrame, probes: Iterable[int] | DataFrame, k: int = DEFAULT_K, p: int = 1,
    id_col: str = "id", vec_col: str = "vector",
) -> DataFrame:
    """``(probe_id, rank, id, distance)``: the probe's candidates ranked by
    true distance, at most ``k``; a probe may get fewer or none.

    Up to :data:`PROBE_CHUNK` probe vectors are sent to all tasks, so that no vector is
    shuffled once for each pair; more of them are joined."""
    pairs = candidates(index, probes)
    vec = vectors.select(F.col(id_col).alias("id"), F.col(vec_col).alias("_v"))
    if isinstance(probes, DataFrame):
        chosen = probes.select(F.col("id" if "bucket" in probes.columns else probes.columns[0]).alias("id"))
        asked = vec.join(chosen, "id", "left_semi")
    else:
        asked = vec.where(F.col("id").isin([int(x) for x in probes]))
    probe_vec = stored_once(asked.select(F.col("id").alias("probe_id"), F.col("_v").alias("_pv")))
    if probe_vec.count() <= PROBE_CHUNK:
        probe_vec = F.broadcast(probe_vec)
    measured = pair_distances(
        pairs.join(vec, "id").join(probe_vec, "probe_id"), "_pv", "_v", p, ["probe_id", "id"],
    ).withColumnRenamed("d", "_d")
    shown = F.sqrt("_d") if p == 2 else F.col("_d")
    ranked = top_n_per_group(measured, "probe_id", [F.col("_d").asc(), F.col("id").asc()], k)
    return ranked.select("probe_id", F.col("rank").cast("int"), "id", shown.alias("distance"))


def recall_report(approx: DataFrame, exact: DataFrame, examined: DataFrame | None = None) -> DataFrame:
    """``(probe_id, found, exact, recall[, candidates])`` per probe: how many
    of the exact neighbours the approximate search returned."""
    truth = exact.groupBy("probe_id").agg(F.count(F.lit(1)).alias("exact"))
    hits = approx.select("probe_id", "id").join(exact.select("probe_id", "id"), ["probe_id", "id"])
    found = hits.groupBy("probe_id").agg(F.count(F.lit(1)).alias("found"))
    report = truth.join(found, "probe_id", "left").select(
        "probe_id", F.coalesce("found", F.lit(0)).alias("found"), "exact",
        (F.coalesce("found", F.lit(0)) / F.col("exact")).alias("recall"),
    )
    if examined is not None:
        report = report.join(examined, "probe_id", "left")
    return report
