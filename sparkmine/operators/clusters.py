"""k-means clustering of ``(id, vector array<double>)`` points.

Lloyd's algorithm: every round assigns each point to its nearest centre
(Euclidean, ties to the lowest cluster) and moves each centre to the mean of
its points; a centre without points stays where it is. Several independent
runs (for example one per seed set) share each pass over the points.

Each round is one Spark job. Every task takes its points in Arrow batches,
computes the distances to all centres with NumPy, and emits one partial row
per (run, cluster): count, costs and coordinate sums. Spark sums the partial
rows per (run, cluster) and only those ``runs x k`` rows reach the driver, so
the driver traffic is bounded by the model size and the plan never grows
with the number of rounds.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.functions.hashing import uniform
from sparkmine.functions.ranking import top_n_per_group

Centers = list[list[float]]

# Scores are ranked after rounding to this many decimals.
SCORE_DIGITS = 9


@dataclass
class KMeansResult:
    """Fitted centres per run, points per centre, and the cost trace.

    ``history[run][i]`` is ``(squared_cost, distance_cost)`` of the centres
    after ``i`` rounds (``i = 0``: the starting centres).
    """

    centers: dict[str, Centers]
    points: dict[str, list[int]]
    history: dict[str, list[tuple[float, float]]] = field(default_factory=dict)


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return flat.reshape(-1, dim)


def nearest_numpy(X: np.ndarray, C: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest row of ``C`` for every row of ``X`` (first on
    ties) and the squared distance to it."""
    d2 = np.empty((X.shape[0], C.shape[0]))
    for k in range(C.shape[0]):
        diff = X - C[k]
        d2[:, k] = np.einsum("ij,ij->i", diff, diff)
    best = d2.argmin(axis=1)
    return best, d2[np.arange(X.shape[0]), best]


def _partial_sums(runs: Mapping[str, Centers], dim: int):
    names = list(runs)
    mats = [np.asarray(runs[r], dtype=np.float64) for r in names]
    arrow_schema = pa.schema(
        [("run", pa.string()), ("cluster", pa.int32()), ("n", pa.int64()), ("sq", pa.float64()), ("dist", pa.float64())]
        + [(f"s{j}", pa.float64()) for j in range(dim)]
    )

    def fn(batches):
        n = [np.zeros(len(m), dtype=np.int64) for m in mats]
        sq = [np.zeros(len(m)) for m in mats]
        dist = [np.zeros(len(m)) for m in mats]
        sums = [np.zeros((len(m), dim)) for m in mats]
        for batch in batches:
            if batch.num_rows == 0:
                continue
            X = _matrix(batch.column(0), dim)
            for r, C in enumerate(mats):
                best, d2 = nearest_numpy(X, C)
                k = len(C)
                n[r] += np.bincount(best, minlength=k)
                sq[r] += np.bincount(best, weights=d2, minlength=k)
                dist[r] += np.bincount(best, weights=np.sqrt(d2), minlength=k)
                onehot = np.zeros((X.shape[0], k))
                onehot[np.arange(X.shape[0]), best] = 1.0
                sums[r] += onehot.T @ X
        cols = {"run": [], "cluster": [], "n": [], "sq": [], "dist": []}
        cols.update({f"s{j}": [] for j in range(dim)})
        for r, name in enumerate(names):
            for k in np.nonzero(n[r])[0]:
                cols["run"].append(name)
                cols["cluster"].append(int(k))
                cols["n"].append(int(n[r][k]))
                cols["sq"].append(float(sq[r][k]))
                cols["dist"].append(float(dist[r][k]))
                for j in range(dim):
                    cols[f"s{j}"].append(float(sums[r][k, j]))
        if cols["run"]:
            yield pa.RecordBatch.from_pydict(cols, schema=arrow_schema)

    schema = "run string, cluster int, n bigint, sq double, dist double, " + ", ".join(f"s{j} double" for j in range(dim))
    return fn, schema


def _step(points: DataFrame, runs: Mapping[str, Centers], dim: int):
    """One pass: per run and cluster the count, costs and coordinate sums."""
    fn, schema = _partial_sums(runs, dim)
    partial = points.select("vector").mapInArrow(fn, schema)
    rows = partial.groupBy("run", "cluster").agg(
        F.sum("n").alias("n"), F.sum("sq").alias("sq"), F.sum("dist").alias("dist"),
        *[F.sum(f"s{j}").alias(f"s{j}") for j in range(dim)],
    ).collect()
    out: dict[str, dict[int, tuple]] = {run: {} for run in runs}
    for r in rows:
        out[r["run"]][r["cluster"]] = (r["n"], r["sq"], r["dist"], [r[f"s{j}"] for j in range(dim)])
    return out


def kmeans_from_centers(points: DataFrame, runs: Mapping[str, Centers], max_iter: int = 20) -> KMeansResult:
    """Run ``max_iter`` rounds of k-means from each run's starting centres.

    A run whose centres stop changing is finished early; its remaining cost
    entries repeat the last value, which is what further rounds would give.
    """
    current = {run: [list(map(float, c)) for c in centers] for run, centers in runs.items()}
    dim = len(next(iter(current.values()))[0])
    history: dict[str, list[tuple[float, float]]] = {run: [] for run in current}
    counts: dict[str, list[int]] = {}
    active = dict(current)
    cached = points.select("vector").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for iteration in range(max_iter + 1):
            if not active:
                break
            stats = _step(cached, active, dim)
            finished = []
            for run, centers in active.items():
                per = stats[run]
                history[run].append((
                    float(sum(v[1] for v in per.values())), float(sum(v[2] for v in per.values())),
                ))
                counts[run] = [per.get(k, (0,))[0] for k in range(len(centers))]
                if iteration == max_iter:
                    continue
                moved = [
                    [s / per[k][0] for s in per[k][3]] if k in per else centers[k]
                    for k in range(len(centers))
                ]
                if moved == centers:
                    finished.append(run)
                current[run] = moved
            active = {run: current[run] for run in active if run not in finished}
    finally:
        cached.unpersist()
    for trace in history.values():
        trace.extend([trace[-1]] * (max_iter + 1 - len(trace)))
    return KMeansResult(centers=current, points=counts, history=history)


def random_centers(points: DataFrame, k: int, seed: int = 42, id_col: str = "id") -> Centers:
    """``k`` points chosen by a seeded hash of their ids (a top-k, not a sort)."""
    chosen = points.orderBy(uniform(seed, id_col), id_col).limit(k).collect()
    return [list(r["vector"]) for r in chosen]


def kmeans_random(
    points: DataFrame, k: int = 10, max_iter: int = 20, seed: int = 42, id_col: str = "id",
) -> KMeansResult:
    """k-means from ``k`` randomly chosen points."""
    return kmeans_from_centers(points, {"random": random_centers(points, k, seed, id_col)}, max_iter)


def kmeans_parallel(points: DataFrame, k: int = 10, max_iter: int = 20, seed: int = 42) -> KMeansResult:
    """k-means with scalable k-means++ (k-means||) seeding, trained by MLlib."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    features = points.select(array_to_vector("vector").alias("features"))
    model = KMeans(k=k, maxIter=max_iter, seed=seed, initMode="k-means||").fit(features)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    # Report cost and sizes with the same assignment rule as the other runs.
    final = kmeans_from_centers(points, {"parallel": centers}, max_iter=0)
    return KMeansResult(centers={"parallel": centers}, points=final.points, history=final.history)


def assign_clusters(points: DataFrame, runs: Mapping[str, Centers], id_col: str = "id") -> DataFrame:
    """``(run, id, cluster, distance)``: nearest centre of every point, by the
    same kernel as training."""
    names = list(runs)
    mats = [np.asarray(runs[r], dtype=np.float64) for r in names]
    dim = mats[0].shape[1]

    def fn(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            X = _matrix(batch.column(1), dim)
            ids = batch.column(0)
            for name, C in zip(names, mats):
                best, d2 = nearest_numpy(X, C)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * X.shape[0]), ids, pa.array(best.astype(np.int32)), pa.array(np.sqrt(d2))],
                    names=["run", id_col, "cluster", "distance"],
                )

    return points.select(id_col, "vector").mapInArrow(fn, f"run string, {id_col} bigint, cluster int, distance double")


def costs(points: DataFrame, runs: Mapping[str, Centers]) -> DataFrame:
    """``(run, squared_cost, distance_cost)``: Σ distance² (the k-means
    objective) and Σ distance over all points."""
    assigned = assign_clusters(points.select(F.lit(0).cast("bigint").alias("_id"), "vector"), runs, "_id")
    return assigned.groupBy("run").agg(
        F.sum(F.col("distance") * F.col("distance")).alias("squared_cost"), F.sum("distance").alias("distance_cost"),
    )


def cluster_means(points: DataFrame, runs: Mapping[str, Centers]) -> DataFrame:
    """``(run, cluster, points, coordinate, mean)``: the number and the mean of the
    points nearest to each centre, by coordinate from 0. Clusters without points are
    left out. Tasks pass on one row of sums for each cluster."""
    dim = len(next(iter(runs.values()))[0])
    fn, schema = _partial_sums(runs, dim)
    sums = points.select("vector").mapInArrow(fn, schema).groupBy("run", "cluster").agg(
        F.sum("n").alias("points"), F.array(*[F.sum(f"s{j}") for j in range(dim)]).alias("sums"),
    )
    return sums.select("run", "cluster", "points", F.posexplode("sums").alias("coordinate", "_sum")).select(
        "run", "cluster", "points", "coordinate", (F.col("_sum") / F.col("points")).alias("mean"),
    )


def distinctive_coordinates(points: DataFrame, runs: Mapping[str, Centers], n: int = 5) -> DataFrame:
    """``(run, cluster, rank, coordinate, mean, score, points)``: the ``n`` coordinates
    that set each cluster's points apart from all points.

    The score is the distance of the cluster's mean from the overall one in standard
    deviations, negative where the cluster lies below; ties in its size go to the lower
    coordinate. Coordinates that are the same everywhere tell nothing and are left out.
    """
    overall = (
        points.select(F.posexplode("vector").alias("coordinate", "_x")).groupBy("coordinate")
        .agg(F.avg("_x").alias("_mean"), F.stddev_pop("_x").alias("_deviation"), F.min("_x").alias("_min"), F.max("_x").alias("_max"))
        .where(F.col("_min") < F.col("_max"))
    )
    scored = cluster_means(points, runs).join(overall, "coordinate").withColumn(
        "score", F.try_divide(F.col("mean") - F.col("_mean"), F.col("_deviation")),
    )
    order = [F.round(F.abs("score"), SCORE_DIGITS).desc(), F.col("coordinate").asc()]
    return top_n_per_group(scored, ["run", "cluster"], order, n).select(
        "run", "cluster", F.col("rank").cast("int"), "coordinate", "mean", "score", "points",
    )


def cluster_membership(probes: DataFrame, centers: Centers, id_col: str = "id") -> DataFrame:
    """``(id, cluster, is_member)``: for each probe and centre ``k``, whether
    centre ``k`` and the probe are assigned to the same cluster."""
    C = np.asarray(centers, dtype=np.float64)
    own, _ = nearest_numpy(C, C)
    centre_cluster = F.array(*[F.lit(int(c)) for c in own])
    assigned = assign_clusters(probes, {"m": centers}, id_col)
    return assigned.select(
        id_col, F.posexplode(centre_cluster).alias("cluster", "_ck"), F.col("cluster").alias("_pc"),
    ).select(id_col, F.col("cluster").cast("int"), (F.col("_ck") == F.col("_pc")).alias("is_member"))
