"""Jobs over the stored feature vectors (``feature_points``) and starting
centres (``seed_centers``).

The clustering job runs twenty rounds of k-means from each seed set's ten
centres; the other jobs report on the fitted centres. The seed sets are
trained together, sharing every pass over the points.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.operators import clusters as K
from sparkmine.sources import parsers
from sparkmine.sources.sinks import report_counts, result_path, write_table
from sparkmine.sources.tables import read_table

MAX_ITER = 20
K_CLUSTERS = 10
# Probe points for the membership report: the second line of the file.
DEFAULT_PROBES = (1,)

CENTERS_SCHEMA = "seed_set string, cluster int, center array<double>, points bigint"


def points(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid, _ = parsers.parse_vectors(read_table(spark, tables_dir, "feature_points"))
    return valid


def seed_runs(spark: SparkSession, tables_dir: str) -> dict[str, K.Centers]:
    """Starting centres per seed set, ordered by ``center_no`` (a small fixed table)."""
    seeds = read_table(spark, tables_dir, "seed_centers")
    valid, _ = parsers.parse_vectors(seeds, "center_id", "line")
    rows = seeds.select("center_id", "seed_set", "center_no").join(valid, "center_id").collect()
    runs: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r.seed_set, r.center_no)):
        runs.setdefault(r.seed_set, []).append(list(r.vector))
    return runs


def fit(spark: SparkSession, tables_dir: str, max_iter: int = MAX_ITER) -> K.KMeansResult:
    return K.kmeans_from_centers(points(spark, tables_dir), seed_runs(spark, tables_dir), max_iter)


def _centers_frame(spark, result: K.KMeansResult, label=None) -> DataFrame:
    rows = [
        (label or run, k, [float(x) for x in c], int(result.points[run][k]))
        for run, centers in sorted(result.centers.items()) for k, c in enumerate(centers)
    ]
    return spark.createDataFrame(rows, CENTERS_SCHEMA)


def parse_feature_points(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse the feature lines, quarantine malformed ones, report the counts
    and write the vectors."""
    valid, invalid = parsers.parse_vectors(read_table(spark, tables_dir, "feature_points"))
    quarantined = write_table(invalid, result_path(spark, tables_dir, "feature_points_quarantine", output_dir))
    vectors = write_table(valid, result_path(spark, tables_dir, "feature_vectors", output_dir))
    write_table(report_counts(spark, "feature_points", vectors, quarantined),
                result_path(spark, tables_dir, "feature_points_report", output_dir))
    return vectors


def kmeans_from_seed_centers(
    spark: SparkSession, tables_dir: str, max_iter: int = MAX_ITER, output_dir: str | None = None,
) -> DataFrame:
    """Fit k-means from each seed set and write the fitted centres with the
    number of points nearest to each."""
    result = fit(spark, tables_dir, max_iter)
    return write_table(_centers_frame(spark, result), result_path(spark, tables_dir, "kmeans_centers", output_dir))


def kmeans_cost_per_iteration(spark: SparkSession, tables_dir: str, max_iter: int = MAX_ITER) -> DataFrame:
    """Squared and plain distance cost after every round, per seed set."""
    result = fit(spark, tables_dir, max_iter)
    rows = [(run, i, sq, dist) for run, trace in sorted(result.history.items()) for i, (sq, dist) in enumerate(trace)]
    return spark.createDataFrame(rows, "seed_set string, iteration int, squared_cost double, distance_cost double")


def kmeans_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest fitted centre and distance of every point, per seed set."""
    result = fit(spark, tables_dir)
    return K.assign_clusters(points(spark, tables_dir), result.centers, "point_id").select(
        F.col("run").alias("seed_set"), "point_id", "cluster", "distance",
    )


def _costs(spark, tables_dir):
    result = fit(spark, tables_dir)
    return K.costs(points(spark, tables_dir), result.centers).withColumnRenamed("run", "seed_set")


def kmeans_distance_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Σ plain Euclidean distance to the nearest fitted centre, per seed set."""
    return _costs(spark, tables_dir).select("seed_set", F.col("distance_cost").alias("cost"))


def kmeans_squared_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Σ squared distance to the nearest fitted centre (the k-means
    objective), per seed set."""
    return _costs(spark, tables_dir).select("seed_set", F.col("squared_cost").alias("cost"))


def kmeans_membership(
    spark: SparkSession, tables_dir: str, probes: Iterable[int] = DEFAULT_PROBES, seed_set: str = "c1",
) -> DataFrame:
    """For each probe point and fitted centre of ``seed_set``, whether the two
    fall in the same cluster."""
    result = fit(spark, tables_dir)
    chosen = points(spark, tables_dir).where(F.col("point_id").isin([int(p) for p in probes]))
    return K.cluster_membership(chosen, result.centers[seed_set], "point_id").withColumnRenamed("point_id", "probe_id")


def describe_clusters(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """What each fitted cluster stands for: its size and the ``n`` coordinates in
    which its points differ most from all points, per seed set."""
    found = K.distinctive_coordinates(points(spark, tables_dir), fit(spark, tables_dir).centers, n)
    return found.withColumnRenamed("run", "seed_set")


def kmeans_random_init(spark: SparkSession, tables_dir: str, k: int = K_CLUSTERS, seed: int = 42) -> DataFrame:
    """k-means with ``k`` clusters and twenty rounds from ``k`` random points."""
    result = K.kmeans_random(points(spark, tables_dir), k, MAX_ITER, seed, "point_id")
    return _centers_frame(spark, result, "random")


def kmeans_parallel_init(spark: SparkSession, tables_dir: str, k: int = K_CLUSTERS, seed: int = 42) -> DataFrame:
    """k-means with ``k`` clusters and twenty rounds from k-means|| seeding."""
    result = K.kmeans_parallel(points(spark, tables_dir), k, MAX_ITER, seed)
    return _centers_frame(spark, result, "k-means||")


def kmeans_parallel_init_costs(spark: SparkSession, tables_dir: str, k: int = K_CLUSTERS, seed: int = 42) -> DataFrame:
    """Both costs of the model that k-means|| seeding leads to, and its centres."""
    result = K.kmeans_parallel(points(spark, tables_dir), k, MAX_ITER, seed)
    (run, centers), = result.centers.items()
    return spark.createDataFrame(
        [(*result.history[run][-1], centers)], "squared_cost double, distance_cost double, centers array<array<double>>",
    )


def kmeans_seeding_comparison(
    spark: SparkSession, tables_dir: str, probe: int = DEFAULT_PROBES[0], k: int = K_CLUSTERS, seed: int = 42,
) -> DataFrame:
    """Train random-start and k-means|| models and report, for each, both
    costs and whether the probe point shares a cluster with each centre."""
    pts = points(spark, tables_dir)
    models = {
        "random": K.kmeans_random(pts, k, MAX_ITER, seed, "point_id"),
        "k-means||": K.kmeans_parallel(pts, k, MAX_ITER, seed),
    }
    rows = []
    for mode, result in models.items():
        (run, centers), = result.centers.items()
        sq, dist = result.history[run][-1]
        member = K.cluster_membership(pts.where(F.col("point_id") == probe), centers, "point_id").collect()
        flags = [r.is_member for r in sorted(member, key=lambda r: r.cluster)]
        rows.append((mode, dist, sq, probe, flags))
    schema = T.StructType([
        T.StructField("init_mode", T.StringType()), T.StructField("distance_cost", T.DoubleType()),
        T.StructField("squared_cost", T.DoubleType()), T.StructField("probe_id", T.LongType()),
        T.StructField("membership", T.ArrayType(T.BooleanType())),
    ])
    return spark.createDataFrame(rows, schema)
