"""Jobs over the stored grey-scale image patches (``image_patches``).

Each patch is a 400-value vector (20 x 20 pixels, 0 to 255). Exact search is
the yardstick; the hashed searches trade recall for examining fewer patches.
Probe sets are the caller's list of patch ids (by default 1 to 1000).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators import neighbors as N
from sparkmine.operators.stored_index import StoredIndex
from sparkmine.session import checkpoint_root
from sparkmine.sources.tables import read_table

DEFAULT_PROBES = tuple(range(1, 1001))
K = N.DEFAULT_K
SEED = 42
PIXELS = 400
# L1 family: 20 tables of 24-bit keys over the pixel range.
L1_TABLES, L1_BITS, PIXEL_RANGE = 20, 24, (0, 255)
# L2 family: 50 tables of 30 projections. The bucket width is in pixel-distance
# units; patches' nearest neighbours lie a few hundred units apart, and with
# 30 parts per key a width of 3200 keeps most of them in a shared bucket while
# pruning most of the table.
L2_TABLES, L2_PROJECTIONS, L2_WIDTH = 50, 30, 3200.0
# Table counts and key lengths compared by the sweep (L1 family).
SWEEP = ((20, 24), (5, 24), (10, 24), (20, 50), (40, 50))
MIN_CANDIDATES = 2


def vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "image_patches").select(
        F.col("patch_id").alias("id"), F.col("pixels").alias("vector"),
    )


def _chosen(v: DataFrame, probes: Iterable[int]) -> DataFrame:
    return v.where(F.col("id").isin([int(x) for x in probes]))


def _index_l1(v, tables=L1_TABLES, bits=L1_BITS, seed=SEED, first_table=0):
    return N.lsh_index_l1(v, tables, bits, PIXEL_RANGE, seed, first_table=first_table)


def _index_l2(v, width=L2_WIDTH, tables=L2_TABLES, projections=L2_PROJECTIONS, seed=SEED):
    return N.lsh_index_l2(v, width, tables, projections, seed)


def _as_patch_index(index: DataFrame) -> DataFrame:
    return index.select("table_id", F.col("id").alias("patch_id"), "bucket")


def exact_knn_l1(spark: SparkSession, tables_dir: str, probes: Iterable[int] = DEFAULT_PROBES, k: int = K) -> DataFrame:
    """The ``k`` nearest other patches of each probe by L1 distance."""
    return N.exact_knn(vectors(spark, tables_dir), probes, k, p=1)


def exact_knn_l2(spark: SparkSession, tables_dir: str, probes: Iterable[int] = DEFAULT_PROBES, k: int = K) -> DataFrame:
    """The ``k`` nearest other patches of each probe by Euclidean distance."""
    return N.exact_knn(vectors(spark, tables_dir), probes, k, p=2)


def lsh_index_l1(spark: SparkSession, tables_dir: str, tables: int = L1_TABLES, bits: int = L1_BITS, seed: int = SEED) -> DataFrame:
    """Coordinate-threshold hash tables over all patches: one row per table,
    patch and key."""
    return _as_patch_index(_index_l1(vectors(spark, tables_dir), tables, bits, seed))


def lsh_index_l2(
    spark: SparkSession, tables_dir: str, width: float = L2_WIDTH, tables: int = L2_TABLES,
    projections: int = L2_PROJECTIONS, seed: int = SEED,
) -> DataFrame:
    """Projection hash tables over all patches."""
    return _as_patch_index(_index_l2(vectors(spark, tables_dir), width, tables, projections, seed))


def patch_index(spark: SparkSession, path: str, tables: int = L1_TABLES, bits: int = L1_BITS) -> StoredIndex:
    """The stored L1 index of patches in the folder ``path``, with ``tables`` hash
    tables at least."""
    index = StoredIndex(spark, path)
    index.add_tables(tables, bits, PIXELS, PIXEL_RANGE, SEED)
    return index


def lsh_resize_index(spark: SparkSession, tables_dir: str, tables: int = 2 * L1_TABLES, bits: int = L1_BITS) -> DataFrame:
    """Grow a stored 20-table L1 index to ``tables`` tables (or cut it down) without
    rehashing the tables it already has."""
    path = f"{checkpoint_root(spark)}/patch-index-{uuid.uuid4().hex}"
    patch_index(spark, path, L1_TABLES, bits).add_load("all", vectors(spark, tables_dir))
    return _as_patch_index(patch_index(spark, path, tables, bits).entries().where(F.col("table_id") < tables))


def search_after_each_load(
    spark: SparkSession, path: str, loads: Mapping[str, DataFrame], probes: DataFrame, k: int = K,
) -> Iterator[tuple[str, DataFrame]]:
    """Add each of ``loads`` (id, vector) to the stored index in ``path`` and search it
    for ``probes`` as it then is. Loads that it already holds change nothing."""
    index = patch_index(spark, path)
    for load, patches in loads.items():
        index.add_load(load, patches)
        yield load, index.nearest(probes, k)


def lsh_bucket_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buckets and elements in each table of the 20 x 24 L1 index."""
    return N.bucket_stats(_index_l1(vectors(spark, tables_dir)))


def lsh_candidate_stats(spark: SparkSession, tables_dir: str, probes: Iterable[int] = DEFAULT_PROBES) -> DataFrame:
    """Mean and maximum distinct candidates per probe (itself included) over
    the 20 x 24 L1 index, and how many probes get fewer than two."""
    v = vectors(spark, tables_dir)
    return N.candidate_stats(_index_l1(v), _index_l1(_chosen(v, probes)), MIN_CANDIDATES)


def lsh_knn_l1(spark: SparkSession, tables_dir: str, probes: Iterable[int] = DEFAULT_PROBES, k: int = K) -> DataFrame:
    """Approximate ``k`` nearest patches by L1 distance among bucket-mates."""
    v = vectors(spark, tables_dir)
    return N.lsh_knn(_index_l1(v), v, _index_l1(_chosen(v, probes)), k, p=1)


def lsh_knn_l2(spark: SparkSession, tables_dir: str, probes: Iterable[int] = DEFAULT_PROBES, k: int = K) -> DataFrame:
    """Approximate ``k`` nearest patches by Euclidean distance among
    bucket-mates of the 50 x 30 projection index."""
    v = vectors(spark, tables_dir)
    return N.lsh_knn(_index_l2(v), v, _index_l2(_chosen(v, probes)), k, p=2)


def lsh_knn_l2_recall(spark: SparkSession, tables_dir: str, probes: Iterable[int] = DEFAULT_PROBES, k: int = K) -> DataFrame:
    """Per probe: how many other patches share one of its buckets in the
    projection index, and how many of its ``k`` nearest are among them."""
    v = vectors(spark, tables_dir)
    asked, probe_list = _chosen(v, probes), list(probes)
    near = N.exact_knn(v, probe_list, k, p=2).select("probe_id", "id", F.lit(1).alias("_near"))
    found = (
        N.candidates(_index_l2(v), _index_l2(asked)).join(near, ["probe_id", "id"], "left")
        .groupBy("probe_id").agg(F.count(F.lit(1)).alias("candidates"), F.count("_near").cast("int").alias("found"))
    )
    return asked.select(F.col("id").alias("probe_id")).join(found, "probe_id", "left").select(
        "probe_id", F.coalesce("candidates", F.lit(0)).alias("candidates"), F.coalesce("found", F.lit(0)).alias("found"),
        (F.coalesce("found", F.lit(0)) / F.lit(k)).alias("recall"),
    )


def lsh_recall_report(spark: SparkSession, tables_dir: str, probes: Iterable[int] = DEFAULT_PROBES, k: int = K) -> DataFrame:
    """Per probe: how many of the exact ``k`` L1 neighbours the hashed search
    finds (recall at ``k``) and how many candidates it examined."""
    v = vectors(spark, tables_dir)
    probe_list = list(probes)
    index, asked = _index_l1(v), _index_l1(_chosen(v, probe_list))
    examined = N.candidates(index, asked).groupBy("probe_id").agg(F.count(F.lit(1)).alias("candidates"))
    report = N.recall_report(N.lsh_knn(index, v, asked, k, p=1), N.exact_knn(v, probe_list, k, p=1), examined)
    return report.select("probe_id", "found", "exact", "recall", F.coalesce("candidates", F.lit(0)).alias("candidates"))


def lsh_parameter_sweep(spark: SparkSession, tables_dir: str, probes: Iterable[int] = DEFAULT_PROBES) -> DataFrame:
    """For each (tables, key length) setting: buckets in the last table, mean
    and maximum candidates per probe, and failures (probes with fewer than two
    candidates, themselves included).

    Tables are drawn from ``(seed, table_id)``, so a smaller setting with the
    same key length is a prefix of a larger one: one index per key length
    serves every table count.
    """
    v = vectors(spark, tables_dir)
    probe_list = list(probes)
    rows = {}
    for bits in sorted({b for _, b in SWEEP}):
        widest = max(t for t, b in SWEEP if b == bits)
        index = _index_l1(v, widest, bits).persist()
        try:
            buckets = {r.table_id: r.buckets for r in N.bucket_stats(index).collect()}
            for tables in [t for t, b in SWEEP if b == bits]:
                stats = N.candidate_stats(index.where(F.col("table_id") < tables), probe_list, MIN_CANDIDATES).collect()[0]
                rows[(tables, bits)] = (
                    tables, bits, buckets.get(tables - 1, 0), stats["mean"], stats["max"], stats["failures"],
                )
        finally:
            index.unpersist()
    # One summary row per setting, in the order of the sweep.
    return spark.createDataFrame(
        [rows[setting] for setting in SWEEP],
        "tables int, key_length int, last_table_buckets bigint, mean_candidates double, "
        "max_candidates bigint, failures bigint",
    )


# The same results in SQL (DuckDB dialect) over a view ``image_patches``, probes 1 to 1000.
_PAIRS = """
WITH p AS (SELECT patch_id, pixels FROM image_patches WHERE patch_id BETWEEN 1 AND 1000),
d AS (
  SELECT p.patch_id AS probe_id, q.patch_id AS id,
         list_sum(list_transform(range(1, len(p.pixels) + 1), lambda i: {term}))::BIGINT AS score
  FROM p JOIN image_patches q ON p.patch_id <> q.patch_id
)
SELECT probe_id, rank, id, {shown} AS distance FROM (
  SELECT *, (row_number() OVER (PARTITION BY probe_id ORDER BY score, id))::INT AS rank FROM d)
WHERE rank <= 10"""
EXACT_KNN_L1_SQL = _PAIRS.format(term="abs(p.pixels[i] - q.pixels[i])", shown="score::DOUBLE")
EXACT_KNN_L2_SQL = _PAIRS.format(term="(p.pixels[i] - q.pixels[i]) * (p.pixels[i] - q.pixels[i])", shown="sqrt(score)")
