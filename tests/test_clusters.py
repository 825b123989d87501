import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmine.operators import clusters as K
from sparkmine.plans import clustering as P


def _points(spark, vectors):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "id long, vector array<double>")


def test_small_run(spark):
    pts = _points(spark, [[0, 0], [0, 4], [10, 0], [10, 4]])
    result = K.kmeans_from_centers(pts, {"a": [[0, 0], [10, 0]]}, max_iter=20)
    assert result.centers["a"] == [[0.0, 2.0], [10.0, 2.0]]
    assert result.points["a"] == [2, 2]
    assert [r.cluster for r in K.assign_clusters(pts, result.centers).orderBy("id").collect()] == [0, 0, 1, 1]
    sq, dist = result.history["a"][0]
    assert (sq, dist) == (32.0, 8.0)
    assert result.history["a"][-1] == (16.0, 8.0)
    probe = _points(spark, [[9, 1]])
    member = K.cluster_membership(probe, result.centers["a"]).orderBy("cluster").collect()
    assert [r.is_member for r in member] == [False, True]


def test_ties_and_empty_cluster(spark):
    pts = _points(spark, [[1, 0], [-1, 0], [5, 5]])
    # (1, 0) and (-1, 0) are equidistant from (0, 1) and (0, -1): ties go to
    # cluster 0, and (5, 5) is nearest to (0, 1) too. Clusters 1 and 2 stay empty
    # and keep their centres.
    result = K.kmeans_from_centers(pts, {"a": [[0, 1], [0, -1], [100, 100]]}, max_iter=1)
    assert result.centers["a"][0] == pytest.approx([5 / 3, 5 / 3])
    assert result.centers["a"][1:] == [[0.0, -1.0], [100.0, 100.0]]
    # Counted against the moved centres, the two tied points now go to cluster 1.
    assert result.points["a"] == [1, 2, 0]


def _numpy_kmeans(X, C, rounds):
    C = C.copy()
    trace = []
    for i in range(rounds + 1):
        d2 = ((X[:, None, :] - C[None, :, :]) ** 2).sum(-1)
        a = d2.argmin(1)
        best = d2[np.arange(len(X)), a]
        trace.append((best.sum(), np.sqrt(best).sum()))
        if i == rounds:
            break
        for k in range(len(C)):
            if (a == k).any():
                C[k] = X[a == k].mean(0)
    return C, np.bincount(a, minlength=len(C)), trace


def test_seed_centers_against_numpy(spark, sf001):
    pts = P.points(spark, sf001).orderBy("point_id").collect()
    X = np.array([p.vector for p in pts])
    runs = P.seed_runs(spark, sf001)
    got = {r.seed_set: r for r in P.kmeans_from_seed_centers(spark, sf001).collect() if r.cluster == 0}
    trace = {(r.seed_set, r.iteration): (r.squared_cost, r.distance_cost) for r in P.kmeans_cost_per_iteration(spark, sf001).collect()}
    table = {(r.seed_set, r.cluster): r for r in P.kmeans_from_seed_centers(spark, sf001).collect()}
    for run, centers in runs.items():
        C, counts, want = _numpy_kmeans(X, np.array(centers), 20)
        for k in range(10):
            assert table[(run, k)].center == pytest.approx(list(C[k]), rel=1e-9, abs=1e-9)
            assert table[(run, k)].points == counts[k]
        for i in range(21):
            assert trace[(run, i)] == pytest.approx(want[i], rel=1e-9)
        sq = [trace[(run, i)][0] for i in range(21)]
        assert all(b <= a * (1 + 1e-12) for a, b in zip(sq, sq[1:]))
    assert set(got) == {"c1", "c2"}


def test_costs_and_assignment(spark, sf001):
    assign = P.kmeans_assign(spark, sf001)
    n_points = P.points(spark, sf001).count()
    assert assign.count() == 2 * n_points
    dist = {r.seed_set: r.cost for r in P.kmeans_distance_cost(spark, sf001).collect()}
    sq = {r.seed_set: r.cost for r in P.kmeans_squared_cost(spark, sf001).collect()}
    summed = assign.groupBy("seed_set").agg(F.sum("distance").alias("d"), F.sum(F.col("distance") ** 2).alias("s")).collect()
    for r in summed:
        assert dist[r.seed_set] == pytest.approx(r.d, rel=1e-9)
        assert sq[r.seed_set] == pytest.approx(r.s, rel=1e-9)
    member = P.kmeans_membership(spark, sf001).collect()
    assert len(member) == 10 and sum(r.is_member for r in member) >= 1


def test_parse_vectors(spark):
    from sparkmine.sources.parsers import parse_vectors
    # Made-up lines: good, short, bad tokens, padded.
    raw = spark.createDataFrame(
        [(0, "1 2 3"), (1, "1 2"), (2, "1 nan 3"), (3, " 1  -2.5 3\r"), (4, "1 ? 3"), (5, "1,5 2 3"), (6, ""), (7, "1. 2 3")],
        "point_id long, line string")
    valid, invalid = parse_vectors(raw, width=3)
    assert {r.point_id: list(r.vector) for r in valid.collect()} == {0: [1.0, 2.0, 3.0], 3: [1.0, -2.5, 3.0]}
    assert sorted(r.point_id for r in invalid.collect()) == [1, 2, 4, 5, 6, 7]


def test_other_seedings(spark, sf001):
    rnd = P.kmeans_random_init(spark, sf001).collect()
    assert len(rnd) == 10 and sum(r.points for r in rnd) == P.points(spark, sf001).count()
    again = P.kmeans_random_init(spark, sf001).collect()
    flat = [x for r in sorted(rnd, key=lambda r: r.cluster) for x in r.center]
    flat_again = [x for r in sorted(again, key=lambda r: r.cluster) for x in r.center]
    assert flat == pytest.approx(flat_again, rel=1e-9)
    row, = P.kmeans_parallel_init_costs(spark, sf001).collect()
    X = np.array([p.vector for p in P.points(spark, sf001).collect()])
    nearest = ((X[:, None, :] - np.array(row.centers)[None, :, :]) ** 2).sum(-1).min(1)
    assert (row.squared_cost, row.distance_cost) == pytest.approx((nearest.sum(), np.sqrt(nearest).sum()), rel=1e-9)
    cmp_rows = P.kmeans_seeding_comparison(spark, sf001).collect()
    assert {r.init_mode for r in cmp_rows} == {"random", "k-means||"}
    assert all(len(r.membership) == 10 and r.distance_cost > 0 for r in cmp_rows)


def test_descriptions_match_the_assigned_points(spark, odd_dir):
    got = {(r.seed_set, r.cluster, r["rank"]): tuple(r)[3:] for r in P.describe_clusters(spark, odd_dir).collect()}
    rows = P.points(spark, odd_dir).collect()
    every = np.array([r.vector for r in rows])
    varied = np.flatnonzero(every.min(axis=0) < every.max(axis=0))
    want = {}
    for seed_set, centers in P.fit(spark, odd_dir).centers.items():
        nearest = ((every[:, None, :] - np.array(centers)[None]) ** 2).sum(-1).argmin(axis=1)
        for cluster in np.unique(nearest).tolist():
            own = every[nearest == cluster]
            scores = (own.mean(axis=0) - every.mean(axis=0))[varied] / every.std(axis=0)[varied]
            for rank, at in enumerate(np.lexsort((varied, -np.abs(scores).round(9)))[:5], 1):
                want[seed_set, cluster, rank] = (int(varied[at]), own[:, varied[at]].mean(), scores[at], len(own))
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key][0] == row[0] and got[key][1:] == pytest.approx(row[1:], rel=1e-9, abs=1e-9)


def test_descriptions_leave_out_equal_coordinates(spark):
    # The last cluster has no points, and coordinate 1 is the same everywhere.
    pts = _points(spark, [[0, 7, 1], [0, 7, 3], [4, 7, 1], [4, 7, 3]])
    got = K.distinctive_coordinates(pts, {"a": [[0, 7, 2], [4, 7, 2], [99, 99, 99]]}).orderBy("cluster", "rank").collect()
    assert [tuple(r)[1:] for r in got] == [(0, 1, 0, 0.0, -1.0, 2), (0, 2, 2, 2.0, 0.0, 2), (1, 1, 0, 4.0, 1.0, 2), (1, 2, 2, 2.0, 0.0, 2)]
