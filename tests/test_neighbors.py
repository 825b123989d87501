import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkmine.operators import neighbors as N
from sparkmine.plans import patches as P


def _vectors(spark, rows):
    return spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "id long, vector array<int>")


def test_exact_small(spark):
    v = _vectors(spark, [[0, 0], [3, 0], [2, 2], [9, 9]])
    l1 = [(r.id, r.distance) for r in N.exact_knn(v, [0], p=1).orderBy("rank").collect()]
    assert l1 == [(1, 3.0), (2, 4.0), (3, 18.0)]
    l2 = [(r.id, round(r.distance, 6)) for r in N.exact_knn(v, [0], p=2).orderBy("rank").collect()]
    assert l2 == [(2, 2.828427), (1, 3.0), (3, 12.727922)]
    assert N.exact_knn(v, [42], p=1).count() == 0


def test_fixed_tables(spark):
    # Two hand-made tables: (x <= 2.5, y <= 5) and (x <= 5, y <= 1).
    pts = [(0, 0), (3, 0), (2, 2), (9, 9)]
    rows = []
    for i, (x, y) in enumerate(pts):
        rows.append((0, i, int(x <= 2.5) + 2 * int(y <= 5)))
        rows.append((1, i, int(x <= 5) + 2 * int(y <= 1)))
    index = spark.createDataFrame(rows, "table_id int, id long, bucket long")
    stats = {r.table_id: (r.buckets, r.elements) for r in N.bucket_stats(index).collect()}
    assert stats == {0: (3, 4), 1: (3, 4)}
    cands = {}
    for r in N.candidates(index, [0, 1, 2, 3], include_self=True).collect():
        cands.setdefault(r.probe_id, set()).add(r.id)
    assert cands == {0: {0, 1, 2}, 1: {0, 1}, 2: {0, 2}, 3: {3}}
    s = N.candidate_stats(index, [0, 1, 2, 3]).collect()[0]
    assert (s["mean"], s["max"], s["failures"]) == (2.0, 3, 1)
    v = _vectors(spark, [list(p) for p in pts])
    got = N.lsh_knn(index, v, [0, 1, 2, 3]).collect()
    assert 3 not in {r.probe_id for r in got}


def _brute(X, ids, probes, k, p):
    out = {}
    pos = {i: n for n, i in enumerate(ids)}
    for q in probes:
        if q not in pos:
            continue
        x = X[pos[q]]
        d = np.abs(X - x).sum(1) if p == 1 else ((X - x) ** 2).sum(1)
        order = sorted((d[n], ids[n]) for n in range(len(ids)) if ids[n] != q)[:k]
        out[q] = [i for _, i in order]
    return out


@pytest.mark.parametrize("p", [1, 2])
def test_exact_against_brute_force(spark, sf001, p):
    rows = P.vectors(spark, sf001).collect()
    ids = [r.id for r in rows]
    X = np.array([r.vector for r in rows], dtype=np.int64)
    probes = list(range(1, 1001))
    want = _brute(X, ids, probes, 10, p)
    query = P.exact_knn_l1 if p == 1 else P.exact_knn_l2
    got = {}
    for r in query(spark, sf001).orderBy("probe_id", "rank").collect():
        got.setdefault(r.probe_id, []).append(r.id)
    assert got == want


def test_lsh_recall_and_resize(spark, sf001):
    report = P.lsh_recall_report(spark, sf001).collect()
    assert np.mean([r.recall for r in report]) >= 0.5
    knn = P.lsh_knn_l1(spark, sf001)
    assert knn.where(F.col("probe_id") == F.col("id")).count() == 0
    exact = {(r.probe_id, r.id): r.distance for r in P.exact_knn_l1(spark, sf001, k=400).collect()}
    for r in knn.collect():
        assert exact[(r.probe_id, r.id)] == r.distance
    v = P.vectors(spark, sf001)
    grown = P.lsh_resize_index(spark, sf001, tables=25)
    fresh = P._as_patch_index(P._index_l1(v, 25))
    assert sorted(map(tuple, grown.collect())) == sorted(map(tuple, fresh.collect()))
    cut = P.lsh_resize_index(spark, sf001, tables=5)
    assert {r.table_id for r in cut.select("table_id").distinct().collect()} == set(range(5))


def test_l2_and_sweep(spark, sf001):
    knn = P.lsh_knn_l2(spark, sf001).collect()
    assert knn and all(r.rank <= 10 for r in knn)
    recall = {r.probe_id: r for r in P.lsh_knn_l2_recall(spark, sf001).collect()}
    patches = P.vectors(spark, sf001).count()
    assert len(recall) == P.vectors(spark, sf001).where("id between 1 and 1000").count()
    assert np.mean([r.recall for r in recall.values()]) >= 0.5
    assert np.mean([r.candidates for r in recall.values()]) <= (patches - 1) / 4
    # The search returns the nearest candidates, so it holds every true neighbour found.
    near = {(r.probe_id, r.id) for r in P.exact_knn_l2(spark, sf001).collect()}
    hits = Counter(r.probe_id for r in knn if (r.probe_id, r.id) in near)
    assert {probe: r.found for probe, r in recall.items() if r.found} == dict(hits)
    sweep = {(r.tables, r.key_length): r for r in P.lsh_parameter_sweep(spark, sf001).collect()}
    assert set(sweep) == set(P.SWEEP)
    # More tables of the same key length never lose a candidate.
    assert sweep[(5, 24)].mean_candidates <= sweep[(10, 24)].mean_candidates <= sweep[(20, 24)].mean_candidates
    stats = P.lsh_bucket_stats(spark, sf001).collect()
    n = P.vectors(spark, sf001).count()
    assert len(stats) == 20 and all(r.elements == n for r in stats)


@pytest.mark.parametrize("query,sql", [
    (P.exact_knn_l1, P.EXACT_KNN_L1_SQL),
    (P.exact_knn_l2, P.EXACT_KNN_L2_SQL),
])
def test_exact_matches_sql(spark, odd_dir, query, sql):
    from tests.oracle import assert_same
    assert_same(query(spark, odd_dir), odd_dir, sql)


def test_large_batches_are_compared_in_slices(monkeypatch):
    seen, whole = [], N._l1_rows
    monkeypatch.setattr(N, "_l1_rows", lambda X, P: seen.append(len(X)) or whole(X, P))
    vectors = np.random.default_rng(2).integers(0, 9, (5000, 3))
    batch = pa.RecordBatch.from_pydict({"id": np.arange(5000), "vector": pa.array(vectors.tolist(), pa.list_(pa.int32()))})
    search = N._partial_knn([7, 4000], vectors[[7, 4000]].tolist(), 5, 1, 3)
    found = pa.Table.from_batches(search([batch])).to_pydict()
    want = _brute(vectors, list(range(5000)), [7, 4000], 5, 1)
    assert found["id"] == want[7] + want[4000] and found["probe_id"] == [7] * 5 + [4000] * 5
    assert sum(seen) == 5000 and max(seen) <= N.SLICE_ROWS


def test_vectors_are_not_shuffled_for_each_pair(spark):
    v = _vectors(spark, [[at * at, 0] for at in range(60)])
    index = spark.createDataFrame([(0, at, at % 2) for at in range(60)], "table_id int, id long, bucket long")
    found = N.lsh_knn(index, v, [1, 2], k=3)
    assert {(r.probe_id, r.id) for r in found.collect()} == {(1, 3), (1, 5), (1, 7), (2, 0), (2, 4), (2, 6)}
    assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()


def test_candidates_shuffle_a_set_of_probes_and_not_the_index(spark, monkeypatch):
    draw = random.Random(4)
    index = spark.createDataFrame([(t, i, draw.randrange(5)) for t in range(6) for i in range(60)], "table_id int, id long, bucket long")
    rows = index.collect()
    want = {(a.id, b.id) for a in rows for b in rows if a.id in (3, 7) and a.id != b.id and (a.table_id, a.bucket) == (b.table_id, b.bucket)}
    found = N.candidates(index, [3, 7])
    assert sorted(map(tuple, found.collect())) == sorted(want)
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange hashpartitioning") == 1 and "BroadcastHashJoin" in plan
    monkeypatch.setattr(N, "KEYS_SENT", 0)
    assert sorted(map(tuple, N.candidates(index, [3, 7]).collect())) == sorted(want)
