import numpy as np

from sparkmine.llm.vector_search import integer_vectors, search_blocks, top_vectors

SCHEMA = "vec_id long, embedding array<float>"


def test_best_vectors_match_all_products(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(0, 0.3, (300, 8)).astype(np.float32)
    vectors[50:90] = vectors[50]
    rows = [(at, vector.tolist()) for at, vector in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (None, [1.0] * 8), (904, [1.0])]
    found = integer_vectors(spark.createDataFrame(rows + odd, SCHEMA))
    best = top_vectors(found.where("vec_id % 10 = 0"), found, 5).collect()
    whole = np.floor(vectors.astype(np.float64) * 256).astype(np.int64)
    expected = set()
    for query in range(0, 300, 10):
        ranked = sorted((-int(whole[query] @ whole[at]), at) for at in range(300) if at != query)[:5]
        expected |= {(query, rank, at, -score) for rank, (score, at) in enumerate(ranked, 1)}
    assert {(row["query_id"], row["rank"], row["vec_id"], row["score"]) for row in best} == expected
    assert top_vectors(found.limit(0), found.limit(0), 5).count() == 0


def test_blocks_with_low_bounds_are_not_scored():
    near = (np.arange(4), np.full((4, 2), 9))
    far = (np.arange(4, 8), np.full((4, 2), -9))
    ids, scores = search_blocks((np.array([99]), np.array([[1, 1]])), [far, near], 3)
    assert ids.tolist() == [[0, 1, 2]] and scores.tolist() == [[18, 18, 18]]


def test_copies_of_the_queries_stay_out_of_the_driver(spark):
    found = integer_vectors(spark.createDataFrame([(at, [at / 10, 1.0]) for at in range(40)], SCHEMA))
    best = top_vectors(found, found, 2)
    assert best.count() == 80
    assert "Broadcast" not in best._jdf.queryExecution().executedPlan().toString()
