import math

import numpy as np

from sparkmine.llm.whitening import Centring, shifted_vectors, whiten

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_components_match_the_covariance(spark):
    draw = np.random.default_rng(3)
    # Dimensions of very different spread, two that depend on each other and a constant one.
    vectors = draw.normal(0, 1, (500, 6)) * [900, 40, 7, 1, 0.2, 0]
    vectors = np.round(np.column_stack([vectors, vectors[:, 0]]) * 64) / 64
    vectors[7] = vectors[8]
    rows = [(at, vector.tolist(), None) for at, vector in enumerate(vectors.astype(np.float32))]
    odd = [(900, None, 1), (901, [1.0] * 6 + [None], 1), (902, [float("nan")] * 7, 1), (903, [float("-inf")] * 7, 1), (904, [], 1)]
    found = whiten(shifted_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(3))).collect()

    x = np.floor(vectors.astype(np.float32).astype(np.float64) * 64)
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[::-1][:5], directions[:, ::-1][:, :5]
    assert {row["component"] for row in found} == {1, 2, 3, 4, 5} and len(found) == 2500
    table = np.zeros((500, 5))
    for row in found:
        table[row["vec_id"], row["component"] - 1] = row["whitened"]
        assert row["n"] == 500 and row["identity_error"] < 1e-9
        assert math.isclose(row["explained"], values[row["component"] - 1] / np.trace(centred.T @ centred / len(x)), rel_tol=1e-6)
    expected = centred @ directions / np.sqrt(values)
    assert np.allclose(table * np.sign(table[0]), expected * np.sign(expected[0]), atol=1e-5)
    deviations = {row["vec_id"]: int(row["deviation"]) for row in found}
    whole, sums = x.astype(object), x.astype(object).sum(axis=0)
    assert deviations == {at: int(((500 * whole[at] - sums) ** 2).sum()) for at in range(500)}


def test_lengths_apart_and_vectors_without_variance(spark):
    rows = [(1, [1.0, 2.0], 1), (2, [1.0, 2.0], 1), (3, [0.5], 1), (None, [1.5], 1), (3, [0.5], 1)]
    found = whiten(shifted_vectors(spark.createDataFrame(rows, SCHEMA))).collect()
    assert sorted((row["vec_id"] or 0, row["component"], row["n"]) for row in found) == [(0, 1, 3), (3, 1, 3), (3, 1, 3)]
    assert whiten(shifted_vectors(spark.createDataFrame([], SCHEMA))).count() == 0


def test_deviations_beyond_64_bits_are_exact():
    centring = Centring(10 ** 9, [10 ** 15, 10 ** 15 + 7])
    vectors = np.array([[10 ** 6 + 999, 10 ** 6 - 5000]])
    assert centring.deviations(vectors) == [(999 * 10 ** 9) ** 2 + (5000 * 10 ** 9 + 7) ** 2]
