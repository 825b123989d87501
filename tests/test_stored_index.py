import numpy as np

from sparkmine.operators.stored_index import StoredIndex
from sparkmine.sources.published import publications, publish

RANGE = (0, 255)


def _vectors(spark, some):
    return spark.createDataFrame([(at, vector.tolist()) for at, vector in some], "id long, vector array<int>")


def _keys(index):
    return sorted(map(tuple, index.entries().collect()))


def test_loads_and_tables_grow_the_index(spark, tmp_path):
    draw = np.random.default_rng(4)
    base = draw.integers(0, 256, (40, 30))
    vectors = [(at, np.clip(base[at % 40] + draw.integers(-3, 4, 30), 0, 255)) for at in range(400)]
    vectors[201] = (201, vectors[1][1])
    index = StoredIndex(spark, str(tmp_path / "index"))
    probes = _vectors(spark, vectors[:20] + [(900, vectors[5][1])])
    index.add_tables(5, 8, 30, RANGE, 7)
    assert index.nearest(probes).count() == 0

    index.add_load("first", _vectors(spark, vectors[:200]))
    before = {(r.probe_id, r.rank): r.distance for r in index.nearest(probes).collect()}
    first = _keys(index)
    index.add_load("first", _vectors(spark, vectors[:300]))
    assert _keys(index) == first and len(first) == 5 * 200
    index.add_load("second", _vectors(spark, vectors[200:]))
    after = {(r.probe_id, r.rank): (r.distance, r.id) for r in index.nearest(probes).collect()}
    assert all(after[place][0] <= distance for place, distance in before.items())
    assert after[1, 1] == (0.0, 201) and after[900, 1] == (0.0, 5)
    # Distances are exact, and the candidates share a key.
    by_id, keys = dict(vectors), {}
    for table_id, one, bucket, _ in _keys(index):
        keys.setdefault((table_id, bucket), set()).add(one)
    for probe in range(20):
        near = set().union(*(some for some in keys.values() if probe in some)) - {probe}
        ranked = sorted((int(np.abs(by_id[probe] - by_id[one]).sum()), one) for one in near)[:10]
        assert [after[probe, rank] for rank in range(1, len(ranked) + 1)] == ranked

    index.add_tables(8, 8, 30, RANGE, 7)
    grown = _keys(StoredIndex(spark, str(tmp_path / "index")))
    assert [key for key in grown if key[0] < 5] == sorted(key for key in _keys(index) if key[0] < 5) and len(grown) == 8 * 400
    whole = StoredIndex(spark, str(tmp_path / "other"))
    whole.add_tables(8, 8, 30, RANGE, 7)
    whole.add_load("all", _vectors(spark, vectors))
    assert _keys(whole) == grown


def test_an_unfinished_result_stays_unknown(spark, tmp_path):
    path = str(tmp_path)
    assert publications(spark, path) == {}
    publish(spark.range(3), path, "numbers")
    former = publications(spark, path)
    try:
        publish(spark.range(5).selectExpr("raise_error('stopped') AS id"), path, "numbers")
    except Exception as error:
        assert "stopped" in str(error)
    assert publications(spark, path) == former
    assert spark.read.parquet(former["numbers"]).count() == 3
    publish(spark.range(7), path, "numbers")
    assert spark.read.parquet(publications(spark, path)["numbers"]).count() == 7
