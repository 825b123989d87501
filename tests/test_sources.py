import json
from sparkmine.sources.sinks import write_results
from sparkmine.sources.text import read_adjacency, read_baskets, read_matrix, read_vectors


def _file(tmp_path, text):
    path = tmp_path / "input.txt"
    path.write_bytes(text.encode())
    return str(path)


def test_read_adjacency(spark, tmp_path):
    rows = read_adjacency(spark, _file(tmp_path, "1\t2,3\nx\t4\n5\n")).collect()
    assert {r.user: list(r.friends) for r in rows} == {1: [2, 3], 5: []}


def test_read_baskets(spark, tmp_path):
    rows = read_baskets(spark, _file(tmp_path, "A B  A\n\n C\t\n")).collect()
    assert [list(r["items"]) for r in rows] == [["A", "B", "A"], [], ["C"]]


def test_read_matrix_keeps_every_integer(spark, tmp_path):
    cells = read_matrix(spark, _file(tmp_path, "0 7\n1 x\n12 0\n"), 2).collect()
    assert {(r.row_id, r.col_id): r.value for r in cells} == {(0, 1): 7.0, (2, 0): 12.0}


def test_read_vectors_takes_exponents(spark, tmp_path):
    rows = read_vectors(spark, _file(tmp_path, "1e-3 .5\n1 nan\n-2 3.\n"), 2).collect()
    assert {r.id: list(r.vector) for r in rows} == {0: [0.001, 0.5], 2: [-2.0, 3.0]}


def test_write_results_replaces_keyed_lines(spark, tmp_path):
    path = str(tmp_path / "out")
    for count in (1, 2):
        write_results(spark.createDataFrame([("a", count)], "word string, n long"), path, "word")
    key, rest = spark.read.text(path).first().value.split("\t")
    assert (key, json.loads(rest)) == ("a", {"n": 2})
