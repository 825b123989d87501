import pytest

from sparkmine.sources.files import load_files

RATINGS = " ".join(["3", "0", "1"] * 100)
POINT = " ".join(["0.5"] * 58)
# Made-up files with all three line ends, also mixed, and lines that do not parse.
FILES = {
    "books": "\ufeffThe river's end\r\n\r\ncaf\u00e9 1\u2028x\x0cy\rlast",
    "friends": "1\t2, 3,3\r\nheader\n\n4\r5\t\r\n6\tx\n7\t8\r\n",
    "sessions": "A B\tA\n\r\n  \nC\n",
    "ratings": f"{RATINGS}\r{RATINGS} 1\n\r\n{RATINGS}\r\n",
    "points": f"{POINT}\r\n{POINT} \n1 2\n",
}


@pytest.mark.parametrize("split_bytes", [7, 64, 1 << 27])
def test_all_sources_whatever_the_splits(spark, tmp_path, split_bytes):
    for name, text in FILES.items():
        (tmp_path / f"{name}.txt").write_bytes(text.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        report = load_files(spark, {name: str(tmp_path / f"{name}.txt") for name in FILES}, str(tmp_path / "out"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {row["source"]: tuple(row)[1:] for row in report.collect()} == {
        "books": (4, 4, 8, None, None), "friends": (7, 4, 4, 1, 5), "sessions": (4, 4, 4, None, None),
        "ratings": (4, 2, 400, 1, 2), "points": (3, 2, 116, 2, 2),
    }
    friends = {row["line_no"]: (row["user"], list(row["friends"])) for row in spark.read.parquet(str(tmp_path / "out/friends")).collect()}
    assert friends == {0: (1, [2, 3, 3]), 3: (4, []), 4: (5, []), 6: (7, [8])}
    aside = spark.read.parquet(str(tmp_path / "out/quarantine")).where("source = 'friends'").collect()
    assert {row["line_no"]: row["raw"] for row in aside} == {1: "header", 2: "", 5: "6\tx"}


def test_an_empty_file_and_files_that_continue_each_other(spark, tmp_path):
    (tmp_path / "parts").mkdir()
    for at, text in enumerate(["1\t2\n", "x\n3\n", "y"]):
        (tmp_path / "parts" / f"part-{at}.txt").write_text(text)
    (tmp_path / "empty.txt").write_text("")
    report = load_files(spark, {"friends": str(tmp_path / "parts"), "points": str(tmp_path / "empty.txt")}, str(tmp_path / "out"))
    assert {tuple(row) for row in report.collect()} == {("friends", 4, 2, 1, 1, 3), ("points", 0, 0, 0, None, None)}
