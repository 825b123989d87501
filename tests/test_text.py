import pytest

from sparkmine.operators import text as T
from sparkmine.plans import books as P
from sparkmine.sources.text import numbered_lines, read_lines
from tests.oracle import assert_same

# Made-up lines for the test, with an accented word, quotes and digits.
LINES = ["The café isn't 'open' a_b 42", "the THE the", ""]


def _lines(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(LINES)], "line_id long, text string")


def test_tokens_and_counts(spark):
    counts = {r.word: r.n for r in T.word_count(_lines(spark)).collect()}
    assert counts == {"the": 4, "caf": 1, "isn't": 1, "'open'": 1, "a_b": 1, "42": 1}
    top = T.most_frequent_word(_lines(spark), lowercase=False).collect()
    assert [(r.word, r.n) for r in top] == [("the", 2)]
    groups = {r.word: r["values"] for r in T.group_words(_lines(spark)).collect()}
    assert groups["the"] == ["uno"] * 4
    toks = T.tokenize(_lines(spark)).where("line_id = 0").orderBy("pos").collect()
    assert [t.word for t in toks] == ["the", "caf", "isn't", "'open'", "a_b", "42"]
    assert [t.pos for t in toks] == [1, 2, 3, 4, 5, 6]


def test_curly_apostrophe_splits(spark):
    df = spark.createDataFrame([(0, "don’t ﬁne 'x' '")], "line_id long, text string")
    assert [r.word for r in T.tokenize(df).orderBy("pos").collect()] == ["don", "t", "ne", "'x'", "'"]


def test_text_file_round_trip(spark, scratch_dir):
    path = f"{scratch_dir}/corpus"
    rows = ["﻿first line"] + [f"line {i}" for i in range(1, 20000)]
    spark.createDataFrame([(r,) for r in rows], "value string").repartition(1).write.text(path)
    got = read_lines(spark, path).collect()
    assert len(got) == 20000 and got[0].text == "first line"
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        numbered = numbered_lines(spark, path)
        assert numbered.rdd.getNumPartitions() > 3
        got = {r.line_no: r.text for r in numbered.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(got) == list(range(20000))
    assert all(got[i] == f"line {i}" for i in range(1, 20000))


@pytest.mark.parametrize("query,sql", [
    (P.read_book_lines, P.READ_BOOK_LINES_SQL),
    (P.tokenize_lines, P.TOKENIZE_LINES_SQL),
    (P.word_counts, P.WORD_COUNTS_SQL),
    (P.word_counts_case_sensitive, P.WORD_COUNTS_CASE_SENSITIVE_SQL),
    (P.most_frequent_word, P.MOST_FREQUENT_WORD_SQL),
    (P.most_frequent_word_case_sensitive, P.MOST_FREQUENT_WORD_CASE_SENSITIVE_SQL),
    (P.word_occurrence_lists, P.WORD_OCCURRENCE_LISTS_SQL),
    (P.top_words_per_book, P.TOP_WORDS_PER_BOOK_SQL),
    (P.similar_books, P.SIMILAR_BOOKS_SQL),
])
def test_matches_sql(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


def test_similar_books(spark, scratch_dir):
    # Made-up books: 1 and 2 share a rare word, 3 has one of its own, 4 only the word
    # of all books, 5 no word at all, and 6 repeats 1 in capitals.
    books = [(1, "the whale whale sea"), (2, "the whale"), (3, "the lamp"), (4, "the the"), (5, "..."), (6, "THE WHALE WHALE SEA")]
    rows = [(at, book, 0, line) for at, (book, line) in enumerate(books)]
    spark.createDataFrame(rows, "line_id long, book_id long, line_no int, text string").coalesce(1).write.parquet(f"{scratch_dir}/book_lines.parquet")
    got = {(r.book_id, r["rank"]): (r.other_id, round(r.similarity, 9)) for r in P.similar_books(spark, scratch_dir).collect()}
    assert {book for book, _ in got} == {1, 2, 3, 6} and len(got) == 12
    assert got[1, 1] == (6, 1.0) and got[6, 1] == (1, 1.0) and got[1, 2][0] == 2 and got[1, 3] == (3, 0.0)
    # Equal similarities go by id, those of 0 included.
    assert [got[2, rank][0] for rank in (1, 2, 3)] == [1, 6, 3]
    assert [got[3, rank] for rank in (1, 2, 3)] == [(1, 0.0), (2, 0.0), (6, 0.0)]
