"""Jobs over the stored book corpus (``book_lines``).

The ``*_SQL`` constants state the same results in SQL over a view named
``book_lines``, used by the test-suite as an independent check on DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.ordinal import with_ordinal
from sparkmine.operators import text as T
from sparkmine.operators.row_neighbors import nearest_rows
from sparkmine.session import stored_once
from sparkmine.sources.sinks import result_path, write_table
from sparkmine.sources.tables import read_table


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "book_lines")


def read_book_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The corpus as one row per line with the opening byte-order mark
    removed, written as a table."""
    cleaned = T.clean_lines(lines(spark, tables_dir)).select("line_id", "book_id", "text")
    return write_table(cleaned, result_path(spark, tables_dir, "book_lines_clean", output_dir))


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased tokens, one row per occurrence with line and position."""
    return T.tokenize(lines(spark, tables_dir))


def word_counts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Lower-cased word counts over the whole corpus, written as a table."""
    counts = T.word_count(lines(spark, tables_dir))
    return write_table(counts, result_path(spark, tables_dir, "word_counts", output_dir))


def word_counts_case_sensitive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts keeping the original letter case."""
    return T.word_count(lines(spark, tables_dir), lowercase=False)


def most_frequent_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single most frequent lower-cased word."""
    return T.most_frequent_word(lines(spark, tables_dir))


def most_frequent_word_case_sensitive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single most frequent word without case folding."""
    return T.most_frequent_word(lines(spark, tables_dir), lowercase=False)


def word_occurrence_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lower-cased word with the marker 'uno' once per occurrence."""
    return T.group_words(lines(spark, tables_dir), "uno")


def top_words_per_book(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent lower-cased words of every book."""
    return T.top_words_per_group(lines(spark, tables_dir), "book_id", n)


def similar_books(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` books most like each book in their choice of words: the cosine of
    the words' weights, which are high for words that few books use. Books that use
    no word of their own kind are left out."""
    weights = stored_once(T.word_weights(lines(spark, tables_dir), "book_id"))
    words = with_ordinal(weights.select("word").distinct(), "word", "col_id")
    cells = weights.join(words, "word").select(F.col("book_id").alias("row_id"), "col_id", F.col("weight").alias("value"))
    return nearest_rows(cells, words.count(), n, centred=False).select(F.col("id_a").alias("book_id"), "rank", F.col("id_b").alias("other_id"), "similarity")


_TOKENS = r"""
WITH tok AS (
  SELECT line_id, book_id, unnest(regexp_extract_all(text, '[A-Za-z0-9_'']+')) AS raw_word,
         unnest(range(1, len(regexp_extract_all(text, '[A-Za-z0-9_'']+')) + 1)) AS pos
  FROM book_lines
)
"""
READ_BOOK_LINES_SQL = """
SELECT line_id, book_id, CASE WHEN starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END AS text
FROM book_lines"""
TOKENIZE_LINES_SQL = _TOKENS + "SELECT line_id, pos::INT AS pos, lower(raw_word) AS word FROM tok"
WORD_COUNTS_SQL = _TOKENS + "SELECT lower(raw_word) AS word, count(*)::BIGINT AS n FROM tok GROUP BY 1"
WORD_COUNTS_CASE_SENSITIVE_SQL = _TOKENS + "SELECT raw_word AS word, count(*)::BIGINT AS n FROM tok GROUP BY 1"
MOST_FREQUENT_WORD_SQL = WORD_COUNTS_SQL + " ORDER BY n DESC, word LIMIT 1"
MOST_FREQUENT_WORD_CASE_SENSITIVE_SQL = WORD_COUNTS_CASE_SENSITIVE_SQL + " ORDER BY n DESC, word LIMIT 1"
WORD_OCCURRENCE_LISTS_SQL = _TOKENS + """
SELECT lower(raw_word) AS word, list(CAST('uno' AS VARCHAR)) AS "values" FROM tok GROUP BY 1"""
TOP_WORDS_PER_BOOK_SQL = _TOKENS + """
SELECT book_id, rank, word, n FROM (
  SELECT book_id, word, n, (row_number() OVER (PARTITION BY book_id ORDER BY n DESC, word))::INT AS rank
  FROM (SELECT book_id, lower(raw_word) AS word, count(*)::BIGINT AS n FROM tok GROUP BY 1, 2))
WHERE rank <= 10"""

SIMILAR_BOOKS_SQL = _TOKENS + """
, counts AS (
  SELECT book_id, lower(raw_word) AS word, count(*) AS n FROM tok GROUP BY 1, 2
), weights AS (
  SELECT book_id, word, n * ln((SELECT count(DISTINCT book_id) FROM counts)::DOUBLE / count(*) OVER (PARTITION BY word)) AS w
  FROM counts
), norms AS (
  SELECT book_id, sqrt(sum(w * w)) AS norm FROM weights GROUP BY 1 HAVING sum(w * w) > 0
), dots AS (
  SELECT a.book_id, b.book_id AS other_id, sum(a.w * b.w) AS dot FROM weights a JOIN weights b USING (word) GROUP BY 1, 2
), pairs AS (
  SELECT a.book_id, b.book_id AS other_id, coalesce(dot, 0) / (a.norm * b.norm) AS similarity
  FROM norms a JOIN norms b ON a.book_id <> b.book_id
  LEFT JOIN dots d ON d.book_id = a.book_id AND d.other_id = b.book_id
)
SELECT book_id, rank, other_id, similarity FROM (
  SELECT *, (row_number() OVER (PARTITION BY book_id ORDER BY round(similarity, 9) DESC, other_id))::INT AS rank FROM pairs)
WHERE rank <= 5"""
