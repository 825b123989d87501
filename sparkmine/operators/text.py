"""Word statistics over a corpus of text lines.

Lines are rows with a ``text`` column. Tokens are ASCII word runs (see
:mod:`sparkmine.functions.text`), lower-cased unless ``lowercase=False``.
Counting uses partial aggregation, so the most common words (which dominate
any corpus) cost one partial row per partition in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.functions.ranking import top_n, top_n_per_group
from sparkmine.functions.text import WORD_PATTERN, words
from sparkmine.session import stored_once
from sparkmine.sources.parsers import strip_bom


def clean_lines(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Remove one leading byte-order mark from each line; nothing else changes."""
    return lines.withColumn(text_col, strip_bom(F.col(text_col)))


def tokenize(lines: DataFrame, lowercase: bool = True, id_col: str = "line_id", pattern: str = WORD_PATTERN) -> DataFrame:
    """``(id, pos, word)``: one row per token occurrence, ``pos`` 1-based
    within its line."""
    return lines.select(
        F.col(id_col), F.posexplode(words(F.col("text"), lowercase, pattern)).alias("pos", "word"),
    ).select(id_col, (F.col("pos") + 1).alias("pos"), "word")


def word_count(lines: DataFrame, lowercase: bool = True, pattern: str = WORD_PATTERN) -> DataFrame:
    """``(word, n)``: occurrences of each word over all lines."""
    return (
        lines.select(F.explode(words(F.col("text"), lowercase, pattern)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def most_frequent_word(lines: DataFrame, lowercase: bool = True) -> DataFrame:
    """The single most frequent word; ties go to the word first in code-point
    order. A global answer, computed from the complete counts."""
    return top_n(word_count(lines, lowercase), [F.col("n").desc(), F.col("word").asc()], 1, rank_col=None)


def group_words(lines: DataFrame, value: str = "uno", lowercase: bool = True) -> DataFrame:
    """``(word, values)``: for each word, ``value`` once per occurrence.

    The list is rebuilt from the word's count rather than gathered occurrence
    by occurrence, so no occurrence travels through the shuffle.
    """
    counts = word_count(lines, lowercase)
    return counts.select("word", F.array_repeat(F.lit(value), F.col("n").cast("int")).alias("values"))


def word_count_per_group(lines: DataFrame, group: str, lowercase: bool = True) -> DataFrame:
    """``(group, word, n)``: occurrences of each word in each group of lines."""
    return (
        lines.select(group, F.explode(words(F.col("text"), lowercase)).alias("word"))
        .groupBy(group, "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def word_weights(lines: DataFrame, group: str) -> DataFrame:
    """``(group, word, weight)``: how strongly a word marks a group: its occurrences
    there times ``ln(groups / groups with the word)``, over the groups with words.
    Words of all groups weigh nothing and are left out."""
    counts = stored_once(word_count_per_group(lines, group))
    groups = counts.select(group).distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_groups")).where(F.col("_groups") < groups)
    return counts.join(spread, "word").select(
        group, "word", (F.col("n") * F.log(F.lit(float(groups)) / F.col("_groups"))).alias("weight"),
    )


def top_words_per_group(lines: DataFrame, group: str, n: int = 10, lowercase: bool = True) -> DataFrame:
    """``(group, rank, word, n)``: the ``n`` most frequent words of each group;
    ties go to the word first in code-point order."""
    counts = word_count_per_group(lines, group, lowercase)
    ranked = top_n_per_group(counts, group, [F.col("n").desc(), F.col("word").asc()], n)
    return ranked.select(group, "rank", "word", "n")
