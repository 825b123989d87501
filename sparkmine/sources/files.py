"""Load the five kinds of plain text file into the tables that the jobs read.

Every source goes through the same steps: number the lines, parse them by the source's
own rules, store the parsed rows with their line numbers, and set aside what did not
parse in one quarantine table for all sources. A line's number does not depend on how
Spark splits the files for reading.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.text import words
from sparkmine.sources import parsers
from sparkmine.sources.sinks import write_table
from sparkmine.sources.text import numbered_lines


@dataclass(frozen=True)
class TextSource:
    """How one kind of file becomes a table.

    ``parse`` takes lines (line_no, text) and returns the parsed rows with their
    line_no, and the line_no and raw text of those that did not parse. ``elements``
    counts what a parsed row holds.
    """

    parse: Callable[[DataFrame], tuple[DataFrame, DataFrame]]
    elements: Column


def _every_line(name: str, parse: Callable[[Column], Column]) -> Callable[[DataFrame], tuple[DataFrame, DataFrame]]:
    """For files whose lines are all valid."""

    def parsed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        return lines.select("line_no", parse(F.col("text")).alias(name)), lines.limit(0).withColumnRenamed("text", "raw")

    return parsed


def _ratings(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    valid, invalid = parsers.parse_rating_rows(lines, "line_no", "text")
    return valid.withColumnRenamed("row_id", "line_no"), invalid


def text_sources() -> Mapping[str, TextSource]:
    """The sources by name: books, friend lists, browsing sessions, rating rows and feature points."""
    return {
        "books": TextSource(_every_line("words", lambda text: words(parsers.strip_bom(text))), F.size("words")),
        "friends": TextSource(lambda lines: parsers.parse_friend_lists(lines, "line_no", "text"), F.size("friends")),
        "sessions": TextSource(_every_line("items", parsers.basket_items), F.size("items")),
        "ratings": TextSource(_ratings, F.size(F.filter("values", lambda value: value != 0))),
        "points": TextSource(lambda lines: parsers.parse_vectors(lines, "line_no", "text"), F.size("vector")),
    }


def load_files(spark: SparkSession, paths: Mapping[str, str], output_dir: str) -> DataFrame:
    """Load the text path of each source in ``paths`` (a file, or a folder of files that
    continue each other in the order of their names) and report what was found.

    Writes ``<output_dir>/<source>``, the parsed rows with their line_no (from 0), and
    ``<output_dir>/quarantine``: source, line_no and raw. Only LF, CR and CR LF end a
    line. Returns one row for each source: lines, valid, elements (what the valid lines
    hold), first_invalid and last_invalid (the lowest and highest line_no set aside).
    """
    sources = text_sources()
    reports, aside = [], []
    for name, path in paths.items():
        valid, invalid = sources[name].parse(numbered_lines(spark, path))
        stored = write_table(valid, f"{output_dir}/{name}")
        reports.append(stored.agg(
            F.lit(name).alias("source"), F.count(F.lit(1)).alias("valid"), F.coalesce(F.sum(sources[name].elements), F.lit(0)).alias("elements"),
        ))
        aside.append(invalid.select(F.lit(name).alias("source"), "line_no", "raw"))
    invalid = write_table(reduce(DataFrame.unionByName, aside), f"{output_dir}/quarantine").groupBy("source").agg(
        F.count(F.lit(1)).alias("_invalid"), F.min("line_no").alias("first_invalid"), F.max("line_no").alias("last_invalid"),
    )
    return reduce(DataFrame.unionByName, reports).join(invalid, "source", "left").select(
        "source", (F.col("valid") + F.coalesce("_invalid", F.lit(0))).alias("lines"), "valid", "elements", "first_invalid", "last_invalid",
    )
