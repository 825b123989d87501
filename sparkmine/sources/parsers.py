"""Parsers from raw text fields to typed rows, with quarantine.

Each ``parse_*`` function takes a DataFrame holding an id column and a raw
text column and returns ``(valid, invalid)``: the typed rows, and the rows
set aside as ``(id, raw)`` for inspection. Both are lazy; the validity test
is a single column expression, so parsing runs inside whole-stage code
generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The byte-order mark that may open a text file.
BOM = "﻿"

# Characters that separate item codes in a basket: space, tab, CR, LF.
BASKET_TOKEN = r"[^ \t\r\n]+"
# In the patterns below, "$" would also match before a closing line end.
# A non-negative decimal integer written with digits only.
DIGITS = r"^[0-9]+\z"
# A plain decimal: optional minus, digits, optionally a point and digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
# One rating token: a single digit 0 to 5.
RATING_TOKEN = r"^[0-5]\z"
# Any integer, and any decimal number, with or without an exponent.
INTEGER = r"^-?[0-9]+\z"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

RATING_WIDTH = 300
FEATURE_WIDTH = 58


def strip_bom(text: Column) -> Column:
    """Remove one leading U+FEFF; any other occurrence stays."""
    return F.when(text.startswith(BOM), F.substr(text, F.lit(2))).otherwise(text)


def basket_items(text: Column) -> Column:
    """Maximal runs of characters other than space, tab, CR and LF, in
    written order with repeats kept; blank or null text gives ``[]``."""
    return F.coalesce(
        F.regexp_extract_all(text, F.lit(BASKET_TOKEN), 0),
        F.array().cast("array<string>"),
    )


def trim_ends(text: Column, chars: str) -> Column:
    """Remove the characters in ``chars`` (any of space, tab, CR) from both ends."""
    escaped = "".join({" ": " ", "\t": r"\t", "\r": r"\r"}[c] for c in chars)
    return F.regexp_replace(text, f"^[{escaped}]+|[{escaped}]+$", "")


def _is_long(text: Column) -> Column:
    """Digits only, and the value fits in a signed 64-bit integer."""
    return text.rlike(DIGITS) & text.try_cast("bigint").isNotNull()


def _quarantine(flagged: DataFrame, id_col: str, raw_col: str) -> DataFrame:
    return flagged.where(~F.col("_ok")).select(F.col(id_col), F.col(raw_col).alias("raw"))


def parse_sessions(raw: DataFrame) -> DataFrame:
    """One basket per session: copies of a session (rows sharing
    ``session_id``) collapse to one row and ``items`` becomes an array of codes.

    The de-duplication shuffles on ``session_id`` only, which spreads evenly
    however skewed visitors or items are.
    """
    return raw.dropDuplicates(["session_id"]).select(
        "session_id", "visitor_id", "started_at", "loaded_at",
        basket_items(F.col("items")).alias("items"),
    )


def parse_friend_lists(raw: DataFrame, id_col: str = "line_id", line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Parse ``USER<TAB>FRIEND,FRIEND,...`` lines.

    Spaces and CRs are trimmed at both ends and the line splits at its first
    tab. The user must be a decimal integer of digits only that fits in 64
    bits; no tab means no friends. Friend entries are split on commas, trimmed
    of spaces, empty entries ignored, and each must be such an integer. Any
    failure sets the whole line aside. Friends keep their written order, with
    repeats and self-mentions.
    """
    line = trim_ends(F.col(line_col), " \r")
    tab = F.instr(line, "\t")
    user_text = F.substring_index(line, "\t", 1)
    rest = F.when(tab > 0, F.substr(line, tab + F.lit(1))).otherwise(F.lit(""))
    entries = F.filter(
        F.transform(F.split(rest, ","), lambda e: F.trim(e, F.lit(" "))),
        lambda e: e != "",
    )
    flagged = raw.select(
        F.col(id_col), F.col(line_col), user_text.alias("_user"), entries.alias("_entries"),
    ).withColumn(
        "_ok",
        F.coalesce(_is_long(F.col("_user")) & F.forall("_entries", _is_long), F.lit(False)),
    )
    valid = flagged.where("_ok").select(
        F.col(id_col),
        F.col("_user").try_cast("bigint").alias("user"),
        F.transform("_entries", lambda e: e.try_cast("bigint")).alias("friends"),
    )
    return valid, _quarantine(flagged, id_col, line_col)


def parse_rating_rows(
    raw: DataFrame, id_col: str = "row_id", text_col: str = "ratings", width: int = RATING_WIDTH,
    token: str = RATING_TOKEN,
) -> tuple[DataFrame, DataFrame]:
    """Parse dense rating lines into ``(row_id, values array<double>)``.

    Spaces, tabs and CRs are trimmed at both ends and the line splits on runs
    of spaces. A row is valid only with exactly ``width`` tokens that match the
    pattern ``token``, by default a single digit 0 to 5. Token ``k`` is column
    ``k``; 0 means not rated.
    """
    tokens = F.split(trim_ends(F.col(text_col), " \t\r"), " +")
    flagged = raw.select(F.col(id_col), F.col(text_col), tokens.alias("_tokens")).withColumn(
        "_ok",
        F.coalesce(
            (F.size("_tokens") == width) & F.forall("_tokens", lambda t: t.rlike(token)),
            F.lit(False),
        ),
    )
    valid = flagged.where("_ok").select(
        F.col(id_col).alias("row_id"),
        F.transform("_tokens", lambda t: t.try_cast("double")).alias("values"),
    )
    return valid, _quarantine(flagged, id_col, text_col)


def rating_cells(rows: DataFrame) -> DataFrame:
    """Sparse cells ``(row_id, col_id, value)`` of the rated (non-zero) entries."""
    return (
        rows.select("row_id", F.posexplode("values").alias("col_id", "value"))
        .where(F.col("value") != 0)
        .select("row_id", F.col("col_id").cast("bigint"), "value")
    )


def parse_vectors(
    raw: DataFrame, id_col: str = "point_id", text_col: str = "line", width: int = FEATURE_WIDTH,
    token: str = PLAIN_DECIMAL,
) -> tuple[DataFrame, DataFrame]:
    """Parse space-separated decimals into ``(id, vector array<double>)``.

    Spaces, tabs and CRs are trimmed at both ends and the line splits on runs
    of spaces. A line is valid only with exactly ``width`` tokens that match the
    pattern ``token``, by default a plain decimal (optional minus, digits,
    optional point and digits).
    """
    tokens = F.split(trim_ends(F.col(text_col), " \t\r"), " +")
    flagged = raw.select(F.col(id_col), F.col(text_col), tokens.alias("_tokens")).withColumn(
        "_ok",
        F.coalesce(
            (F.size("_tokens") == width) & F.forall("_tokens", lambda t: t.rlike(token)),
            F.lit(False),
        ),
    )
    valid = flagged.where("_ok").select(
        F.col(id_col),
        F.transform("_tokens", lambda t: t.try_cast("double")).alias("vector"),
    )
    return valid, _quarantine(flagged, id_col, text_col)
