"""Word tokens.

A token is a maximal run of ASCII letters, digits, underscore and the
straight apostrophe, matched on the text as stored. Every other character
separates tokens, so accented and non-Latin letters, ligatures and curly
apostrophes split words ('café' gives 'caf'); outer apostrophes stay part of
the token. This is the behaviour of an ASCII ``[\\w']+`` match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[A-Za-z0-9_']+"


def words(text: Column, lowercase: bool = True, pattern: str = WORD_PATTERN) -> Column:
    """Array of the tokens of ``text`` in order, lower-cased if asked.

    Tokens are ASCII, so Spark's ``lower`` is the ASCII lower-casing here.
    """
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)
    if lowercase:
        tokens = F.transform(tokens, F.lower)
    return tokens
