"""Splitting text into words, as JVM regular expressions.

A word is a maximal run of Unicode letters (any script, ideographs
included), combining marks and decimal digits.  A straight (') or curly (’)
apostrophe joins two such runs, so "didn't" and "o'clock" are single words.
Everything else - punctuation, symbols, emoji, any white space - separates
words and is never part of one.  Case, accents and code points are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHARS = r"[\p{L}\p{M}\p{Nd}]"
WORD_PATTERN = rf"{WORD_CHARS}+(?:['’]{WORD_CHARS}+)*"


def words(text) -> Column:
    """Array of the words of ``text`` in order (null for null text, empty for blank)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(col, F.lit(WORD_PATTERN), 0)
