"""Tokenising Column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a maximal run of Unicode letters or decimal digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def unicode_words(text: Column) -> Column:
    """Array of the words of ``text``, each lower-cased; null text gives an empty array."""
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    return F.transform(F.coalesce(words, F.array().cast("array<string>")), lambda w: F.lower(w))


def ascii_letter_tokens(text: Column) -> Column:
    """Keep ASCII letters and white space, lower-case, split on white space (empty
    tokens are removed by the caller)."""
    kept = F.lower(F.regexp_replace(text, r"[^A-Za-z\s]", ""))
    return F.split(kept, r"\s+")
