"""Word statistics over document texts.

Texts are exploded into one row per token and counted with a decomposable aggregate, so
frequent words are combined map-side before the shuffle; stop words are removed before
counting, by a literal set for a given list and an anti join for a table of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.text import ascii_letter_tokens, unicode_words
from tidewater.sources.tables import load

#: Default stop words of the keyword ranking.
KEYWORD_STOP_WORDS = ["the", "a", "an", "and", "of", "to", "in", "is", "it", "that", "for", "on", "with", "as", "was", "this"]


def drop_stop_words(tokens: DataFrame, col: str, stop_words: Sequence[str] | DataFrame | None) -> DataFrame:
    if stop_words is None:
        return tokens
    if isinstance(stop_words, DataFrame):
        words = stop_words.select(F.lower(F.col(stop_words.columns[0])).alias(col)).distinct()
        return tokens.join(words, col, "left_anti")
    lowered = sorted({w.lower() for w in stop_words})
    return tokens.where(~F.col(col).isin(lowered)) if lowered else tokens


def word_frequencies(
    docs: DataFrame, text_col: str = "text", prefix: str = "", stop_words: Sequence[str] | DataFrame | None = None
) -> DataFrame:
    """Occurrences of lower-cased Unicode words, optionally only words starting with the
    lower-cased ``prefix`` and without stop words."""
    words = docs.select(F.explode(unicode_words(F.col(text_col))).alias("word"))
    if prefix:
        words = words.where(F.col("word").startswith(prefix.lower()))
    words = drop_stop_words(words, "word", stop_words)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count(spark: SparkSession, table_dir: str, prefix: str = "", stop_words: Sequence[str] | None = None) -> DataFrame:
    return word_frequencies(load(spark, table_dir, "documents").select("text"), "text", prefix, stop_words)


def top_keywords(docs: DataFrame, text_col: str = "text", stop_words=KEYWORD_STOP_WORDS, k: int = 10) -> DataFrame:
    """The k most frequent ASCII-letter keywords (count desc, word asc), ranked 1..k."""
    tokens = docs.select(F.explode(ascii_letter_tokens(F.col(text_col))).alias("word")).where(F.col("word") != "")
    counts = drop_stop_words(tokens, "word", stop_words).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), "word").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), "word")).cast("int")
    return top.select(rank.alias("rank"), "word", "n")


def keyword_ranking(spark: SparkSession, table_dir: str, stop_words: Sequence[str] = KEYWORD_STOP_WORDS, k: int = 10) -> DataFrame:
    return top_keywords(load(spark, table_dir, "documents").select("text"), "text", stop_words, k)


#: Word frequencies, in SQL.
WORD_COUNT_SQL = r"""
SELECT lower(w) AS word, count(*) AS n FROM (SELECT unnest(regexp_extract_all(text, '[\p{L}\p{Nd}]+')) AS w FROM documents)
GROUP BY 1
"""

#: Top ten keywords, in SQL.
KEYWORD_RANKING_SQL = r"""
WITH t AS (SELECT unnest(string_split_regex(lower(regexp_replace(text, '[^A-Za-z\s]', '', 'g')), '\s+')) AS word FROM documents),
c AS (SELECT word, count(*) AS n FROM t WHERE word <> '' AND word NOT IN
      ('the', 'a', 'an', 'and', 'of', 'to', 'in', 'is', 'it', 'that', 'for', 'on', 'with', 'as', 'was', 'this') GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM c ORDER BY n DESC, word LIMIT 10
"""
