"""Word counts over line tables.

Tokens are maximal runs of non-ASCII-whitespace characters, with case,
punctuation and Unicode form kept. Counting is a two-phase aggregate: each task
counts its own tokens before the shuffle, so the shuffle carries one row per
distinct word per task however often a word repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefold.functions.text import explode_tokens
from linefold.operators.ranking import top_k, with_position


def token_rows(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """One row per token occurrence: ``word``."""
    return lines.select(explode_tokens(F.col(text_col)).alias("word"))


def word_count(lines: DataFrame, text_col: str = "value", min_count: int = 1) -> DataFrame:
    """``word``, ``n``: occurrences of each distinct token, keeping words seen
    at least ``min_count`` times."""
    counts = token_rows(lines, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts if min_count <= 1 else counts.where(F.col("n") >= min_count)


def top_k_words(lines: DataFrame, k: int = 10, text_col: str = "value") -> DataFrame:
    """The k most frequent words; the smaller word (byte order) wins a tie."""
    return top_k(word_count(lines, text_col), [F.desc("n"), F.asc("word")], k).select("word", "n", "position")


def words_sorted_bytewise(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """The full word count with each word's position in byte order."""
    return with_position(word_count(lines, text_col), [F.col("word")]).select("word", "n", "position")
