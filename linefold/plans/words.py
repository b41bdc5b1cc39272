"""Word queries over the prose line table of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linefold.operators import sketches, words
from linefold.plans import tables


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every token in the prose."""
    return words.word_count(tables.prose(spark, folder))


def top_k_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most frequent tokens, the smaller word winning a tie."""
    return words.top_k_words(tables.prose(spark, folder), k)


def words_sorted_bytewise(spark: SparkSession, folder: str) -> DataFrame:
    """The full word count with each word's place in byte order."""
    return words.words_sorted_bytewise(tables.prose(spark, folder))


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Exact token count and a HyperLogLog++ estimate of distinct words."""
    return sketches.approx_distinct_total(words.token_rows(tables.prose(spark, folder)), "word")


def approx_heavy_hitter_words(spark: SparkSession, folder: str, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """Words holding at least a phi share of tokens, counts within eps*N."""
    return sketches.heavy_hitters(words.token_rows(tables.prose(spark, folder)), phi, eps)


# DuckDB SQL stating each query's result over the line tables.

WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM ({tables.TOKENS_SQL}) GROUP BY word"
FREQUENT_WORDS_SQL = f"SELECT word, n FROM ({WORD_COUNT_SQL}) WHERE n >= 2"
TOP_K_WORDS_SQL = f"""
SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS position FROM ({WORD_COUNT_SQL}) QUALIFY position <= 10
"""
WORDS_SORTED_BYTEWISE_SQL = f"SELECT word, n, row_number() OVER (ORDER BY word) AS position FROM ({WORD_COUNT_SQL})"
