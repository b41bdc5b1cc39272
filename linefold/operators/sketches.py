"""Approximate aggregates in bounded memory.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Greenwald-Khanna summaries (``percentile_approx``); both are mergeable
partial aggregates, so each task keeps a fixed-size sketch per group and only
sketches cross the shuffle.

Heavy hitters use mergeable Misra-Gries summaries: every partition keeps at
most ``ceil(1/eps)`` counters, the summaries are added up per word, and the
(k+1)-th largest merged counter is subtracted. Every estimate then lies within
eps*N below the true count, so reporting words whose estimate reaches
(phi - eps)*N returns every word with at least phi*N occurrences and none with
fewer than (phi - eps)*N.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefold.session import shared_dir


def approx_distinct_by(df: DataFrame, keys: list[str], column: str, name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``column`` values per key."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(column, rsd).cast("bigint").alias(name))


def approx_distinct_total(df: DataFrame, column: str, rsd: float = 0.005) -> DataFrame:
    """One row: exact row count (``n_tokens``) and distinct estimate.

    rsd 0.005 gives 2^16 registers, a standard error near 0.4%; the sketch
    costs the same whatever the number of rows.
    """
    return df.agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.approx_count_distinct(column, rsd).cast("bigint").alias("n_distinct_est"),
    )


def approx_quantiles_by(
    df: DataFrame, key: str, column: str, quantiles: list[float], names: list[str], accuracy: int = 10_000
) -> DataFrame:
    """Exact count ``m`` and approximate quantiles per key; each reported
    value is a value of the column whose rank is within m/accuracy of the
    exact quantile's rank."""
    q = F.percentile_approx(column, quantiles, accuracy)
    agg = df.groupBy(key).agg(F.count(F.lit(1)).alias("m"), q.alias("_q"))
    return agg.select(key, "m", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def _misra_gries(capacity: int):
    """Per-partition summary of at most ``capacity`` counters."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            words = batch["word"]
            total += len(words)
            counters = counters.add(words.value_counts(), fill_value=0).astype("int64")
            if len(counters) > capacity:
                # Subtract the (capacity+1)-th largest count; drop what falls to zero.
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pd.DataFrame(
            {"word": counters.index.astype(str), "n": counters.values.astype("int64"), "tokens": 0}
        )
        yield pd.DataFrame({"word": [None], "n": [0], "tokens": [total]})

    return summarize


def heavy_hitters(words: DataFrame, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """word, n_est for words holding at least a ``phi`` share of all tokens.

    ``words`` has one row per token occurrence in column ``word``.
    """
    if not 0 < eps < phi <= 1:
        raise ValueError("need 0 < eps < phi <= 1")
    capacity = math.ceil(1 / eps)
    summaries = words.select("word").mapInPandas(_misra_gries(capacity), "word string, n long, tokens long")
    merged = summaries.groupBy("word").agg(F.sum("n").alias("n"), F.sum("tokens").alias("tokens"))
    shared_dir(words.sparkSession)
    merged = merged.checkpoint(eager=True)
    total = merged.where(F.col("word").isNull()).first()["tokens"]
    counters = merged.where(F.col("word").isNotNull()).select("word", "n")
    # Merging summaries can leave more than `capacity` counters; the (capacity+1)-th
    # largest is the amount every estimate is reduced by.
    kth = counters.orderBy(F.desc("n")).limit(capacity + 1).agg(F.count(F.lit(1)), F.min("n")).first()
    cut = kth[1] if kth[0] > capacity else 0
    threshold = (phi - eps) * (total or 0)
    return counters.select("word", (F.col("n") - F.lit(cut)).alias("n_est")).where(
        (F.col("n_est") > 0) & (F.col("n_est") >= F.lit(threshold))
    )
