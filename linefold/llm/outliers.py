"""Reject documents whose statistics are far from those of their language and source.

Centre and spread of each group are minimum-covariance-determinant estimates:
those of the most concentrated three quarters of its documents, so that junk does
not stretch the measure that is to find it. All documents take part; each step is
one grouped aggregation, however large a group is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linefold.llm.textwords import SPACED, byte_class, find_words, mix, slices, window_hashes
from linefold.session import shared_dir

SYMBOLS = np.logical_or.reduce([byte_class((ord(c), ord(c))) for c in "#*$%&|<>"])
REPEATED_WINDOW = 8
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Share of a group's documents that its estimates rest on.
CORE = 0.75
#: Steps of concentration; the estimates settle after a few.
STEPS = 6
#: Groups of fewer documents share the estimates of their language's other small groups.
LEAST_ROWS = 200
#: Least standard deviation of each transformed statistic: closer documents count as equal.
FLOOR = (0.5, 0.25, 0.25, 0.25, 0.25)
#: Squared distance beyond which a document is rejected: chi-squared with 5 degrees of freedom at 0.9999.
CUTOFF = 25.74


def text_statistics(documents: DataFrame) -> DataFrame:
    """doc_id, lang, source and the whole text's STATISTICS; a null text has no words.

    Words stand between white space. word_chars counts their code points,
    n_symbols the characters #*$%&|<>, n_dup_lines the lines with a word that
    equal an earlier one, n_repeat_words the words inside 8-word windows that
    occur more than once.
    """
    columns = documents.select("doc_id", "lang", "source", F.col("text").cast("string"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                arrays = [pa.array(x, pa.int64()) for x in _measure(part.column("text"))]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], *arrays], [*part.schema.names[:3], *STATISTICS])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in columns.schema[:3])
    return columns.mapInArrow(measure, f"{kinds}, {', '.join(f'{name} long' for name in STATISTICS)}")


def _measure(texts: pa.Array) -> tuple[np.ndarray, ...]:
    words = find_words(texts, SPACED)
    data, offsets, rows = words.data, words.offsets, words.rows

    def per_text(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])

    repeated = np.zeros(len(rows) + 1, np.int64)
    windows = window_hashes(words.hashes(lower=False), REPEATED_WINDOW)
    inside = np.flatnonzero(rows[: len(windows)] == rows[len(rows) - len(windows) :])
    again = inside[_recurring(windows[inside], rows[inside])[0]]
    np.add.at(repeated, again, 1)
    np.add.at(repeated, again + REPEATED_WINDOW, -1)

    starts = np.union1d(offsets[:-1], np.flatnonzero(data == 10) + 1)
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends -= (data[ends - 1] == 10) & (ends > starts)
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    lines = np.searchsorted(offsets, starts, "right") - 1
    later = _recurring(words.span_hashes(starts, ends, lower=False), lines)[1]

    return (
        words.counts,
        per_text(SPACED[data] & (data & 0xC0 != 0x80)),
        per_text(SYMBOLS[data]),
        np.bincount(lines[later], minlength=len(texts)),
        np.bincount(rows[np.cumsum(repeated[:-1]) > 0], minlength=len(texts)),
    )


def _recurring(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of values that their row holds more than once, and of all but the first of each."""
    keys = hashes ^ mix(rows.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    return order[np.append(same, False) | np.insert(same, 0, False)] if len(keys) else order, order[1:][same]


def vector(words: Column, chars: Column, symbols: Column, lines: Column, repeats: Column) -> Column:
    """The statistics on scales where documents of a kind lie close together."""
    share = lambda part: F.sqrt(part / F.greatest(words, F.lit(1)))
    return F.array(F.log1p(words), chars / F.greatest(words, F.lit(1)) / 4, 2 * share(symbols), 2 * share(lines), 2 * share(repeats))


def robust_distances(statistics: DataFrame) -> DataFrame:
    """Adds distance: the squared Mahalanobis distance from the robust centre of the row's language and source.

    Documents without a word are left out of the estimates and have a null
    distance. Null languages and sources form groups of their own.
    """
    shared_dir(statistics.sparkSession)
    sizes = statistics.groupBy("lang", "source").agg(F.count("*").alias("n"))
    sizes = sizes.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), F.when(F.col("n") >= LEAST_ROWS, F.struct("source")).alias("own"))
    rows = statistics.join(sizes, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    rows = rows.select(
        *statistics.columns,
        F.to_json(F.struct("lang", "own"), {"ignoreNullFields": "false"}).alias("group"),
        F.when(F.col("n_words") > 0, vector(*map(F.col, STATISTICS))).alias("x"),
    ).checkpoint()
    core = rows.where("x is not null").select("group", "x")
    size = len(STATISTICS)
    middle = core.groupBy("group").agg(*(F.percentile_approx(F.col("x")[i], 0.5, 1000).alias(f"m{i}") for i in range(size)))
    apart = core.join(middle, "group").groupBy("group").agg(
        F.array(*(F.first(f"m{i}") for i in range(size))).alias("centre"),
        F.array(*(1.4826 * F.percentile_approx(F.abs(F.col("x")[i] - F.col(f"m{i}")), 0.5, 1000) for i in range(size))).alias("spread"),
    )
    estimates = apart.select("group", "centre", F.array(*(F.when(F.lit(i == j), F.pow(F.col("spread")[i], 2)).otherwise(0.0) for i in range(size) for j in range(size))).alias("covariance"))
    for _ in range(STEPS):
        near = core.join(_whitened(estimates), "group").select("group", "x", _distance().alias("distance"))
        limit = near.groupBy("group").agg(F.percentile_approx("distance", CORE, 1000).alias("limit"))
        estimates = _moments(near.join(limit, "group").where("distance <= limit")).checkpoint()
    result = rows.join(_whitened(estimates), "group", "left")
    return result.select(*statistics.columns, _distance().alias("distance"))


def _moments(rows: DataFrame) -> DataFrame:
    size = len(STATISTICS)
    x = [F.col("x")[i] for i in range(size)]
    sums = rows.groupBy("group").agg(
        F.array(*map(F.avg, x)).alias("centre"),
        F.array(*(F.covar_pop(x[i], x[j]) for i in range(size) for j in range(size))).alias("covariance"),
    )
    return sums


def _whitened(estimates: DataFrame) -> DataFrame:
    """centre and, as whiten, the matrix that turns differences from it into independent unit ones."""
    size = len(STATISTICS)

    def invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                # the spread of the nearest CORE of normal data, seen as all of it
                covariance = np.stack(frame["covariance"]).reshape(-1, size, size) * 1.6
                covariance += np.diag(np.square(FLOOR))
                inverse = np.linalg.inv(np.linalg.cholesky(covariance))
                yield pd.DataFrame({"group": frame["group"], "centre": frame["centre"], "whiten": list(inverse.reshape(-1, size * size))})

    return estimates.select("group", "centre", "covariance").mapInPandas(invert, "group string, centre array<double>, whiten array<double>")


def _distance() -> Column:
    size = len(STATISTICS)
    apart = [F.col("x")[i] - F.col("centre")[i] for i in range(size)]
    return sum(F.pow(sum(F.col("whiten")[size * i + j] * apart[j] for j in range(i + 1)), 2) for i in range(size))


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """doc_id, the STATISTICS, base_failed, distance and kept for every document.

    base_failed: fewer than 20 words, or more than 30 % of them repeated. Others
    are kept unless their distance exceeds CUTOFF.
    """
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = robust_distances(text_statistics(documents))
    return rows.select("doc_id", *STATISTICS, base.alias("base_failed"), "distance", (~base & (F.col("distance") <= CUTOFF)).alias("kept"))
