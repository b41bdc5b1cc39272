"""Did you mean: for each word, the commonest one that is one typing slip away.

Two words are one slip apart if adding, dropping or replacing one character, or
swapping two neighbouring ones, turns one into the other. Such words share a
*form*: one word less a character equals the other, both are equal but for the
character at one place, or both are equal once the pair at one place is sorted.
All words with a form are one slip apart, so each form needs to pass on only its
commonest word, and no pairs of words are compared.

Forms are kept as hashes, computed for every place of a word from running sums, so
that a very long word costs no more than its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefold.operators.ranking import with_position
from linefold.session import shared_dir

# Primes below 2^31 and a base for each; four of them make a hash of 124 bits.
HASHES = [(2147483647, 911382323), (2147483629, 972663749), (2147483587, 357142857), (2147483579, 729486113)]
DROPPED, WHOLE = -2, -1


def _powers(base: int, prime: int, n: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < n:
        powers = np.concatenate([powers, powers * pow(base, len(powers), prime) % prime])
    return powers[:n]


def _forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """position, a, b (hash), place, role for each form of each word."""
    for batch in batches:
        words = batch.column("word").to_pylist()
        positions = batch.column("position").to_numpy()
        length = np.array([len(word) for word in words], np.int64)
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64) + 1
        owner = np.repeat(np.arange(len(words)), length)
        start = np.cumsum(length) - length
        place = np.arange(len(codes)) - start[owner]
        swaps = np.flatnonzero((owner[:-1] == owner[1:]) & (codes[:-1] != codes[1:]))
        hashes = []
        for prime, base in HASHES:
            power = _powers(base, prime, int(length.max(initial=0)) + 1)
            term = codes * power[place] % prime
            sums = np.concatenate([[0], np.cumsum(term)])
            total = (sums[start + length] - sums[start]) % prime
            before = (sums[:-1] - sums[start][owner]) % prime
            after = (total[owner] - before - term) % prime
            dropped = (before + after * pow(base, -1, prime)) % prime
            replaced = (before + after) % prime
            low, high = np.minimum(codes[swaps], codes[swaps + 1]), np.maximum(codes[swaps], codes[swaps + 1])
            ordered = low * power[place[swaps]] % prime + high * power[place[swaps] + 1] % prime
            swapped = (total[owner[swaps]] - term[swaps] - term[swaps + 1] + ordered) % prime
            hashes.append(np.concatenate([total, dropped, replaced, swapped]))
        of = np.concatenate([np.arange(len(words)), owner, owner, owner[swaps]])
        # Whole words meet words less a character; replaced and sorted places meet their like.
        role = np.concatenate([np.full(len(words), WHOLE), np.full(len(owner), DROPPED), 2 * place, 2 * place[swaps] + 1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(positions[of]), pa.array(hashes[0] << 31 | hashes[1]), pa.array(hashes[2] << 31 | hashes[3]), pa.array(role)],
            names=["position", "a", "b", "role"],
        )


def spelling_suggestions(counts: DataFrame) -> DataFrame:
    """word, n, suggestion, n_suggestion for each word that is one slip away from a
    commoner one; ``counts`` has word and n.

    The suggestion is the commonest such word, the smaller (byte order) on a tie.
    """
    shared_dir(counts.sparkSession)
    # The smaller a position, the better a suggestion.
    words = with_position(counts.select("word", "n"), [-F.col("n"), F.col("word")]).checkpoint()
    forms = words.select("position", "word").mapInArrow(_forms, "position long, a long, b long, role long").checkpoint()
    group = F.greatest("role", F.lit(WHOLE)).alias("place")
    best = {role: F.min(F.when(condition, F.col("position"))) for role, condition in {
        "whole": F.col("role") == WHOLE, "dropped": F.col("role") == DROPPED, "alike": F.col("role") >= 0,
    }.items()}
    shared = forms.groupBy("a", "b", group).agg(
        *(value.alias(name) for name, value in best.items()), F.min("position").alias("first"), F.max("position").alias("last")
    ).where(F.col("first") < F.col("last"))
    offered = F.when(F.col("role") == WHOLE, F.col("dropped")).when(F.col("role") == DROPPED, F.col("whole")).otherwise(F.col("alike"))
    chosen = (
        forms.withColumn("place", group)
        .join(shared, ["a", "b", "place"])
        .groupBy("position")
        .agg(F.min(offered).alias("better"))
        .where(F.col("better") < F.col("position"))
    )
    better = words.select(F.col("position").alias("better"), F.col("word").alias("suggestion"), F.col("n").alias("n_suggestion"))
    found = chosen.join(words, "position").join(better, "better")
    return found.where(F.col("n_suggestion") > F.col("n")).select("word", "n", "suggestion", "n_suggestion")
