"""Code texts word by word, in order, with bit predictors that see the words before.

Frequent words have binary codes, shorter the more frequent they are; one further
code stands for any other word. Each bit of a code is predicted by how often it
was 0 and 1 at this place of the code in the training texts: overall, after the
word before, and after the two words before. These counts lie in hashed tables.
The predictions are mixed in the logistic domain. How often the contexts were met
selects the weights, which then adapt to each text as it is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from linefold.llm.textwords import SPACED, find_words, slices

CONTEXTS = 3
#: Slots of each context's table, which is sent to all tasks. Contexts that share a slot blur each other.
SLOTS = 1 << 21
#: Steps of Newton's method that fit the weights.
STEPS = 4
#: Words of a text between two changes of its weights.
STRIDE = 64
_PARTS, _PIECE, _DEEPEST, _FINE = 32, 1 << 15, 30, 8
_GATES = 16
#: Curvature that a text must outweigh to move its own weights.
_INERTIA = 400.0


@dataclass
class Codes:
    """keys: sorted hashes of the frequent words. codes (left-aligned) and lengths: theirs, then that of any other word."""

    keys: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, n: np.ndarray, others: int) -> Codes:
        """Codes for words that occur n times, and for others, the number of all other words' occurrences."""
        n = np.maximum(np.append(n, others), 1).astype(float)
        lengths = np.clip(np.ceil(np.log2(n.sum() / n)), 1, _DEEPEST).astype(np.int64)
        order = np.argsort(lengths, kind="stable")
        widths = np.int64(1) << (_DEEPEST - lengths[order])
        codes = np.empty(len(n), np.int64)
        codes[order] = np.cumsum(widths) - widths
        return cls(keys, codes, lengths)

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The code number of each word and end, the text it is in, and its place there."""
        words = find_words(texts, SPACED)
        hashes, rows, size = words.hashes().view(np.int64), words.rows, len(texts)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        tokens = np.full(len(hashes) + size, np.searchsorted(self.keys, 0))
        tokens[np.arange(len(hashes)) + rows] = np.where(self.keys[at] == hashes, at, len(self.keys))
        counts = words.counts + 1
        return tokens, np.repeat(np.arange(size), counts), np.arange(len(tokens)) - np.repeat(np.cumsum(counts) - counts, counts)

    def bits(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Runs of bits: their values, a slot for each context, the text, and the stride within its part of the run."""
        tokens, rows, places = self.tokens(texts)
        last = np.where(places > 0, np.roll(tokens, 1) + 2, 1).astype(np.uint64)
        earlier = np.where(places > 1, np.roll(tokens, 2) + 2, 1).astype(np.uint64)
        after = last * np.uint64(0x9E3779B97F4A7C15)
        seeds = (np.zeros_like(after), after, (after ^ after >> np.uint64(29)) + earlier * np.uint64(0xD6E8FEB86659FD93))
        for start in range(0, len(tokens), _PIECE):
            here = slice(start, start + _PIECE)
            lengths, codes = self.lengths[tokens[here]], self.codes[tokens[here]]
            of = np.repeat(np.arange(len(lengths)), lengths)
            depth = np.arange(len(of)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            ahead = codes[of] | 1 << _DEEPEST
            nodes = (ahead >> (_DEEPEST - depth)).astype(np.uint64) * np.uint64(0xA0761D6478BD642F)
            slots = []
            for seed in seeds:
                mixed = seed[here][of] + nodes
                mixed ^= mixed >> np.uint64(32)
                slots.append((mixed * np.uint64(0xE7037ED1A0B428DB) >> np.uint64(43)).astype(np.int64))
            yield (ahead >> (_DEEPEST - 1 - depth) & 1).astype(bool), np.stack(slots), rows[here][of], (np.minimum(places[here], np.arange(len(lengths))) // STRIDE).astype(np.int16)[of]


@dataclass
class Table:
    """By context and slot: the log-odds of a 1, in eighths, and from 0 to 3 how often it was met."""

    odds: np.ndarray
    met: np.ndarray

    @classmethod
    def empty(cls) -> Table:
        return cls(np.zeros((CONTEXTS, SLOTS), np.int8), np.zeros((CONTEXTS, SLOTS), np.int8))

    def look_up(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The predictions of each context, and the gate."""
        x = np.stack([odds[at] for odds, at in zip(self.odds, slots, strict=True)]) / np.float32(_FINE)
        return x, self.met[1][slots[1]].astype(np.int64) * 4 + self.met[2][slots[2]]


def count_contexts(texts: DataFrame, codes: Codes) -> tuple[Table, Table]:
    """Tables of the texts (text, apart) that are not apart, and of all."""
    shared = texts.sparkSession.sparkContext.broadcast(codes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CONTEXTS, 4 * SLOTS), np.int32)
        for batch in batches:
            for part in slices(batch):
                apart = part.column("apart").to_numpy(zero_copy_only=False)
                for values, slots, rows, _ in shared.value.bits(part.column("text")):
                    group = (apart[rows] * 2 + values) * SLOTS
                    for table, at in zip(total, slots, strict=True):
                        np.add.at(table, group + at, np.int32(1))
        total = total.reshape(CONTEXTS, 4, _PARTS, -1)
        for context in range(CONTEXTS):
            for part in range(_PARTS):
                yield pa.RecordBatch.from_pydict({"part": pa.array([context * _PARTS + part], pa.int32()), "counts": [compressed(total[context, :, part])]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
                totals[part] = totals.get(part, 0) + decompressed(counts.as_buffer()).reshape(4, -1).astype(np.int64)
        for part, (zeros, ones, more_zeros, more_ones) in totals.items():
            tables = b"".join(_summary(*pair) for pair in ((zeros, ones), (zeros + more_zeros, ones + more_ones)))
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": [tables]})

    schema = "part int, counts binary"
    tables = Table.empty(), Table.empty()
    width = SLOTS // _PARTS
    for part, found in texts.mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        context, place = divmod(part, _PARTS)
        odds, met, all_odds, all_met = np.frombuffer(found, np.int8).reshape(4, width)
        for table, values in zip(tables, ((odds, met), (all_odds, all_met)), strict=True):
            table.odds[context, place * width : (place + 1) * width], table.met[context, place * width : (place + 1) * width] = values
    return tables


def compressed(counts: np.ndarray) -> bytes:
    """32-bit counts, most of them small: all their lowest bytes come first, then all next ones, which are mostly 0."""
    return zstandard.compress(np.ascontiguousarray(counts.reshape(-1, 1).view(np.uint8).T), 1)


def decompressed(counts: pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(counts), np.uint8).reshape(4, -1).T).view(np.int32).ravel()


def _summary(zeros: np.ndarray, ones: np.ndarray) -> bytes:
    odds = np.clip(np.rint(np.log((ones + 0.05) / (zeros + 0.05)) * _FINE), -127, 127).astype(np.int8)
    met = (zeros + ones >= np.array([[1], [4], [32]])).sum(0).astype(np.int8)
    return odds.tobytes() + met.tobytes()


def fit_weights(texts: DataFrame, codes: Codes, table: Table) -> np.ndarray:
    """Weights by gate and context, from texts that the table has not counted: logistic regression by Newton's method."""
    context = texts.sparkSession.sparkContext
    shared = context.broadcast((codes, table))
    usual = np.tile([0.4, 0.4, 0.2], (_GATES, 1))
    weights = usual.copy()
    pairs = [(i, j) for i in range(CONTEXTS) for j in range(CONTEXTS)]
    for _ in range(STEPS):
        now = weights

        def slopes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            codes, table = shared.value
            total = np.zeros((CONTEXTS + len(pairs), _GATES))
            for batch in batches:
                for part in slices(batch):
                    for values, slots, _, _ in codes.bits(part.column("text")):
                        x, gates = table.look_up(slots)
                        p = _squash(_mix(now, gates, x))
                        error, bend = values - p, p * (1 - p)
                        terms = [error * xi for xi in x] + [bend * x[i] * x[j] for i, j in pairs]
                        total += [np.bincount(gates, term, _GATES) for term in terms]
            yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

        total = sum((np.frombuffer(row.sums) for row in texts.select("text").mapInArrow(slopes, "sums binary").collect()), np.zeros((CONTEXTS + len(pairs)) * _GATES))
        total = total.reshape(-1, _GATES).T
        slope = total[:, :CONTEXTS] + 10 * (usual - weights)
        curve = total[:, CONTEXTS:].reshape(_GATES, CONTEXTS, CONTEXTS) + 10 * np.eye(CONTEXTS)
        weights = np.clip(weights + np.linalg.solve(curve, slope[:, :, None])[:, :, 0], -1, 2)
    return weights


@dataclass
class WordCoder:
    codes: Codes
    table: Table
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """log10 of the probability of each text's words and end, any infrequent word counting as the same."""
        size = len(texts)
        scores, own, curve = np.zeros(size), np.zeros((CONTEXTS, size)), np.full((CONTEXTS, size), _INERTIA)
        for values, slots, rows, strides in self.codes.bits(texts):
            order = np.argsort(strides, kind="stable")
            values, slots, rows, strides = values[order], slots[:, order], rows[order], strides[order]
            x, gates = self.table.look_up(slots)
            mixed = _mix(self.weights, gates, x)
            bounds = np.flatnonzero(np.diff(strides, prepend=-1, append=-1))
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                first, last = rows[start], rows[end - 1] + 1
                of, inputs = rows[start:end] - first, x[:, start:end]
                now = mixed[start:end].copy()
                for i, xi in enumerate(inputs):
                    now += own[i, first:last].astype(np.float32)[of] * xi
                one = values[start:end]
                # the odds of the other value
                odds = np.exp(np.clip(np.where(one, -now, now), -30, 30))
                scores[first:last] -= np.bincount(of, np.log1p(odds), last - first)
                missed = odds / (1 + odds)
                slope, bend = np.where(one, missed, -missed), missed * (1 - missed)
                for i, xi in enumerate(inputs):
                    curve[i, first:last] += np.bincount(of, bend * xi * xi, last - first)
                    own[i, first:last] += np.bincount(of, slope * xi, last - first) / curve[i, first:last] / CONTEXTS
        return scores / np.log(10)


def _mix(weights: np.ndarray, gates: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The log-odds of a 1 by all contexts together."""
    return sum(row[gates] * xi for row, xi in zip(weights.T.astype(np.float32), x, strict=True))


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_coder(texts: DataFrame, keys: np.ndarray, n: np.ndarray, others: int) -> WordCoder:
    """Learn from texts (text, apart): the weights from those apart, with counts of the rest, and the final counts from all."""
    codes = Codes.of(keys, n, others)
    table, full = count_contexts(texts, codes)
    return WordCoder(codes, full, fit_weights(texts.where("apart"), codes, table))
