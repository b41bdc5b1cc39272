"""Words and word windows of Arrow text columns as 64-bit hashes, in numpy.

The corpus operators look at every word of every text. Splitting in Python
costs a string object per word; here a batch of texts stays one byte buffer and
its words are positions in it. Equal words have equal hashes on every machine
and in every run, so hashes can be joined, sorted and counted by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans, true for the bytes of the given inclusive ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: `[^\x20\x09-\x0D]+`: words are what stands between white space.
SPACED = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: `[^\x00-\x2F\x3A-\x60\x7B-\x7F]+` of lower-cased text: letters, digits and everything beyond ASCII.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
LETTERS = byte_class((0x41, 0x5A), (0x61, 0x7A))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> _U64(32))
    h *= _U64(0xD6E8FEB86659FD93)
    h ^= h >> _U64(32)
    h *= _U64(0xD6E8FEB86659FD93)
    return h ^ (h >> _U64(32))


@cache
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=_U64) * _U64(0xA0761D6478BD642F))
    if lower:
        values[0x41:0x5B] = values[0x61:0x7B]
    return values


_powers = (np.ones(1, _U64), np.ones(1, _U64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base modulo 2**64, and their inverses."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + (1 << 16))
        inverse = pow(_BASE, -1, 1 << 64)
        steps = np.ones((2, size), _U64)
        steps[0, 1:], steps[1, 1:] = _BASE, inverse
        _powers = tuple(np.cumprod(steps, axis=1, dtype=_U64))
    return _powers


@dataclass
class Words:
    """The words of consecutive texts: where they start and end, and in which text."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sums: dict[bool, np.ndarray] = field(default_factory=dict)

    @property
    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.diff(self.firsts)

    @property
    def firsts(self) -> np.ndarray:
        """Index of each text's first word, and the number of words at the end."""
        return np.searchsorted(self.starts, self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """Index of the text of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self, lower: bool = True, longest: int | None = None) -> np.ndarray:
        """One hash per word, or of its first bytes up to longest; with lower, A-Z count as a-z."""
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        return self.span_hashes(self.starts, ends, lower)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
        """One hash for each span of bytes."""
        if lower not in self.sums:
            sums = self.sums[lower] = np.zeros(len(self.data) + 1, _U64)
            np.cumsum(_byte_values(lower)[self.data] * powers(len(self.data) + 1)[0][: len(self.data)], out=sums[1:], dtype=_U64)
        return mix((self.sums[lower][ends] - self.sums[lower][starts]) * powers(len(self.data) + 1)[1][starts])

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column (null: empty) and each text's offset in them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, in_word: np.ndarray = SPACED, apart: np.ndarray | None = None) -> Words:
    """Maximal runs of the bytes in in_word, none across two texts; also cut where a letter from A to Z meets a byte in apart."""
    data, offsets = text_buffer(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    if apart is not None:
        kinds = (LETTERS + 2 * apart.astype(np.uint8))[data]
        cuts = kinds[1:] + kinds[:-1] == 3
        begins[1:] |= cuts
        stops[:-1] |= cuts
    bounds = offsets[1:-1]
    bounds = bounds[(bounds > 0) & (bounds < len(data))]
    begins[bounds] = inside[1:-1][bounds]
    stops[bounds - 1] = inside[1:-1][bounds - 1]
    return Words(data, offsets, np.flatnonzero(begins), np.flatnonzero(stops) + 1)


@cache
def _places(length: int) -> np.ndarray:
    return mix(np.arange(1, length + 1, dtype=_U64) * _U64(0xE7037ED1A0B428DB)) | _U64(1)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of length consecutive words, text bounds disregarded."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, _U64)
    total = np.zeros(n, _U64)
    for i, place in enumerate(_places(length)):
        total += hashes[i : i + n] * place
    return mix(total)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about size bytes; a longer text stands alone."""
    _, offsets = text_buffer(batch.column(column))
    first = 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last
