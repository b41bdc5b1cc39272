"""Find benchmark passages in training documents, and take them out.

A benchmark text is looked for by its windows of consecutive words. The hashes of
all windows are broadcast to the tasks that scan the documents; where a hash is
met, the words themselves are compared. A benchmark of any size is handled: it is
taken in blocks of bounded size, one scan each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linefold.llm.textwords import ALPHANUMERIC, Words, find_words, slices, window_hashes

WINDOW = 13
#: Benchmark text that is broadcast at once; more text takes more scans.
BLOCK_BYTES = 16 << 20
FOUND = "struct<n_words: long, hits: array<struct<first: int, last: int>>, items: array<string>>"


class Passages:
    """The word windows of some benchmark items, sorted by hash."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.items = [item_id for item_id, _ in items]
        words = find_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
        plain = [passage(words, first, last - first) for first, last in pairwise(words.firsts.tolist())]
        self.words = find_words(pa.array([text.decode() for text in plain], pa.string()), ALPHANUMERIC)
        self.rows, counts, hashes = self.words.rows, self.words.counts[self.words.rows], self.words.hashes()
        #: For each length of windows: their hashes, and the first word of each.
        self.windows: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length in np.unique(np.minimum(counts, window)).tolist():
            starts = np.flatnonzero((np.minimum(counts, window) == length)[: len(hashes) - length + 1])
            starts = starts[self.rows[starts] == self.rows[starts + length - 1]]
            keys = window_hashes(hashes, length)[starts]
            order = np.argsort(keys, kind="stable")
            self.windows[length] = keys[order], starts[order]

    @cached_property
    def prefixes(self) -> dict[int, np.ndarray]:
        """For each length the leading 22 bits that occur: the search for most document windows ends there."""
        tables = {length: np.zeros(1 << 22, bool) for length in self.windows}
        for length, (keys, _) in self.windows.items():
            tables[length][keys >> np.uint64(42)] = True
        return tables

    def find(self, words: Words, rows: np.ndarray) -> Iterator[tuple[int, int, set[str]]]:
        """First word, length and items of each occurrence in documents."""
        hashes = words.hashes()
        for length, (keys, starts) in self.windows.items():
            found = window_hashes(hashes, length)
            near = np.flatnonzero(self.prefixes[length][found >> np.uint64(42)])
            near = near[rows[near] == rows[near + length - 1]]
            low, high = (np.searchsorted(keys, found[near], side) for side in ("left", "right"))
            for i, a, b in zip(near[low < high].tolist(), low[low < high].tolist(), high[low < high].tolist(), strict=True):
                if passage(words, i, length) == passage(self.words, starts[a], length):
                    yield i, length, {self.items[row] for row in self.rows[starts[a:b]]}


def passage(words: Words, first: int, length: int) -> bytes:
    """The given words in lower case, separated by single spaces."""
    return b" ".join(words.word(i) for i in range(first, first + length)).lower()


def _merge(hits: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Disjoint word ranges that cover the same words."""
    merged: list[dict[str, int]] = []
    for first, last in sorted(hits):
        if merged and first <= merged[-1]["last"] + 1:
            merged[-1]["last"] = max(merged[-1]["last"], last)
        else:
            merged.append({"first": first, "last": last})
    return merged


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each row of documents as `document`, and as `found` what it shares with the benchmark.

    found has the number of words, the ranges of words (from 0, both ends
    included) that occurrences of benchmark windows cover, and the ids of the
    items they belong to. An item shorter than a window is one window; an item
    without words, id or text is never found. A null text has no words.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    frame = documents.select(F.struct("*").alias("document"), F.lit(None).cast(FOUND).alias("found"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        passages = spark.sparkContext.broadcast(Passages([tuple(row) for row in part.collect()], window))
        frame = frame.mapInArrow(_scanner(passages), frame.schema)
        if block + 1 < blocks:
            frame = frame.checkpoint()
    return frame


def _scanner(passages):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            texts = whole.column("document").field("text")
            for part in slices(pa.RecordBatch.from_arrays([texts, pa.array(range(len(texts)))], ["text", "row"])):
                first = part.column("row")[0].as_py()
                batch = whole.slice(first, len(part))
                words = find_words(part.column("text"), ALPHANUMERIC)
                firsts, counts, rows = words.firsts, words.counts, words.rows
                found = [x or {"hits": [], "items": []} for x in batch.column("found").to_pylist()]
                hits = [[(hit["first"], hit["last"]) for hit in x["hits"]] for x in found]
                items = [set(x["items"]) for x in found]
                for i, length, names in passages.value.find(words, rows):
                    row = rows[i]
                    hits[row].append((int(i - firsts[row]), int(i - firsts[row]) + length - 1))
                    items[row] |= names
                result = [{"n_words": int(n), "hits": _merge(h), "items": sorted(x)} for n, h, x in zip(counts, hits, items, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(result, batch.schema.field("found").type)], ["document", "found"])

    return scan


def hit_words(found: Column) -> Column:
    """Number of words that benchmark passages cover."""
    return F.aggregate(found["hits"], F.lit(0).cast("long"), lambda total, hit: total + hit["last"] - hit["first"] + 1)


def is_contaminated(found: Column, share: int = 20) -> Column:
    """Whether one word in share, or more, lies in a benchmark passage."""
    return (hit_words(found) > 0) & (share * hit_words(found) >= found["n_words"])


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that aren't contaminated, with their columns as they were."""
    found = find_passages(documents, benchmark, window)
    return found.where(~is_contaminated(found["found"])).select("document.*")


def cut_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """All documents, their texts without the benchmark passages (and what stands between their words)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, found in zip(batch.column("document").field("text").to_pylist(), batch.column("found").to_pylist(), strict=True):
                if found["hits"]:
                    words, kept, last = find_words(pa.array([text]), ALPHANUMERIC), [], 0
                    for hit in found["hits"]:
                        kept.append(words.data[last : words.starts[hit["first"]]].tobytes())
                        last = words.ends[hit["last"]]
                    text = b"".join([*kept, words.data[last:].tobytes()]).decode()
                texts.append(text)
            rows = batch.column("document").flatten()
            names = [field.name for field in batch.column("document").type]
            rows[names.index("text")] = pa.array(texts, rows[names.index("text")].type)
            yield pa.RecordBatch.from_arrays(rows, names)

    return find_passages(documents, benchmark, window).mapInArrow(cut, documents.schema)
