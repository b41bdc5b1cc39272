"""Find phrases whose words belong together, by exact counts over a corpus.

Each task counts phrases in a HAT-trie: a shallow trie on the digits of word ids,
with hash tables as leaves that burst into smaller ones when they grow. When memory
is full, the largest subtrees are spilled as sorted runs. Runs are dealt to partitions
by the digits behind the first word's, so that a common first word makes no large one,
and each partition merges its runs. Of an id, runs keep the last 40 bits, as the gap to
the one before.

Most phrases are rare and can't matter. So the corpus is read three times: for the ids
of words, for those of phrases of frequent words, and for the frequent phrases
themselves. Which ids are frequent is told to the tasks as a set of bits of fixed size;
where ids share a bit, or their last 40, some rare phrases are counted too, and are
dropped by their exact counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linefold.llm.store import stored
from linefold.llm.textwords import Words, byte_class, find_words, mix, slices, window_hashes

#: `.,;:!?` and line ends: no phrase goes across them.
PIECE_ENDS = byte_class(*((ord(c), ord(c)) for c in ".,;:!?"), (0x0A, 0x0D))
IN_WORD = ~(PIECE_ENDS | byte_class((0x20, 0x20), (0x09, 0x09)))
LONGEST = 4
#: Phrases that a hash table holds before it bursts, and that a trie holds before it spills.
BURST, FULL = 1 << 14, 1 << 20
#: Phrases that a task holds as text before it passes them on; each takes some 50 bytes.
TEXTS_HELD = 1 << 19
#: Text whose phrases one partition merges: some four million ids.
BYTES_PER_PARTITION = 1 << 24
#: Size of the sets of frequent ids: 8 MB each.
FILTER_BITS = 1 << 26
_FIRST_WORD = np.uint64(0xFFFF << 48)
#: What runs keep of an id. A few billion phrases leave most of these values unused.
RUN_BITS = 40
_RUN = ["lower", "upper", "counts"]
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class PhraseTrie:
    """Counts by phrase id. An id begins with 16 bits of its first word's id, so a range of ids is a subtree."""

    def __init__(self, burst: int = BURST, full: int = FULL):
        self.burst, self.full, self.size = burst, full, 0
        self.starts, self.tables = np.zeros(1, np.uint64), [{}]

    def add(self, ids: np.ndarray, counts: np.ndarray) -> None:
        """Count sorted distinct ids."""
        bounds = np.searchsorted(ids, self.starts).tolist() + [len(ids)]
        keys, numbers = ids.tolist(), counts.tolist()
        for place in range(len(self.tables) - 1, -1, -1):
            table, first, last = self.tables[place], bounds[place], bounds[place + 1]
            before, counted = len(table), table.get
            for key, number in zip(keys[first:last], numbers[first:last], strict=True):
                table[key] = counted(key, 0) + number
            self.size += len(table) - before
            if len(table) > self.burst:
                self._burst(place)

    def _burst(self, place: int) -> None:
        """Replace a table by one for each next digit of its ids."""
        start = int(self.starts[place])
        end = int(self.starts[place + 1]) if place + 1 < len(self.starts) else 1 << 64
        width = (end - start) // 16
        if width < 1 << 48:
            return
        parts = [{} for _ in range(16)]
        for key, number in self.tables[place].items():
            parts[(key - start) // width][key] = number
        self.tables[place : place + 1] = parts
        digits = np.array([start + digit * width for digit in range(16)], np.uint64)
        self.starts = np.concatenate([self.starts[:place], digits, self.starts[place + 1 :]])

    def spill(self, leave: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and counts of the largest subtrees, as sorted runs, until no more than leave phrases remain."""
        for table in sorted(self.tables, key=len, reverse=True):
            if self.size <= leave or not table:
                return
            ids, counts = np.fromiter(table, np.uint64, len(table)), np.fromiter(table.values(), np.int64, len(table))
            order = np.argsort(ids)
            yield ids[order], counts[order]
            self.size -= len(table)
            table.clear()


class Pieces:
    """The words of some texts, their ids by language, and which follow each other within a piece."""

    def __init__(self, batch: pa.RecordBatch):
        self.words: Words = find_words(batch.column("text"), IN_WORD)
        languages = batch.column("lang").dictionary_encode()
        self.languages = languages.dictionary.to_pylist()
        self.language = languages.indices.to_numpy()[self.words.rows]
        seeds = np.array([int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in self.languages], np.uint64)
        self.ids = mix(self.words.hashes() ^ seeds[self.language]) if len(seeds) else np.zeros(0, np.uint64)
        marks = np.concatenate([[0], np.cumsum(PIECE_ENDS[self.words.data])])
        rows, starts, ends = self.words.rows, self.words.starts, self.words.ends
        self.follows = (rows[1:] == rows[:-1]) & (marks[starts[1:]] == marks[ends[:-1]])

    def phrase_ids(self, length: int) -> np.ndarray:
        """An id for each run of two or more words, bounds disregarded."""
        return self.ids[: max(len(self.ids) - length + 1, 0)] & _FIRST_WORD | window_hashes(self.ids, length) & ~_FIRST_WORD

    @cached_property
    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """All words in lower case with a space behind each, and where they start there."""
        return _cut(np.append(_LOWER[self.words.data], np.uint8(0)), self.words.starts, self.words.ends + 1, b" ")

    def lines(self, firsts: np.ndarray, length: int) -> pa.Array:
        """The phrases of length words that begin at the given ones, with a line end behind each."""
        data, starts = self.joined
        lines, offsets = _cut(data, starts[firsts], starts[firsts + length], b"\n")
        return pa.Array.from_buffers(pa.binary(), len(firsts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(lines)])


def _cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, last: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Parts of the data in a row, each with another last byte, and their offsets."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    parts = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)]
    parts[offsets[1:] - 1] = ord(last)
    return parts, offsets


def _all_of(flags: np.ndarray, length: int) -> np.ndarray:
    """Whether length flags in a row are set, for each place where so many follow."""
    sums = np.concatenate([[0], np.cumsum(flags)])
    return sums[length:] - sums[: len(sums) - length] == length


def _member(ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
    places = ids & np.uint64(FILTER_BITS - 1)
    return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _parts(ids: np.ndarray, partitions: int) -> np.ndarray:
    """The partition of each id: a range of what runs keep of it."""
    return (ids & np.uint64((1 << RUN_BITS) - 1)) * np.uint64(partitions) >> np.uint64(RUN_BITS)


def pack_run(ids: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Ids in the order of their kept bits, and their counts: the gaps' lower 16 bits, their upper ones, and the counts."""
    gaps = np.diff(ids & np.uint64((1 << RUN_BITS) - 1), prepend=np.uint64(0))
    upper, counts = (x.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes() for x in (gaps >> np.uint64(16), counts))
    return gaps.astype("<u2").tobytes(), zstandard.compress(upper, 1), zstandard.compress(counts, 1)


def unpack_run(lower: pa.Buffer, upper: pa.Buffer, counts: pa.Buffer) -> tuple[np.ndarray, np.ndarray]:
    """What runs keep of the ids, and the counts."""
    upper, counts = (np.frombuffer(zstandard.decompress(x), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel() for x in (upper, counts))
    return np.cumsum(upper.astype(np.uint64) << np.uint64(16) | np.frombuffer(lower, "<u2"), dtype=np.uint64), counts


def count_ids(documents: DataFrame, words: np.ndarray | None, partitions: int, longest: int = LONGEST, full: int = FULL) -> DataFrame:
    """Sorted runs (part; lower, upper and counts as in pack_run) of the ids of words, or of phrases of the words in a set.

    Without a part, n is how many words a language (lang) has in some texts.
    """
    shared = documents.sparkSession.sparkContext.broadcast(words)
    names = ["lang", "n", "part", *_RUN]
    kinds = [pa.string(), pa.int64(), pa.int32(), *[pa.binary()] * 3]

    def runs(trie: PhraseTrie, leave: int) -> Iterator[pa.RecordBatch]:
        spilled = [*trie.spill(leave)]
        if not spilled:
            return
        ids, counts = (np.concatenate(column) for column in zip(*spilled, strict=True))
        order = np.argsort(ids & np.uint64((1 << RUN_BITS) - 1))
        ids, counts = ids[order], counts[order]
        bounds = np.searchsorted(_parts(ids, partitions), np.arange(partitions + 1, dtype=np.uint64))
        rows = [(None, None, i, *pack_run(ids[a:b], counts[a:b])) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if a < b]
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie(full=full)
        for text in (text for whole in batches for text in slices(whole)):
            pieces = Pieces(text)
            if shared.value is None:
                trie.add(*np.unique(pieces.ids, return_counts=True))
                totals = np.bincount(pieces.language, minlength=len(pieces.languages))
                nothing = [None] * len(totals)
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip((pieces.languages, totals, *[nothing] * 4), kinds, strict=True)], names)
            else:
                linked = pieces.follows & _all_of(_member(pieces.ids, shared.value), 2)[: len(pieces.follows)]
                for length in range(2, longest + 1):
                    trie.add(*np.unique(pieces.phrase_ids(length)[np.flatnonzero(_all_of(linked, length - 1))], return_counts=True))
            if trie.size > full:
                yield from runs(trie, full // 2)
        yield from runs(trie, 0)

    return documents.mapInArrow(count, "lang string, n long, part int, lower binary, upper binary, counts binary")


def frequent_bits(runs: DataFrame, least: int) -> np.ndarray:
    """The set of ids that occur at least so often, as bits."""

    def merge(part: pa.Table) -> pa.Table:
        found = [unpack_run(*(x.as_buffer() for x in run)) for run in zip(*(part[name] for name in _RUN), strict=True)]
        ids, counts = (np.concatenate(column) for column in zip(*found, strict=True))
        order = np.argsort(ids)
        ids = ids[order]
        first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
        often = np.add.reduceat(counts[order], first, dtype=np.int64) >= least
        return pa.table({"place": pa.array((ids[first[often]] & np.uint64(FILTER_BITS - 1)).astype(np.int64))})

    frequent = runs.where("part is not null").select("part", *_RUN).groupBy("part").applyInArrow(merge, "place long")
    in_block = F.col("place").bitwiseAND((1 << 15) - 1)
    blocks = frequent.groupBy(F.shiftright("place", 15).alias("block")).agg(F.bitmap_construct_agg(in_block).alias("bits"))
    bits = np.zeros((FILTER_BITS >> 15, 1 << 12), np.uint8)
    for block, found in blocks.collect():
        bits[block] = np.frombuffer(found, np.uint8)
    return bits.ravel()


def count_phrases(documents: DataFrame, words: np.ndarray, phrases: np.ndarray, partitions: int, least: int, longest: int = LONGEST) -> DataFrame:
    """lang, phrase, size, a: exact counts, from least on, of the words in one set and the phrases of them in another.

    Tasks pass their counts on as sorted runs too, compressed, since phrases in order share their beginnings.
    """
    shared = documents.sparkSession.sparkContext.broadcast((words, phrases))
    names, kinds = ["lang", "part", "phrases", "counts"], [pa.string(), pa.int32(), pa.binary(), pa.binary()]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages: dict[str, int] = {}
        held: list[pa.Table] = []
        for text in (text for whole in batches for text in slices(whole)):
            pieces = Pieces(text)
            frequent = _member(pieces.ids, shared.value[0])
            linked = pieces.follows & _all_of(frequent, 2)[: len(pieces.follows)]
            language = np.array([languages.setdefault(lang, len(languages)) for lang in pieces.languages], np.int32)
            for length in range(1, longest + 1):
                there = np.flatnonzero(_all_of(linked, length - 1) if length > 1 else frequent)
                # all 64 bits tell phrases apart here; the lower 48 are those of phrase_ids
                ids = (window_hashes(pieces.ids, length) if length > 1 else pieces.ids)[there]
                if length > 1:
                    known = _member(ids, shared.value[1])
                    ids, there = ids[known], there[known]
                ids, first, numbers = np.unique(ids, return_index=True, return_counts=True)
                there = there[first]
                held.append(pa.table({"id": ids, "lang": language[pieces.language[there]], "line": pieces.lines(there, length), "n": numbers}))
            if sum(map(len, held)) > TEXTS_HELD:
                held = [summed(held)]
                if len(held[0]) > TEXTS_HELD // 2:
                    yield from runs(held.pop(), [*languages])
        if held:
            yield from runs(summed(held), [*languages])

    def summed(held: list[pa.Table]) -> pa.Table:
        sums = pa.concat_tables(held).group_by("id", use_threads=False).aggregate([("lang", "first"), ("line", "first"), ("n", "sum")])
        return sums.rename_columns(["id", "lang", "line", "n"])

    def runs(counts: pa.Table, languages: list[str]) -> Iterator[pa.RecordBatch]:
        if not len(counts):
            return
        counts = counts.append_column("part", pa.array(_parts(counts["id"].to_numpy(), partitions).astype(np.int32)))
        counts = counts.sort_by([(name, "ascending") for name in ("lang", "part", "line")])
        lang, part, n = (counts[name].to_numpy() for name in ("lang", "part", "n"))
        lines = counts["line"].combine_chunks()
        offsets, text = np.frombuffer(lines.buffers()[1], np.int32)[lines.offset :], lines.buffers()[2]
        bounds = np.flatnonzero(np.diff(lang, prepend=-1, append=-1) | np.diff(part, prepend=-1, append=-1)).tolist()
        rows = [
            (languages[lang[a]], part[a], zstandard.compress(text[offsets[a] : offsets[b] - 1], 1), n[a:b].astype("<u4").tobytes())
            for a, b in pairwise(bounds)
        ]
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    def merge(key: tuple, part: pa.Table) -> pa.Table:
        found = [phrase for run in part["phrases"] for phrase in zstandard.decompress(run.as_py()).split(b"\n")]
        counts = np.frombuffer(b"".join(part["counts"].to_pylist()), "<u4").astype(np.int64)
        sums = pa.table({"phrase": pa.array(found, pa.binary()), "a": counts}).group_by("phrase").aggregate([("a", "sum")])
        sums = sums.filter(pc.greater_equal(sums["a_sum"], least))
        size = pc.add(pc.count_substring(sums["phrase"], " "), 1).cast(pa.int32())
        return pa.table({"lang": pa.array([key[0].as_py()] * len(sums), pa.string()), "phrase": sums["phrase"].cast(pa.string()), "size": size, "a": sums["a_sum"]})

    found = documents.mapInArrow(count, "lang string, part int, phrases binary, counts binary")
    return found.groupBy("lang", "part").applyInArrow(merge, "lang string, phrase string, size int, a long")


def frequent_phrases(documents: DataFrame, least: int = 30, longest: int = LONGEST, full: int = FULL) -> tuple[DataFrame, DataFrame]:
    """lang, phrase, size and a: all phrases of up to longest words that occur at least so often in a language; and lang, n: its words.

    Takes text and lang. Text is lower-cased (A to Z), and its words are what stands
    between blanks, tabs and piece ends. A null text is empty, a null lang `und`.
    """
    texts = documents.select(F.col("text").cast("string"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    size = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = size // BYTES_PER_PARTITION + 1
    found = stored(count_ids(texts, None, partitions, longest, full), "phrase_words")
    words = frequent_bits(found, least)
    phrases = frequent_bits(count_ids(texts, words, partitions, longest, full), least)
    counts = count_phrases(texts, words, phrases, partitions, least, longest)
    totals = found.where("part is null").groupBy("lang").agg(F.sum("n").alias("n"))
    return stored(counts, "frequent_phrases"), totals


def collocations(documents: DataFrame, least: int = 30, longest: int = LONGEST, top: int = 2000, full: int = FULL) -> DataFrame:
    """The top phrases of each language whose words belong together most: lang, rank, phrase, a, l, r, n, score.

    A phrase of two or more words that occurs a times is cut where it holds together
    least: its parts occur l and r times, and score = 2,000,000 * a / (l + r), rounded
    down, is the lowest there (the first such cut). Phrases inside a longer frequent
    one that occurs at least 80 % as often are left out. Ties go to the more frequent,
    then to the smaller phrase. Empty tables and texts without frequent phrases give no rows.
    """
    counts, totals = frequent_phrases(documents, least, longest, full)
    phrases = counts.where("size > 1")
    part = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("a").alias(n))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - size)")})
    score = F.expr("cast(2000000 as decimal(7)) * cast(a as decimal(19)) div cast(l + r as decimal(20))").alias("score")
    scored = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
    inner = F.expr("""
        flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), i -> array_join(slice(split(phrase, ' '), i, m), ' '))))
    """)
    longer = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = weakest.join(longer, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 80 * a")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = kept.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top).join(totals, "lang")
    return best.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
