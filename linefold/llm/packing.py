"""Pack documents into token sequences of a fixed length with little padding.

A document is tokenized, ended by an end token and cut into full windows; what
remains is shorter than a window. Remainders are packed best-fit decreasing: the
longest first, each into the open sequence that it fills most tightly.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefold.llm.textwords import SPACED, find_words, slices

WINDOW = 2048
END_ID = 1
#: Documents whose remainders are packed together. A shard leaves one or two
#: sequences part-filled, among the thousand or so that it makes.
DOCUMENTS_PER_SHARD = 4096
#: Bytes of text in a shard, about, where documents are long: a task holds the ids of a shard.
SHARD_BYTES = 1 << 26
#: Distinct words whose token ids a worker remembers, at most.
REMEMBERED = 1 << 20
#: New words that are encoded as one text, and what stands between them there: a control character that texts hardly have.
TOGETHER, MARK = 256, "\x01"


class Encoder:
    """Token ids of texts as little-endian unsigned 32-bit integers.

    For tokenizers that drop white space: a text's ids are then those of its
    words between white space, which recur and are encoded once. Words are cut
    further at the characters that the tokenizer never joins with letters: a word
    with a comma behind it isn't a new one.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.apart = self.never_joined()
        self.forget()

    def never_joined(self) -> np.ndarray:
        """The ASCII characters that always stand apart from a letter next to them, as a table of 256 booleans.

        Not the apostrophe, where "'s" is one piece, nor what special tokens consist of.
        """
        apart = np.zeros(256, bool)
        if self.tokenizer.pre_tokenizer:
            special = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
            for char in map(chr, range(0x21, 0x7F)):
                if not char.isalpha() and char not in special:
                    pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(" ".join(f"{x}{char}{x}" for x in ascii_letters))
                    apart[ord(char)] = [piece for piece, _ in pieces] == [piece for x in ascii_letters for piece in (x, char, x)]
        return apart

    def forget(self) -> None:
        """Start without known words: their hashes, sorted, and where the ids of each are in one array."""
        self.known = np.zeros(0, np.uint64)
        self.starts = self.lengths = np.zeros(0, np.int32)
        self.ids = np.zeros(0, "<u4")

    def learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Encode new words; keys are their hashes, sorted."""
        found = [self.ids_of(words[start : start + TOGETHER]) for start in range(0, len(words), TOGETHER)]
        if not found:
            return
        ids, lengths = (np.concatenate(parts) for parts in zip(*found, strict=True))
        at = np.searchsorted(self.known, keys)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(lengths) - lengths)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.known = np.insert(self.known, at, keys)
        self.ids = np.concatenate([self.ids, ids])

    def ids_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words, one after another, and how many each has.

        One text of many words takes half the time of as many texts. A mark between
        them shows where a word ends, unless a word has the id of the mark too.
        """
        if len(self.mark) == 1:
            ids = np.array(self.tokenizer.encode_batch_fast([f" {MARK} ".join([*words, ""])], add_special_tokens=False)[0].ids, "<u4")
            marks = np.flatnonzero(ids == self.mark[0])
            if len(marks) == len(words):
                return np.delete(ids, marks), np.diff(marks, prepend=-1).astype(np.int32) - 1
        found = [encoding.ids for encoding in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int32, len(found))
        return np.fromiter(chain.from_iterable(found), "<u4", lengths.sum()), lengths

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text."""
        words = find_words(texts, SPACED, self.apart)
        keys, first, of = np.unique(words.hashes(lower=False), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.forget()
        new = ~np.isin(keys, self.known, assume_unique=True)
        self.learn(keys[new], [words.word(i).decode() for i in first[new].tolist()])
        at = np.searchsorted(self.known, keys)[of]
        starts, lengths = self.starts[at], self.lengths[at]
        ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)]
        for start, end in pairwise(ends[words.firsts].tolist()):
            yield ids[start:end].tobytes()


class OpenSequences:
    """Part-filled sequences in a segment tree indexed by their remaining capacity."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.waiting: list[list[int]] = [[] for _ in range(window + 1)]

    def put(self, room: int, sequence: int) -> None:
        self.waiting[room].append(sequence)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The sequence with the least room that is at least length, and that room."""
        node = length + self.leaves
        while not self.filled[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.waiting[room].pop()

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.filled[node] += change
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it for each length; no length exceeds window."""
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, made = OpenSequences(window), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        room, sequence = opened.take(length) or (window, made)
        made += sequence == made
        sequences[i], offsets[i] = sequence, window - room
        if room > length:
            opened.put(room - length, sequence)
    return sequences, offsets


def token_pieces(documents: DataFrame, tokenizer_json: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Every document as its full windows and a remainder, each id in exactly one piece.

    Takes doc_id and text; returns doc_id, start, length, doc_tokens and ids, the
    last as little-endian 32-bit integers. A null text counts as empty.
    """
    columns = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "doc_tokens": pa.int64(), "ids": pa.binary()}
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        for batch in (part for whole in batches for part in slices(whole)):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text")), strict=True):
                ids += end
                for start in range(0, len(ids), 4 * window):
                    piece = ids[start : start + 4 * window]
                    rows.append((doc_id, start // 4, len(piece) // 4, len(ids) // 4, piece))
            values = zip(*rows, strict=True) if rows else [[]] * len(columns)
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(values, columns.values(), strict=True)], [*columns])

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def pack(documents: DataFrame, tokenizer_json: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Place every token piece in a sequence of at most window tokens.

    Returns doc_id, start, length, doc_tokens, sequence_id, offset and ids, the
    token ids of the piece as little-endian 32-bit integers. Within a sequence the
    pieces follow each other without a gap, so their ids by offset are the sequence. Documents are dealt to shards by
    hash, so that no task packs more than a shard; rows that are equal are packed
    as often as they occur, and an empty table gives no rows.
    """
    number, size = documents.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(F.col("text").cast("string"))), F.lit(0))).first()
    shards = max(-(-number // DOCUMENTS_PER_SHARD), -(-size // SHARD_BYTES), 1)
    dealt = token_pieces(documents, tokenizer_json, window, end_id).withColumn("shard", F.pmod(F.xxhash64("doc_id", "start"), F.lit(shards)))

    def place(shard: pa.Table) -> pa.Table:
        # documents that share an id are told apart by their tokens
        checks = np.fromiter((zlib.crc32(ids.as_buffer()) for ids in shard["ids"]), np.int64, len(shard))
        order = np.lexsort((checks, shard["start"].to_numpy(), shard["doc_id"].to_numpy()))
        sequences, offsets = np.zeros((2, len(shard)), np.int64)
        sequences[order], offsets[order] = best_fit_decreasing(shard["length"].to_numpy()[order], window)
        # the ids stay where they are, so a task holds them once
        placed = {"sequence_id": pa.array(shard["shard"].to_numpy() + sequences * shards), "offset": pa.array(offsets), "ids": shard["ids"]}
        return pa.table({**{name: shard[name] for name in ("doc_id", "start", "length", "doc_tokens")}, **placed})

    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return dealt.groupBy("shard").applyInArrow(place, schema)
