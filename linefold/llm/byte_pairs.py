"""Encode texts with a byte-level BPE vocabulary, and decode them again.

Every prefix of a text has one encoding, and its last token is all that has to be
known of it: the token before is the last one of the prefix that the last token
leaves. So a text is encoded by finding, byte after byte, the only token that can end
there. Text can then be appended without looking at earlier bytes, and an edit
changes the last tokens of a few bytes only.

Vocabularies are rank tables as the tiktoken library reads them, and give its ids.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefold.llm.textwords import slices

#: How texts are split before they are encoded, each part by itself.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Parts of text whose ids a worker remembers, at most.
REMEMBERED = 1 << 19
#: Characters that are split at a time.
SPLIT_CHARACTERS = 1 << 20
NEVER = 1 << 62


def parts(pattern: regex.Pattern, text: str, start: int = 0, size: int = SPLIT_CHARACTERS) -> Iterator[str]:
    """What pattern splits text into from start on, without holding all parts of a long text.

    A part depends on its own characters and the one behind it. So each run of
    characters gives all its parts but the last, with which the next run starts.
    """
    while start < len(text):
        end = start + size
        found = pattern.findall(text, start, end)
        while len(found) < 2 and end < len(text):
            end += end - start
            found = pattern.findall(text, start, end)
        if end < len(text):
            found.pop()
        yield from found
        start += sum(map(len, found))


@dataclass
class BytePairs:
    """A vocabulary: tokens by their bytes, and the two tokens that each was merged from."""

    ranks: dict[bytes, int]
    left: list[int] = field(init=False)
    right: list[int] = field(init=False)
    merged: dict[tuple[int, int], int] = field(init=False)

    def __post_init__(self) -> None:
        self.left, self.right = ([-1] * (max(self.ranks.values(), default=-1) + 1) for _ in range(2))
        self.merged = {}
        for token, rank in sorted(self.ranks.items(), key=lambda item: item[1]):
            for cut in range(1, len(token)):
                first, rest = self.ranks.get(token[:cut], NEVER), self.ranks.get(token[cut:], NEVER)
                if first < rank and rest < rank and self.stay_apart(first, rest):
                    self.left[rank], self.right[rank], self.merged[first, rest] = first, rest, rank
                    break
        self.prepare()

    @classmethod
    def read(cls, rank_table: bytes) -> BytePairs:
        """From the contents of a `.tiktoken` file."""
        return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_table.splitlines()) if token})

    def prepare(self) -> None:
        """What encoding needs beside the merges: the ends of tokens, and ids by rank."""
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.ends = {token[start:]: -1 for token in self.ranks for start in range(len(token))} | self.ranks
        self.longest = max(map(len, self.ranks), default=1)
        self.lengths = np.zeros(len(self.left), np.int64)
        for token, rank in self.ranks.items():
            self.lengths[rank] = len(token)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(token for token, _ in sorted(self.ranks.items(), key=lambda item: item[1])), np.uint8)
        self.length = self.lengths.tolist()
        self.known, self.apart = _Known(self), _Apart(self)

    def __getstate__(self) -> dict:
        return {name: getattr(self, name) for name in ("ranks", "left", "right", "merged")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.prepare()

    def stay_apart(self, first: int, rest: int) -> bool:
        """Whether two tokens remain as they are when their bytes stand side by side.

        Merges happen in the order of their ranks. While first is built, its last
        part grows from a byte to the whole, and so does the first part of rest.
        The two come together if some pair of such parts merges before either has
        grown on; of two equal merges the one further left happens.
        """
        a, a_grows = first, NEVER
        while a >= 0:
            b, b_grows = rest, NEVER
            while b >= 0:
                merge = self.merged.get((a, b), NEVER)
                if merge < a_grows and merge <= b_grows and merge != NEVER:
                    return False
                b, b_grows = self.left[b], b
            a, a_grows = self.right[a], a
        return True

    def extend(self, data: bytes, last: list[int]) -> None:
        """Go on from the last tokens of the first prefixes of data to those of all."""
        ends, length, apart = self.ends.get, self.length, self.apart
        for end in range(len(last) + 1, len(data) + 1):
            found = []
            for start in range(end - 1, -1, -1):
                token = ends(data[start:end])
                if token is None:
                    break
                if token >= 0:
                    found.append(token)
            # Usually the longest token that ends here is the one.
            token = found.pop()
            while (start := end - length[token]) and not apart[last[start - 1] << 32 | token]:
                token = found.pop()
            last.append(token)

    def tokens(self, last: list[int]) -> list[int]:
        """The encoding of a text whose prefixes have these last tokens."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= self.length[last[end - 1]]
        return ids[::-1]

    def encode_part(self, part: str) -> list[int]:
        """The ids of text that isn't split."""
        data, last = part.encode(), []
        if data in self.ranks:
            return [self.ranks[data]]
        self.extend(data, last)
        return self.tokens(last)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        return np.frombuffer(b"".join(map(self.known.__getitem__, parts(self.pattern, text))), "<i4")

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ids stand for."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        return self.data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[ids] - ends + lengths, lengths)]


class _Known(dict):
    """Ids, as bytes, of the parts that were met before."""

    def __init__(self, vocabulary: BytePairs):
        self.vocabulary = vocabulary

    def __missing__(self, part: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = np.array(self.vocabulary.encode_part(part), "<i4").tobytes()
        if len(part) < 100:
            self[part] = ids
        return ids


class _Apart(dict):
    """Whether two tokens (the first in the upper bits) stay apart, for pairs that were met before."""

    def __init__(self, vocabulary: BytePairs):
        self.vocabulary = vocabulary

    def __missing__(self, pair: int) -> bool:
        if len(self) >= REMEMBERED:
            self.clear()
        self[pair] = self.vocabulary.stay_apart(pair >> 32, pair & 0xFFFFFFFF)
        return self[pair]


class EditedText:
    """A text that stays encoded while it is appended to and edited."""

    def __init__(self, vocabulary: BytePairs, text: str = ""):
        self.vocabulary, self.text = vocabulary, ""
        self.parts: list[tuple[str, list[int]]] = []
        self.replace(0, 0, text)

    @property
    def ids(self) -> list[int]:
        return [token for _, last in self.parts for token in self.vocabulary.tokens(last)]

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, text: str) -> int:
        """Put text in the place of the characters from start to end; returns how many bytes were encoded anew.

        Parts that end before the edit stay, and so do those from the first bound
        behind it that old and new parts share. Of the part where the edit begins,
        the prefixes before it keep their last tokens; behind it, the old ones hold
        again once as many bytes as the longest token has got theirs back.
        """
        longer = len(text) - (end - start)
        self.text = self.text[:start] + text + self.text[end:]
        kept, at = 0, 0
        while kept < len(self.parts) and at + len(self.parts[kept][0]) < start:
            at += len(self.parts[kept][0])
            kept += 1
        old, bounds, place = self.parts[kept:], {}, at
        for i, (part, _) in enumerate(old):
            bounds[place + longer] = i
            place += len(part)
        bounds[place + longer] = len(old)
        made, fresh, encoded = at, [], 0
        for part in parts(self.vocabulary.pattern, self.text, at):
            if made >= start + len(text) and made in bounds:
                break
            before = old[0] if old and not fresh else ("", [])
            last, n = self._encode_again(part, *before)
            fresh.append((part, last))
            encoded += n
            made += len(part)
        self.parts[kept:] = fresh + old[bounds.get(made, len(old)) :]
        return encoded

    def _encode_again(self, part: str, old: str, old_last: list[int]) -> tuple[list[int], int]:
        """The last tokens of part, with those of a similar one at hand; and how many were sought."""
        new, was = part.encode(), old.encode()
        same = next((i for i, (a, b) in enumerate(zip(new, was)) if a != b), min(len(new), len(was)))
        last = old_last[:same]
        rest = next((i for i, (a, b) in enumerate(zip(reversed(new[same:]), reversed(was[same:]))) if a != b), min(len(new), len(was)) - same)
        alike, shift = 0, len(was) - len(new)
        while len(last) < len(new):
            self.vocabulary.extend(new[: len(last) + 1], last)
            end = len(last)
            alike = alike + 1 if end > len(new) - rest and last[-1] == old_last[end + shift - 1] else 0
            if alike >= self.vocabulary.longest:
                return last + old_last[end + shift :], end - same
        return last, len(new) - same


def encode_documents(documents: DataFrame, vocabulary: BytePairs) -> DataFrame:
    """doc_id and ids (array of integers) of every whole text, without special tokens.

    A null text counts as empty and has no ids. Equal rows are encoded as often as
    they occur; an empty table gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [shared.value.encode(text or "") for text in part.column("text").to_pylist()]
                bounds = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                ids = pa.array(np.concatenate([np.zeros(0, np.int32), *found]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(bounds, ids)], ["doc_id", "ids"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: BytePairs) -> DataFrame:
    """doc_id, ids and the bytes that they stand for, as `decoded`; null ids count as none."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts = [shared.value.decode(ids.values.to_numpy()).tobytes() if ids.is_valid else b"" for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")
