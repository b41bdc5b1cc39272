"""Count the tokens of texts under a unigram vocabulary.

A word's best segmentation depends on nothing around it, and words share their
beginnings. So the distinct words of a batch form a trie, and the forward scores
of the best segmentation are computed once for each of its nodes, one level at a
time. The node where a word ends holds its number of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefold.llm.textwords import SPACED, Words, find_words, slices

#: Stands for the white space before a word.
MARK = "▁"
#: How much less likely a byte without a piece is than the rarest piece.
UNKNOWN_PENALTY = 10.0
#: Longer words are followed alone, rather than level by level with the others.
TRIE_BYTES = 40


def zipf_scores(model_file: str) -> dict[str, float]:
    """The pieces of a SentencePiece model with log probabilities by Zipf's law of their rank.

    Byte-pair models store a rank for each piece, but no probability.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    real = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    ranked = sorted(real, key=lambda i: (-model.get_score(i), i))
    total = np.log(sum(1 / rank for rank in range(1, len(ranked) + 1)))
    return {model.id_to_piece(i): float(-np.log(rank) - total) for rank, i in enumerate(ranked, 1)}


@dataclass
class Vocabulary:
    """Pieces by the hash of their bytes: those inside words, and those that begin one (without their mark)."""

    inner: tuple[np.ndarray, np.ndarray]
    initial: tuple[np.ndarray, np.ndarray]
    longest: int
    unknown: float
    mark: float

    @classmethod
    def of(cls, scores: Mapping[str, float]) -> Vocabulary:
        unknown = min(scores.values()) - UNKNOWN_PENALTY
        inner = {piece: score for piece, score in scores.items() if piece and MARK not in piece}
        initial = {piece[1:]: score for piece, score in scores.items() if piece[:1] == MARK and piece[1:] and MARK not in piece[1:]}
        longest = max((len(piece.encode()) for piece in [*inner, *initial]), default=1)
        return cls(_table(inner), _table(initial), longest, unknown, scores.get(MARK, unknown))

    def counts(self, words: Words, chosen: np.ndarray) -> np.ndarray:
        """Number of tokens of the best segmentation of each chosen word."""
        starts, lengths = words.starts[chosen], (words.ends - words.starts)[chosen]
        result = np.zeros(len(chosen), np.int64)
        short = lengths <= TRIE_BYTES
        for group in [np.flatnonzero(short), *np.flatnonzero(~short)[:, None]]:
            if len(group):
                result[group] = self._follow(words, starts[group], lengths[group])
        return result

    def _follow(self, words: Words, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Walk down the trie of words. At each depth: each word's node there, and the nodes' scores and token counts."""
        levels = {0: (np.zeros(len(starts), np.int64), np.array([self.mark]), np.array([1]))}
        result = np.zeros(len(starts), np.int64)
        for depth in range(1, int(lengths.max()) + 1):
            alive = np.flatnonzero(lengths >= depth)
            ends = starts[alive] + depth
            _, first, node = np.unique(words.span_hashes(starts[alive], ends, lower=False), return_index=True, return_inverse=True)
            one, ends = alive[first], ends[first]
            score, tokens = np.full(len(one), -np.inf), np.zeros(len(one), np.int64)
            for length in range(1, min(self.longest, depth) + 1):
                hashes = words.span_hashes(ends - length, ends, lower=False)
                nodes, scores, counts = levels[depth - length]
                above = nodes[one]
                steps = [(scores[above] + _look_up(self.inner, hashes, self.unknown if length == 1 else -np.inf), counts[above] + 1)]
                if length == depth:
                    steps.append((_look_up(self.initial, hashes, -np.inf), np.ones(len(one), np.int64)))
                for reached, taken in steps:
                    better = reached > score
                    score[better], tokens[better] = reached[better], taken[better]
            nodes = np.zeros(len(starts), np.int64)
            nodes[alive] = node
            levels[depth] = nodes, score, tokens
            levels.pop(depth - self.longest, None)
            done = lengths[alive] == depth
            result[alive[done]] = tokens[node[done]]
        return result


def _table(scores: Mapping[str, float]) -> tuple[np.ndarray, np.ndarray]:
    data = [piece.encode() for piece in scores]
    ends = np.cumsum([0, *map(len, data)])
    pieces = Words(np.frombuffer(b"".join(data), np.uint8), ends, ends[:-1], ends[1:])
    hashes = pieces.hashes(lower=False)
    order = np.argsort(hashes)
    return hashes[order], np.array(list(scores.values()), float)[order]


def _look_up(table: tuple[np.ndarray, np.ndarray], hashes: np.ndarray, other: float) -> np.ndarray:
    keys, scores = table
    if not len(keys):
        return np.full(len(hashes), other)
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return np.where(keys[at] == hashes, scores[at], other)


def count_tokens(documents: DataFrame, scores: Mapping[str, float]) -> DataFrame:
    """doc_id, n_words and n_tokens of every document.

    scores has the log probability of each piece; a piece that begins a word
    starts with MARK. A byte that no piece covers is a token by itself. A null
    text has no words and no tokens.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Vocabulary.of(scores))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=1 << 23):
                words = find_words(part.column("text"), SPACED)
                _, first, of = np.unique(words.hashes(lower=False), return_index=True, return_inverse=True)
                tokens = shared.value.counts(words, first)[of] if len(of) else np.zeros(0)
                totals = np.bincount(words.rows, tokens, len(part)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(words.counts, pa.int64()), pa.array(totals)], ["doc_id", "n_words", "n_tokens"])

    columns = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(count, "doc_id long, n_words long, n_tokens long")
