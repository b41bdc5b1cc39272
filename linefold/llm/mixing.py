"""Score texts with a compression model: bit predictors mixed by a gated logistic network.

A text is its lower-cased words and an end, coded in order (see
:mod:`linefold.llm.word_coder`). A word that is too rare for a code of its own is
then spelled, here, bit by bit. Several contexts, the last one to five bytes of the
word, each predict the next bit from how often it was 0 and 1 there in the rare
words of the training texts. The predictions are mixed in the logistic domain with
weights that the position in the word selects, learned online, and the mix is then
refined by how often it proved right. Rare words that the training texts have are
also predicted as a whole, by their frequency.

A word's spelling doesn't depend on its text, so distinct rare words are spelled
once and reach the texts by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linefold.llm.store import stored
from linefold.llm.textwords import SPACED, Words, find_words, slices
from linefold.llm.word_coder import fit_coder

#: Preceding bytes of the word that a context holds.
ORDERS = (1, 2, 3, 5)
SLOTS = 1 << 20
#: Gates: the place in the word, up to the last of them.
GATES = 6
#: Distinct words, about, that one task learns mixing weights from.
MIXING_WORDS = 1 << 18
#: A word that occurs again and makes up more than this share of the training text has a code, so at most as many have as its inverse says.
FREQUENT = 1 / (1 << 22)
#: What a predictor adds to its counts of zeros and ones.
_DOUBT = 0.05
_END = 0x20
#: One in so many training texts is set apart to learn how far the contexts can be relied on.
APART = 6
_LEVELS = 24


def count_words(documents: DataFrame, training: Column) -> DataFrame:
    """hash, word (bytes) and n, its number in training texts, for every distinct word of all texts.

    Each text ends with an empty word.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for part in slices(batch):
                words = find_words(part.column("text"), SPACED)
                learned = part.column("learned").to_numpy(zero_copy_only=False)
                keys, first, of = np.unique(words.hashes(), return_index=True, return_inverse=True)
                n = np.bincount(of, learned[words.rows], len(keys)).astype(np.int64)
                parts.append(pa.table({"hash": keys.view(np.int64), "word": _spans(words, first), "n": n}))
            ends = pa.table({"hash": pa.array([0], pa.int64()), "word": pa.array([b""], pa.binary()), "n": pa.array([batch.column("learned").true_count], pa.int64())})
            # the words of a whole batch are counted before they are shuffled
            total = pa.concat_tables([*parts, ends]).group_by("hash", use_threads=False).aggregate([("word", "first"), ("n", "sum")])
            yield from total.rename_columns(["hash", "word", "n"]).combine_chunks().to_batches()

    rows = documents.select(F.col("text").cast("string"), F.coalesce(training, F.lit(False)).alias("learned"))
    return rows.mapInArrow(count, "hash long, word binary, n long").groupBy("hash").agg(F.min("word").alias("word"), F.sum("n").alias("n"))


def _spans(words: Words, chosen: np.ndarray) -> pa.Array:
    """The given words, in lower case, as an Arrow array."""
    starts, lengths = words.starts[chosen], (words.ends - words.starts)[chosen]
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    data = words.data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)]
    data = np.where((data >= 0x41) & (data <= 0x5A), data | 0x20, data)
    return pa.Array.from_buffers(pa.binary(), len(chosen), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data.astype(np.uint8))])


@dataclass
class Bits:
    """The bits that code some words: their values, the slot of each context, the gate, and the word of each byte."""

    values: np.ndarray
    slots: np.ndarray
    gates: np.ndarray
    nodes: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> Bits:
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
        lengths = np.diff(offsets) + 1
        ends = np.cumsum(lengths)
        coded = np.full(ends[-1] if len(ends) else 0, _END, np.uint8)
        inner = np.ones(len(coded), bool)
        inner[ends - 1] = False
        coded[inner] = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        here, begins = np.arange(len(coded)), np.repeat(ends - lengths, lengths)
        text = Words(coded, offsets, begins, here)
        before = np.stack([text.span_hashes(np.maximum(begins, here - order), here) for order in ORDERS])
        bits = np.unpackbits(coded).reshape(-1, 8)
        nodes = np.ones((len(coded), 8), np.uint64)
        for i in range(7):
            nodes[:, i + 1] = nodes[:, i] * np.uint64(2) + bits[:, i]
        slots = (before[:, :, None] + nodes * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(44)
        return cls(bits.ravel(), slots.reshape(len(ORDERS), -1).astype(np.int32), np.repeat(np.minimum(here - begins, GATES - 1), 8), nodes.ravel().astype(np.int32), np.repeat(np.arange(len(words)), lengths))


def count_bits(words: DataFrame) -> np.ndarray:
    """For each context, bit value and slot, the number of such bits in the distinct training words: a table of fixed size.

    A word counts once, since new words resemble the many rare ones.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(ORDERS), 2, SLOTS), np.float32)
        for batch in batches:
            for start in range(0, len(batch), 1 << 14):
                part = batch.slice(start, 1 << 14)
                bits = Bits.of(part.column("word"))
                for table, slots in zip(total, bits.slots, strict=True):
                    np.add.at(table.ravel(), slots + SLOTS * bits.values.astype(np.int32), np.float32(1))
        yield _parts(total.reshape(-1, SLOTS >> 4))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts.as_buffer(), np.float32)
        if totals:
            yield _parts(np.array(list(totals.values())), list(totals))

    schema = "part int, counts binary"
    counts = np.zeros((len(ORDERS) * 2 * 16, SLOTS >> 4), np.float32)
    for part, found in words.where("n > 0").select("word").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        counts[part] = np.frombuffer(found, np.float32)
    return counts.reshape(len(ORDERS), 2, SLOTS)


def _parts(counts: np.ndarray, parts: list[int] | None = None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(range(len(counts)) if parts is None else parts, pa.int32()), pa.array([x.tobytes() for x in counts], pa.binary())], ["part", "counts"])


def _stretch(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))


def _sureness(met: np.ndarray) -> np.ndarray:
    return (met >= np.array([[1], [8], [128]])).sum(0).astype(np.int8)


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -14, 14)))


@dataclass
class Mixer:
    """The fitted model.

    stretched: log-odds of a 1, by context and slot. sure: from 0 to 3, how often
    the longest context was met, by slot. weights: by gate and context.
    refined: correction of the mix, by the bits of the byte so far and its level.
    spelled: share of the tokens that are coded bit by bit; the others as whole
    words that the training texts (of total tokens) have.
    """

    stretched: np.ndarray
    sure: np.ndarray
    weights: np.ndarray
    refined: np.ndarray
    total: int
    spelled: float = 0.5

    @classmethod
    def learn(cls, counts: np.ndarray, words: pa.Array, n: np.ndarray, total: int) -> Mixer:
        """Online: each run of words is predicted from all other text, then the weights follow the errors made.

        Few words are gone through up to four times.
        """
        passes = min(max(MIXING_WORDS // max(len(words), 1), 1), 4)
        odds = np.log((counts[:, 1] + _DOUBT) / (counts[:, 0] + _DOUBT)).astype(np.float32)
        model = cls(odds, _sureness(counts[-1].sum(0)), np.full((GATES * 4, len(ORDERS)), 1 / len(ORDERS)), np.zeros((256, _LEVELS)), total)
        seen = np.zeros((2, 256 * _LEVELS))
        order = np.random.default_rng(0).permutation(len(words))
        words, n = words.take(pa.array(order)), n[order]
        squares = np.ones_like(model.weights)
        for turn in range(passes):
            for start in range(0, len(words), 256):
                bits = Bits.of(words[start : start + 256])
                one = bits.values == 1
                others = [(table[0][slots] - ~one, table[1][slots] - one) for table, slots in zip(counts, bits.slots, strict=True)]
                inputs = [np.log((np.maximum(b, 0) + _DOUBT) / (np.maximum(a, 0) + _DOUBT)) for a, b in others]
                gates = bits.gates * 4 + _sureness(sum(others[-1]))
                mixed = sum(model.weights[gates, i] * x for i, x in enumerate(inputs))
                error = one - _squash(mixed)
                met = np.bincount(gates, minlength=GATES * 4) + 1e-9
                slope = np.stack([np.bincount(gates, error * x, GATES * 4) / met for x in inputs], 1)
                squares += slope**2 * 100
                model.weights += 0.3 * slope / np.sqrt(squares)
                if turn == passes - 1:
                    at = bits.nodes * _LEVELS + _level(mixed)
                    seen += [np.bincount(at[one == value], minlength=256 * _LEVELS) for value in (False, True)]
        middle = np.tile((np.arange(_LEVELS) + 0.5) * 28 / _LEVELS - 14, 256)
        usual = 50 * _squash(middle)
        model.refined = (np.log((seen[1] + usual) / (seen[0] + 50 - usual)) - middle).reshape(256, _LEVELS)
        pieces = [model.spell(words[start : start + (1 << 13)]) for start in range(0, len(words), 1 << 13)]
        spelled, whole = 10 ** np.concatenate([np.zeros(0), *pieces]), (n - 1) / max(total - 1, 1)
        for _ in range(30):
            model.spelled = float(np.average(model.spelled * spelled / (model.spelled * spelled + (1 - model.spelled) * whole), weights=n)) if len(n) else 0.5
        return model

    def score(self, words: pa.Array, n: np.ndarray) -> np.ndarray:
        """log10 of the probability of each word, which occurs n times in the training texts."""
        return np.logaddexp(np.log(self.spelled) + self.spell(words) * np.log(10), np.log(np.maximum((1 - self.spelled) * n / max(self.total, 1), 1e-300))) / np.log(10)

    def spell(self, words: pa.Array) -> np.ndarray:
        """log10 of the probability of each word's bits."""
        bits = Bits.of(words)
        gates = bits.gates * 4 + self.sure[bits.slots[-1]]
        mixed = sum(self.weights[gates, i] * table[slots] for i, (table, slots) in enumerate(zip(self.stretched, bits.slots, strict=True)))
        mixed = mixed + self.refined[bits.nodes, _level(mixed)] / 2
        coded = -np.logaddexp(0, np.where(bits.values == 1, -mixed, mixed)) / np.log(10)
        return np.bincount(bits.words, coded.reshape(-1, 8).sum(1), len(words))


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _level(mixed: np.ndarray) -> np.ndarray:
    return np.clip((mixed + 14) * _LEVELS / 28, 0, _LEVELS - 1).astype(np.int64)


def fit_mixer(words: DataFrame) -> Mixer:
    """The model of a table that count_words made.

    Tasks learn from a part of the training words each, and their results are averaged.
    """
    known = words.where("n > 0")
    distinct, total = known.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    counts = count_bits(words)
    shared = words.sparkSession.sparkContext.broadcast(counts)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [batch for batch in batches if len(batch)]
        if filled:
            part = pa.Table.from_batches(filled)
            model = Mixer.learn(shared.value, part.column("word").combine_chunks(), part.column("n").to_numpy(), total)
            learned = [[len(part)], [model.weights.tobytes()], [model.refined.tobytes()], [model.spelled]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in learned], ["size", "weights", "refined", "spelled"])

    # in a fixed order, so that the same words always give the same model
    parts = known.repartition(-(-distinct // MIXING_WORDS) or 1, "hash").sortWithinPartitions("hash").select("word", "n")
    found = parts.mapInArrow(learn, "size long, weights binary, refined binary, spelled double").collect()
    model = Mixer.learn(counts, pa.array([], pa.binary()), np.zeros(0, np.int64), total)
    if found:
        sizes = [row["size"] for row in found]
        model.weights, model.refined = (
            np.average([np.frombuffer(row[name]) for row in found], 0, sizes).reshape(usual.shape)
            for name, usual in (("weights", model.weights), ("refined", model.refined))
        )
        model.spelled = float(np.average([row["spelled"] for row in found], weights=sizes))
    return model


def score_words(words: DataFrame, model: Mixer) -> DataFrame:
    """hash, n and score, the log10 probability of each distinct word."""
    shared = words.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1 << 13):
                part = batch.slice(start, 1 << 13)
                yield pa.RecordBatch.from_arrays([part.column("hash"), part.column("n"), pa.array(shared.value.score(part.column("word"), part.column("n").to_numpy()))], ["hash", "n", "score"])

    return words.select("hash", "word", "n").mapInArrow(score, "hash long, n long, score double")


def score_documents(documents: DataFrame, training: Column) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score, score and bits_per_byte of every document.

    training tells the documents to learn from. Tokens are the lower-cased words
    and an end; a null text has only the end. n_known counts those that occur in
    training texts, train_tokens all tokens there. base_score is the log10
    probability of the text by its tokens' add-one frequencies, score that by the
    mixing model, and bits_per_byte the latter as bits for each byte of the tokens
    and what separates them. An empty table gives no rows.
    """
    if documents.isEmpty():
        schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
        return documents.sparkSession.createDataFrame([], schema)
    words = stored(count_words(documents, training), "words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    coded = (F.col("n") > max(1, total * FREQUENT)) | (F.col("hash") == 0)
    frequent = words.where(coded).select("hash", "n").orderBy("hash").toArrow()
    keys, n = (frequent.column(name).to_numpy() for name in ("hash", "n"))
    others = words.where(~coded)
    scored = stored(score_words(others, fit_mixer(others)), "word_scores")
    texts = documents.where(F.coalesce(training, F.lit(False))).select(F.col("text").cast("string"), (F.pmod(F.xxhash64("doc_id"), F.lit(APART)) == 0).alias("apart"))
    coder = fit_coder(texts, keys, n, total - int(n.sum()))
    shared = documents.sparkSession.sparkContext.broadcast((coder, n))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, n = shared.value
        keys = coder.codes.keys
        values = np.stack([np.ones(len(keys)), n > 0, np.log10(n + 1)])
        end = values[:, np.searchsorted(keys, 0)]
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), SPACED)
                hashes, rows, size = words.hashes().view(np.int64), words.rows, len(part)
                at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                found = keys[at] == hashes
                sums = [np.bincount(rows[found], x[at[found]], size) + y for x, y in zip(values, end, strict=True)]
                sums.append(coder.score(part.column("text")))
                rare = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.bincount(rows[~found], minlength=size))]), pa.int32()), pa.array(hashes[~found]))
                length = np.bincount(rows, words.ends - words.starts + 1, size) + 1
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(length), *map(pa.array, sums), rare], ["doc_id", "bytes", *_SUMS, "rare"])

    schema = f"doc_id long, bytes double, {', '.join(f'{name} double' for name in _SUMS)}, rare array<long>"
    looked_up = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(look_up, schema)
    # stored, so that the row numbers stay what they are
    partial = stored(looked_up.withColumn("row", F.monotonically_increasing_id()), "partial_scores")
    rare = partial.select("row", F.explode("rare").alias("hash")).join(scored, "hash")
    rest = rare.groupBy("row").agg(F.count("*").alias("tokens_"), F.count_if(F.col("n") > 0).alias("known_"), F.sum(F.log10(F.col("n") + 1)).alias("base_"), F.sum("score").alias("score_"))
    tokens, known, base, score = (F.col(name) + F.coalesce(F.col(f"{name}_"), F.lit(0)) for name in _SUMS)
    return partial.join(rest, "row", "left").select(
        "doc_id",
        tokens.cast("long").alias("n_tokens"),
        known.cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (base - tokens * float(np.log10(total + distinct + 1))).alias("base_score"),
        score.alias("score"),
        (-score * float(np.log2(10)) / F.col("bytes")).alias("bits_per_byte"),
    )


_SUMS = ("tokens", "known", "base", "score")
