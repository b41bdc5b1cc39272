"""Mine hard negatives: vectors nearly as close to an anchor as its positives, but of another label.

Scores are inner products of whole numbers, so they are exact in any order. Each
vector is stored with summaries: the mean and the deviation of each of its segments.
Between two vectors, the products of the means plus those of the deviations bound the
score from above. Pairs that can't matter are dropped by the few segments of the first
summary, then by the finer ones of the second, and only the rest are scored.

Anchors are taken in blocks of bounded size, each against all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linefold.llm.store import stored
from linefold.session import new_run_id, work_path

#: Segments of the two summaries.
LEVELS = (4, 16)
#: Anchors that are looked at together, about, and pairs with them that a task scores at a time.
ANCHORS_PER_BLOCK = 4096
PAIRS_AT_A_TIME = 1 << 20
#: Largest component after scaling; sums of products then fit 64 bits.
LARGEST = 1 << 26


def summaries(vectors: np.ndarray) -> list[np.ndarray]:
    """For each level one row per vector, so that the inner product of two rows bounds that of the vectors."""
    found = []
    for segments in LEVELS:
        parts = np.array_split(vectors, min(segments, max(vectors.shape[1], 1)), axis=1)
        means = [part.mean(1) if part.shape[1] else np.zeros(len(part)) for part in parts]
        spreads = [np.sqrt(((part - mean[:, None]) ** 2).sum(1)) for part, mean in zip(parts, means, strict=True)]
        found.append(np.column_stack([mean * np.sqrt(part.shape[1]) for part, mean in zip(parts, means, strict=True)] + spreads))
    return found


def summarised(vectors: DataFrame, anchor: Column, scale: int = 256) -> DataFrame:
    """vec_id, label, anchor, vector and its summaries, as binary; vector is floor(scale * x) for each component.

    Rows without a label or a vector, or with a component that is null or not finite, are left out.
    """
    frame = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.coalesce(anchor, F.lit(False)).alias("anchor"),
        F.col("embedding").cast("array<double>").alias("vector"),
    ).where("vec_id is not null and label is not null and vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column("vector").offsets.to_numpy())
            for length in np.unique(lengths).tolist():
                rows = batch.filter(pa.array(lengths == length))
                scaled = np.floor(scale * rows.column("vector").flatten().to_numpy()).reshape(len(rows), length)
                if np.abs(scaled).max(initial=0) > LARGEST:
                    raise ValueError(f"components beyond {LARGEST // scale} can't be scored exactly")
                stacked = [scaled.astype("<i4"), *(level.astype("<f8") for level in summaries(scaled))]
                arrays = [pa.array([row.tobytes() for row in values], pa.binary()) for values in stacked]
                yield pa.RecordBatch.from_arrays([*rows.columns[:3], *arrays], ["vec_id", "label", "anchor", "vector", "coarse", "fine"])

    return frame.mapInArrow(summarise, "vec_id long, label long, anchor boolean, vector binary, coarse binary, fine binary")


@dataclass
class Block:
    """Vectors with their ids, labels and summaries."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, rows: pa.RecordBatch | pa.Table) -> Block:
        matrix = lambda name, kind: np.frombuffer(b"".join(rows[name].to_pylist()), kind).reshape(len(rows), -1) if len(rows) else np.zeros((0, 0))
        levels = [matrix(name, "<f8") for name in ("coarse", "fine")]
        return cls(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix("vector", "<i4").astype(np.float64), levels)

    def part(self, rows) -> Block:
        return Block(self.ids[rows], self.labels[rows], self.vectors[rows], [level[rows] for level in self.levels])

    def pairs(self, anchors: Block, least: np.ndarray, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of a vector and an anchor, and their score, for all pairs of equal (or different) labels that score at least what the anchor needs."""
        wanted = (self.labels[:, None] == anchors.labels) == same_label
        wanted &= self.ids[:, None] != anchors.ids
        rows = np.arange(len(self.ids))
        for mine, theirs in zip(self.levels, anchors.levels, strict=True):
            bound = mine[rows] @ theirs.T
            wanted &= bound + np.abs(bound) * 1e-9 + 1e-3 >= least
            some = wanted.any(1)
            rows, wanted = rows[some], wanted[some]
        row, anchor = np.nonzero(wanted)
        if np.abs(self.vectors).max(initial=0) * np.abs(anchors.vectors).max(initial=0) * self.vectors.shape[1] >= 1 << 53:
            whole = self.vectors[rows].astype(np.int64), anchors.vectors.astype(np.int64)
            scores = np.einsum("ij,ij->i", whole[0][row], whole[1][anchor])
        elif len(row) * 20 < wanted.size:
            scores = np.einsum("ij,ij->i", self.vectors[rows[row]], anchors.vectors[anchor]).astype(np.int64)
        else:
            scores = (self.vectors[rows] @ anchors.vectors.T)[row, anchor].astype(np.int64)
        enough = scores >= least[anchor]
        return rows[row[enough]], anchor[enough], scores[enough]


class Best:
    """The k best (score, then smaller id) for each of n keys, from any number of additions."""

    def __init__(self, n: int, k: int):
        self.k, self.least = k, np.full(n, -np.inf)
        self.keys = self.scores = self.ids = np.zeros(0, np.int64)

    def add(self, keys: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        keys, scores, ids = (np.concatenate(pair) for pair in ((self.keys, keys), (self.scores, scores), (self.ids, ids)))
        order = np.lexsort((ids, -scores, keys))
        keys = keys[order]
        place = np.arange(len(keys)) - np.searchsorted(keys, keys)
        order = order[place < self.k]
        self.keys, self.scores, self.ids = keys[place < self.k], scores[order], ids[order]
        last = place[place < self.k] == self.k - 1
        self.least[self.keys[last]] = self.scores[last]


def _search(table: DataFrame, anchors: Block, positives: tuple[np.ndarray, np.ndarray] | None, k: int, percent: int) -> DataFrame:
    """The k best of each task: positives of each anchor, or negatives of each positive, given by its anchor and score."""
    shared = table.sparkSession.sparkContext.broadcast((anchors, positives))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, given = shared.value
        n = len(block.ids)
        owner, ceiling = given or (np.arange(n), None)
        best = Best(len(owner), k)
        if given:
            # 100 * score >= percent * ceiling, in whole numbers; nothing lies between the two if they are negative
            floor = np.where(ceiling >= 0, -(-percent * ceiling // 100), np.inf)
            firsts = np.searchsorted(owner, np.arange(n + 1))
        for batch in batches:
            vectors, step = Block.of(batch), max(PAIRS_AT_A_TIME // max(n, 1), 1)
            if vectors.vectors.shape[1] != block.vectors.shape[1]:
                raise ValueError("vectors differ in length")
            for start in range(0, len(batch), step):
                part = vectors.part(slice(start, start + step))
                if not given:
                    row, anchor, scores = part.pairs(block, best.least, True)
                    best.add(anchor, scores, part.ids[row])
                    continue
                least = np.full(n, np.inf)
                np.minimum.at(least, owner, np.maximum(floor, best.least))
                row, anchor, scores = part.pairs(block, least, False)
                for place in range(int(np.diff(firsts).max(initial=0))):
                    key = firsts[anchor] + place
                    there = key < firsts[anchor + 1]
                    there[there] &= (scores[there] <= ceiling[key[there]]) & (scores[there] >= floor[key[there]])
                    best.add(key[there], scores[there], part.ids[row[there]])
        yield pa.RecordBatch.from_arrays([pa.array(values) for values in (best.keys, best.scores, best.ids)], ["key", "score", "id"])

    found = table.select("vec_id", "label", "vector", "coarse", "fine").mapInArrow(search, "key long, score long, id long")
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """For each anchor and each of its closest positives, the closest vectors of
    another label that score between percent of the positive's score and all of it.

    Takes vec_id, embedding and label, and a condition that tells anchors. Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    Higher scores come first, then smaller ids. A row never matches its own id. Rows
    with missing or infinite values take no part (see `summarised`), and repeated rows
    count as often as they occur. Without anchors or matches the result is empty;
    vectors of different lengths are an error.
    """
    spark = vectors.sparkSession
    table = stored(summarised(vectors, anchor, scale), "summarised_vectors")
    blocks = -(-table.where("anchor").count() // ANCHORS_PER_BLOCK)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    path = work_path(spark, "hard_negatives", new_run_id())
    spark.createDataFrame([], schema).write.parquet(f"{path}/block=-1")
    for number in range(blocks):
        chosen = table.where(F.col("anchor") & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number))
        anchors = Block.of(chosen.toArrow())
        close = _search(table, anchors, None, positives, percent).orderBy("key", "rank").toArrow()
        owner, score = close["key"].to_numpy(), close["score"].to_numpy()
        named = pa.table({
            "key": pa.array(np.arange(len(owner))), "anchor_id": pa.array(anchors.ids[owner]), "positive_id": close["id"], "positive_score": close["score"],
        })
        found = _search(table, anchors, (owner, score), negatives, percent)
        rows = found.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).join(F.broadcast(spark.createDataFrame(named)), "key")
        rows.selectExpr("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").write.parquet(f"{path}/block={number}")
    return spark.read.schema(schema).parquet(path).drop("block")
