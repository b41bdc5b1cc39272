"""Hard negatives against scoring all pairs in plain Python. All vectors are made up."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linefold.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def brute_force(rows):
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, vector, label in usable:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, kind) for i, other, kind in usable if i != anchor)
        for positive, positive_id, _ in [s for s in scored if s[2] == label][:5]:
            close = [s for s in scored if s[2] != label and -80 * positive <= -100 * s[0] <= -100 * positive][:5]
            found += [(anchor, positive_id, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(close, 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    centres = [[rng.gauss(0, 0.2) for _ in range(18)] for _ in range(5)]
    near = lambda c: [float(np.float32(x + rng.gauss(0, 0.12))) for x in centres[c]]
    made = [(i, near(c), c if rng.random() < 0.8 else (c + 1) % 5, "clash") for i in range(400) for c in [rng.randrange(5)]]
    made += [(400 + i, made[3][1], i % 3, "copy") for i in range(60)] + [(460 + i, [0.0] * 18, 1, "zero") for i in range(12)]
    odd = [(480, None, 1, ""), (490, made[0][1], None, ""), (500, [math.nan] * 18, 1, ""), (510, [math.inf] + [0.0] * 17, 1, ""), (520, [None] + [0.0] * 17, 1, "")]
    return made + odd + [(530, made[3][1], 77, "alone")]


@pytest.mark.parametrize("anchors,pairs", [(4096, 1 << 20), (13, 500)])
def test_negatives_equal_scoring_all_pairs(spark, rows, monkeypatch, anchors, pairs):
    monkeypatch.setattr(negatives, "ANCHORS_PER_BLOCK", anchors)
    monkeypatch.setattr(negatives, "PAIRS_AT_A_TIME", pairs)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    expected = brute_force(rows)
    assert len(expected) > 300 and sorted(map(tuple, found)) == expected


def test_no_vectors_no_negatives(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert negatives.hard_negatives(vectors.where("vec_id < 0"), F.lit(True)).collect() == []
    assert negatives.hard_negatives(vectors, F.lit(None).cast("boolean")).collect() == []


def test_summaries_bound_scores_and_finer_ones_bound_them_closer():
    vectors = np.floor(np.random.default_rng(1).normal(0, 60, (200, 50)))
    exact = vectors @ vectors.T
    coarse, fine = (level @ level.T for level in negatives.summaries(vectors))
    assert (coarse >= exact - 1e-6).all() and (fine >= exact - 1e-6).all()
    assert fine.sum() < coarse.sum()


def test_large_components_are_scored_exactly(spark):
    rows = [(0, [99_999.5, 1.0], 1, ""), (1, [99_999.25, 2.0], 1, ""), (2, [99_999.0, 3.0], 2, "")]
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0, scale=512).collect()
    scaled = [[math.floor(512 * float(np.float32(x))) for x in v] for _, v, _, _ in rows]
    score = lambda a, b: sum(x * y for x, y in zip(scaled[a], scaled[b]))
    assert list(map(tuple, found)) == [(0, 1, 1, 2, score(0, 1), score(0, 2))]
