"""Keep documents that are likely good, by their text and by where they come from.

A classifier gives each text a probability of being acceptable. The texts of a
site then speak for each other: a path's rate of acceptable documents is estimated
from all its documents and drawn towards the rate of its host, and that towards
the rate of the corpus, the more so the fewer documents there are and the less such rates
differ between sites. A document's verdict is its own evidence under the rate of its path.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linefold.llm.linear import Sample, fit
from linefold.llm.store import stored
from linefold.llm.textwords import ALPHANUMERIC, byte_class, find_words, slices

#: Labelled documents of each combination of labels, at most about, that the classifier is fitted on.
ROWS_PER_CLASS = 4000
BUCKETS = 1 << 18
#: Documents that the rate of the level above counts for, at most: then sites don't differ.
MOST_PRIOR_DOCUMENTS = 1e9
#: Bytes whose share of a text tells prose from junk.
MARKS = np.array([byte_class((0x41, 0x5A)), byte_class((0x30, 0x39)), *(byte_class((ord(c), ord(c))) for c in "!#$%&*|<>{}=.,;?"), byte_class((0x80, 0xFF))], float)
#: Inflected words share their first bytes.
STEM_BYTES = 4
_STYLE = len(MARKS) + 2


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows: which words and beginnings of words a text has, and how it is written. Column 0 is 1 for each text."""
    words = find_words(texts, ALPHANUMERIC)
    size, rows, hashes = len(texts), words.rows, words.hashes()
    keys = np.concatenate([hashes, words.hashes(longest=STEM_BYTES) ^ np.uint64(1 << 63)]) >> np.uint64(46)
    keys = np.unique(np.tile(rows, 2).astype(np.uint64) << np.uint64(18) | keys)
    lengths = np.diff(words.offsets)
    bytes_of = np.bincount(np.repeat(np.arange(size) << 8, lengths) + words.data, minlength=size << 8).reshape(size, 256)
    again = np.bincount(rows[1:][(hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])], minlength=size)
    shares = np.column_stack([bytes_of @ MARKS.T / np.maximum(lengths, 1)[:, None], again / np.maximum(words.counts, 1)])
    style = np.column_stack([np.ones(size), 2 * np.sqrt(shares)])
    rows = np.concatenate([(keys >> np.uint64(18)).astype(np.int64), np.repeat(np.arange(size), _STYLE)])
    columns = np.concatenate([(keys & np.uint64(BUCKETS - 1)).astype(np.int64) + _STYLE, np.tile(np.arange(_STYLE), size)])
    return rows, columns, np.concatenate([np.ones(len(keys)), style.ravel()])


@dataclass
class QualityModel:
    """Weights for the log-odds of each property that an acceptable text must have."""

    weights: np.ndarray

    def acceptable(self, texts: pa.Array) -> np.ndarray:
        rows, columns, values = features(texts)
        odds = [np.bincount(rows, values * weights[columns], len(texts)) for weights in self.weights]
        return np.prod([np.ones(len(texts)), *(1 / (1 + np.exp(-np.clip(x, -30, 30))) for x in odds)], axis=0)


def fit_quality(documents: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> QualityModel:
    """Learn from labels (doc_id, quality, toxic) what good and what inoffensive texts look like.

    Fitted on about rows_per_class documents of each combination of labels, chosen
    by the hash of their id and read whole; the log-odds are then set to how
    frequent the labels are. Labels with a null or without a text are left out.
    Without any label, all texts count as acceptable.
    """
    classes = (F.col("quality") + 2 * F.col("toxic")).cast("int")
    labels = labels.select("doc_id", classes.alias("target")).dropna()
    counts = dict(labels.groupBy("target").count().collect())
    if not counts:
        return QualityModel(np.zeros((0, BUCKETS + _STYLE), np.float32))
    shares = F.create_map(*(F.lit(x) for target, n in sorted(counts.items()) for x in (target, rows_per_class / n)))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < shares[F.col("target")] * (1 << 20))
    rows = documents.select("doc_id", F.col("text").cast("string")).dropna().join(F.broadcast(chosen), "doc_id")
    sample, targets = Sample.collect(rows.mapInArrow(_vectors, "target int, columns array<int>, entries array<float>"))
    weights = []
    for wanted in ({1, 3}, {0, 1}):
        positive = np.isin(targets, list(wanted))
        weights.append(fit(sample, positive, BUCKETS + _STYLE, "logistic", l1=2e-4, l2=1e-5, steps=250))
        found, there = positive.sum(), sum(n for target, n in counts.items() if target in wanted)
        weights[-1][0] += np.log((there + 1) / (sum(counts.values()) - there + 1)) - np.log((found + 1) / (len(targets) - found + 1))
    return QualityModel(np.array(weights, np.float32))


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            rows, columns, values = features(part.column("text"))
            order = np.argsort(rows, kind="stable")
            offsets = pa.array(np.searchsorted(rows[order], np.arange(len(part) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x[order], kind)) for x, kind in ((columns, pa.int32()), (values, pa.float32()))]
            yield pa.RecordBatch.from_arrays([part.column("target"), *lists], ["target", "columns", "entries"])


def text_evidence(documents: DataFrame, model: QualityModel, host: Column, path: Column) -> DataFrame:
    """Each row of documents as `document`, with its host, path and the probability p that its text is acceptable; null for a text without a letter."""
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    frame = documents.select(F.struct("*").alias("document"), lettered.alias("lettered"), host.cast("string").alias("host"), path.cast("string").alias("path"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            done = 0
            for part in slices(pa.RecordBatch.from_arrays([whole.column("document").field("text")], ["text"])):
                batch = whole.slice(done, len(part))
                done += len(part)
                lettered = batch.column("lettered").to_numpy(zero_copy_only=False)
                p = pa.array(shared.value.acceptable(part.column("text")), mask=~lettered)
                yield pa.RecordBatch.from_arrays([batch.column("document"), *batch.columns[2:], p], ["document", "host", "path", "p"])

    return frame.mapInArrow(judge, frame.drop("lettered").schema.add("p", "double"))


def site_rates(evidence: DataFrame) -> DataFrame:
    """host, path, and `rate` and `overall`: the shrunk share of acceptable documents there and in the corpus.

    Each level counts for as many documents as the spread within paths is larger
    than that between the rates below it, both estimated from the whole corpus.
    """
    paths = evidence.where("p is not null").groupBy("host", "path").agg(F.sum("p").alias("good"), F.count("*").alias("n"), F.sum(F.col("p") ** 2).alias("squares"))
    paths = stored(paths, "site_rates")
    hosts = paths.groupBy("host").agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"))
    joined = paths.join(hosts.withColumnRenamed("host", "of_host"), F.col("host").eqNullSafe(F.col("of_host")))
    good, n = paths.agg(F.sum("good"), F.sum("n")).first()
    overall = good / n if good else 0.5
    mean, host_mean = F.col("good") / F.col("n"), F.col("host_good") / F.col("host_n")
    below = joined.agg(
        F.count("*").alias("groups"), F.sum(F.col("squares") - F.col("good") * mean).alias("within"),
        F.sum(F.col("n") * (mean - host_mean) ** 2).alias("apart"), F.sum(F.col("n") ** 2 / F.col("host_n")).alias("overlap"),
    ).first()
    above = hosts.agg(F.count("*").alias("groups"), F.sum(F.col("host_n") * (host_mean - overall) ** 2).alias("apart"), F.sum(F.col("host_n") ** 2 / F.lit(n)).alias("overlap")).first()
    within = max(below.within or 0.0, 0.0) / max((n or 0) - below.groups, 1)
    path_prior = _prior_documents(within, below.apart, below.groups - above.groups, n, below.overlap)
    host_prior = _prior_documents(within, above.apart, above.groups - 1, n, above.overlap)
    shrunk = lambda good, n, prior, rate: (F.col(good) + prior * rate) / (F.col(n) + prior)
    rate = shrunk("good", "n", path_prior, shrunk("host_good", "host_n", host_prior, F.lit(overall)))
    return joined.select("host", "path", rate.alias("rate"), F.lit(overall).alias("overall"))


def _prior_documents(within: float, apart: float | None, free: int, n: int | None, overlap: float | None) -> float:
    """The variance within groups over that between their means, by the method of moments.

    apart is the weighted sum of squares between groups, free its degrees of freedom.
    """
    between = ((apart or 0.0) - free * within) / max((n or 0) - (overlap or 0.0), 1e-9)
    return min(within / between, MOST_PRIOR_DOCUMENTS) if between > 0 else MOST_PRIOR_DOCUMENTS


def judge_documents(documents: DataFrame, model: QualityModel, host: Column, path: Column) -> DataFrame:
    """Each row of documents as `document`, with p (by the text alone), quality (with the site's rate) and kept.

    host and path are expressions over documents; nulls form sites of their own.
    A text that is null or has no letter is not kept, and has null probabilities.
    """
    evidence = text_evidence(documents, model, host, path)
    rates = stored(site_rates(evidence), "site_rates").toDF("of_host", "of_path", "rate", "overall")
    log_odds = lambda p: F.log(F.greatest(p, F.lit(1e-12)) / F.greatest(1 - p, F.lit(1e-12)))
    odds = log_odds(F.col("p")) + log_odds(F.col("rate")) - log_odds(F.col("overall"))
    judged = evidence.join(rates, F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(F.col("of_path")), "left")
    judged = judged.select("document", "p", F.when(F.col("p").isNotNull(), 1 / (1 + F.exp(-odds))).alias("quality"))
    return judged.withColumn("kept", F.coalesce(F.col("quality") >= 0.5, F.lit(False)))
