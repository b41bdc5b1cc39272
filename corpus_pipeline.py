"""From raw documents to training sequences.

Each stage works on all documents that the one before it kept, as a table in the
shared folder, so a run that stops can go on from the last table. To run it:

    corpus_pipeline.run(spark, "/data/tables").write.parquet("/data/sequences")
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.llm import decontaminate, language, packing, quality, similarity
from linefold.llm.queries import table, word_tokenizer
from linefold.llm.store import stored

#: Least score of a language prediction that is relied on.
LEAST_LANGUAGE_SCORE = 0.55
#: Rows that go to Python at once. Spark's usual 10,000 are tens of MB of whole texts, which each task would hold several times.
BATCH_ROWS, BATCH = 1000, "spark.sql.execution.arrow.maxRecordsPerBatch"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Have the session pass few texts at once to Python, from this stage on: its result is computed later."""

    @wraps(stage)
    def begin(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(BATCH, BATCH_ROWS)
        return stage(spark, docs, sf_dir)

    return begin


@in_small_batches
def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for junk or for offensive."""
    model = quality.fit_quality(docs, table(spark, sf_dir, "labels"))
    judged = quality.judge_documents(docs, model, F.col("source"), F.col("lang"))
    return judged.where("kept").select("document.*")


@in_small_batches
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; a missing lang becomes the predicted one."""
    found = language.identify(docs, language.fit_languages(docs))
    sure = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    stated = [F.coalesce("document.lang", "lang_pred").alias("lang") if name == "lang" else F.col("document")[name].alias(name) for name in docs.columns]
    return sure.select(*stated)


@in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one document of each group of near copies."""
    return similarity.drop_near_copies(docs)


@in_small_batches
def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return decontaminate.remove_contaminated(docs, table(spark, sf_dir, "benchmark"))


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in sequences of 2048 tokens: one row per piece of a document, with its token ids."""
    return packing.pack(docs, word_tokenizer())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("language identification", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder; returns the packed pieces."""
    docs, usual = table(spark, sf_dir, "documents"), spark.conf.get(BATCH)
    try:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    finally:
        spark.conf.set(BATCH, usual)
    return docs
