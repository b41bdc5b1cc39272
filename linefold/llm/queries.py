"""The corpus operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.llm import byte_pairs, decontaminate, language, licenses, mixing, outliers, packing, phrases, quality, similarity, token_counts, warc
from linefold.session import new_run_id, work_path


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def remainder(key: str, divisor: int) -> Column:
    """The fold of a row: the CRC-32 of its id, as text, modulo divisor."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def word_tokenizer() -> str:
    """The public word-level tokenizer, from the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: one row per piece of a document, with a checksum of its packed ids."""
    pieces = packing.pack(table(spark, sf_dir, "documents"), word_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    documents = table(spark, sf_dir, "documents").select("doc_id", "text")
    rows = decontaminate.find_passages(documents, table(spark, sf_dir, "benchmark"))
    found = F.col("found")
    return rows.select(
        "document.doc_id",
        found["n_words"].alias("n_words"),
        decontaminate.hit_words(found).alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(found["items"]), ",").cast("binary"), 256).alias("items_sha256"),
        decontaminate.is_contaminated(found).alias("contaminated"),
    )


def statistic_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality statistics of every document, and whether they are usual for its language and source."""
    return outliers.quality_verdicts(table(spark, sf_dir, "documents"))


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written as a WARC archive in the shared folder, and what is then read from it."""
    path = work_path(spark, "archive", new_run_id())
    warc.write_archive(warc.segments(table(spark, sf_dir, "pages")), path)
    return warc.payloads(warc.read_archive(spark, path)).withColumnRenamed("record_id", "page_id")


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; one fifth of them is held out from learning."""
    documents = table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = remainder("doc_id", 5) == 0
    model = language.fit_languages(documents.where(~held_out))
    rows = language.identify(documents.select("doc_id", "text"), model).select("document.doc_id", "lang_pred", "score")
    return rows.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_judgements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each document is good, inoffensive prose, by its text and the rates of its source and language there."""
    documents = table(spark, sf_dir, "documents")
    model = quality.fit_quality(documents, table(spark, sf_dir, "labels"))
    judged = quality.judge_documents(documents.select("doc_id", "text", "source", "lang"), model, F.col("source"), F.col("lang"))
    return judged.select("document.doc_id", "p", "quality", "kept")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similarity.similar_documents(table(spark, sf_dir, "documents"))


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How probable every document is by a compression model and by word frequencies; one seventh is held out from learning."""
    documents = table(spark, sf_dir, "documents")
    held_out = remainder("doc_id", 7) == 2
    scores = mixing.score_documents(documents.select("doc_id", "text"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def token_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and tokens of every document, under the public 32,000-piece vocabulary."""
    scores = token_counts.zipf_scores(str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    return token_counts.count_tokens(table(spark, sf_dir, "documents"), scores)


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence that each document states most clearly, and all that it states."""
    found = licenses.find_licenses(table(spark, sf_dir, "documents"))
    best = F.get("licenses", F.lit(0))
    return found.select("doc_id", best["license"].alias("license"), best["dice"].alias("dice"), "licenses")


def byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents encoded with the public byte-level vocabulary and decoded again: digests of both."""
    vocabulary = byte_pairs.BytePairs.read(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes())
    encoded = byte_pairs.encode_documents(table(spark, sf_dir, "documents"), vocabulary)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return byte_pairs.decode_documents(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def telling_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, sf_dir, "documents"))
