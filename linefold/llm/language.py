"""Language of whole texts: first the family, then the language within it.

Linear support vector machines on byte trigrams. One per family tells it from the
others; close relatives are then told apart by a machine for each pair of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefold.llm.linear import Sample, fit
from linefold.llm.textwords import slices, text_buffer

#: Languages by family; one that isn't listed is a family of its own.
FAMILIES = {
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}
#: Labelled documents of each language that the machines are fitted on.
ROWS_PER_LANGUAGE = 1000
UNDETERMINED = "und"
BUCKETS = 1 << 16

_PLAIN = np.arange(256, dtype=np.uint32)
_PLAIN[:0x80] = 0x20
_PLAIN[0x61:0x7B] = _PLAIN[0x41:0x5B] = np.arange(0x61, 0x7B)


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigram at each byte, case and ASCII marks disregarded, and where each text's trigrams start and end."""
    data, offsets = text_buffer(texts)
    plain = _PLAIN[data]
    codes = plain[:-2] | plain[1:-1] << np.uint32(8) | plain[2:] << np.uint32(16)
    starts = np.minimum(offsets[:-1], len(codes))
    return (codes * np.uint32(2654435761)) >> np.uint32(16), starts, np.maximum(offsets[1:] - 2, starts)


@dataclass
class LanguageModel:
    """families, and the languages of each; one column of weights per machine."""

    families: dict[str, list[str]]
    machines: list[tuple[str, str | None]]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text, and a score from 0 to 1 by the narrowest margin that it won."""
        if not self.families:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        grams, starts, ends = trigrams(texts)
        root = np.sqrt(np.maximum(ends - starts, 1))
        margins = {}
        for machine, weights in zip(self.machines, self.weights, strict=True):
            sums = np.concatenate([[0.0], np.cumsum(weights[grams])])
            margins[machine] = (sums[ends] - sums[starts]) / root
        names = list(self.families)
        by_family = np.stack([margins[family, None] for family in names]) if len(names) > 1 else np.full((1, len(texts)), 3.0)
        chosen, languages, score = by_family.argmax(0), np.empty(len(texts), object), by_family.max(0)
        for i, family in enumerate(names):
            members, here = self.families[family], chosen == i
            against = np.full((len(members), len(members), len(texts)), np.inf)
            for a, b in combinations(range(len(members)), 2):
                against[a, b] = margins[members[a], members[b]]
                against[b, a] = -against[a, b]
            wins, narrowest = (against > 0).sum(1), against.min(1)
            best = np.lexsort((narrowest, wins), axis=0)[-1]
            languages[here] = np.array(members, object)[best[here]]
            score[here] = np.minimum(score, narrowest[best, np.arange(len(texts))])[here]
        return languages.tolist(), 1 / (1 + np.exp(-2 * np.clip(score, -20, 20)))


def fit_languages(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """A model of the languages in labelled (doc_id, text, lang); null languages and texts are left out.

    Fitted on about rows_per_language documents of each language, chosen by the
    hash of their id and read whole. Without any, every text is undetermined.
    """
    labelled = labelled.select("doc_id", F.col("text").cast("string"), "lang").dropna()
    counts = dict(labelled.groupBy("lang").count().collect())
    if not counts:
        return LanguageModel({}, [], np.zeros((0, BUCKETS), np.float32))
    shares = F.create_map(*(F.lit(x) for lang, n in sorted(counts.items()) for x in (lang, rows_per_language / n)))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20))
    sample, languages = Sample.collect(chosen.select("text", F.col("lang").alias("target")).mapInArrow(_count, "target string, columns array<int>, entries array<float>"))
    families: dict[str, list[str]] = {}
    for language in sorted(set(languages)):
        families.setdefault(FAMILY_OF.get(language, language), []).append(language)
    groups = np.array([FAMILY_OF.get(language, language) for language in languages])
    machines: list[tuple[str, str | None]] = [(family, None) for family in families] if len(families) > 1 else []
    weights = [fit(sample, groups == family, BUCKETS, "hinge") for family, _ in machines]
    for members in families.values():
        for a, b in combinations(members, 2):
            pair = (languages == a) | (languages == b)
            machines.append((a, b))
            weights.append(fit(sample.take(pair), languages[pair] == a, BUCKETS, "hinge"))
    return LanguageModel(families, machines, np.array(weights, np.float32))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams, starts, ends = trigrams(batch.column("text"))
        counted = [np.unique(grams[a:b], return_counts=True) for a, b in zip(starts, ends, strict=True)]
        columns = pa.array([x.astype(np.int32) for x, _ in counted], pa.list_(pa.int32()))
        entries = pa.array([(n / np.sqrt(max(n.sum(), 1))).astype(np.float32) for _, n in counted], pa.list_(pa.float32()))
        yield pa.RecordBatch.from_arrays([batch.column("target"), columns, entries], ["target", "columns", "entries"])


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Each row of documents as `document`, with lang_pred and score.

    A text that is null or has no letter is undetermined, with score 0. Only the
    text is looked at.
    """
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    frame = documents.select(F.struct("*").alias("document"), letters.alias("letters"))
    schema = frame.drop("letters").schema.add("lang_pred", "string").add("score", "double")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            texts, done = pa.RecordBatch.from_arrays([whole.column("document").field("text")], ["text"]), 0
            for part in slices(texts):
                batch = whole.slice(done, len(part))
                done += len(part)
                languages, scores = shared.value.predict(part.column("text"))
                known = batch.column("letters").to_numpy(zero_copy_only=False)
                languages = [x if y else UNDETERMINED for x, y in zip(languages, known, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(languages, pa.string()), pa.array(scores * known)], ["document", "lang_pred", "score"])

    return frame.mapInArrow(predict, schema)
