"""The corpus operators against plain-Python versions, on small rows built here.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linefold.llm import decontaminate, language, licenses, mixing, outliers, packing, quality, similarity, textwords, token_counts, warc, word_coder

SYLLABLES = ["ka", "lo", "mi", "re", "tu", "sen", "vor", "é", "ß", "x9"]


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Odd texts, copies, near copies and one long text."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choice(SYLLABLES) for _ in range(pick.randint(1, 4)))
    prose = [" ".join(word() for _ in range(pick.randint(1, 120))) for _ in range(60)]
    near = [" ".join("changed" if i % 50 == k else w for i, w in enumerate(prose[0].split() * 3)) for k in range(12)]
    long = " ".join(word() for _ in range(20_000))
    return [None, "", " \n\t ", "a", "A b", "\n\nx\n", *prose, *prose[:9], *near, long, "Same line\nSame line\n" * 9, "9" * 3000]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """One document per text, with columns whose names the operators use themselves."""
    rows = [(i, text, ("en", "de", None)[i % 3], f"s{i % 2}", "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string").repartition(3)


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.where("doc_id < 0")


def test_words_and_hashes(texts):
    found = textwords.find_words(pa.array(texts, pa.string()))
    expected = [words(text) for text in texts]
    assert found.counts.tolist() == [len(x) for x in expected]
    flat = [w for x in expected for w in x]
    assert [found.word(i).decode() for i in range(len(flat))] == flat
    hashes = found.hashes().tolist()
    assert len(set(zip(map(lower, flat), hashes, strict=True))) == len(set(hashes)) == len(set(map(lower, flat)))


def test_packing_places_every_id_once(documents, nothing, texts):
    from tokenizers import Tokenizer

    source = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    packed = packing.pack(documents, source, window=256)
    rows = packed.collect()
    tokenizer, ids = Tokenizer.from_str(source), {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert len(ids.setdefault(row.doc_id, [])) == row.start
        ids[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
        assert len(row.ids) == 4 * row.length
    assert ids == {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for i, text in enumerate(texts)}
    filled = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert filled.get(row.sequence_id, 0) == row.offset
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 256
    assert sum(sorted(filled.values())[:2]) > 256  # no two sequences would fit in one
    assert packing.pack(nothing, source).count() == 0


def test_new_words_are_encoded_together(texts):
    """With the same ids as one by one, also where a word holds the character that marks the ends of words."""
    encoder = packing.Encoder(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text())
    tokenizer, calls = encoder.tokenizer, []

    class Counting:
        def encode(self, text, **options):
            calls.append(text)
            return tokenizer.encode(text, **options)

        def encode_batch_fast(self, texts, **options):
            calls.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    plain = sorted({word for text in texts for word in words(text)})
    odd = ["a\x01b", "\x01", "<|endoftext|>", "\u0301x", "it's", "\u00a0"]
    for new, most in ((plain, len(plain) // 100), (odd, len(odd) + 1)):
        calls.clear()
        encoded = list(encoder.encode(pa.array(new)))
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [tokenizer.encode(word, add_special_tokens=False).ids for word in new]
        assert len(calls) <= most


def test_words_with_other_punctuation_are_not_encoded_again():
    """The mixed words are made up: special tokens, short forms and signs beyond ASCII must keep their ids."""
    encoder = packing.Encoder(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text())
    list(encoder.encode(pa.array(["harbour , ( ) . ! 7"])))
    known = len(encoder.known)
    mixed = ["(harbour), harbour. harbour!", "harbour7 harbour.harbour"]
    odd = ["x<|endoftext|>y,", "it's,'sabc.a'll", ".\u201da\u201d.b", "a,\u0301b", None]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(mixed))]
    assert len(encoder.known) <= known + 1  # only "),"
    found += [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(odd))]
    assert found == [encoder.tokenizer.encode(text or "", add_special_tokens=False).ids for text in mixed + odd]


def test_pipeline_passes_few_texts_to_python_at_once(spark):
    """Also when a stage's result is computed after the stage was called."""
    usual = spark.conf.get(corpus_pipeline.BATCH)
    docs = spark.range(3000).selectExpr("id as doc_id", "'a small text' as text").coalesce(1)
    try:
        corpus_pipeline.pack_sequences(spark, docs, "")
        sizes = docs.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [len(batch)]}) for batch in batches), "n long")
        assert max(row.n for row in sizes.collect()) == corpus_pipeline.BATCH_ROWS
    finally:
        spark.conf.set(corpus_pipeline.BATCH, usual)


def test_packed_rows_of_the_pipeline_hold_their_ids(spark):
    docs = spark.createDataFrame([(1, "one small text"), (2, None)], "doc_id long, text string")
    rows = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert [len(row.ids) for row in rows] == [4 * row.length for row in rows]
    assert {row.doc_id: np.frombuffer(row.ids, "<u4")[-1] for row in rows} == {1: packing.END_ID, 2: packing.END_ID}


def test_small_counts_take_little_room_between_tasks():
    counts = np.random.default_rng(3).poisson(0.1, 40_000).astype(np.int32)
    counts[:3] = 1 << 30, 70_000, 256
    sent = word_coder.compressed(counts.reshape(4, -1))
    assert len(sent) < counts.nbytes / 16
    assert word_coder.decompressed(pa.py_buffer(sent)).tolist() == counts.tolist()


def test_best_fit_takes_the_tightest_sequence():
    sequences, offsets = packing.best_fit_decreasing(np.array([6, 7, 3, 4, 10]), 10)
    assert sequences.tolist() == [2, 1, 1, 2, 0]
    assert offsets.tolist() == [0, 0, 7, 6, 0]


def test_benchmark_passages(spark, documents, nothing, texts, monkeypatch):
    items = [(1, " ".join(words(texts[10])[:20])), (2, texts[11].upper()), (3, "a"), (4, None), (None, "x"), (5, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    plain = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    expected = {}
    for i, text in enumerate(texts):
        own, hit, names = plain(text), set(), set()
        for item_id, item in items:
            parts = plain(item) if item_id else []
            size = min(13, len(parts))
            windows = {tuple(parts[k : k + size]) for k in range(len(parts) - size + 1)} if parts else set()
            for k in range(len(own) - size + 1) if parts else ():
                if tuple(own[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    names.add(str(item_id))
        expected[i] = (len(own), len(hit), sorted(names))
    for block in (1 << 24, 60):  # all at once, then in several scans
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
        rows = decontaminate.find_passages(documents, benchmark)
        found = rows.select("document.doc_id", "found.n_words", decontaminate.hit_words(F.col("found")), "found.items").collect()
        assert {r[0]: (r[1], r[2], sorted(r[3])) for r in found} == expected
    kept = decontaminate.remove_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (n, hit, _) in expected.items() if not hit or 20 * hit < n}
    cut = {r.doc_id: r.text for r in decontaminate.cut_passages(documents, benchmark).collect()}
    assert cut[11] == "" and cut[3] == "" and cut[0] is None and cut[20] == texts[20]
    assert decontaminate.find_passages(nothing, benchmark).count() == 0


def test_similar_documents_are_exact(documents, nothing, texts):
    sets = []
    for text in texts:
        own = words(lower(text or ""))
        sets.append({tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if x == high else x for x in component]
    rows = similarity.similar_documents(documents).collect()
    assert sorted(map(tuple, rows)) == [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, component, strict=True))]
    assert similarity.drop_near_copies(documents.union(documents)).count() == len(set(component)) + sum(not s for s in sets)
    assert similarity.similar_documents(nothing).count() == 0


def test_links_of_every_member_of_a_group_count(spark, monkeypatch):
    """Of two texts that differ in their last word, only one is just similar enough to a third."""
    # as in a large corpus, where three texts don't make a shingle a common one
    monkeypatch.setattr(similarity, "common_shingles", lambda documents: np.zeros(similarity.CELLS, np.uint8))
    pick = random.Random(11)
    rows = []
    for i in range(60):
        first = [f"w{i}x{pick.randrange(10**6)}" for _ in range(49)]
        second = [*first[:-1], "end"]
        third = [*second[:20], "other", *second[21:]]
        rows += [(3 * i + k, " ".join(text)) for k, text in enumerate((first, second, third))]
    found = similarity.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(i, 45, i - i % 3) for i in range(180)]


def test_statistics(documents, nothing, texts):
    found = {r.doc_id: r for r in outliers.quality_verdicts(documents).collect()}
    for i, text in enumerate(texts):
        own, seen, repeated, lines = words(text), set(), set(), 0
        windows = Counter(tuple(own[k : k + 8]) for k in range(len(own) - 7))
        for k in range(len(own) - 7):
            repeated |= set(range(k, k + 8)) if windows[tuple(own[k : k + 8])] > 1 else set()
        for line in (text or "").split("\n"):
            lines += bool(words(line)) and line in seen
            seen.add(line)
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        assert tuple(found[i][1:6]) == (len(own), sum(map(len, own)), symbols, lines, len(repeated))
        assert found[i].base_failed == (len(own) < 20 or 100 * len(repeated) > 30 * len(own))
    assert outliers.quality_verdicts(nothing).count() == 0


def test_archive_round_trip(spark, scratch):
    end = warc.SEPARATOR
    pages = [(1, None), (2, ""), (3, "a" * 150), (4, "a" * 150), (5, "b" * 50), (6, "b" * 50), (7, end * 40 + end[:9]), (8, "WARC/1.1\r\n" * 3), (9, "é0\r\n" * 900), (9, "é0\r\n" * 900)]
    frame = spark.createDataFrame([(i, "http://x.example/\r\n", html) for i, html in pages], "page_id long, url string, html string")
    warc.write_archive(warc.segments(frame, 1000), f"{scratch}/archive")
    rows = warc.payloads(warc.read_archive(spark, f"{scratch}/archive")).collect()
    read = sorted((r.record_id, r.payload_bytes, r.payload_digest) for r in rows)
    assert read == sorted((i, len((html or "").encode()), hashlib.sha256((html or "").encode()).hexdigest()) for i, html in pages)
    assert {(r.record_id, r.refers_to) for r in rows if r.record_type == "revisit"} == {(4, 3)}
    headers = [r.value for r in spark.read.option("lineSep", warc.SEPARATOR).text(f"{scratch}/archive").collect()]
    assert all(re.search(r"(?m)^WARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r$", text) for text in headers)
    assert ["WARC-Type: revisit" in text for text in headers] == ["WARC-Profile: " in text for text in headers]


def test_token_counts_equal_a_unigram_tokenizer(documents, texts):
    from tokenizers import Tokenizer, models

    scores = token_counts.zipf_scores(str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    tokenizer = Tokenizer(models.Unigram([("<unk>", -100.0), *scores.items()], 0, False))
    found = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.count_tokens(documents, scores).collect()}
    count = lambda word: len(tokenizer.encode(token_counts.MARK + word, add_special_tokens=False).ids)
    assert found == {i: (len(words(text)), sum(map(count, words(text)))) for i, text in enumerate(texts)}


def test_licenses(spark):
    texts = ["Prose.\nReleased under the MIT License.\nMore.", licenses.TEXTS["ISC"], "released under the license of mit", None, "", "GNU"]
    rows = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [x.license for x in r.licenses] for r in rows} == {0: ["MIT"], 1: ["ISC"], 2: [], 3: [], 4: [], 5: []}


def test_licenses_within_longer_texts(spark):
    prose = " ".join(f"word{i}" for i in range(300))
    wrapped = f"{prose}\n{textwrap.fill(licenses.TEXTS['MIT'], 76)}\n{prose}"
    sentence = "This project is released under the MIT License, see the file for details."
    rows = licenses.find_licenses(spark.createDataFrame([(0, wrapped), (1, sentence), (2, prose)], "doc_id long, text string")).collect()
    assert {r.doc_id: [(x.license, x.dice) for x in r.licenses] for r in rows} == {0: [("MIT", 1.0)], 1: [("MIT", 1.0)], 2: []}


def test_similar_licenses_are_told_apart(spark):
    names = ["GPL-2.0", "GPL-3.0", "LGPL-3.0", "AGPL-3.0", "BSD-2-Clause", "BSD-3-Clause"]
    texts = [(i, textwrap.fill(licenses.TEXTS[name], 76)) for i, name in enumerate(names)]
    rows = licenses.find_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {names[r.doc_id]: [x.license for x in r.licenses] for r in rows} == {name: [name] for name in names}


def test_word_scores(documents, texts):
    learned = lambda i: i % 4 != 1
    counts = Counter(w for i, text in enumerate(texts) if learned(i) for w in [*words(lower(text or "")), ""])
    total = sum(counts.values())
    for row in mixing.score_documents(documents, F.col("doc_id") % 4 != 1).collect():
        own = [*words(lower(texts[row.doc_id] or "")), ""]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert row.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert row.score < 0 < row.bits_per_byte


def test_scores_depend_on_the_order_of_words(spark):
    """Sentences of a made-up grammar: shuffled ones are less probable, and held-out ones more than their words alone."""
    pick = random.Random(3)
    groups = [[f"{kind}{i}" for i in range(30)] for kind in ("the", "old", "ship", "sails")]
    sentences = [[pick.choice(group) for _ in range(25) for group in groups] for _ in range(400)]
    shuffled = [pick.sample(sentence, len(sentence)) for sentence in sentences[:40]]
    rows = [(i, " ".join(sentence)) for i, sentence in enumerate(sentences + shuffled)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in mixing.score_documents(documents, F.col("doc_id").between(40, 399)).collect()}
    assert all(found[i].score > found[400 + i].score + 10 for i in range(40))
    assert all(found[i].score > found[i].base_score + 10 for i in range(40))


def test_every_training_word_moves_the_mixing_weights(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MIXING_WORDS", 64)
    models = []
    for often, seldom in ((7, 500), (500, 7)):
        rows = [(i, f"word{i * i}".encode(), {often: 90, seldom: 2}.get(i, 1)) for i in range(600)]
        models.append(mixing.fit_mixer(spark.createDataFrame(rows, "hash long, word binary, n long")))
    assert models[0].spelled != models[1].spelled


def test_weights_are_fitted_in_one_job_a_step(spark):
    texts = spark.range(0, 40, 1, 4).selectExpr("concat('a b ', id) AS text", "true AS apart")
    codes = word_coder.Codes.of(np.array([0]), np.array([40]), 120)
    context = spark.sparkContext
    context.setJobGroup("weights", "")
    word_coder.fit_weights(texts, codes, word_coder.Table.empty())
    context.setLocalProperty("spark.jobGroup.id", None)
    assert len(context.statusTracker().getJobIdsForGroup("weights")) == word_coder.STEPS


def test_held_out_languages_and_quality(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language.fit_languages(documents.where("doc_id % 5 <> 0"))
    found = language.identify(documents.where("doc_id % 5 = 0"), model)
    assert found.agg(F.avg((F.col("lang_pred") == F.col("document.lang")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34 !")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language.identify(odd, model).collect()} == {("und", 0.0)}

    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    model = quality.fit_quality(documents, labels.where("doc_id % 3 <> 0"))
    judged = quality.judge_documents(documents, model, F.col("source"), F.col("lang")).select("document.doc_id", "kept")
    rates = dict(judged.join(labels.where("doc_id % 3 = 0 and toxic = 0"), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect())
    assert rates[1] > 0.9 > 0.6 > rates[0]
    assert not any(r.kept for r in quality.judge_documents(odd, model, F.lit("x"), F.lit(None)).collect())


def test_site_rates_follow_how_much_sites_differ(spark):
    """Sites that differ keep their own rates, also small ones; sites alike take the common rate."""
    share = lambda site, i: [0.1, 0.9][site % 2] if i % 4 else 0.5
    apart = [(f"h{site}", None, share(site, i)) for site in range(20) for i in range(40 if site > 1 else 4)]
    alike = [(f"h{site}", "p", float(i % 2)) for site in range(20) for i in range(40)]
    rates = [{r.host: r.rate for r in quality.site_rates(spark.createDataFrame(rows, "host string, path string, p double")).collect()} for rows in (apart, alike)]
    assert rates[0]["h0"] < 0.25 and rates[0]["h1"] > 0.75
    assert list(rates[1].values()) == pytest.approx([0.5] * 20)


def test_nothing_to_learn_from(spark, documents, nothing):
    """Without labels every text with a letter is kept and no language is known; empty tables give no rows."""
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = quality.fit_quality(documents, labels)
    judged = quality.judge_documents(documents, model, F.col("source"), F.col("lang"))
    assert all(row.kept == bool(re.search(r"[^\W\d_]", row.document.text or "")) for row in judged.collect())
    unknown = language.fit_languages(nothing)
    assert {(row.lang_pred, row.score) for row in language.identify(documents, unknown).collect()} == {("und", 0.0)}
    assert quality.judge_documents(nothing, model, F.col("source"), F.col("lang")).collect() == []
    assert language.identify(nothing, unknown).collect() == []
    assert mixing.score_documents(nothing, F.lit(True)).collect() == []
