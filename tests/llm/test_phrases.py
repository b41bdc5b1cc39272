"""Phrases against counting them in plain Python. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from linefold.llm import phrases


def counted(rows):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(size))))
    return counts, totals


def expected(rows, least, top):
    found, (counts, totals) = [], counted(rows)
    for lang, f in counts.items():
        wanted = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= least}
        inside = defaultdict(int)
        for phrase, a in wanted.items():
            for start in range(len(phrase)):
                for end in range(start + 2, len(phrase) + 1):
                    if end - start < len(phrase):
                        inside[phrase[start:end]] = max(inside[phrase[start:end]], a)
        rows_of = []
        for phrase, a in wanted.items():
            score, _, left, right = min((2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            if 100 * inside[phrase] < 80 * a:
                rows_of.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows_of)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    vocabulary = ["New", "york", "the", "É", "é", "of", "IS", "x-1", " ", *(f"w{i}" for i in range(200))]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\r\n", " ; "]
    text = lambda n: "".join(word + rng.choice(gaps) for word in rng.choices(vocabulary, weights, k=n))
    made = [(text(rng.randrange(90)), rng.choice(["en", "fr", None, "und"])) for _ in range(400)]
    return made + made[:40] + [(None, "en"), ("", None), (text(20_000), "en"), ("a b " * 3000, "fr"), (" , . ", "xx")]


@pytest.mark.parametrize("full,part_bytes", [(phrases.FULL, phrases.BYTES_PER_PARTITION), (50, 10_000)])
def test_phrases_equal_plain_counts_also_when_spilled(spark, rows, monkeypatch, full, part_bytes):
    monkeypatch.setattr(phrases, "BYTES_PER_PARTITION", part_bytes)
    documents = spark.createDataFrame([(text, lang, "clash", 1) for text, lang in rows], "text string, lang string, phrase string, n int").repartition(4)
    found = phrases.collocations(documents, least=5, top=60, full=full)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected(rows, 5, 60)


def test_phrases_equal_plain_counts_when_texts_are_passed_on_early(spark, rows, monkeypatch):
    monkeypatch.setattr(phrases, "TEXTS_HELD", 300)
    monkeypatch.setattr(phrases, "BYTES_PER_PARTITION", 50_000)
    documents = spark.createDataFrame(rows, "text string, lang string").repartition(2)
    assert sorted(map(tuple, phrases.collocations(documents, least=5, top=60).collect())) == expected(rows, 5, 60)


def test_runs_survive_packing():
    rng = np.random.default_rng(3)
    kept = np.uint64((1 << phrases.RUN_BITS) - 1)
    for ids in (rng.integers(0, 1 << 64, 5000, np.uint64), np.array([0, 1, 1 << 63, (1 << 40) - 1], np.uint64)):
        ids = ids[np.argsort(ids & kept)]
        counts = rng.integers(1, 1 << 32, len(ids))
        found, numbers = phrases.unpack_run(*map(pa.py_buffer, phrases.pack_run(ids, counts)))
        assert found.tolist() == (ids & kept).tolist() and numbers.tolist() == counts.tolist()


def test_ids_of_phrases_take_few_bytes_each(spark):
    """Most phrases are rare, and the ids of all of them are shuffled."""
    rng = random.Random(4)
    texts = [(" ".join(f"w{rng.randrange(5000)}" for _ in range(20_000)), "en") for _ in range(4)]
    documents = spark.createDataFrame(texts, "text string, lang string").coalesce(1)
    every_word = np.full(phrases.FILTER_BITS >> 3, 255, np.uint8)
    runs = phrases.count_ids(documents, every_word, 3).toArrow()
    size = sum(len(value) for column in runs.columns if column.type == pa.binary() for value in column.to_pylist())
    words = [text.split() for text, _ in texts]
    distinct = len({phrase for text in words for length in (2, 3, 4) for phrase in zip(*(text[i:] for i in range(length)))})
    assert size < 4 * distinct


def test_no_documents_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_trie_bursts_and_spills_whole_sorted_subtrees():
    rng = np.random.default_rng(2)
    trie, expected_counts = phrases.PhraseTrie(burst=100, full=1000), Counter()
    merged = Counter()
    for _ in range(30):
        ids, counts = np.unique(rng.integers(0, 1 << 64, 400, np.uint64) // np.uint64(7) * np.uint64(7) % np.uint64((1 << 64) - 59), return_counts=True)
        expected_counts.update(dict(zip(ids.tolist(), counts.tolist())))
        trie.add(ids, counts)
        if trie.size > trie.full:
            for run, n in trie.spill(500):
                keys = run.tolist()
                assert keys == sorted(keys)
                merged.update(dict(zip(keys, n.tolist())))
            assert trie.size <= 500
    assert len(trie.tables) > 16
    for run, n in trie.spill():
        merged.update(dict(zip(run.tolist(), n.tolist())))
    assert merged == expected_counts and trie.size == 0
