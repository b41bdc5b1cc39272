"""Byte-level BPE against the tiktoken library, round trips and edits. All texts are made up."""

from __future__ import annotations

import os
import random
import time
from pathlib import Path

import pytest
import tiktoken

from linefold.llm import byte_pairs

BITS = ["a", "b", "the", " ", "  ", "\n", "\n\n ", "ing", "é", "語", "42", "!!", "'s", "tion", "\t", "Ab", "aaaa", "=====", " ", "🙂"]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.BytePairs.read(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes())


@pytest.fixture(scope="module")
def reference(vocabulary):
    return tiktoken.Encoding("reference", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def random_text(rng, most=60):
    return "".join(rng.choices(BITS, k=rng.randrange(most)))


def test_ids_equal_those_of_the_library_and_decode_to_the_text(spark, vocabulary, reference):
    rng = random.Random(3)
    texts = [None, "", " ", "same", "same", "x" * 5000, *(random_text(rng, 200) for _ in range(80))]
    rows = [(i, text, "clash") for i, text in enumerate([*texts, texts[3]])]
    documents = spark.createDataFrame(rows + rows[:9], "doc_id long, text string, ids string")
    found = byte_pairs.decode_documents(byte_pairs.encode_documents(documents, vocabulary), vocabulary).collect()
    assert sorted((r["doc_id"], r["ids"]) for r in found) == sorted((i, reference.encode_ordinary(text or "")) for i, text, _ in rows + rows[:9])
    assert all(r["decoded"] == (rows[r["doc_id"]][1] or "").encode() for r in found)
    nothing = byte_pairs.encode_documents(documents.where("doc_id < 0"), vocabulary)
    assert byte_pairs.decode_documents(nothing, vocabulary).collect() == []


def test_long_texts_are_split_in_runs_as_if_whole(vocabulary):
    rng = random.Random(4)
    for size in (1, 2, 7, 30):
        text = random_text(rng, 400)
        assert list(byte_pairs.parts(vocabulary.pattern, text, size=size)) == vocabulary.pattern.findall(text)


def test_edited_texts_are_encoded_as_if_new(vocabulary, reference):
    rng = random.Random(5)
    text = random_text(rng)
    edited = byte_pairs.EditedText(vocabulary, text)
    for _ in range(400):
        start = rng.randrange(len(text) + 1)
        end, new = min(len(text), start + rng.randrange(9)), random_text(rng, 6)
        text = text[:start] + new + text[end:]
        edited.replace(start, end, new)
        assert edited.text == text and edited.ids == reference.encode_ordinary(text)
    edited.append(" more")
    assert edited.ids == reference.encode_ordinary(text + " more")


def test_an_edit_of_a_long_word_encodes_only_what_is_near(vocabulary, reference):
    word = "".join(random.Random(6).choices("etaoinshr", k=20_000))
    edited = byte_pairs.EditedText(vocabulary, word)
    assert edited.replace(10_000, 10_001, "xyz") < 1000
    assert edited.append("ing") is None
    assert edited.ids == reference.encode_ordinary(word[:10_000] + "xyz" + word[10_001:] + "ing")


def test_an_unbroken_megabyte_takes_seconds(vocabulary):
    word = "".join(random.Random(7).choices("abcdefghij", k=1_000_000))
    start = time.monotonic()
    assert vocabulary.decode(vocabulary.encode(word)).tobytes() == word.encode()
    assert time.monotonic() - start < 60
