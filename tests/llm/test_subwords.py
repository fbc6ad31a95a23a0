"""Subword encoding against the tokenizers library on made-up texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricewise.llm import subwords
from pricewise.llm.subwords import TextCoder, encode_texts

ODD = [
    None, "", " \n\t ", "Hello  World's don't 123", "x<|endoftext|>y <|startoftext|><|endoftext|>", "<|ENDOFTEXT|>'s",
    "a\x00b a\x1cb a\x85b a\xa0b", "é ́a 한", "İstanbul ΣΑΣ ǅ", "漢字かな \U0001f600\U0001f468‍\U0001f469",
    "aaaaaaaaaaaaaaaaa", "ab" * 300, "x" * 5000, "</w> l</w>",
]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_same_ids_and_text_as_the_library(spark, path, library):
    schema = "doc_id long, text string, n_tokens string, words string"
    rows = [(i, text, "old", "w") for i, text in enumerate(ODD + ODD)]
    found = encode_texts(spark.createDataFrame(rows, schema).repartition(3), path)
    assert found.columns == ["doc_id", "text", "n_tokens", "words", "decoded", "token_ids"]
    assert found.count() == len(rows)
    for row in found.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert (row.n_tokens, row.decoded) == (len(ids), library.decode(ids, skip_special_tokens=False))


def test_random_words_in_small_tries_and_after_forgetting(path, library, monkeypatch):
    monkeypatch.setattr(subwords, "TEXTS_AT_ONCE", 70)
    monkeypatch.setattr(subwords, "REMEMBERED_CHUNKS", 3000)
    rng = random.Random(2)
    texts = [" ".join("".join(rng.choices("aabcdeeinorst'é1", k=rng.randint(1, 25))) for _ in range(20)) for _ in range(600)]
    with open(path, encoding="utf-8") as file:
        coder = TextCoder(file.read())
    for part in (texts[:300], texts[200:], texts[:50]):
        expected = library.encode_batch(part, add_special_tokens=False)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in coder.encode(part)] == [e.ids for e in expected]


def test_empty_table(spark, path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_texts(docs, path).collect() == []
