"""Token counts of prefixes against the tokenizer library, on every prefix."""

import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tenantlens.llm import token_counts
from tenantlens.llm.token_counts import PrefixCounter, token_prefixes, truncation_points

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made up: pieces that join, split or count differently depending on what follows.
PIECES = ["'s", "'re", " ", "  ", "\n", "\t", " ", "don't", "THE", "the", "1234", "!!", "é", "日本語", "😀",
          "<|endoftext|>", "<|endof", "'", "x", "\r\n", "'ll", "_", "aaaaa"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def texts():
    choose = random.Random(4)
    return ["".join(choose.choices(PIECES, k=choose.randint(1, 9))) for _ in range(600)]


def test_every_prefix_counts_as_the_library_says(library, texts):
    with open(PATH, encoding="utf-8") as handle:
        counter = PrefixCounter(handle.read())
    for text in texts:
        assert np.cumsum(counter.steps(text)).tolist() == [library(text[:i + 1]) for i in range(len(text))], repr(text)


def test_memory_that_is_full_starts_afresh(library, texts, monkeypatch):
    monkeypatch.setattr(token_counts, "KEPT", 5)
    with open(PATH, encoding="utf-8") as handle:
        counter = PrefixCounter(handle.read())
    assert [int(counter.steps(t).sum()) for t in texts[:100]] == [library(t) for t in texts[:100]]


def test_documents_and_truncation(spark, library, texts):
    rows = [*enumerate([None, "", " \n", "word " * 30_000, *texts[:40]]), (7, "same id"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id bigint, text string, n_tokens int, steps string")
    prefixes = token_prefixes(docs, PATH)
    found = sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in prefixes.collect())
    assert found == sorted((i or -1, len((t or "").encode()), library(t or "")) for i, t in rows)
    cuts = {(r.doc_id, r.budget): r.n_chars for r in truncation_points(prefixes, [0, 3, 10**6]).collect()}
    for i, text in rows[4:44]:
        if i != 7:
            assert cuts[i, 3] == max(k for k in range(len(text) + 1) if library(text[:k]) <= 3)
            assert (cuts[i, 0], cuts[i, 10**6]) == (0, len(text))
    assert token_prefixes(docs.limit(0), PATH, keep_steps=False).count() == 0


def test_other_kinds_of_tokenizer_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as handle:
        definition = handle.read()
    assert json.loads(definition)["normalizer"]
    with pytest.raises(ValueError, match="byte-level"):
        PrefixCounter(definition)
