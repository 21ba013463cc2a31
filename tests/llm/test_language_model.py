import math
import re
import zlib
from base64 import b64encode
from collections import Counter

import numpy as np
import pytest

from tenantlens.llm import language_model
from tenantlens.llm.language_model import Pairs, different_pairs, encode_words, score_documents

BYTES = b"\n".join(b64encode(bytes([i])) + b" " + str(i).encode() for i in range(256))


def test_word_scores_equal_a_count_by_hand(spark):
    # Made-up texts: capitals, other white space, repeats, an empty and a missing text.
    texts = [f"Alpha beta {'gamma ' * (i % 4)}w{i % 7} x\tÄrger {i}" for i in range(60)] + ["", None, "  \n ", "ALPHA"]
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))]
    counts = Counter(w for words, out in zip(tokens, held) if not out for w in words)
    total = sum(counts.values())
    score = lambda w: math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1)))
    found = {r.doc_id: r for r in score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), BYTES).collect()}
    assert len(found) == len(texts) and any(held)
    for i, words in enumerate(tokens):
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(sum(map(score, words)), abs=1e-9)
        assert r.score < 0


def test_weights_are_learnt_from_every_training_text(spark, monkeypatch):
    # Each made-up text has a letter of its own. The first steps see hardly any of them.
    monkeypatch.setattr(language_model, "FIRST_WINDOWS", 2)
    texts = [(i, chr(ord("a") + i) * 40) for i in range(26)]
    held = [zlib.crc32(str(i).encode()) % 10 == 0 for i, _ in texts]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    token = language_model.fit_language_model(docs, BYTES).layers["token"]
    assert any(held) and [bool(token[ord(t[0])].any()) for _, t in texts] == [not out for out in held]


def test_slopes_equal_differences_of_the_loss():
    random = np.random.default_rng(5)
    ids, lengths = random.integers(0, 9, 90), np.array([50, 40])
    model = language_model.train(ids, lengths, 10, steps=20)
    model.layers = {name: x.astype(float) for name, x in model.layers.items()}
    drawn = language_model.training_windows(ids, lengths)
    inputs, following = np.maximum(drawn[:, :-1], 0), drawn[:, 1:]

    def loss():
        odds = model.odds(model.attend(inputs, model.projections())[-1].reshape(-1, language_model.WIDTH))
        chosen = odds[np.arange(len(odds)), model.group[following].ravel()] / odds.sum(axis=1)
        return -np.log(chosen)[(following >= 0).ravel()].sum()

    slopes = language_model.Learner(model, 0.01).slopes(inputs, following, 1.0, model.projections())
    for name in ("place", "query", "key", "value", "out", "bias"):
        weights, at = model.layers[name], tuple(random.integers(0, n) for n in model.layers[name].shape)
        before, around = weights[at], []
        for step in (1e-5, -1e-5):
            weights[at] = before + step
            around.append(loss())
        weights[at] = before
        assert slopes[name][at] == pytest.approx((around[0] - around[1]) / 2e-5, rel=1e-3, abs=1e-4), name


def test_probabilities_of_what_may_follow_add_up_to_one():
    random = np.random.default_rng(3)
    ids = random.integers(0, 9, 400) ** 2 // 8
    model = language_model.train(ids, np.array([400]), 10, steps=50)
    learnt = Pairs(ids, np.array([400]), model)
    counts = dict(zip(learnt.keys.tolist(), learnt.counts(np.ones(400)).tolist()))
    start, total = ids[:20], 0
    for last in range(10):
        text = np.append(start, last)
        text[0] = 9  # both begin after the same token, whatever ends them
        lengths = np.array([len(text), 1])
        text = np.append(text, 9)
        pairs = Pairs(text, lengths, model)
        shares = pairs.shares(np.array([counts.get(k, 0) for k in pairs.keys.tolist()]))
        total += np.exp(model.log_probabilities(text, lengths, shares)[20])
    assert total == pytest.approx(1, abs=1e-4)


def test_words_are_encoded_as_if_each_stood_alone():
    encoding = language_model._encoding(BYTES)
    words = ["a ", " x", "　　b", "plain", "x y", "é", "中文", "don't", "'s", " "]
    ids, sizes = encode_words(words, encoding)
    alone = [encoding.encode_ordinary(" " + w) for w in words]
    assert sizes.tolist() == [len(x) for x in alone] and ids.tolist() == sum(alone, [])


@pytest.mark.parametrize("vocabulary", [50, 70_000])
def test_different_pairs_are_found_in_order(vocabulary):
    ids = np.random.default_rng(1).integers(0, vocabulary, 500) // 9 * 9
    before = np.append(ids[-1], ids[:-1])
    first, second, at = different_pairs(before, ids, vocabulary)
    assert list(zip(first.tolist(), second.tolist())) == sorted(set(zip(before.tolist(), ids.tolist())))
    assert (first[at] == before).all() and (second[at] == ids).all()
