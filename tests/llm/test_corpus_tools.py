"""Corpus tools against brute force on small made-up rows, odd ones included."""

import base64
import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tenantlens.llm import language_model, near_copies, quality, toxicity
from tenantlens.llm.components import components
from tenantlens.llm.decontamination import contamination, remove_contaminated
from tenantlens.llm.embeddings import embedding_classes
from tenantlens.llm.mixing import mix_report, mixed_documents
from tenantlens.llm.near_copies import aligned, near_copy_classes, without_near_copies
from tenantlens.llm.personal_data import find_personal_data, sanitised
from tenantlens.llm.samples import held_out, labelled_sample
from tenantlens.llm.sharding import assign_shards
from tenantlens.llm.substring_dedup import remove_repeated_passages
from tenantlens.llm.textbytes import find_words

# "shard" and "words" clash with columns that the tools add.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, shard int, words string"
RANDOM = random.Random(5)


def prose(n):
    return " ".join("".join(RANDOM.choices("abcdefgh", k=RANDOM.randint(2, 7))) for _ in range(n))


def frame(spark, texts):
    rows = [(i, t, "en", None if i % 5 == 4 else f"s{i % 3}", len(t or ""), 1, "w") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    passage, base = prose(40), prose(200)
    near = base.split()
    near[50], near[120] = "zz", "yy"
    return [base, " ".join(near), base, None, "", " \n\t ", "one", prose(30) + " " + passage, prose(25) + "\n" + passage + " " + prose(3),
            "same " * 100, prose(5000), *(prose(60) for _ in range(20)), "É  x\x0by 😀 z"]


def test_repeated_passages(spark, texts):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first, expected = {}, {}
    for i, w in enumerate(words):
        gone = set()
        for k in range(len(w) - 12):
            if first.setdefault(tuple(w[k:k + 13]), i) < i:
                gone |= set(range(k, k + 13))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        expected[i] = (len(w), len(gone), kept)
    for block in (8_000_000, 3_000):
        found = remove_repeated_passages(frame(spark, texts), block_bytes=block).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected


def test_alignment_equals_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a):
            new = [i + 1]
            for j, y in enumerate(b):
                new.append(min(row[j] + (x != y), row[j + 1] + 1, new[-1] + 1))
            row = new
        return row[-1]

    for _ in range(500):
        a = [RANDOM.randrange(6) for _ in range(RANDOM.randrange(1, 25))]
        b = [x for x in a if RANDOM.random() > 0.1] + [RANDOM.randrange(6) for _ in range(RANDOM.randrange(3))]
        assert aligned(a, b) == (distance(a, b) <= int(0.2 * max(len(a), len(b)) + 1e-9))


@pytest.mark.parametrize("changed", [0.05, 0.1, 0.15, 0.18, 0.2])
def test_copies_up_to_the_limit_share_a_sketch(changed):
    choose = random.Random(9)
    originals, copies = [], []
    for _ in range(200):
        words = [f"w{choose.randrange(3000)}" for _ in range(400)]
        originals.append(" ".join(words))
        for at in choose.sample(range(400), int(changed * 400)):
            words[at] = f"x{choose.random()}"
        copies.append(" ".join(words))
    a, b = (near_copies.sketches(find_words(pa.array(x)))[1] for x in (originals, copies))
    assert (a == b).any(axis=1).mean() >= (0.9 if changed < 0.2 else 0.85)


def test_near_copies(spark, texts):
    found = {r.doc_id: r.class_id for r in near_copy_classes(frame(spark, texts)).collect()}
    assert found == {i: 0 if i in (1, 2) else i for i in range(len(texts))}
    kept = without_near_copies(frame(spark, texts))
    assert kept.count() == len(texts) - 2 and kept.columns == frame(spark, texts).columns
    assert near_copy_classes(frame(spark, [])).count() == 0


@pytest.mark.parametrize("block", [256, 4])
def test_near_copies_that_only_resemble_the_plain_text(spark, monkeypatch, block):
    # Each copy has a paragraph of its own, so no two copies are alike; the plain text comes last.
    monkeypatch.setattr(near_copies, "BLOCK_DOCUMENTS", block)
    groups = []
    for _ in range(6):
        plain = prose(400).split()
        cuts = [RANDOM.randrange(400) for _ in range(12)]
        groups.append([" ".join(plain[:c] + prose(80).split() + plain[c:]) for c in cuts] + [" ".join(plain)])
    found = {r.doc_id: r.class_id for r in near_copy_classes(frame(spark, [t for g in groups for t in g])).collect()}

    sketched = near_copies.sketches(near_copies.find_words(pa.array([t for g in groups for t in g])))[1]
    for k in range(len(groups)):
        at = range(13 * k, 13 * k + 13)
        meets_plain = [i for i in at if (sketched[i] == sketched[at[-1]]).any()]
        assert len(meets_plain) > 8 and len({found[i] for i in meets_plain}) == 1


def test_components(spark):
    links = [(a, a + 1) for a in range(0, 40) if a % 10 != 9] + [(100, b) for b in range(101, 130)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: i // 10 * 10 for i in range(41) if i != 40 or (40, 41) in links} | {i: 100 for i in range(100, 130)} | ({40: 40, 41: 40} if (40, 41) in links else {})


def test_contamination(spark, texts):
    items = [(0, " ".join((texts[7] or "").split()[30:])), (1, prose(20)), (2, None), (3, "too short")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = {r.doc_id: r.item_ids for r in contamination(frame(spark, texts), benchmark).collect()}
    assert found == {i: [0] if i in (7, 8) else [] for i in range(len(texts))}
    assert remove_contaminated(frame(spark, texts), benchmark).count() == len(texts) - 2


def test_mix_meets_targets(spark, texts):
    docs = frame(spark, texts)
    rows = mix_report(docs).collect()
    assert len(rows) == len(texts) and sorted(map(tuple, rows)) == sorted(map(tuple, mix_report(docs).collect()))
    source = {r.doc_id: r.source for r in docs.collect()}
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r.taken <= 2 * r["size"] and r.target <= 2 * r.source_size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert math.isclose(sum(target.values()), 1.5 * sum(r["size"] for r in rows))
    assert all(abs(taken[s] - target[s]) <= 128 for s in target)
    mixed = {r.doc_id: len((r.text or "").split()) for r in mixed_documents(docs).collect()}
    assert mixed == {r.doc_id: r.taken for r in rows if r.taken}


@pytest.mark.parametrize("limit", [500, 5_000, 10**9])
def test_shards_keep_their_limit(spark, texts, limit):
    docs = frame(spark, texts).union(frame(spark, ["copy" * 25]).withColumn("n_chars", F.explode(F.array_repeat(F.lit(0), 40))))
    shards = defaultdict(list)
    for r in assign_shards(docs, limit).collect():
        shards[r.shard].append((len((r.text or "").encode()), r.shard_bytes))
    assert sum(map(len, shards.values())) == docs.count()
    for rows in shards.values():
        held = sum(size for size, _ in rows)
        assert {said for _, said in rows} == {held} and (held <= limit or len(rows) == 1)


def test_embedding_links(spark):
    random_ = np.random.default_rng(1)
    base = random_.standard_normal((40, 16))
    x = np.concatenate([base, base[:20] + 0.2 * random_.standard_normal((20, 16)), base[:3], base[:3] * 5])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, []), (104, [1.0, None])]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    found = {r.vec_id: r.n_links for r in embedding_classes(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    assert found == {i: int(n) - 1 for i, n in enumerate(close.sum(axis=1))} | dict.fromkeys(range(100, 105), 0)


def test_personal_data(spark):
    # Made-up addresses and numbers.
    rows = ["😀 a.b@c.example, 10.0.0.1 300.1.1.1", "4111 1111 1111 1111 or +1 (555) 123-4567", "x" * 20_000 + " 1" * 20_000, None]
    found = {r.doc_id: r for r in find_personal_data(frame(spark, rows)).collect()}
    spans = lambda i: {k: [(s.start, s.end) for s in found[i][k]] for k in ("email", "ip", "card", "phone") if found[i][k]}
    assert [spans(i) for i in range(4)] == [{"email": [(2, 15)], "ip": [(17, 25)]}, {"card": [(0, 19)], "phone": [(23, 40)]}, {}, {}]
    assert sanitised(frame(spark, rows)).filter("doc_id = 0").first().text == "😀 [EMAIL], [IP] 300.1.1.1"


def test_words_that_reveal_an_address(spark):
    # Made-up: one word stands beside the same address in six different texts.
    rows = [f"{prose(12)} bossy a@b.example {prose(12)}" for _ in range(6)] + [prose(30) for _ in range(60)]
    found = find_personal_data(frame(spark, rows)).collect()
    assert sum(len(r.removed) for r in found) == 6


def test_revealing_words_are_found_wherever_they_stand(spark):
    # Made-up: the word is far from the address, and also stands in a text without it.
    rows = [f"(bossy) {prose(40)} a@b.example {prose(12)}" for _ in range(6)] + [f"{prose(9)} (Bossy) {prose(9)}"] + [prose(30) for _ in range(60)]
    found = {r.doc_id: r for r in find_personal_data(frame(spark, rows)).collect()}
    assert [len(found[i].removed) for i in range(67)] == [1] * 7 + [0] * 60
    start, end = found[6].removed[0].start, found[6].removed[0].end
    assert rows[6][start:end] == "(Bossy)"


def test_an_address_seen_three_times_has_revealing_words(spark):
    # Made-up: a word shares three texts with an address, and other addresses occur once.
    rows = [f"{prose(12)} bossy {prose(3)} a@b.example {prose(12)}" for _ in range(3)] + [f"{prose(12)} rare{i} x{i}@b.example" for i in range(400)]
    found = find_personal_data(frame(spark, rows)).collect()
    assert sorted(r.doc_id for r in found if r.removed or r.generalised) == [0, 1, 2]


def test_toxicity_learns_words_from_document_labels(spark):
    # Made-up insults; each toxic text has one among harmless sentences.
    rows = [". ".join(prose(8) for _ in range(5)) + (f". you {RANDOM.choice(['blorkhead', 'blorky'])} there" if i % 4 == 0 else "") for i in range(400)]
    docs = frame(spark, rows + [None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    found = {r.doc_id: r for r in toxicity.score_texts(docs, model).collect()}
    right = [found[i].predicted == (i % 4 == 0) for i in range(400) if found[i].held_out]
    assert np.mean(right) > 0.9 and found[400].score == found[401].score == 0
    assert any("blork" in s.sentence for s in found[0].offending)


def test_one_long_text_leaves_room_for_other_examples(spark):
    docs = frame(spark, [prose(10) for _ in range(60)])
    first = docs.orderBy(F.xxhash64("doc_id")).first().doc_id
    docs = docs.withColumn("text", F.when(F.col("doc_id") == first, F.repeat(F.lit("long "), 30_000)).otherwise(F.col("text")))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    sample, weight_of = labelled_sample(docs.select("doc_id", "text"), labels, "toxic", 100, sample_bytes=100_000)
    assert sample.num_rows == 60 and weight_of == {0: 1, 1: 1}


def test_quality_separates_junk(spark):
    rows = [" ".join(w + "%%%" for w in prose(30).split()) if i % 3 == 0 else prose(30) for i in range(300)]
    docs = frame(spark, rows + [None])
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(0, 200)], "doc_id bigint, quality int")
    found = {r.doc_id: r for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert np.mean([found[i].predicted == (i % 3 != 0) for i in range(200, 300)]) > 0.9


def test_attention_model_learns_order_and_ignores_what_follows():
    ids = np.tile([1, 2, 3, 4, 5, 6, 0], 300)
    lengths = np.full(300, 7)
    model = language_model.train(ids, lengths, 7, steps=150)
    scores = model.log_probabilities(ids, lengths)
    assert scores.mean() > math.log(0.5)
    long = np.random.default_rng(2).integers(0, 7, 100)
    changed = long.copy()
    changed[60] = (changed[60] + 1) % 7
    changed[-1] = long[-1]
    before, after = (model.log_probabilities(x, np.array([100])) for x in (long, changed))
    assert np.allclose(before[:60], after[:60], atol=1e-4)
    at, _, new = language_model.windows(np.array([1, 31, 32, 33, 100]))
    assert Counter(at[new].tolist()) == Counter(range(197))


def test_subwords_are_counted_in_all_training_texts(spark):
    # One token for each byte. A long text and many short ones, each with its end.
    ranks = b"\n".join(base64.b64encode(bytes([i])) + b" " + str(i).encode() for i in range(256))
    docs = frame(spark, ["z" * 9_000_000 if i == 7 else "ab" for i in range(3000)]).select("doc_id", "text")
    model = language_model.fit_language_model(docs, ranks)
    learnt = docs.filter(~held_out(language_model.FOLDS))
    times = learnt.filter("text = 'ab'").count()
    assert times > 2000 and learnt.filter("doc_id = 7").count() == 1
    same = np.flatnonzero(model.group == model.group[ord("a")])
    expected = np.full(257, language_model.SMOOTHING)
    expected[[ord("a"), ord("b")]] += times
    expected[[ord(" "), 256]] += times + 1
    expected[ord("z")] += 9_000_000
    assert np.allclose(model.share[same], np.log(expected[same] / expected[same].sum()))
