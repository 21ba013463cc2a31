"""Runs of repeated words against a search over all periods."""

import random

import numpy as np

from tenantlens.llm.periodic_runs import find_runs, periodic_runs, run_summary


def all_runs(words, min_length, min_repeats):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start >= period:
                found.setdefault((start, at + period), period)
            at = max(at, start + 1)
    return sorted((s, p, e) for (s, e), p in found.items() if e - s >= min_length and e - s >= min_repeats * p)


def test_runs_equal_a_search_over_all_periods():
    choose = random.Random(3)
    for _ in range(1500):
        words = [choose.randrange(choose.choice([1, 2, 3, 5])) for _ in range(choose.randrange(40))]
        if choose.random() < 0.3:
            words = (words[:choose.randint(0, 12)] * 6)[:50]
        length, repeats = choose.choice([(2, 2), (4, 2), (6, 3), (5, 2.5)])
        start, end, period = find_runs(np.array([*words, 99]), length, repeats)
        assert list(zip(start, period, end)) == all_runs(words, length, repeats), words


def test_documents(spark):
    choose = random.Random(8)
    prose = [f"w{choose.randrange(500)}" for _ in range(300)]
    menu = ["home", "news", "shop"]
    texts = [None, "", " \n ", "one", " ".join(prose), " ".join(prose[:50] + menu * 9 + ["home"] + prose[50:]), "go " * 40,
             " ".join(["a", "a", "b"] * 9 + prose[:20] + menu * 8), "x \x0b\ty\n" * 12, " ".join(menu * 7), "é 😀 " * 3000]
    rows = [*enumerate(texts), (6, "go " * 40), (None, "no id " * 20)]
    docs = spark.createDataFrame([(i, t, 1, "r") for i, t in rows], "doc_id bigint, text string, n_words int, runs string")
    found = {r.doc_id: r for r in periodic_runs(docs.repartition(3)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = all_runs(words, 24, 3)
        gone = {k for start, period, end in runs for k in range(start + period, end)}
        assert [(r.start, r.period, r.start + r.length) for r in found[i].runs] == runs
        assert (found[i].n_words, found[i].collapsed_text) == (len(words), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert len(found[7].runs) == 2 and not found[9].runs  # 21 words are too few
    summary = {r.doc_id: r for r in run_summary(docs).collect()}
    assert tuple(summary[7])[1:6] == (2, 0, 27, 3, 9000) and tuple(summary[4])[1:6] == (0, None, None, None, None)
    assert periodic_runs(docs).count() == len(rows) and run_summary(docs.limit(0)).count() == 0
