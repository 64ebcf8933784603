"""Groups of similar shingle sets against all pairs by brute force."""

from __future__ import annotations

import random

import numpy as np

from pitlake.llm import setsketch


def shingle_set(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if w else set()


def plain(docs):
    """doc_id to (set size, smallest doc_id reachable)."""
    sets, root = {i: shingle_set(t) for i, t in docs}, {i: i for i, _ in docs}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != root[b]
            root[a] = root[b] = low
    return {i: (len(sets[i]), root[i]) for i in sets}


def edited(rng, text, n):
    w = text.split()
    for _ in range(n):
        w[rng.randrange(len(w))] = f"new{rng.random()}"
    return " ".join(w)


def test_groups_match_brute_force(spark, words, monkeypatch):
    rng = random.Random(4)
    texts = [None, "", " \t", "One", "one", "one two", "ONE two", "a b a b a", "b a b"]
    for _ in range(40):
        text = words(rng.randint(5, 120))
        texts += [text, *(edited(rng, text, rng.randint(0, 8)) for _ in range(rng.randint(0, 4)))]
    text = words(200)
    texts += [edited(rng, text, rng.randint(0, 22)) for _ in range(150)]  # near copies of a text that isn't there
    for _ in range(30):  # a chain whose ends have little in common
        texts.append(edited(rng, texts[-1], 6))
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id bigint, text string, n string")
    want = plain(docs)
    for block, weight in ((setsketch.BLOCK, setsketch.WEIGHT), (7, 900)):
        monkeypatch.setattr(setsketch, "BLOCK", block)
        monkeypatch.setattr(setsketch, "WEIGHT", weight)
        rows = setsketch.label_documents(table).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want
        assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_likeliest_similarity():
    rng = np.random.default_rng(2)
    pool = rng.integers(0, 1 << 64, 3000, dtype=np.uint64)
    for a, b in ((pool[:1000], pool[100:1100]), (pool[:1000], pool[:800]), (pool, pool), (pool[:9], pool[9:])):
        want = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        got = setsketch.similarity(setsketch.sketch(a)[None], setsketch.sketch(b)[None], np.array([len(a)]), np.array([len(b)]))
        assert abs(got[0] - want) < 0.08
    union = setsketch.sketch(np.union1d(pool[:50], pool[30:90]))
    assert (union == np.maximum(setsketch.sketch(pool[:50]), setsketch.sketch(pool[30:90]))).all()


def test_long_texts_and_odd_tables(spark, words, monkeypatch):
    text = words(3000)
    whole = setsketch.shingles(text.encode())
    monkeypatch.setattr(setsketch, "PIECE", 100)
    assert (setsketch.shingles(text.encode()) == whole).all() and len(whole) == len(shingle_set(text))
    rows = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (5, "a b c"), (5, "a b c"), (None, "d e"), (7, None)],
                                 "doc_id bigint, text string")
    got = sorted(map(tuple, setsketch.label_documents(rows).collect()), key=str)
    assert got == sorted([(None, 2, 5, False)] * 2 + [(5, 2, 5, True)] * 2 + [(None, 1, None, True), (7, 0, 7, True)], key=str)
    assert setsketch.label_documents(rows.limit(0)).count() == 0
