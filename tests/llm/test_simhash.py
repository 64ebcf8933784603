"""SimHash groups against all pairs by brute force."""

from __future__ import annotations

import random

import xxhash

from pitlake.llm import simhash


def plain(text):
    w = (text or "").encode().lower().split()
    grams = [b" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, bits=2):
    """Smallest id reachable, by (id, fingerprint)."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if root[b] < root[a] and (prints[a] ^ prints[b]).bit_count() <= bits:
                    root[a], changed = root[b], True
    return root


def test_fingerprints(words):
    for text in [None, "", " ", "One", "one TWO", "É é ü a", "a b c d", words(50), words(1000, "ab")]:
        assert simhash.simhash(text) == plain(text)


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(60)] + [0, (1 << 64) - 1]
    for _ in range(150):  # chains of one to three flipped bits
        p = rng.choice(prints)
        for b in rng.sample(range(64), rng.randint(0, 3)):
            p ^= 1 << b
        prints.append(p)
    dense = rng.getrandbits(64)
    prints += [dense ^ (rng.getrandbits(16) << 24) for _ in range(700)]  # one posting, more than 512 members
    by_id = dict(enumerate(prints))
    signed = [(i, p - (p >> 63 << 64)) for i, p in by_id.items()]
    df = spark.createDataFrame(signed, "doc_id bigint, fp bigint")
    got = {r.fp: r.component_id for r in simhash.near_groups(df).collect()}
    assert {i: got[p] for i, p in signed} == components(by_id)


def test_one_row_of_each_group_stays(spark, words):
    a, b = words(80), words(80)
    rows = [(5, a, 1), (3, a, 2), (3, a, 2), (9, b, 3), (None, b, 4), (None, words(80), 5), (7, None, 6), (8, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fp int")  # a clashing name
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(r.fp for r in kept.collect()) == [2, 3, 5, 6]
    labelled = simhash.label_documents(docs).collect()
    assert len(labelled) == len(rows)
    assert {r.fingerprint for r in labelled if r.doc_id in (7, 8)} == {"0" * 16}


def test_empty(docs_of):
    assert simhash.label_documents(docs_of([])).count() == 0
    assert simhash.keep_first(docs_of([])).count() == 0
