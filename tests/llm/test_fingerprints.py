"""Recovered differences against plain set differences."""

from __future__ import annotations

import random

import numpy as np

from pitlake.llm import fingerprints as fp


def test_peeling_recovers_all_differences():
    rng = random.Random(1)
    sets = [np.array(sorted(rng.sample(range(1, 1 << 62), n)), dtype=np.uint64) for n in (0, 0, 1, 5, 40, 900, 900)]
    other = [sets[i - 1] if i % 2 else np.append(s[len(s) // 3:], np.uint64(7)) for i, s in enumerate(sets)]
    for a, b, d in zip(sets, other, fp.differing(sets, other)):
        assert set(d.tolist()) == set(a.tolist()) ^ set(b.tolist())


def test_versions(spark, words):
    text = words(600)
    rows = [(1, text, text[:-700] + words(100), words(500)), (2, text, text, text), (3, None, "", "a b"), (4, "a", "a", None)]
    got = {r.doc_id: r for r in fp.compare_versions(
        spark.createDataFrame(rows, "doc_id bigint, text string, edited string, other string")).collect()}
    assert 0.4 < got[1].near_edited < 0.9 and got[1].near_next == 0
    assert got[2].near_edited == got[2].near_next == 1 and got[2].fingerprint == got[1].fingerprint
    assert got[2].fingerprint == got[2].edited_fingerprint != got[1].edited_fingerprint
    assert (got[3].near_edited, got[3].near_next, got[4].near_next, got[3].n_chars) == (1.0, 0.0, 0.0, 0)


def test_repeats_count():
    once, often = fp.passages(b"a line\nanother line"), fp.passages(b"a line\n" * 1000 + b"another line")
    assert len(np.unique(often)) == len(often)
    assert len(fp.differing([often], [once])[0]) == len(often) - len(once) >= 999
    assert fp.likeness([often], [once])[0] < 0.01 and fp.sketch([once], 24).texts() != fp.sketch([often], 24).texts()
