"""Repeated passages against a plain count of every 200-byte string."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from pitlake.llm import suffixes


def plain(texts, n=200):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + n] for d in data for i in range(len(d) - n + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - n + 1):
            if seen[d[i:i + n]] > 1:
                gone[i:i + n] = b"\1" * n
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()


def corpus(words):
    rng = random.Random(4)
    base = [words(rng.randint(20, 400)) for _ in range(12)]
    passage, short = words(90), words(30)[:199]
    texts = [None, "", "short", "a" * 199, "b" * 200, "c" * 201, "ab" * 400, "é" * 150, words(2000)]
    texts += [*base, base[0], base[1], base[1]]  # exact copies
    for t in base * 3:  # near copies: one byte changed, cut, or moved
        i = rng.randrange(len(t))
        texts.append(rng.choice([t[:i] + "#" + t[i + 1:], t[i:], t[:i] + t[i + 1:], t[:i] + "ü" + t[i:]]))
    texts += [words(10) + p + words(10) for p in (passage, short) for _ in range(6)]
    texts += [words(5) + passage[:200] + "x", words(5) + passage[1:200] + "x", passage + " " + passage]
    return texts


@pytest.mark.parametrize("crowd", [suffixes.CROWD, 2])
def test_matches_plain_count(docs_of, words, crowd):
    texts = corpus(words)
    got = {r["doc"]["doc_id"]: tuple(r["r"])[:4] for r in suffixes.remove_repeats(docs_of(texts), crowd).collect()}
    assert got == dict(enumerate(plain(texts)))


def test_long_text_in_small_blocks(words, monkeypatch):
    """Texts longer than a block keep every suffix, once."""
    monkeypatch.setattr(suffixes, "BLOCK", 2048)
    texts = [words(3000).encode(), b"", words(50).encode()]
    seen = Counter()
    for block, ends, owner, places in suffixes._pieces(texts):
        _, _, first, more, _ = suffixes._anchors(block, ends)
        starts = [0, *ends]
        for f, m in zip(first, more):
            piece = next(i for i, e in enumerate(ends) if f < e)
            seen.update((int(owner[piece]), int(f + k - starts[piece] + places[piece])) for k in range(m + 1))
    assert seen == Counter((i, k) for i, t in enumerate(texts) for k in range(len(t) - 199))


def test_columns_are_kept(docs_of, words):
    passage = words(80)
    docs = docs_of([passage + " end", passage, None], extra=[1, 2, 3], key=["k", "l", "m"])
    got = suffixes.cut_repeats(docs)
    assert got.columns == docs.columns
    assert {(r.doc_id, r.text, r.key) for r in got.collect()} == {(0, " end", "k"), (1, "", "l"), (2, None, "m")}
    assert suffixes.cut_repeats(docs.where("false")).count() == 0
