"""Importance resampling against a plain count of every run of words."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

from pitlake.llm import importance


def runs(text):
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(w), [zlib.crc32(" ".join(w[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]


def plain(docs, target):
    found = [(i, *runs(t)) for i, t in docs]
    s, t = Counter(b for *_, r in found for b in r), Counter(b for x in target for b in runs(x)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in s}
    out = {}
    for i, n, r in found:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in r)
        out[i] = [len(r), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((-out[i][2], i) for i, n, _ in found if n >= 20)
    for rank, (_, i) in enumerate(able[:5 * len(able) // 100], 1):
        out[i][3] = rank
    return out


def test_any_run_from_two_running_values(words, monkeypatch):
    long = "x" * 70_000
    texts = [None, "", "--", "One", "a B", "Éa-é ü\t9z\n\x7fq", f"a {long} b {long}{long} c", words(3000)]
    for piece in (1 << 20, 50):  # texts in one piece and in many
        monkeypatch.setattr(importance, "PIECE", piece)
        for text in texts:
            n, found = importance.run_buckets(text and text.encode())
            assert (n, sorted(found.tolist())) == (runs(text)[0], sorted(runs(text)[1]))


def test_ranks(spark, words):
    docs = [(i, words(i % 40, "abcdefg")) for i in range(400)] + [(900, None), (901, "")]
    target = [words(30, "abc") for _ in range(20)] + [None]
    table = spark.createDataFrame([(i, t, -1) for i, t in docs], "doc_id bigint, text string, rank int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r[0]: list(r[1:]) for r in importance.rank_documents(table, wanted).collect()}
    assert got == plain(docs, target)
    assert importance.resample(table, wanted).count() == sum(r[3] is not None for r in got.values()) > 0


def test_odd_tables(spark):
    text = "word " * 20
    rows = [(None, text)] * 30 + [(4, text)] * 30
    table, none = spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame([], "text string")
    got = importance.rank_documents(table, none).collect()
    assert len(got) == 60 and sorted(r.rank for r in got if r.rank) == [1, 2, 3]
    assert importance.rank_documents(table.limit(0), none).count() == 0
