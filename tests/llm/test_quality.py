"""Quality rules against plain Python counts and exact binomial sums."""

from __future__ import annotations

import math
import re

from pyspark.sql import functions as F

from pitlake.llm import quality
from pitlake.llm.stats import binomial_tail

TEXTS = [None, "", "   \n\t ", "one", "a b", "a b c a b c", "x x x x x", "# $ a|b <c>\n\n# $ a|b <c>\nend",
         "nb\u00a0sp  é É\x0bü\x0cz\r\nnb\u00a0sp  é", "the cat sat on the cat sat on the mat the cat sat"]


def counted(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    grams = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    hit = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(hit))


def test_counts_match_plain_python(docs_of, words):
    texts = [*TEXTS, words(400, "ab"), words(60) + "\n" + words(5)]
    rows = quality.measure(docs_of(texts)).select("doc.doc_id", "m.*").collect()
    assert {r.doc_id: tuple(r[1:6]) for r in rows} == {i: counted(t) for i, t in enumerate(texts)}


def test_binomial_tail_is_exact(spark):
    cases = [(10, 0), (300, 0), (300, 3), (5000, 60), (5000, 99), (40, 39)]
    df = spark.createDataFrame(cases, "n bigint, k bigint")
    for n, k, p in df.select("n", "k", binomial_tail(F.col("n"), F.col("k"), 0.02)).collect():
        exact = sum(math.comb(n, i) * 0.02**i * 0.98**(n - i) for i in range(k + 1)) if k < n * 0.02 else 1.0
        assert math.isclose(p, exact, rel_tol=1e-8)


def corpus(docs_of, spark, words, good, bad):
    texts = [words(60) for _ in range(good)] + [words(60).replace(" ", "# ") for _ in range(bad)]
    docs = docs_of(texts, lang=["en"] * (good + bad), extra=list(range(good + bad)))
    labels = spark.createDataFrame([(i, int(i < good), 0) for i in range(good + bad)] + [(None, 1, 0)],
                                   "doc_id bigint, quality int, toxic int")
    return docs, labels


def test_certified_cutoff_drops_bad_and_spares_good(docs_of, spark, words):
    docs, labels = corpus(docs_of, spark, words, 400, 40)
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(400))


def test_too_few_labels_certify_nothing(docs_of, spark, words):
    docs, labels = corpus(docs_of, spark, words, 60, 20)
    assert quality.keep_good(docs, labels).count() == 80


def test_empty_tables_and_null_labels(docs_of, spark, words):
    empty = docs_of([], lang=[])
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert quality.keep_good(empty, none).count() == 0
    docs = docs_of([None, words(60), "short"], lang=[None, None, "en"])
    assert [(r.doc_id, r.base_failed, r.kept) for r in quality.quality_report(docs, none).orderBy("doc_id").collect()] \
        == [(0, True, False), (1, False, True), (2, True, False)]
