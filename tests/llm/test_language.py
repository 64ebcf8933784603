"""Language identification: probabilities add up, and held-out texts are told apart."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from pitlake.llm import language

SYLLABLES = {"aa": ["ka", "to", "mi", "ra"], "bb": ["ist", "der", "ung", "en"], "cc": ["что", "не", "на", "как"]}


def made_up(lang, n, rng):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_probabilities_sum_to_one():
    texts = ["abracadabra abrac", "banana bandana"]
    counts = [np.unique(language._grams(["   " + t])[0], return_counts=True) for t in texts]
    models = language.Models(["x", "y"], language._tables(counts), float(-np.log(1 << 16)), {})
    every = np.arange(1 << 16, dtype=np.uint64)
    for context in ("abr", "zab", "zzz", "  b"):
        head = sum(ord(c) << 16 * (3 - i) for i, c in enumerate(context))
        assert np.allclose(np.exp(models.log_p(every | np.uint64(head))).sum(axis=0), 1, atol=1e-3)


def test_pieces_of_a_long_text_add_up(monkeypatch):
    texts = ["abracadabra" * 20, "ban", "", "Ana" * 9]
    counts = [np.unique(language._grams(["   " + t])[0], return_counts=True) for t in texts[:2]]
    models = language.Models(["x", "y"], language._tables(counts), float(-np.log(1 << 16)), {})
    whole = models.entropies(texts)
    monkeypatch.setattr(language, "CHUNK", 7)
    assert np.allclose(models.entropies(texts), whole)


def test_held_out_accuracy(spark):
    rng = random.Random(2)
    rows = [(i, lang := rng.choice(list(SYLLABLES)), made_up(lang, 12, rng)) for i in range(600)]
    rows += [(600, None, "kato mira"), (601, "aa", None), (602, "aa", "123 ½ ² !"), (None, "aa", "tomi kara")]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    got = language.identify(docs).collect()
    truth = {i: lang for i, lang, _ in rows}
    assert len(got) == len(rows)
    held = [r for r in got if r.held_out and r.doc_id < 600]
    assert len(held) > 100 and sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.99 * len(held)
    assert {r.lang_pred for r in got if r.doc_id in (601, 602)} == {"und"}
    assert next(r for r in got if r.doc_id == 600).lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in got)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, None, "abc")], "doc_id bigint, lang string, text string")
    assert [r.lang_pred for r in language.identify(docs).collect()] == ["und"]
    assert language.identify(docs.where("false")).count() == 0


def test_few_labelled_texts_do_not_make_limits_too_strict(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdefgh ", k=60)) for _ in range(600)]
    models = language.learn(spark.createDataFrame([(t, "aa") for t in texts[:300]] + [("один", "cc")], "text string, lang string"))
    new = language.predict(spark.createDataFrame([(t,) for t in texts[300:]] + [("один",)], "text string"), F.col("text"), models)
    got = [r.p for r in new.collect()]
    assert sum(p.accepted for p in got) > 0.9 * len(got) and got[-1].lang == "cc" and got[-1].accepted
