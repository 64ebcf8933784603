"""The corpus pipeline on a small made-up corpus: each stage's decisions reach the end."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_stages(spark, tmp_path, words):
    passage, twin = words(80), words(300)
    texts = [words(200) for _ in range(400)] + [twin, twin] + [words(100) + passage + words(100) for _ in range(3)]
    texts += ["too short", None] + [words(100).replace(" ", "$ ") for _ in range(40)]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int("$" not in (t or "$")), 0) for i, t in enumerate(texts)],
                          "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left = docs
    ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.dtypes == docs.dtypes
        ids.append({r.doc_id for r in left.select("doc_id").collect()})
    assert ids[0] == set(range(405)) and ids[1] == ids[0] - {401} == ids[2] and ids[3] <= ids[2]
    assert not any(passage[10:-10] in r.text for r in left.collect())
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > len(ids[3])
