"""Small tables for the corpus operators, all rows made up."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    """Builds a documents table from texts or full rows; ids count from 0."""
    def make(texts, **columns):
        rows = [(i, t, *(c[i] for c in columns.values())) for i, t in enumerate(texts)]
        kinds = {"lang": "string", "source": "string", "extra": "int", "doc_id": "bigint"}
        schema = "doc_id bigint, text string" + "".join(f", {c} {kinds.get(c, 'string')}" for c in columns)
        return spark.createDataFrame(rows, schema)
    return make


@pytest.fixture
def words():
    """Random text: words(n) gives n words, the same ones on every run."""
    rng = random.Random(5)
    def make(n, letters="abcdefghijklmnop"):
        return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))
    return make
