"""Poisson draws against the distribution, and target shares on a made-up corpus."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from pitlake.llm import mixing
from pitlake.llm.stats import poisson


def test_poisson_inverts_the_distribution(spark):
    cases = [(rate, u) for rate in (0.0, 0.3, 1.0, 7.5, 900.0) for u in (0.001, 0.2, 0.5, 0.97, 0.999999)]
    df = spark.createDataFrame(cases, "rate double, u double")
    for rate, u, k in df.select("rate", "u", poisson(F.col("rate"), F.col("u"))).collect():
        p, total, n = -rate, 0.0, 0
        while rate and (total := total + math.exp(p)) <= u:
            n += 1
            p += math.log(rate) - math.log(n)
        assert k == n


def test_sources_reach_their_weights(docs_of):
    names = ["big"] * 3000 + ["small"] * 600 + [None] * 300
    docs = docs_of([f"text {i:05d}" for i in range(3900)], source=names)
    got = mixing.mix(docs, {"big": 1, "small": 1}).groupBy("doc.source").count().collect()
    n = {r["source"]: r["count"] for r in got}
    assert set(n) == {"big", "small"}  # the source without a weight is left out
    assert abs(n["big"] - 1950) < 180 and abs(n["small"] - 1950) < 320


def test_same_draw_twice_and_odd_rows(docs_of):
    docs = docs_of([None, "", "a", "a"], source=["s", None, "t", "t"], extra=[1, 2, 3, 4])
    one, two = (sorted(map(str, mixing.mix(docs).collect())) for _ in range(2))
    assert one == two
    assert mixing.mix(docs).select("doc.*").columns == docs.columns
    assert mixing.mix(docs_of([], source=[])).count() == 0
