"""Sums that serve many groups equal those taken from each group's rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pitlake.operators.regression import moments, pooled


def test_pooled_moments_equal_those_of_all_rows(spark):
    rng = random.Random(3)
    rows = [(part, part + rng.gauss(0, 1), rng.gauss(part, 2), rng.random()) for part in range(4) for _ in range(5 + part)]
    df = spark.createDataFrame(rows, "part int, y double, a double, b double")
    later = F.explode(F.sequence(F.col("part") + 1, F.lit(4)))
    want = moments(df.withColumn("until", later), ["until"], "y", ["a", "b"])
    got = pooled(moments(df, ["part"], "y", ["a", "b"]).withColumn("until", later), ["until"], 2)
    assert sorted(got.columns) == sorted(want.columns)
    for one, other in zip(got.orderBy("until").collect(), want.orderBy("until").collect()):
        assert one.asDict() == pytest.approx(other.asDict(), rel=1e-9, abs=1e-12)
