"""Blended scores and readiness counts, worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitlake.operators.crosssection import ordered_sum
from pitlake.plans.backtest import backtest_readiness
from tests.builders import CLOSE_SCHEMA, D, FEATURE_SCHEMA, listings, ts


def test_equal_inputs_give_equal_scores_in_any_order(spark):
    parts = [("a", 0.1), ("b", 0.2), ("c", 0.3), ("d", None)]
    rows = [(t, *p) for t, order in (("X", parts), ("Y", parts[::-1]), ("Z", parts[2:] + parts[:2])) for p in order]
    df = spark.createDataFrame(rows, "ticker string, name string, z double").coalesce(1)
    got = df.groupBy("ticker").agg(ordered_sum("name", F.col("z")).alias("score")).collect()
    assert {r.score for r in got} == {0.1 + 0.2 + 0.3}


def test_readiness_counts_stored_vintages(spark):
    def write(day, version):
        return ("AAA", D("2024-01-31"), "f", 1.0, D(day), D(day), "s", version, ts(day, len(version)))
    feats = spark.createDataFrame([write("2024-02-12", "v1"), write("2024-02-12", "v11"), write("2024-02-20", "v1"),
                                   write("2024-09-01", "v1")], FEATURE_SCHEMA)
    closes = spark.createDataFrame([(D("2024-02-01"), "AAA.NS", 5.0, ts("2024-02-01"))], CLOSE_SCHEMA)
    row = backtest_readiness(feats, closes, listings(spark, [("AAA", "A", "S", "T")]), "f", "2024-01-01", "2024-06-01").first()
    assert (row.n_factor_rows, row.n_price_rows, row.ready, row.reason) == (2, 1, True, None)
