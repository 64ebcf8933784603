"""Models of next-month returns on made-up companies, against plain Python and a law that only trees can learn."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor

from pitlake.plans.return_models import compare_return_models, tree_at_depths
from tests.builders import CLOSE_SCHEMA, FEATURE_SCHEMA, listings, ts

MONTHS = [dt.date(2024, m, 1) for m in range(1, 11)]
TICKERS = [f"T{i:02d}" for i in range(50)]
FACTORS = ("a.b", "g")  # the first name is no plain column name


def market(seed, changed_from=None):
    """Two factors published anew each month; returns are a hundredth of the first one's distance from its mean."""
    rng, other = random.Random(seed), random.Random(seed + 1)
    feats, closes, z, price = [], [], {}, dict.fromkeys(TICKERS, 100.0)
    for month in MONTHS:
        day = month - dt.timedelta(days=9)
        for factor in FACTORS:
            x = {t: rng.gauss(0, 1) for t in TICKERS}
            values = np.array(list(x.values()))
            z |= {(month, factor, t): float((v - values.mean()) / values.std()) for t, v in x.items()}
            feats += [(t, day, factor, v, day, day, "s", "v1", ts(day.isoformat())) for t, v in x.items()]
        for t in TICKERS:
            closes.append((month, f"{t}.NS", price[t], ts("2025-01-01")))
            late = changed_from is not None and month >= changed_from
            price[t] *= 1 + (other.gauss(0, 0.1) if late else 0.01 * abs(z[month, FACTORS[0], t]))
    return feats, closes, z


def compared(spark, feats, closes, end=MONTHS[-2]):
    rows = compare_return_models(spark.createDataFrame(feats, FEATURE_SCHEMA), spark.createDataFrame(closes, CLOSE_SCHEMA),
                                 listings(spark, [(t, t, "S", "X") for t in TICKERS]), MONTHS[0], end).collect()
    return {r.test_month: r for r in rows}


def test_models_learn_from_earlier_months_only(spark):
    feats, closes, z = market(5)
    got = compared(spark, feats, closes)
    assert sorted(got) == MONTHS[6:-1]
    for month, row in got.items():
        def table(months):
            return (np.array([[1.0, *(z[m, f, t] for f in FACTORS)] for m in months for t in TICKERS]),
                    np.array([0.01 * abs(z[m, FACTORS[0], t]) for m in months for t in TICKERS]))
        (x, y), (x1, y1) = table([m for m in MONTHS if m < month]), table([month])
        line = np.linalg.lstsq(x, y, rcond=None)[0]
        assert (row.n_train, row.n_test) == (len(y), len(y1))
        assert row.rmse_mean == pytest.approx(np.sqrt(np.mean((y1 - y.mean()) ** 2)), rel=1e-6)
        assert row.rmse_linear == pytest.approx(np.sqrt(np.mean((y1 - x1 @ line) ** 2)), rel=1e-6)
        assert row.ic_trees > 0.9
    assert sum(r.rmse_trees for r in got.values()) < 0.5 * sum(r.rmse_linear for r in got.values())

    # Other prices after a month's end leave it as it was.
    changed = compared(spark, *market(5, changed_from=MONTHS[7])[:2])
    assert changed[MONTHS[6]] == got[MONTHS[6]] and changed[MONTHS[8]] != got[MONTHS[8]]


def test_a_repeated_factor_leaves_the_line_undefined(spark):
    feats, closes, _ = market(5)
    twice = feats + [(t, d, "copy", v, p, a, s, n, i) for t, d, f, v, p, a, s, n, i in feats if f == "g"]
    rows = compared(spark, twice, closes).values()
    assert {(r.rmse_linear, r.ic_linear) for r in rows} == {(None, None)} and all(r.rmse_trees < 0.003 for r in rows)


def test_too_few_months(spark):
    feats, closes, _ = market(5)
    assert compared(spark, feats, closes, end=MONTHS[5]) == {}
    assert compared(spark, [], closes) == {}


def test_a_deep_tree_cut_off_is_the_shallow_tree(spark):
    rng = random.Random(2)
    rows = [(x := rng.gauss(0, 1), z := rng.gauss(0, 1), abs(x) + 0.3 * z * z + rng.gauss(0, 0.1)) for _ in range(400)]
    df = VectorAssembler(inputCols=["x0", "x1"], outputCol="x").transform(spark.createDataFrame(rows, "x0 double, x1 double, y double"))

    def grown(depth):
        return DecisionTreeRegressor(featuresCol="x", labelCol="y", maxDepth=depth, maxBins=64, seed=1).fit(df)

    for depth, cut in zip((1, 3, 6), tree_at_depths(grown(6), ["x0", "x1"], (1, 3, 6))):
        for r in grown(depth).transform(df).select("prediction", cut.alias("cut")).collect():
            assert r.cut == pytest.approx(r.prediction, rel=1e-12)
