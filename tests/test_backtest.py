"""The monthly long/short backtest against a hand-derived case."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from pitlake.plans import backtest as bt
from tests.builders import CLOSE_SCHEMA, D, FEATURE_SCHEMA, listings, ts

TICKERS = ["AAA", "BBB", "CCC", "DDD", "EEE", "FFF"]


def inputs(spark):
    start = D("2025-01-01")
    closes = [(start + dt.timedelta(days=j), f"{t}.NS", 100.0 + 5 * k + j, ts("2025-07-01"))
              for k, t in enumerate(TICKERS) for j in range(160)]
    feats = []
    for k, t in enumerate(TICKERS):
        for m in range(1, 7):
            fd = dt.date(2025, m, 1)
            feats.append((t, fd, "f", (k - 2.5) * 0.01 + m * 0.001, fd + dt.timedelta(days=1),
                          fd + dt.timedelta(days=1), "x", "v1", ts((fd + dt.timedelta(days=1)).isoformat())))
    uni = listings(spark, [(t, t, "S", "X") for t in TICKERS])
    return (spark.createDataFrame(feats, FEATURE_SCHEMA), spark.createDataFrame(closes, CLOSE_SCHEMA), uni)


def test_hand_derived_backtest(spark):
    feats, closes, uni = inputs(spark)
    out = bt.backtest_periods(feats, closes, uni, "2025-01-01", "2025-06-01", ["f"]).orderBy("period_start").collect()
    want = [(D("2025-01-01"), 0.0, 0.0, 0.0, None), (D("2025-02-01"), -0.015640818, 1.0, -0.016640818, -1.0),
            (D("2025-03-01"), -0.012068622, 0.0, -0.012068622, -1.0),
            (D("2025-04-01"), -0.008349362, 0.0, -0.008349362, -1.0),
            (D("2025-05-01"), -0.006530226, 0.0, -0.006530226, -1.0)]
    assert len(out) == len(want)
    for r, (p, g, t, n, ic) in zip(out, want):
        assert r.period_start == p
        assert r.gross == pytest.approx(g, abs=1e-9) and r.turnover == pytest.approx(t, abs=1e-12)
        assert r.net == pytest.approx(n, abs=1e-9)
        assert (r.ic is None and ic is None) or r.ic == pytest.approx(ic)
    card = bt.backtest_scorecard(bt.backtest_periods(feats, closes, uni, "2025-01-01", "2025-06-01", ["f"])).first()
    assert card.rebalances == 5 and card.ic_periods == 4 and card.ic_t_stat is None


def test_all_factors_equal_separate_runs(spark):
    feats, closes, uni = inputs(spark)
    other = feats.withColumn("feature_name", F.lit("g")).withColumn("value", -feats.value)
    both = feats.unionByName(other)
    all_runs = {(r.factor, r.period_start): r for r in bt.backtest_periods(both, closes, uni, "2025-01-01", "2025-06-01").collect()}
    for f in ("f", "g"):
        for r in bt.backtest_periods(both, closes, uni, "2025-01-01", "2025-06-01", [f]).collect():
            a = all_runs[(f, r.period_start)]
            assert (a.gross, a.turnover, a.n_signals) == pytest.approx((r.gross, r.turnover, r.n_signals))


def test_readiness_reports_first_failure(spark):
    feats, closes, uni = inputs(spark)
    ok = bt.backtest_readiness(feats, closes, uni, "f", "2025-01-01", "2025-06-01").first()
    assert ok.ready and ok.reason is None
    bad = bt.backtest_readiness(feats, closes, uni, "missing", "2025-01-01", "2025-01-15").first()
    assert not bad.ready and bad.reason == "too_few_dates"
    with pytest.raises(ValueError):
        bt.require_ready(bt.backtest_readiness(feats, closes, uni, "missing", "2025-01-01", "2025-06-01"))


def test_signals_are_read_once_and_small_periods_carry_no_weights(spark, monkeypatch):
    """Five companies trade in January and March; February has four, so March's trades start from January's."""
    rows = [("f", D(month), f"C{i}", float(i if month != "2025-03-01" else -i))
            for month, n in (("2025-01-01", 5), ("2025-02-01", 4), ("2025-03-01", 5)) for i in range(n)]
    closes = spark.createDataFrame([(D("2025-01-01"), f"C{i}.NS", 5.0, None) for i in range(5)], CLOSE_SCHEMA)
    books, checkpoint = [], bt.store.checkpoint
    monkeypatch.setattr(bt.store, "checkpoint", lambda df: checkpoint(books.append(df) or df))
    out = bt.periods_of_signals(
        spark.createDataFrame(rows, "factor string, period_start date, ticker string, signal double"),
        spark.createDataFrame([("f",)], "factor string"), closes,
        listings(spark, [(f"C{i}", "C", "S", "T") for i in range(5)]), "2025-01-01", "2025-04-01")
    got = {r.period_start.month: (r.n_signals, round(r.turnover, 9), r.gross, r.ic) for r in out.collect()}
    assert got == {1: (5, 1.0, 0.0, None), 2: (4, 0.0, 0.0, None), 3: (5, 2.0, 0.0, None)}
    plan = books[0]._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"LogicalRDD \[factor.*signal", plan)) == 1
