"""Factor premia and the learned blend against plain Python, on made-up companies and prices."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from pitlake.operators.regression import least_squares
from pitlake.plans import premia
from tests.builders import CLOSE_SCHEMA, D, FEATURE_SCHEMA, listings, ts

FACTORS = ("f", "g", "h")
MONTHS = [dt.date(2024, m, 1) for m in range(1, 9)]
TICKERS = [f"T{i:02d}" for i in range(12)]


def market(seed=3):
    """Values by (factor, month, ticker), one published on the 20th before; closes by (month, ticker)."""
    rng = random.Random(seed)
    values = {(f, m, t): rng.gauss(0, 1) for f in FACTORS for m in MONTHS for t in TICKERS if rng.random() < 0.8}
    for t in TICKERS:
        values["g", MONTHS[2], t] = 1.5  # g tells nothing apart in March
    return values, {(m, t): 100 * rng.uniform(0.8, 1.25) for m in MONTHS for t in TICKERS}


def tables(spark, values, closes):
    def before(month):
        return month - dt.timedelta(days=12)
    feats = [(t, before(m), f, v, before(m), before(m), "s", "v1", ts(before(m).isoformat())) for (f, m, t), v in values.items()]
    prices = [(m, f"{t}.NS", c, ts("2025-01-01")) for (m, t), c in closes.items()]
    return (spark.createDataFrame(feats, FEATURE_SCHEMA), spark.createDataFrame(prices, CLOSE_SCHEMA),
            listings(spark, [(t, t, "S", "X") for t in TICKERS]))


def standing(values, month):
    """z by ticker; values of earlier months are still known where none has come since."""
    known = {}
    for m in MONTHS:
        if m <= month:
            known |= {(f, t): v for (f, n, t), v in values.items() if n == m}
    out = {t: [0.0] * len(FACTORS) for _, t in known}
    for i, f in enumerate(FACTORS):
        of = {t: v for (g, t), v in known.items() if g == f}
        x = np.array(list(of.values()))
        for t, v in of.items():
            out[t][i] = (v - x.mean()) / x.std() if x.std() > 1e-12 else 0.0
    return out


def solve(values, closes):
    out = {}
    for m, after in zip(MONTHS[:-1], MONTHS[1:]):
        z = standing(values, m)
        x = np.array([[1.0, *z[t]] for t in z])
        y = np.array([closes[after, t] / closes[m, t] - 1 for t in z])
        if np.linalg.matrix_rank(x, tol=1e-8) == 4:
            out[m] = np.linalg.lstsq(x, y, rcond=None)[0]
    return out


def test_premia_equal_a_plain_solution(spark):
    values, closes = market()
    want = solve(values, closes)
    assert len(want) == len(MONTHS) - 2
    rows = premia.factor_premia(*tables(spark, values, closes), MONTHS[0], MONTHS[-2], FACTORS).collect()
    got = {r.term: r for r in rows}
    for i, term in enumerate(("const", *FACTORS)):
        x = np.array([b[i] for b in want.values()])
        assert got[term].mean_premium == pytest.approx(x.mean(), abs=1e-10)
        assert got[term].t_stat == pytest.approx(x.mean() / x.std(ddof=1) * len(x) ** 0.5, rel=1e-8)
        assert got[term].n_periods == len(x)


def test_blend_learns_from_ended_months_only(spark):
    values, closes = market()
    want = solve(values, closes)
    rows = {r.period_start: r for r in premia.learned_blend_backtest(
        *tables(spark, values, closes), MONTHS[0], MONTHS[-1], FACTORS).collect()}
    assert sorted(rows) == MONTHS[:-1]
    first = rows[MONTHS[0]]
    assert (first.f, first.gross, first.n_signals, first.ic) == (None, 0.0, 0, None)
    for m in MONTHS[1:-1]:
        past = np.array([b for n, b in want.items() if n < m])
        assert [rows[m][f] for f in FACTORS] == pytest.approx(past.mean(axis=0)[1:], abs=1e-10)
        signal = {t: float(np.dot(past.mean(axis=0)[1:], z)) for t, z in standing(values, m).items()}
        order = sorted(signal, key=signal.get)
        n = len(order)
        long = [t for i, t in enumerate(order, 1) if i / n >= 0.7]
        short = [t for i, t in enumerate(order, 1) if i / n <= 0.3]
        after = MONTHS[MONTHS.index(m) + 1]
        gain = {t: closes[after, t] / closes[m, t] - 1 for t in order}
        assert rows[m].n_signals == n
        assert rows[m].gross == pytest.approx(
            0.5 * sum(gain[t] for t in long) / len(long) - 0.5 * sum(gain[t] for t in short) / len(short), abs=1e-10)

    # What is published or priced after a rebalance leaves its weights as they are.
    later = MONTHS[4]
    other_values, other_closes = market(seed=9)
    values = {k: v for k, v in values.items() if k[1] <= later} | {k: v for k, v in other_values.items() if k[1] > later}
    closes |= {k: v for k, v in other_closes.items() if k[0] > later}
    for r in premia.learned_blend_backtest(*tables(spark, values, closes), MONTHS[0], MONTHS[-1], FACTORS).collect():
        if r.period_start <= later:
            old = rows[r.period_start]
            assert (r.f, r.g, r.h, r.n_signals) == (old.f, old.g, old.h, old.n_signals)


def test_redundant_regressors_give_no_solution(spark):
    rng = random.Random(1)
    rows = []
    for name, x2 in (("ok", lambda a, b: a - b * b), ("sum", lambda a, b: 3 * a - b), ("flat", lambda a, b: 2.0)):
        for _ in range(9):
            a, b = rng.random(), rng.random()
            rows.append((name, a, b, x2(a, b), 1 + 2 * a - b + 0.5 * x2(a, b)))
    rows += [("few", *(rng.random() for _ in range(4)))] * 3
    df = spark.createDataFrame(rows, "name string, a double, b double, c double, y double")
    got = least_squares(df, ["name"], "y", ["a", "b", "c"], 5).collect()
    assert [r.name for r in got] == ["ok"]
    assert [got[0][c] for c in ("const", "a", "b", "c")] == pytest.approx([1, 2, -1, 0.5])
