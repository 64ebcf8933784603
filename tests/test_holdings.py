"""Daily portfolio values and fading factors against plain Python, on made-up companies and prices."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from pitlake import store
from pitlake.plans import backtest, holdings, research
from tests.builders import CLOSE_SCHEMA, FEATURE_SCHEMA, listings, ts

MONTHS = [dt.date(2024, m, 1) for m in range(1, 7)]
TICKERS = [f"T{i:02d}" for i in range(9)]
IDLE = MONTHS[2]


def market():
    """Signals by (month, ticker), with too few companies to trade before February; closes by (day, ticker)."""
    rng = random.Random(11)
    signals = {(m, t): rng.gauss(0, 1) for m in MONTHS for t in (TICKERS[:3] if m == MONTHS[0] else TICKERS)
               if m != IDLE}
    closes, days = {}, [MONTHS[0] + dt.timedelta(days=d) for d in range((MONTHS[-1] - MONTHS[0]).days + 1)]
    for t in TICKERS:
        price = 100.0
        for day in days:
            price *= rng.uniform(0.97, 1.03)
            if day.weekday() < 5 and rng.random() < 0.9 and (t != "T04" or day > MONTHS[3]):
                closes[day, t] = price
    return signals, closes


def tables(spark, signals, closes):
    feats = [(t, m, "f", v, m, m, "s", "v1", ts(m.isoformat())) for (m, t), v in signals.items()]
    feats.append(("T01", MONTHS[0], "quiet", 1.0, MONTHS[0], MONTHS[0], "s", "v1", ts("2024-01-01")))
    prices = [(d, f"{t}.NS", c, ts("2025-01-01")) for (d, t), c in closes.items()]
    return (spark.createDataFrame(feats, FEATURE_SCHEMA), spark.createDataFrame(prices, CLOSE_SCHEMA),
            listings(spark, [(t, t, "S", "X") for t in TICKERS]))


def simulate(signals, closes, cost, borrow):
    """Value by day, holding by holding."""
    def close(day, t):
        return next((closes[d, t] for n in range(400) if (d := day - dt.timedelta(days=n), t) in closes), None)
    known, held, short, since, after, out = {}, {}, 0.0, None, 1.0, {}
    day = MONTHS[0]
    while day <= MONTHS[-1]:
        worth = {}
        for t, w in held.items():
            now, paid = close(day, t), close(since, t)
            worth[t] = w * now / paid if now is not None and paid is not None else w
        value = after + sum(worth[t] - held[t] for t in held)
        if since:
            value -= borrow / 365 * (day - since).days * short
        known |= {t: v for (m, t), v in signals.items() if m == day}
        if day in MONTHS[:-1] and len(known) >= 5:
            order = sorted(known, key=known.get)
            long = [t for i, t in enumerate(order, 1) if i / len(order) >= 0.7]
            low = [t for i, t in enumerate(order, 1) if i / len(order) <= 0.3]
            want = {t: 0.5 / len(long) for t in long} | {t: -0.5 / len(low) for t in low}
            value -= cost * value * sum(abs(want.get(t, 0) - worth.get(t, 0) / value) for t in {*want, *worth})
            held, since, after = {t: w * value for t, w in want.items()}, day, value
            short = -sum(w for w in held.values() if w < 0)
        if any(d == day for d, _ in closes):
            out[day] = value
        day += dt.timedelta(days=1)
    return out


def test_values_equal_a_simulation_by_the_day(spark):
    signals, closes = market()
    rows = holdings.daily_values(*tables(spark, signals, closes), MONTHS[0], MONTHS[-1]).collect()
    got = {r.date: r for r in rows if r.factor == "f"}
    want = simulate(signals, closes, 0.001, 0.03)
    assert sorted(got) == sorted(want)
    top = 1.0
    for day in sorted(want):
        top = max(top, want[day])
        assert got[day].value == pytest.approx(want[day], rel=1e-10)
        assert got[day].drawdown == pytest.approx(want[day] / top - 1, abs=1e-10)
    quiet = [r for r in rows if r.factor == "quiet"]
    assert len(quiet) == len(want) and all((r.value, r.drawdown) == (1.0, 0.0) for r in quiet)


def test_value_grows_by_the_gross_return_without_fees(spark, monkeypatch):
    monkeypatch.setattr(holdings, "COST_PER_TURNOVER", 0.0)
    signals, closes = market()
    closes |= {(m, TICKERS[0]): 100.0 for m in MONTHS}  # every rebalance date is a day with prices
    given = tables(spark, signals, closes)
    value = {r.date: r.value for r in holdings.daily_values(*given, MONTHS[0], MONTHS[-1], ["f"], 0.0).collect()}
    gross = {r.period_start: r.gross for r in backtest.backtest_periods(*given, MONTHS[0], MONTHS[-1], ["f"]).collect()}
    for month, after in zip(MONTHS[:-1], MONTHS[1:]):
        assert value[after] / value[month] == pytest.approx(1 + gross[month], rel=1e-10)


def test_power_of_a_factor_fades(spark):
    """A signal that ranks the returns of its second month exactly, and of no other."""
    rng = random.Random(2)
    months = [dt.date(2023 + m // 12, m % 12 + 1, 1) for m in range(15)]
    gain = {(m, t): rng.uniform(-0.2, 0.2) for m in months for t in TICKERS}
    closes = {(months[0], t): 100.0 for t in TICKERS}
    for m, after in zip(months[:-1], months[1:]):
        closes |= {(after, t): closes[m, t] * (1 + gain[m, t]) for t in TICKERS}
    signals = {(m, t): gain[after, t] for m, after in zip(months[:-2], months[1:-1]) for t in TICKERS}
    rows = research.factor_decay(*tables(spark, signals, closes), months[0], months[-2]).collect()
    got = {r.horizon: r for r in rows if r.feature_name == "f"}
    assert sorted(got) == list(range(1, 13))
    assert [got[h].n_periods for h in (1, 2, 12)] == [14, 13, 3]
    assert got[2].mean_ic == pytest.approx(1.0)

    def rank(x):
        return np.argsort(np.argsort(x))
    third = [np.corrcoef(rank([signals[m, t] for t in TICKERS]), rank([gain[n, t] for t in TICKERS]))[0, 1]
             for m, n in zip(months[:-3], months[2:-1])]
    assert got[3].mean_ic == pytest.approx(np.mean(third), abs=1e-10)
    assert got[3].t_stat == pytest.approx(np.mean(third) / np.std(third, ddof=1) * len(third) ** 0.5, rel=1e-8)


def test_holdings_meet_prices_without_sending_either_to_every_task(spark):
    """A row per company and day is far larger in memory than its file, by which the planner would judge it."""
    closes = store.write_table(spark.createDataFrame(
        [(t, MONTHS[0] + dt.timedelta(days=d), 1.0 + d) for t in TICKERS for d in range(32)],
        "ticker string, date date, close double"), "closes")
    weights = spark.createDataFrame([("f", MONTHS[0], t, 0.1) for t in TICKERS],
                                    "factor string, traded date, ticker string, weight double")
    trades = spark.createDataFrame([("f", MONTHS[0], MONTHS[1])], "factor string, traded date, until date")
    held = store.write_table(holdings._holdings(weights, trades, closes), "holdings")
    gains = holdings._daily_gains(held, closes)
    assert {r.date: round(r.gain, 9) for r in gains.collect()} == {
        MONTHS[0] + dt.timedelta(days=d): round(0.9 * d, 9) for d in range(32)}
    plan = gains._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_horizons_are_ranked_by_as_many_tasks_as_the_session_shuffles_over(spark):
    signals, closes = market()
    plan = research.factor_decay(*tables(spark, signals, closes), MONTHS[0], MONTHS[-2])._jdf.queryExecution()
    assert "horizon#" in next(x for x in plan.executedPlan().toString().splitlines() if "REPARTITION_BY_NUM" in x)
