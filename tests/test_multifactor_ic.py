"""Scores of a blend against the returns to the next scored date."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pitlake.plans.research import multifactor_ic
from tests.builders import CLOSE_SCHEMA, D, FEATURE_SCHEMA, listings, ts

COMPANIES = ["AAA", "BBB", "CCC", "DDD", "EEE"]
DAYS = [D("2024-01-05") + dt.timedelta(days=9 * i) for i in range(8)]


@pytest.fixture
def written():
    """Scores and closes of five companies, either missing on some days."""
    rng = random.Random(3)
    scores = {(t, day): rng.random() for t in COMPANIES for day in DAYS if rng.random() < 0.8}
    closes = {(t, DAYS[0] + dt.timedelta(days=i)): rng.uniform(5, 9) for t in COMPANIES for i in range(80) if rng.random() < 0.3}
    closes |= {("AAA", DAYS[2]): 0.0}  # no return can be measured from it
    return scores, closes


def _ic(spark, scores, closes):
    def write(ticker, day, value, hour=1):
        return (ticker, day, "f", value, day, day, "s", "v1", ts("2024-06-01", hour))
    features = [write(t, day, x) for (t, day), x in scores.items()]
    features += [write(t, day, -x, hour=0) for (t, day), x in scores.items()] + features[:9]  # written over, repeated
    features += [write(None, DAYS[1], 0.5), write("UNLISTED", DAYS[1], 0.5)]
    quotes = [(day, f"{t}.NS", x, ts("2024-06-01")) for (t, day), x in closes.items()]
    return multifactor_ic(spark.createDataFrame(features, FEATURE_SCHEMA),
                          spark.createDataFrame([*quotes, *quotes[:9], (DAYS[0], None, 5.0, None)], CLOSE_SCHEMA),
                          listings(spark, [(t, t, "S", "T") for t in COMPANIES]), "2024-01-01", "2024-06-30", {"f": 1.0})


def test_every_score_meets_the_return_to_the_next_scored_date(spark, written):
    scores, closes = written

    def close(ticker, day):
        seen = [d for t, d in closes if t == ticker and d <= day]
        return closes[ticker, max(seen)] if seen else None

    ics = []
    for day, later in zip(DAYS, DAYS[1:]):
        pairs = [(scores[t, day], close(t, later) / close(t, day)) for t in COMPANIES
                 if (t, day) in scores and close(t, day)]
        n, ranks = len(pairs), [{x: i for i, x in enumerate(sorted(side))} for side in zip(*pairs)]
        if n >= 3 and len(ranks[1]) == n:
            ics.append(1 - 6 * sum((ranks[0][x] - ranks[1][y]) ** 2 for x, y in pairs) / (n * (n * n - 1)))
    got = _ic(spark, scores, closes).first()
    assert got.n_periods == len(ics) > 3
    assert got.mean_ic == pytest.approx(sum(ics) / len(ics))


def test_scores_are_not_joined_to_closes(spark, written):
    """Both are shuffled by company once and read in date order."""
    plan = _ic(spark, *written)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftOuter" not in plan
    assert "Union" in plan
