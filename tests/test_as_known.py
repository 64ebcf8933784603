"""Signals as known at each rebalance, against the recipes run for one date at a time on made-up reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pitlake.operators.upsert import silver_upsert, universe_upsert
from pitlake.plans import as_known
from pitlake.plans import features as feat
from tests.builders import CLOSE_SCHEMA, LISTING_SCHEMA, OBS_SCHEMA, D, ts

DATES = [D("2024-02-01"), D("2024-03-01"), D("2024-04-01")]
START = "2023-01-01"


def observations():
    out = []
    for i in range(440):
        day = D("2023-01-05") + dt.timedelta(days=i)
        for state, base in (("Gujarat", 100.0), ("Goa", 70.0)):
            out.append(("posoco", day, day + dt.timedelta(days=1), {"state": state, "metric": "energy_met_mu"},
                        base + i % 37, "MU", "u", ts((day + dt.timedelta(days=1)).isoformat(), 3)))
    for m in range(15):
        end = dt.date(2023 + (m + 1) // 12, (m + 1) % 12 + 1, 1) - dt.timedelta(days=1)
        for source, metric in (("gst", "eway_value_cr"), ("railway", "freight_mt")):
            for n, ind in enumerate(("Metals", "Cement", "Coal")):
                out.append((source, end, end + dt.timedelta(days=12), {"industry": ind, "metric": metric},
                            50.0 + n * m + (m * 7 + n) % 5, "x", "u", ts((end + dt.timedelta(days=12)).isoformat())))
    return out


LATE = [  # A revision at the very start of a rebalance date, one without a time, and one in March.
    ("gst", D("2024-01-31"), D("2024-02-12"), {"industry": "Metals", "metric": "eway_value_cr"}, 999.0, "x", "u", ts("2024-03-01")),
    ("gst", D("2023-12-31"), D("2024-01-12"), {"industry": "Metals", "metric": "eway_value_cr"}, 5.0, "x", "u", None),
    ("posoco", D("2024-01-30"), D("2024-01-31"), {"metric": "energy_met_mu", "state": "Goa"}, 900.0, "MU", "u", ts("2024-03-09")),
]
COMPANIES = [(f"T{i}", "N", ("Metals", "Cement", "Coal", "")[i % 4], ("Gujarat", "Goa", None)[i % 3], ts("2023-05-01"))
             for i in range(8)]
MOVED = [("T0", "N", "Coal", "Goa", ts("2024-03-05")), ("NEW", "N", "Metals", "Goa", ts("2024-02-20"))]


def signals(spark, obs, companies):
    rows = as_known.as_known_signals(spark.createDataFrame(obs, OBS_SCHEMA), spark.createDataFrame(companies, LISTING_SCHEMA),
                                     START, DATES).collect()
    out = {(r.period_start, r.factor, r.ticker): r.signal for r in rows}
    assert len(out) == len(rows)
    return out


def test_equals_the_recipes_run_for_each_date(spark):
    got = signals(spark, observations() + LATE, COMPANIES + MOVED)
    obs = spark.createDataFrame(observations() + LATE, OBS_SCHEMA)
    companies = spark.createDataFrame(COMPANIES + MOVED, LISTING_SCHEMA)
    for date in DATES[1:]:
        before = F.lit(date.isoformat()).cast("timestamp")
        silver = silver_upsert(obs.where(F.col("ingested_at") < before))
        known = universe_upsert(companies.where(F.col("updated_at") < before))
        rows = None
        for source in ("posoco", "gst", "railway"):
            part = feat.run_recipe(silver, known, source, START, date, date)
            rows = part if rows is None else rows.unionByName(part)
        newest = rows.where(F.col("published_date") <= date).groupBy("feature_name", "ticker").agg(
            F.max_by("value", "feature_date").alias("value")).collect()
        want = {(date, r.feature_name, r.ticker): r.value for r in newest}
        assert {k: v for k, v in got.items() if k[0] == date} == want
        assert len({k[1] for k in want}) == len(feat.FEATURE_NAMES)


def test_later_arrivals_change_nothing_before(spark):
    early, late = signals(spark, observations(), COMPANIES), signals(spark, observations() + LATE, COMPANIES + MOVED)

    def at(found, date):
        return {k[1:]: v for k, v in found.items() if k[0] == date and k[2] != "NEW"}

    assert at(late, DATES[0]) == at(early, DATES[0]) and at(late, DATES[1]) == at(early, DATES[1])
    assert at(late, DATES[2]) != at(early, DATES[2])
    assert {k[0] for k in late if k[2] == "NEW"} == set(DATES[1:])


def test_factors_without_signals_stay_idle(spark):
    nothing = [spark.createDataFrame([], s) for s in (OBS_SCHEMA, LISTING_SCHEMA, LISTING_SCHEMA, CLOSE_SCHEMA)]
    rows = as_known.as_known_backtests(*nothing, START, DATES[0], DATES[-1]).collect()
    assert {(r.factor, r.period_start) for r in rows} == {(f, d) for f in feat.FEATURE_NAMES for d in DATES[:-1]}
    assert {(r.n_signals, r.gross, r.ic) for r in rows} == {(0, 0.0, None)}
