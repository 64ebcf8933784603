"""Point-in-time reads, as-of joins, ranks, weights, blends and IC on hand-built data."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pitlake.operators import crosssection as xs
from pitlake.operators import pit
from pitlake.operators import upsert
from pitlake.plans import reports
from tests.builders import D, FEATURE_SCHEMA, ts


def feature(ticker, fdate, value, published, name="f", ingested=None, source="gst", version="v1", as_of=None):
    return (ticker, D(fdate), name, float(value), D(as_of or published), D(published), source, version,
            ingested or ts(published))


def features(spark, rows):
    return spark.createDataFrame(rows, FEATURE_SCHEMA)


def test_vintages_are_visible_from_their_publication_day(spark):
    f = features(spark, [feature("AAA", "2025-03-31", 0.10, "2025-04-15"), feature("AAA", "2025-03-31", 0.12, "2025-04-20")])
    assert pit.pit_read(f, "2025-04-01").count() == 0
    assert [r.value for r in pit.pit_read(f, "2025-04-15").collect()] == [0.10]
    assert [r.value for r in pit.pit_read(f, "2025-04-16").collect()] == [0.10]
    assert [r.value for r in pit.pit_read(f, "2025-04-21").collect()] == [0.12]


def test_same_key_rewrite_updates_value_and_keeps_first_version(spark):
    rows = [feature("AAA", "2025-03-31", 0.10, "2025-04-15", ingested=ts("2025-04-15", 1)),
            feature("AAA", "2025-03-31", 0.11, "2025-04-15", ingested=ts("2025-04-16", 1), version="v2",
                    as_of="2025-04-16")]
    got = pit.pit_read(features(spark, rows), "2025-05-01").collect()
    assert [(r.value, r.source_version, r.as_of_date) for r in got] == [(0.11, "v1", D("2025-04-16"))]
    store = upsert.feature_upsert(features(spark, rows))
    for replay in (rows[:1], rows[1:], rows):
        again = upsert.feature_upsert(store.unionByName(features(spark, replay), allowMissingColumns=True))
        assert store.collect() == again.collect()


def test_asof_join_keeps_newer_period_over_late_revision(spark):
    rows = [feature("AAA", "2025-01-31", 1.0, "2025-02-12"), feature("AAA", "2025-02-28", 2.0, "2025-03-12"),
            feature("AAA", "2025-01-31", 9.0, "2025-03-20")]  # January revised after February is out
    out = {r.rebalance_date: (r.feature_date, r.value)
           for r in pit.signal_asof_join(features(spark, rows), "2025-02-01", "2025-06-01").collect()}
    assert D("2025-02-01") not in out
    assert out[D("2025-03-01")] == (D("2025-01-31"), 1.0)
    assert out[D("2025-04-01")] == (D("2025-02-28"), 2.0)
    assert out[D("2025-06-01")] == (D("2025-02-28"), 2.0)  # no expiry


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for t in ("AAA", "BBB", "CCC"):
        for _ in range(60):
            fd = D("2024-01-01") + dt.timedelta(days=rng.randrange(300))
            pub = fd + dt.timedelta(days=rng.randrange(1, 90))
            rows.append(feature(t, fd.isoformat(), rng.random(), pub.isoformat(), ingested=ts(pub.isoformat(), rng.randrange(24))))
    got = {(r.rebalance_date, r.ticker): (r.feature_date, r.published_date, r.value)
           for r in pit.signal_asof_join(features(spark, rows), "2024-02-01", "2025-03-01").collect()}
    want = {}
    for m in range(14):
        t_date = dt.date(2024 + (1 + m) // 12, (1 + m) % 12 + 1, 1)
        for tick in ("AAA", "BBB", "CCC"):
            seen = [r for r in rows if r[0] == tick and r[5] <= t_date]
            if seen:
                best = max(seen, key=lambda r: (r[1], r[5], r[8], r[3]))
                want[(t_date, tick)] = (best[1], best[5], best[3])
    assert got == want


def test_latest_signal_and_leaderboard_ties(spark):
    rows = [feature("BBB", "2025-01-31", 1.0, "2025-02-12"), feature("AAA", "2025-01-31", 1.0, "2025-02-12"),
            feature("CCC", "2025-01-31", 3.0, "2025-02-12"), feature("CCC", "2025-02-28", -1.0, "2025-03-12")]
    board = pit.signal_leaderboard(features(spark, rows), "2025-03-31", "f").orderBy("rank").collect()
    assert [(r.rank, r.ticker) for r in board] == [(1, "AAA"), (2, "BBB"), (3, "CCC")]


def ranked(spark, values):
    df = spark.createDataFrame([("d", f"T{i}", float(v)) for i, v in enumerate(values)], "d string, ticker string, signal double")
    return xs.percentile_rank(df, ["d"])


def test_average_rank_percentiles_and_weights(spark):
    r = ranked(spark, [1, 1, 1, 2, 3])
    assert sorted(x.pct for x in r.collect()) == [0.4, 0.4, 0.4, 0.8, 1.0]
    w = sorted(x.weight for x in xs.long_short_weights(r, ["d"]).collect())
    assert w == [0.0, 0.0, 0.0, 0.25, 0.25]


def test_asymmetric_legs_and_flat_signals(spark):
    w = [x.weight for x in xs.long_short_weights(ranked(spark, range(10)), ["d"]).collect()]
    assert sum(1 for x in w if x > 0) == 4 and sum(1 for x in w if x < 0) == 3
    flat = [x.weight for x in xs.long_short_weights(ranked(spark, [5] * 5), ["d"]).collect()]
    assert flat == [0.0] * 5
    assert xs.long_short_weights(ranked(spark, range(4)), ["d"]).count() == 0


def test_blend_scores(spark):
    panel = spark.createDataFrame([(D("2025-01-31"), f"T{i}", "f", float(v)) for i, v in enumerate([1, 2, 3, 4])],
                                  "feature_date date, ticker string, feature_name string, value double")
    out = sorted(round(r.score, 6) for r in xs.factor_blend(panel, {"f": 1.0}).collect())
    assert out == [-1.341641, -0.447214, 0.447214, 1.341641]
    with pytest.raises(ValueError):
        xs.factor_blend(panel, {})


def test_blend_keeps_ticker_with_only_unweighted_feature(spark):
    panel = spark.createDataFrame([(D("2025-01-31"), "AAA", "g", 1.0), (D("2025-01-31"), "BBB", "f", 2.0)],
                                  "feature_date date, ticker string, feature_name string, value double")
    assert {r.ticker: r.score for r in xs.factor_blend(panel, {"f": 1.0}).collect()} == {"AAA": 0.0, "BBB": 0.0}


def test_constant_group_z_is_zero(spark):
    df = spark.createDataFrame([("AAA", D("2025-01-31"), "f", 0.1), ("BBB", D("2025-01-31"), "f", 0.1),
                                ("CCC", D("2025-01-31"), "f", 0.1)],
                               "ticker string, feature_date date, feature_name string, value double")
    assert [r.z for r in xs.cross_section_zscore(df).collect()] == [0.0, 0.0, 0.0]


def test_strong_signal_has_high_ic_and_undefined_dates_drop(spark):
    rng = random.Random(0)
    rows = []
    for d in range(10):
        for t in range(20):
            v = rng.gauss(0, 1)
            rows.append((d, f"T{t}", v, 0.1 * v + rng.gauss(0, 0.005)))
    rows += [(10, "A", 1.0, 0.1), (10, "B", 1.0, 0.2), (10, "C", 1.0, 0.3), (11, "A", 1.0, 0.1), (11, "B", 2.0, 0.2)]
    df = spark.createDataFrame(rows, "d int, ticker string, x double, y double")
    ic = xs.spearman(df, ["d"], "x", "y")
    assert ic.count() == 10
    summary = xs.ic_summary(ic, []).first()
    assert summary.mean_ic > 0.7 and summary.n_periods == 10


def test_feature_tail_over_all_companies(spark):
    f = features(spark, [feature(t, f"2025-0{m}-28", m, f"2025-0{m}-28") for t in ("BBB", "AAA") for m in (1, 2, 3)])
    got = pit.feature_tail(f, "2025-05-01", limit=3).collect()
    assert [(r["rank"], r.ticker, r.value) for r in got] == [(3, "AAA", 2.0), (1, "AAA", 3.0), (2, "BBB", 3.0)]
    assert {r.ticker for r in pit.feature_tail(f, "2025-05-01", "BBB").collect()} == {"BBB"}


def test_peer_scale_needs_no_window_over_all_companies(spark):
    f = features(spark, [feature("AAA", "2025-03-28", -4, "2025-03-28"), feature("BBB", "2025-02-28", 1, "2025-03-28")])
    got = reports.signal_peer_scale(f, "2025-05-01", "f")
    assert {tuple(r) for r in got.collect()} == {("AAA", -4.0, 50.0, -1, True), ("BBB", 1.0, 12.5, 1, True)}
    assert "Window" not in got._jdf.queryExecution().executedPlan().toString()
