"""Small cases with results worked out by hand, for jobs that need no more than a few rows."""

from __future__ import annotations

import pytest

from pitlake.operators import crosssection as xs
from pitlake.operators import timeseries, upsert
from pitlake.operators.validation import validate_observations
from pitlake.plans import backtest, reports, research
from pitlake.sources import listings as companies
from pitlake.sources import prices
from pitlake.sources import reports as landed
from tests.builders import CLOSE_SCHEMA, D, FEATURE_SCHEMA, FILE_SCHEMA, LISTING_SCHEMA, OBS_SCHEMA, listings, report_file, ts


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_growth_sharpe_and_curve_of_three_months(spark):
    months = [("f", D("2024-01-01"), 0.11, 0.10, 0.2), ("f", D("2024-02-01"), -0.04, -0.05, 0.4),
              ("f", D("2024-03-01"), 0.03, 0.02, -0.3)]
    df = spark.createDataFrame(months, "factor string, period_start date, gross double, net double, ic double")
    growth = backtest.compound_growth(df).first()
    assert (growth.n_periods, growth.cum_gross, growth.cum_net) == pytest.approx((3, 0.097568, 0.0659))
    assert (growth.cagr_gross, growth.cagr_net) == pytest.approx((0.451195, 0.290820), abs=1e-6)
    assert backtest.sharpe_ratio(df).first().sharpe == pytest.approx(1.076923, abs=1e-5)
    curve = backtest.equity_curve(df).orderBy("period_start").collect()
    assert [r.cum_net for r in curve] == pytest.approx([0.10, 0.045, 0.0659])
    assert [r.cum_gross for r in curve] == pytest.approx([0.11, 0.0656, 0.097568])
    card = backtest.backtest_scorecard(df).first()
    assert (card.rebalances, card.ic_periods) == (3, 3)
    assert (card.gross_cagr, card.net_cagr, card.net_sharpe, card.cum_net, card.mean_ic, card.ic_t_stat) == pytest.approx(
        (0.451195, 0.290820, 1.076923, 0.0659, 0.1, 0.480384), abs=1e-5)
    # A month of -100 % leaves nothing; one month has no Sharpe ratio.
    lost = spark.createDataFrame([("f", D("2024-01-01"), -1.0, -1.0, None)], df.schema)
    assert backtest.compound_growth(lost).first().cagr_net == -1.0 and backtest.sharpe_ratio(lost).first().sharpe is None


def test_summary_of_correlations(spark):
    df = spark.createDataFrame([("a", 0.2), ("a", 0.4), ("a", -0.3), ("a", None), ("b", 0.5), ("c", 0.1), ("c", 0.1)],
                               "feature_name string, ic double")
    got = {r.feature_name: r for r in xs.ic_summary(df, ["feature_name"]).collect()}
    assert (got["a"].mean_ic, got["a"].ic_ir, got["a"].t_stat, got["a"].n_periods) == pytest.approx(
        (0.1, 0.277350, 0.480384, 3), abs=1e-6)
    assert (got["b"].mean_ic, got["b"].ic_ir, got["b"].n_periods) == (0.5, None, 1) and got["c"].t_stat is None


def test_composite_counts_every_industry(spark):
    end = D("2024-01-31")
    df = spark.createDataFrame([("gst", "A", end, 0.1, 1.0, end), ("gst", "B", end, 0.3, None, end),
                                ("gst", "C", end, 0.5, 3.0, end), ("gst", "D", end, None, 5.0, end)],
                               "source string, industry string, month_end date, yoy double, accel double, published_date date")
    got = {r.industry: (r.z_yoy, r.z_accel, r.composite) for r in timeseries.monthly_composite(df).collect()}
    wide = 1.5 ** 0.5  # (0.5 - 0.3) over the deviation of 0.1, 0.3 and 0.5; likewise for 1, 3 and 5
    assert set(got) == {"A", "B", "C"}
    assert got["A"] == pytest.approx((-wide, -wide, -2 * wide)) and got["B"] == pytest.approx((0, 0, 0))
    assert got["C"] == pytest.approx((wide, 0, wide))


def test_company_list(spark):
    df = upsert.universe_upsert(spark.createDataFrame(
        [("B", "Old Steel", "S", "X", ts("2024-01-01")), ("B", "New", "S", "Y", ts("2024-02-01")),
         ("A", "Steelworks ", None, "Y", ts("2024-01-01")), ("C", "Ünder", "steel", "", ts("2024-01-01"))], LISTING_SCHEMA))
    assert rows(companies.universe_scan(df)) == [(3, ["A", "B", "C"])]
    assert rows(companies.basket_members(df)) == [("sector", "S", ["B"]), ("sector", "steel", ["C"]), ("state", "Y", ["A", "B"])]
    assert [r[0] for r in rows(companies.universe_search(df, "  STEEL "))] == ["A", "C"]
    assert len(rows(companies.universe_search(df, " "))) == 3 and not rows(companies.universe_search(df, "new  "[:4] + "x"))


def test_prices_of_listed_companies(spark):
    day, nan = D("2024-01-02"), float("nan")
    closes = spark.createDataFrame(
        [(day, "A.NS", 10.0, ts("2024-01-02")), (day, "A.NS", 10.0, ts("2024-01-02")), (day, "A.NS", 13.0, ts("2024-01-03")),
         (day, "A.NS", nan, ts("2024-01-02")), (day, "A.NS", None, ts("2024-01-02")), (day, "A", 99.0, ts("2024-01-02")),
         (day, "Z.NS", 5.0, ts("2024-01-02")), (D("2025-01-01"), "A.NS", 1.0, ts("2025-01-01"))], CLOSE_SCHEMA)
    uni = listings(spark, [("A", "A", "S", "X")])
    assert rows(prices.price_normalise(closes, uni, "2024-01-01", "2024-12-31"), "ticker", "close") == [
        ("A", 10.0), ("A", 10.0), ("A", 13.0)]
    assert rows(prices.price_panel(closes, uni, "2024-01-01", "2024-12-31"), "date", "ticker", "close", "n_rows") == [
        (day, "A", 11.0, 3)]


def test_calendar_and_archive(spark):
    def file(i, source, period, name, fetched="2024-03-01"):
        return report_file(i, source, period, "x", name, ts(fetched))
    files = spark.createDataFrame(
        [file(1, "posoco", "2024-02-28", "p.PDF"), file(2, "posoco", "2024-02-28", "p.csv"),
         file(3, "posoco", "2024-02-28", "p.csv", "2024-03-02"), file(4, "gst", "2024-02-01", "g.v2.csv"),
         file(5, "gst", "2024-02-01", "g.v2.xlsx"), file(6, "gst", "2024-02-01", "notes.txt"), file(7, "own", "2024-02-01", "o.csv")],
        FILE_SCHEMA)
    assert rows(landed.archive_discovery(files), "source", "stem", "file_id") == [("gst", "g.v2", 5), ("posoco", "p", 3)]
    assert rows(landed.artifact_calendar(files, "2024-02-28", "2024-03-01")) == [
        ("gst", D("2024-03-01"), D("2024-04-12"), None, "202403", "gst/dt=2024-03-01/"),
        *(("posoco", D(d), D(p), f"{d[8:]}-{d[5:7]}-2024", None, f"posoco/dt={d}/") for d, p in
          (("2024-02-28", "2024-02-29"), ("2024-02-29", "2024-03-01"), ("2024-03-01", "2024-03-02")))]
    assert [r[:2] for r in rows(landed.pending_artifacts(files, "2024-02-28", "2024-03-01"))] == [
        ("gst", D("2024-03-01")), ("posoco", D("2024-02-29")), ("posoco", D("2024-03-01"))]


def test_records_are_checked_in_order(spark):
    good = {"metric": "m", "state": "X"}
    cases = [(1.0, "u", good, None), (None, "u", {}, "missing_field"), (float("inf"), "u", {}, "bad_value"),
             (float("nan"), None, good, "missing_field"), (1.0, "u", good | {"industry": "I"}, "bad_dimensions"),
             (1.0, "u", {"metric": "", "state": "X"}, "bad_dimensions"), (1.0, "u", {"state": "X"}, "bad_dimensions"),
             (1.0, "u", None, "bad_dimensions")]
    day = D("2024-01-01")
    df = spark.createDataFrame([("s", day, day, d, v, u, str(i), ts("2024-01-01")) for i, (v, u, d, _) in enumerate(cases)], OBS_SCHEMA)
    got = {int(r.bronze_uri): (r.accepted, r.reason) for r in validate_observations(df).collect()}
    assert got == {i: (reason is None, reason) for i, (*_, reason) in enumerate(cases)}


def test_what_the_pages_show(spark):
    def vintage(ticker, day, name, value, published):
        return (ticker, D(day), name, value, D(published), D(published), "s", "v1", ts(published))
    feats = spark.createDataFrame(
        [vintage("A", "2024-01-31", "f", 1.0, "2024-02-12"), vintage("A", "2024-01-31", "f", 2.0, "2024-03-12"),
         vintage("Z", "2024-01-31", "f", 5.0, "2024-02-12"), vintage("A", "2024-02-29", "g", 1.0, "2024-03-12"),
         vintage("B", "2024-06-30", "f", 1.0, "2024-07-12")], FEATURE_SCHEMA)
    assert rows(reports.factor_catalogue(feats, "2024-06-30"), "feature_name", "latest_feature_date", "n_tickers") == [
        ("f", D("2024-01-31"), 2), ("g", D("2024-02-29"), 1)]
    counts = {(str(r.feature_date), r.feature_name): r.n_rows for r in reports.feature_daily_counts(feats).collect()}
    assert counts == {("2024-01-31", "f"): 3, ("2024-02-29", "g"): 1, ("2024-06-30", "f"): 1}
    board = reports.signal_enrichment(feats, listings(spark, [("A", "Aye", "S", "X")]), "2024-06-30", "f")
    assert rows(board, "rank", "ticker", "value", "name") == [(1, "Z", 5.0, None), (2, "A", 2.0, "Aye")]
    obs = spark.createDataFrame([("p", D("2024-01-01")), ("p", D("2024-01-03")), ("g", D("2023-12-31"))],
                                "source string, observation_date date")
    assert rows(reports.source_health(obs)) == [("g", 1, D("2023-12-31")), ("p", 2, D("2024-01-03"))]


def test_correlation_of_an_equal_blend(spark):
    """Four listed companies: f and g agree on three of them; prices rise in the order of the blend but for one
    pair. A company that isn't listed would turn the order around."""
    tickers, day = ["A", "B", "C", "D"], D("2024-01-15")
    values = {"f": (1.0, 2.0, 3.0, 4.0), "g": (10.0, 20.0, 30.0, 40.0)}
    feats = [(t, day, n, v, day, day, "s", "v1", ts("2024-01-15")) for n, vs in values.items() for t, v in zip(tickers, vs)]
    feats.append(("Z", day, "f", 99.0, day, day, "s", "v1", ts("2024-01-15")))
    ends = {"A": 101.0, "B": 103.0, "C": 102.0, "D": 104.0, "Z": 1.0}
    closes = [(D(d), f"{t}.NS", c, ts(d)) for t, end in ends.items() for d, c in (("2024-02-01", 100.0), ("2024-03-01", end))]
    args = (spark.createDataFrame(feats, FEATURE_SCHEMA), spark.createDataFrame(closes, CLOSE_SCHEMA),
            listings(spark, [(t, t, "S", "X") for t in tickers]))
    got = research.pit_blend_ic(*args, "2024-02-01", "2024-02-01", ["f", "g"]).collect()
    assert [(r.rebalance_date, r.n_pairs) for r in got] == [(D("2024-02-01"), 4)]
    assert got[0].ic == pytest.approx(0.8)  # 1 - 6 * 2 / (4 * 15)
