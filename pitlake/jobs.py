"""Runnable jobs: each takes a session and the folder holding the input tables
(``<name>.parquet``) and returns its result as a DataFrame.

Parameters default to the standard research settings and can be passed as keywords. Jobs
whose purpose is to maintain a table write it under the session's shared checkpoint folder
and return the written table.

Given a ``store_dir``, ingest, feature and signal jobs instead merge into the tables kept there
(:mod:`pitlake.warehouse`) and build on what earlier jobs left: ingest takes files it hasn't seen,
features are computed from the stored silver, signals from the stored features. Point-in-time reads,
backtests and factor research read the stored features too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake import store
from pitlake import warehouse as wh
from pitlake.functions.dates import as_date
from pitlake.operators import crosssection as xs
from pitlake.operators import pit
from pitlake.operators import timeseries as ts
from pitlake.operators import upsert
from pitlake.plans import as_known as known
from pitlake.plans import backtest as bt
from pitlake.plans import features as feat
from pitlake.plans import holdings
from pitlake.plans import premia as prem
from pitlake.plans import reports
from pitlake.plans import research
from pitlake.plans import return_models as models
from pitlake.sources import waybills
from pitlake.sources import label_gaps as gaps
from pitlake.sources import listings as lst
from pitlake.sources import prices as px
from pitlake.sources import reports as rep
from pitlake.sources import csv_reports as csvr
from pitlake.sources import tables as tab
from pitlake.plans import ingest as ing
from pitlake.operators import validation as val
from pitlake.sources import releases as rel

MONTHLY_RUNS = (("gst", "eway_value_cr"), ("railway", "freight_mt"))
BACKTEST_FACTOR = "gst_eway_composite"
BACKTEST_START, BACKTEST_END = "2023-02-01", "2024-12-01"
FEATURE_START, FEATURE_END, RUN_DATE = "2023-01-01", "2024-12-31", "2025-01-01"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return store.read_table(spark, tables_dir, name)


def current_silver(spark, tables_dir) -> DataFrame:
    return upsert.silver_upsert(_t(spark, tables_dir, "observations")).select(*upsert.SILVER_COLUMNS)


def current_listings(spark, tables_dir) -> DataFrame:
    return upsert.universe_upsert(_t(spark, tables_dir, "listings"))


def _features(spark, tables_dir, store_dir=None) -> DataFrame:
    """Every feature vintage: those kept under ``store_dir``, or else the given table."""
    if store_dir is None:
        return _t(spark, tables_dir, "feature_vintages")
    kept = wh.Warehouse(spark, store_dir).features.latest()
    if kept is None:
        raise ValueError(f"no features under {store_dir}: run a feature job first")
    return kept.drop(wh.PART)


def _closes(spark, tables_dir) -> DataFrame:
    return _t(spark, tables_dir, "daily_closes")


# ------------------------------------------------------------------ stores


def silver_upsert(spark, tables_dir) -> DataFrame:
    """Current silver from every observation write, written as the silver table."""
    merged = upsert.silver_upsert(_t(spark, tables_dir, "observations"))
    return store.write_table(merged, "silver", partition_by=["source"],
                             sort_within=["observation_date"]).select(*upsert.SILVER_COLUMNS)


def feature_upsert(spark, tables_dir) -> DataFrame:
    """The feature vintage store from every feature write, written partitioned by name."""
    return store.write_table(upsert.feature_upsert(_features(spark, tables_dir)), "features",
                             partition_by=["feature_name"], sort_within=["feature_date"],
                             dealt=True).select(*upsert.FEATURE_STORE_COLUMNS)


def _write_vintages(rows: DataFrame, name: str, run_date: str) -> DataFrame:
    """Computed features merged into vintages as the feature store keeps them, written, and
    returned in the recipe's own columns."""
    stamped = rows.withColumn("ingested_at", F.lit(run_date).cast("timestamp"))
    return store.write_table(upsert.feature_upsert(stamped, ["feature_date"]), name, sort_within=["feature_date"],
                             dealt=True).select(*rows.columns)


def _refresh_features(spark, tables_dir, source, start, end, run_date, store_dir) -> DataFrame:
    """Runs a recipe; its rows become vintages of the store, or of a table of their own."""
    companies = current_listings(spark, tables_dir)
    if store_dir is None:
        rows = feat.run_recipe(current_silver(spark, tables_dir), companies, source, start, end, run_date)
        return _write_vintages(rows, f"features_{source}", run_date)
    house = wh.Warehouse(spark, store_dir)
    silver = house.silver.latest()
    if silver is None:
        raise ValueError(f"no silver under {store_dir}: run ingest_range first")
    rows = store.write_table(feat.run_recipe(silver, companies, source, start, end, run_date), f"features_{source}")
    days = F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end))))
    house.add_features(rows, spark.range(1).select(F.lit(source).alias("source"), days.alias("feature_date")))
    return wh.current_features(house.features).where(
        (F.col("source") == source) & F.col("feature_date").between(as_date(start), as_date(end))).select(*rows.columns)


def signal_upsert(spark, tables_dir, store_dir=None) -> DataFrame:
    """The signal table from stored feature writes, written partitioned by signal name."""
    if store_dir is not None:
        house = wh.Warehouse(spark, store_dir)
        house.add_signals(upsert.signals_from_features(_features(spark, tables_dir, store_dir)))
        return house.signals.latest().drop("first_write", wh.PART)
    writes = upsert.signals_from_features(_features(spark, tables_dir))
    return store.write_table(upsert.signal_upsert(writes), "signals",
                             partition_by=["signal_name"]).drop("first_write")


def universe_upsert(spark, tables_dir) -> DataFrame:
    """The current company list, written as a table."""
    return store.write_table(current_listings(spark, tables_dir), "listings")


def universe_scan(spark, tables_dir) -> DataFrame:
    return lst.universe_scan(current_listings(spark, tables_dir))


def silver_scan(spark, tables_dir, source="posoco", start="2024-01-01", end="2024-06-30") -> DataFrame:
    """One source's current silver over the range plus the fixed look-back."""
    rows = ts.silver_slice(current_silver(spark, tables_dir), source, None, start, end)
    return rows.drop("ingested_at")


def source_health(spark, tables_dir) -> DataFrame:
    return reports.source_health(current_silver(spark, tables_dir))


# ------------------------------------------------------------ daily series


def _power_rows(spark, tables_dir):
    return ts.silver_slice(current_silver(spark, tables_dir), "posoco", "energy_met_mu")


def daily_panel(spark, tables_dir) -> DataFrame:
    return ts.daily_panel(_power_rows(spark, tables_dir))


def rolling_mean(spark, tables_dir) -> DataFrame:
    return ts.rolling_mean(ts.daily_panel(_power_rows(spark, tables_dir)))


def daily_yoy(spark, tables_dir) -> DataFrame:
    return ts.daily_yoy(ts.daily_panel(_power_rows(spark, tables_dir)))


def state_fanout(spark, tables_dir) -> DataFrame:
    yoy = ts.daily_yoy(ts.daily_panel(_power_rows(spark, tables_dir)))
    return feat.state_fanout(yoy, current_listings(spark, tables_dir)).select(
        "ticker", "state", "day", "yoy", "published_date")


def power_features(spark, tables_dir, start=FEATURE_START, end=FEATURE_END, run_date=RUN_DATE,
                   store_dir=None) -> DataFrame:
    """Daily power yoy per company, written to the feature store as new vintages."""
    return _refresh_features(spark, tables_dir, "posoco", start, end, run_date, store_dir)


# ---------------------------------------------------------- monthly series


def _monthly_panels(spark, tables_dir) -> DataFrame:
    silver = current_silver(spark, tables_dir)
    rows = None
    for source, metric in MONTHLY_RUNS:
        part = ts.silver_slice(silver, source, metric)
        rows = part if rows is None else rows.unionByName(part)
    return ts.monthly_panel(rows)


def monthly_panel(spark, tables_dir) -> DataFrame:
    return _monthly_panels(spark, tables_dir).select("source", "industry", "month_end", "value", "published_date")


def monthly_yoy(spark, tables_dir) -> DataFrame:
    return ts.monthly_yoy(_monthly_panels(spark, tables_dir))


def mom_acceleration(spark, tables_dir) -> DataFrame:
    return ts.mom_acceleration(_monthly_panels(spark, tables_dir))


def monthly_composite(spark, tables_dir) -> DataFrame:
    comp = ts.monthly_composite(ts.monthly_measures(_monthly_panels(spark, tables_dir)))
    return comp.select("source", "industry", "month_end", "z_yoy", "z_accel", "composite")


def sector_fanout(spark, tables_dir) -> DataFrame:
    comp = monthly_composite(spark, tables_dir)
    return feat.sector_fanout(comp, current_listings(spark, tables_dir)).select(
        "ticker", "source", "industry", "month_end", "composite")


def eway_features(spark, tables_dir, start=FEATURE_START, end=FEATURE_END, run_date=RUN_DATE,
                  store_dir=None) -> DataFrame:
    """Monthly e-way bill features per company, written to the feature store as new vintages."""
    return _refresh_features(spark, tables_dir, "gst", start, end, run_date, store_dir)


def freight_features(spark, tables_dir, start=FEATURE_START, end=FEATURE_END, run_date=RUN_DATE,
                     store_dir=None) -> DataFrame:
    """Monthly freight features per company, written to the feature store as new vintages."""
    return _refresh_features(spark, tables_dir, "railway", start, end, run_date, store_dir)


# ----------------------------------------------------------- point in time


def pit_read(spark, tables_dir, as_of="2024-06-15", names=None, start=None, end=None, store_dir=None) -> DataFrame:
    return pit.pit_read(_features(spark, tables_dir, store_dir), as_of, names, start, end)


def latest_signal(spark, tables_dir, as_of="2024-06-15", name=BACKTEST_FACTOR, store_dir=None) -> DataFrame:
    return pit.latest_signal(_features(spark, tables_dir, store_dir), as_of, name)


def signal_asof_join(spark, tables_dir, start="2023-01-01", end="2024-12-01", store_dir=None) -> DataFrame:
    return pit.signal_asof_join(_features(spark, tables_dir, store_dir), start, end)


def cross_section_zscore(spark, tables_dir, as_of="2024-12-31") -> DataFrame:
    return xs.cross_section_zscore(pit.pit_read(_features(spark, tables_dir), as_of))


def factor_union(spark, tables_dir, as_of="2024-12-31") -> DataFrame:
    rows = pit.pit_read(_features(spark, tables_dir), as_of, list(research.HEADLINE_FACTORS))
    return rows.select("feature_date", "ticker", "feature_name", "value")


def feature_tail(spark, tables_dir, as_of="2024-12-31", ticker="KOVALSTEEL", limit=500, store_dir=None) -> DataFrame:
    return pit.feature_tail(_features(spark, tables_dir, store_dir), as_of, ticker, limit)


def feature_page(spark, tables_dir, as_of="2024-12-31", ticker=None, feature_name=None, limit=500,
                 store_dir=None) -> DataFrame:
    """The newest public feature rows, of all companies and features or of one."""
    return pit.feature_tail(_features(spark, tables_dir, store_dir), as_of, ticker, limit, feature_name)


def signal_leaderboard(spark, tables_dir, as_of="2024-12-31", factor=BACKTEST_FACTOR, store_dir=None) -> DataFrame:
    return pit.signal_leaderboard(_features(spark, tables_dir, store_dir), as_of, factor)


def factor_blend(spark, tables_dir, as_of="2024-12-31", weights=None, store_dir=None) -> DataFrame:
    weights = weights or {"gst_eway_composite": 1.0, "railway_freight_composite": 0.5}
    return xs.factor_blend(pit.pit_read(_features(spark, tables_dir, store_dir), as_of), weights) \
             .select("feature_date", "ticker", "score")


# ------------------------------------------------------------------ prices


def price_normalise(spark, tables_dir, start="2022-01-01", end="2024-12-31") -> DataFrame:
    return px.price_normalise(_closes(spark, tables_dir), current_listings(spark, tables_dir), start, end)


def price_panel(spark, tables_dir, start="2022-01-01", end="2024-12-31") -> DataFrame:
    return px.price_panel(_closes(spark, tables_dir), current_listings(spark, tables_dir), start, end)


def price_asof_join(spark, tables_dir, start="2022-02-01", end="2024-12-01") -> DataFrame:
    uni = current_listings(spark, tables_dir)
    panel = px.price_panel(_closes(spark, tables_dir), uni, "1900-01-01", end)
    return px.price_asof_monthly(panel, uni, start, end)


def forward_returns(spark, tables_dir, start="2022-02-01", end="2024-12-01") -> DataFrame:
    return px.forward_returns(price_asof_join(spark, tables_dir, start, end))


# ---------------------------------------------------------------- backtest


def _signals_ranked(spark, tables_dir, factor=BACKTEST_FACTOR, start=BACKTEST_START, end=BACKTEST_END):
    dates = bt.month_firsts_list(start, end)
    sig = bt.rebalance_signals(_features(spark, tables_dir), current_listings(spark, tables_dir),
                               dates[0], dates[-1], [factor])
    return xs.percentile_rank(sig, ["factor", "rebalance_date"])


def percentile_rank(spark, tables_dir, factor=BACKTEST_FACTOR, start=BACKTEST_START, end=BACKTEST_END) -> DataFrame:
    return _signals_ranked(spark, tables_dir, factor, start, end).select(
        "rebalance_date", "ticker", "signal", "pct", "n_signals")


def long_short_weights(spark, tables_dir, factor=BACKTEST_FACTOR, start=BACKTEST_START, end=BACKTEST_END) -> DataFrame:
    ranked = _signals_ranked(spark, tables_dir, factor, start, end)
    return xs.long_short_weights(ranked, ["factor", "rebalance_date"]).select("rebalance_date", "ticker", "weight")


def _periods(spark, tables_dir, factor, start, end, store_dir=None) -> DataFrame:
    feats, closes = _features(spark, tables_dir, store_dir), _closes(spark, tables_dir)
    uni = current_listings(spark, tables_dir)
    bt.require_ready(bt.backtest_readiness(feats, closes, uni, factor, start, end))
    return bt.backtest_periods(feats, closes, uni, start, end, [factor])


def backtest_readiness(spark, tables_dir, factor=BACKTEST_FACTOR, start=BACKTEST_START, end=BACKTEST_END,
                       store_dir=None) -> DataFrame:
    return bt.backtest_readiness(_features(spark, tables_dir, store_dir), _closes(spark, tables_dir),
                                 current_listings(spark, tables_dir), factor, start, end)


def factor_backtest(spark, tables_dir, factor=BACKTEST_FACTOR, start=BACKTEST_START, end=BACKTEST_END,
                    store_dir=None) -> DataFrame:
    """Periods of one factor's backtest; raises early when the readiness check fails."""
    return _periods(spark, tables_dir, factor, start, end, store_dir).drop("factor")


def backtest_positions(spark, tables_dir, factor=BACKTEST_FACTOR, start=BACKTEST_START, end=BACKTEST_END,
                       store_dir=None) -> DataFrame:
    """Portfolio weights in force in each period; raises early when the readiness check fails."""
    feats, uni = _features(spark, tables_dir, store_dir), current_listings(spark, tables_dir)
    bt.require_ready(bt.backtest_readiness(feats, _closes(spark, tables_dir), uni, factor, start, end))
    return bt.positions(feats, uni, factor, start, end)


def all_factor_backtests(spark, tables_dir, start=BACKTEST_START, end=BACKTEST_END, store_dir=None) -> DataFrame:
    feats, closes = _features(spark, tables_dir, store_dir), _closes(spark, tables_dir)
    return bt.backtest_periods(feats, closes, current_listings(spark, tables_dir), start, end)


def all_factor_scorecards(spark, tables_dir, start=BACKTEST_START, end=BACKTEST_END, store_dir=None) -> DataFrame:
    return bt.backtest_scorecard(all_factor_backtests(spark, tables_dir, start, end, store_dir))


def as_known_backtests(spark, tables_dir, start=BACKTEST_START, end=BACKTEST_END) -> DataFrame:
    """Every built-in factor's backtest on features rebuilt at each rebalance from what had arrived by then. The
    scorecards are kept as a table."""
    periods = store.write_table(known.as_known_backtests(
        _t(spark, tables_dir, "observations"), _t(spark, tables_dir, "listings"), current_listings(spark, tables_dir),
        _closes(spark, tables_dir), FEATURE_START, start, end), "as_known_periods")
    store.write_table(bt.backtest_scorecard(periods), "as_known_scorecards")
    return periods


def daily_portfolio_value(spark, tables_dir, start=BACKTEST_START, end=BACKTEST_END, store_dir=None) -> DataFrame:
    """Value and drawdown of every factor's long/short portfolio, day by day, after trading costs and borrow fees."""
    return holdings.daily_values(_features(spark, tables_dir, store_dir), _closes(spark, tables_dir),
                                 current_listings(spark, tables_dir), start, end)


def compound_growth(spark, tables_dir, factor=BACKTEST_FACTOR, start=BACKTEST_START, end=BACKTEST_END,
                    store_dir=None) -> DataFrame:
    return bt.compound_growth(_periods(spark, tables_dir, factor, start, end, store_dir)).drop("factor")


def sharpe_ratio(spark, tables_dir, factor=BACKTEST_FACTOR, start=BACKTEST_START, end=BACKTEST_END,
                 store_dir=None) -> DataFrame:
    return bt.sharpe_ratio(_periods(spark, tables_dir, factor, start, end, store_dir)).drop("factor")


def equity_curve(spark, tables_dir, factor=BACKTEST_FACTOR, start=BACKTEST_START, end=BACKTEST_END,
                 store_dir=None) -> DataFrame:
    return bt.equity_curve(_periods(spark, tables_dir, factor, start, end, store_dir)).drop("factor")


def backtest_scorecard(spark, tables_dir, factor=BACKTEST_FACTOR, start=BACKTEST_START, end=BACKTEST_END,
                       store_dir=None) -> DataFrame:
    return bt.backtest_scorecard(_periods(spark, tables_dir, factor, start, end, store_dir))


# ---------------------------------------------------------------- research


def information_coefficient(spark, tables_dir, start="2023-01-01", end="2024-11-01", store_dir=None) -> DataFrame:
    return research.information_coefficient(_features(spark, tables_dir, store_dir), _closes(spark, tables_dir),
                                            current_listings(spark, tables_dir), start, end)


def ic_summary(spark, tables_dir, start="2023-01-01", end="2024-11-01") -> DataFrame:
    return xs.ic_summary(information_coefficient(spark, tables_dir, start, end), ["feature_name"])


def factor_decay(spark, tables_dir, start="2023-01-01", end="2024-11-01", store_dir=None) -> DataFrame:
    """How fast each factor's predictive power fades over the twelve months after its value was known."""
    return research.factor_decay(_features(spark, tables_dir, store_dir), _closes(spark, tables_dir),
                                 current_listings(spark, tables_dir), start, end)


def pit_blend_ic(spark, tables_dir, start="2023-02-01", end="2024-11-01", store_dir=None) -> DataFrame:
    return research.pit_blend_ic(_features(spark, tables_dir, store_dir), _closes(spark, tables_dir),
                                 current_listings(spark, tables_dir), start, end)


def multifactor_ic(spark, tables_dir, start="2023-06-01", end="2024-12-31", store_dir=None) -> DataFrame:
    return research.multifactor_ic(_features(spark, tables_dir, store_dir), _closes(spark, tables_dir),
                                   current_listings(spark, tables_dir), start, end)


def return_model_cv(spark, tables_dir, start="2023-02-01", end="2024-11-01", store_dir=None) -> DataFrame:
    """How well a mean, a line and a tree predict each month's returns from the months before it."""
    return models.compare_return_models(_features(spark, tables_dir, store_dir), _closes(spark, tables_dir),
                                        current_listings(spark, tables_dir), start, end)


def factor_premia(spark, tables_dir, start="2023-02-01", end="2024-11-01", store_dir=None) -> DataFrame:
    """What each headline factor earned a month on average, and how surely."""
    return prem.factor_premia(_features(spark, tables_dir, store_dir), _closes(spark, tables_dir),
                              current_listings(spark, tables_dir), start, end)


def learned_blend_backtest(spark, tables_dir, start=BACKTEST_START, end=BACKTEST_END, store_dir=None) -> DataFrame:
    """Backtest of the headline factors, weighted by what each had earned until the rebalance."""
    out = prem.learned_blend_backtest(_features(spark, tables_dir, store_dir), _closes(spark, tables_dir),
                                      current_listings(spark, tables_dir), start, end)
    weights = [F.col(f).alias(w) for f, w in zip(research.HEADLINE_FACTORS, ("w_power", "w_eway", "w_freight"))]
    return out.select("period_start", *weights, "gross", "turnover", "net", "ic", "n_signals")


# ----------------------------------------------------------------- reports


def basket_members(spark, tables_dir) -> DataFrame:
    return lst.basket_members(current_listings(spark, tables_dir))


def state_members(spark, tables_dir, state="Gakaka Pradeshi") -> DataFrame:
    """Tickers whose current state is ``state`` (exact match)."""
    return current_listings(spark, tables_dir).where(F.col("state") == state).select("ticker", "name", "sector", "state")


def universe_search(spark, tables_dir, q="  Steel ") -> DataFrame:
    return lst.universe_search(current_listings(spark, tables_dir), q)


def signal_enrichment(spark, tables_dir, as_of="2024-12-31", factor=BACKTEST_FACTOR) -> DataFrame:
    return reports.signal_enrichment(_features(spark, tables_dir), current_listings(spark, tables_dir), as_of, factor)


def signal_peer_scale(spark, tables_dir, as_of="2024-12-31", factor=BACKTEST_FACTOR) -> DataFrame:
    return reports.signal_peer_scale(_features(spark, tables_dir), as_of, factor)


def feature_daily_counts(spark, tables_dir) -> DataFrame:
    return reports.feature_daily_counts(_features(spark, tables_dir))


def factor_catalogue(spark, tables_dir, as_of="2024-12-31") -> DataFrame:
    return reports.factor_catalogue(_features(spark, tables_dir), as_of)


# ------------------------------------------------------------------ ingest

CALENDAR_START, CALENDAR_END = "2022-01-01", "2024-12-31"


def _files(spark, tables_dir) -> DataFrame:
    return _t(spark, tables_dir, "report_files")


def _aliases(spark, tables_dir) -> DataFrame:
    return _t(spark, tables_dir, "label_aliases")


def _cells(spark, tables_dir) -> DataFrame:
    return _t(spark, tables_dir, "cell_rows")


def artifact_calendar(spark, tables_dir, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    return rep.artifact_calendar(_files(spark, tables_dir), start, end)


def pending_artifacts(spark, tables_dir, start=CALENDAR_START, end=CALENDAR_END, force=False) -> DataFrame:
    return rep.pending_artifacts(_files(spark, tables_dir), start, end, force)


def archive_discovery(spark, tables_dir) -> DataFrame:
    return rep.archive_discovery(_files(spark, tables_dir))


def format_routing(spark, tables_dir) -> DataFrame:
    return rep.format_routing(_files(spark, tables_dir))


def bronze_sink(spark, tables_dir, store_dir=None) -> DataFrame:
    """The bronze table with payload bytes, written partitioned by source; returned without
    the payload column. With a ``store_dir``, new and newer files are merged into the table kept there."""
    if store_dir is not None:
        house = wh.Warehouse(spark, store_dir)
        house.add_payloads(_files(spark, tables_dir))
        return rep.newest_landings(house.bronze.latest())
    written = store.write_table(rep.bronze_table(_files(spark, tables_dir)), "bronze", partition_by=["source"])
    return written.drop("content")


def bronze_scan(spark, tables_dir, source="posoco", start="2024-01-01", end="2024-03-31", store_dir=None) -> DataFrame:
    """Lineage and payload sizes of one source and period range, from the landed files or the bronze table
    kept under ``store_dir``. Source and period prune the scan, and nothing is written."""
    if store_dir is None:
        files = _files(spark, tables_dir)
    else:
        bronze = wh.Warehouse(spark, store_dir).bronze
        files = bronze.latest(wh.part_keys(source, as_date(start), as_date(end)))
        if files is None:
            files = _files(spark, tables_dir).limit(0)
    return rep.newest_landings(rep.scan_bronze(files, source, start, end)).select(
        "source", "period_date", "filename", "uri", "fetched_at", "published_date", "n_bytes")


def clean_numbers(spark, tables_dir) -> DataFrame:
    return tab.clean_numbers(_cells(spark, tables_dir))


def power_csv_ingest(spark, tables_dir) -> DataFrame:
    rows, _ = csvr.power_csv_ingest(_files(spark, tables_dir), _aliases(spark, tables_dir))
    return rows.drop("fetched_at")


def csv_quarantine(spark, tables_dir) -> DataFrame:
    """Report files that any of the three CSV parsers sets aside, with the reason."""
    files, known = _files(spark, tables_dir), _aliases(spark, tables_dir)
    found = csvr.power_csv_ingest(files, known)[1].select("file_id", "reason")
    for source in ("gst", "railway"):
        found = found.unionByName(csvr.monthly_csv_ingest(files, known, source)[1].select("file_id", "reason"))
    return found.join(files.select("file_id", "uri", "source", "period_date"), "file_id").select(
        "file_id", "uri", "source", "period_date", "reason")


def label_gaps(spark, tables_dir) -> DataFrame:
    """Labels of the newest reports that no alias maps, with the volume lost and the closest known alias."""
    kept = store.write_table(rep.bronze_table(_files(spark, tables_dir)), "bronze", partition_by=["source"])
    return gaps.label_gaps(kept, _cells(spark, tables_dir), _aliases(spark, tables_dir))


def power_csv_quarantine(spark, tables_dir) -> DataFrame:
    _, quarantined = csvr.power_csv_ingest(_files(spark, tables_dir), _aliases(spark, tables_dir))
    return quarantined


def eway_csv_ingest(spark, tables_dir) -> DataFrame:
    rows, _ = csvr.monthly_csv_ingest(_files(spark, tables_dir), _aliases(spark, tables_dir), "gst")
    return rows.drop("fetched_at")


def freight_csv_ingest(spark, tables_dir) -> DataFrame:
    rows, _ = csvr.monthly_csv_ingest(_files(spark, tables_dir), _aliases(spark, tables_dir), "railway")
    return rows.drop("fetched_at")


def workbook_cells(spark, tables_dir) -> DataFrame:
    return tab.workbook_cells(_files(spark, tables_dir))


def power_table_ingest(spark, tables_dir) -> DataFrame:
    out = tab.power_table_ingest(_cells(spark, tables_dir), _files(spark, tables_dir), _aliases(spark, tables_dir))
    return out.drop("file_id", "fetched_at")


def eway_table_ingest(spark, tables_dir) -> DataFrame:
    out = tab.monthly_table_ingest(_cells(spark, tables_dir), _files(spark, tables_dir), _aliases(spark, tables_dir), "gst")
    return out.drop("file_id", "fetched_at")


def freight_table_ingest(spark, tables_dir) -> DataFrame:
    out = tab.monthly_table_ingest(_cells(spark, tables_dir), _files(spark, tables_dir), _aliases(spark, tables_dir),
                                   "railway")
    return out.drop("file_id", "fetched_at")


def ingest_range(spark, tables_dir, start=None, end=None, force=False, store_dir=None) -> DataFrame:
    """Landed payloads of the report periods from ``start`` to ``end`` (default: all) to current
    silver, written as the silver table, with the per-file audit written beside it. Payloads are
    parsed once. With a ``store_dir``, files ingested there before are left out unless ``force``d."""
    files = _files(spark, tables_dir)
    if start is not None:
        files = files.where(F.col("period_date") >= as_date(start))
    if end is not None:
        files = files.where(F.col("period_date") <= as_date(end))
    house = wh.Warehouse(spark, store_dir) if store_dir is not None else None
    done = house.files.latest() if house and not force else None
    if done is not None:
        files = files.join(store.write_table(done.select("file_id"), "ingested_ids"), "file_id", "left_anti")
    parsed = ing.parse_all(files, _cells(spark, tables_dir), _aliases(spark, tables_dir)).materialised()
    audit = store.write_table(ing.audit_from(files, parsed), "ingest_audit")
    store.write_table(parsed.quarantined, "unreadable_payloads")
    if house:
        house.add_silver(parsed.writes.select(*upsert.SILVER_WRITE))
        house.files.merge(audit, wh.part_key(F.col("source"), F.col("period_date")),
                          lambda rows: rows.dropDuplicates(["file_id"]))
        written = house.silver.latest()
        if written is not None:
            return ing.silver_from_state(written)
    written = store.write_table(upsert.merge_silver(parsed.writes), "silver_ingest", partition_by=["source"],
                                sort_within=["observation_date"])
    return ing.silver_from_state(written)


def ingest_dates(spark, tables_dir, source="posoco", start="2024-03-01", end="2024-05-31", force=False,
                 store_dir=None) -> DataFrame:
    """One source's reports of a range of periods into silver that already exists.

    What the files say replaces the stored values of the same observations; all others stay. Each report is
    read as it first landed, or with ``force`` as it landed last. Without a ``store_dir``, the existing table
    is made from the observation writes first. Only the months that the reports touch are written again;
    the number of ingested rows is in the table's log, and unreadable files are listed with the reason in a
    table of their own."""
    ing.source_parser(source)
    house = wh.Warehouse(spark, store_dir or store.new_table_path(spark, "ingest_dates"))
    if house.silver.latest() is None:
        house.add_silver(upsert.observation_writes(_t(spark, tables_dir, "observations")))
    files = _files(spark, tables_dir).where(
        (F.col("source") == source) & F.col("period_date").between(as_date(start), as_date(end)))
    parsed = ing.parse_all(ing.one_payload_each(files, force), _cells(spark, tables_dir), _aliases(spark, tables_dir),
                           [source]).materialised()
    store.write_table(parsed.quarantined, "unreadable_payloads")
    rows = store.write_table(upsert.merge_silver(parsed.writes), "ingested_rows")
    house.silver.merge(rows.withColumn("this_run", F.lit(True)), house.silver_part, ing.replace_stored,
                       input_rows=rows.count())
    return ing.silver_from_state(house.silver.latest())


def reports_to_backtest(spark, tables_dir, start=BACKTEST_START, end=BACKTEST_END, store_dir=None) -> DataFrame:
    """From landed reports to a backtest of every factor made from them.

    Each step reads what the one before stored under ``store_dir`` (default: a new folder): reports are
    ingested to silver, silver gives the features, and the stored features are backtested. The scorecards
    are written beside. Run again, it takes only new reports."""
    kept = store_dir or store.new_table_path(spark, "reports_to_backtest")
    ingest_range(spark, tables_dir, store_dir=kept)
    # A merge writes the stored features of the same months again; the daily ones, by far the most, come last.
    for features in (eway_features, freight_features, power_features):
        features(spark, tables_dir, store_dir=kept)
    periods = store.write_table(bt.backtest_periods(
        _features(spark, tables_dir, kept), _closes(spark, tables_dir), current_listings(spark, tables_dir), start, end,
        feat.FEATURE_NAMES), "report_backtests")
    store.write_table(bt.backtest_scorecard(periods), "report_scorecards")
    return periods


def ingest_audit(spark, tables_dir) -> DataFrame:
    return ing.ingest_audit(_files(spark, tables_dir), _cells(spark, tables_dir), _aliases(spark, tables_dir))


def contract_validation(spark, tables_dir) -> DataFrame:
    """Every observation write with its verdict; rejected ones are also written as a table of their
    own, with the reason."""
    checked = val.validate_observations(_t(spark, tables_dir, "observations"))
    store.write_table(checked.where("not accepted"), "rejected_observations")
    return checked


def observation_key(spark, tables_dir) -> DataFrame:
    return val.observation_keys(_t(spark, tables_dir, "observations"))


# ---------------------------------------------------------------- releases

RELEASE_START, RELEASE_END = "2022-01-01", "2024-12-31"


def _pages(spark, tables_dir) -> DataFrame:
    return _t(spark, tables_dir, "release_pages")


def _manifest(spark, tables_dir) -> DataFrame:
    return _t(spark, tables_dir, "release_manifest")


def page_text(spark, tables_dir) -> DataFrame:
    return rel.with_page_text(_pages(spark, tables_dir)).select("page_id", "month", "kind", "text")


def release_month_guard(spark, tables_dir) -> DataFrame:
    return rel.release_month_guard(_pages(spark, tables_dir))


def release_extract(spark, tables_dir) -> DataFrame:
    return rel.release_extract(_pages(spark, tables_dir))


def release_id_vote(spark, tables_dir) -> DataFrame:
    return rel.release_id_vote(_pages(spark, tables_dir))


def manifest_scan(spark, tables_dir) -> DataFrame:
    return rel.manifest_scan(_manifest(spark, tables_dir))


def release_resolution(spark, tables_dir, start=RELEASE_START, end=RELEASE_END) -> DataFrame:
    return rel.release_resolution(_manifest(spark, tables_dir), _pages(spark, tables_dir), start, end)


def release_quality_gate(spark, tables_dir, start=RELEASE_START, end=RELEASE_END) -> DataFrame:
    return rel.release_quality_gate(_manifest(spark, tables_dir), _pages(spark, tables_dir), start, end)


def release_backfill(spark, tables_dir, start=RELEASE_START, end=RELEASE_END) -> DataFrame:
    return rel.release_backfill(_manifest(spark, tables_dir), _pages(spark, tables_dir), start, end) \
              .select("month", "commodity", "freight_mt")


def monthly_csv_export(spark, tables_dir, start=RELEASE_START, end=RELEASE_END) -> DataFrame:
    """Freight CSV lines of every accepted month, also written as one text file per month."""
    return _freight_csvs(spark, tables_dir, start, end).select("filename", "line_no", "line")


def _freight_csvs(spark, tables_dir, start, end) -> DataFrame:
    lines = rel.monthly_csv_lines(rel.release_backfill(_manifest(spark, tables_dir), _pages(spark, tables_dir),
                                                       start, end))
    written = store.write_table(lines, "freight_csv_lines", partition_by=["month"], sort_within=["line_no"])
    path = store.new_table_path(spark, "freight_csv")
    written.repartition("month").sortWithinPartitions("month", "line_no").select("month", "line") \
           .write.partitionBy("month").text(path)
    return written


def release_to_features(spark, tables_dir, start=FEATURE_START, end=FEATURE_END, run_date=RUN_DATE) -> DataFrame:
    """Freight features from press releases alone, for when no reports have landed.

    Every release that passes the quality gate becomes a freight report, which the reports' own parser reads;
    months without one stay missing, and so do the values that need them. Which months were written and which
    skipped is kept as a table, as are the observations."""
    store.write_table(release_quality_gate(spark, tables_dir), "release_months")
    reports_found = store.write_table(rel.as_reports(_freight_csvs(spark, tables_dir, RELEASE_START, RELEASE_END)),
                                      "release_reports")
    no_cells = spark.createDataFrame([], "uri string, table_no int, row_no int, cells array<string>")
    parsed = ing.parse_all(reports_found, no_cells, _aliases(spark, tables_dir), ["railway"])
    silver = store.write_table(upsert.merge_silver(parsed.writes), "silver_releases", sort_within=["observation_date"])
    rows = feat.run_recipe(ing.silver_from_state(silver), current_listings(spark, tables_dir), "railway", start, end,
                           run_date)
    return _write_vintages(rows, "features_releases", run_date)


# ------------------------------------------------------- plug-in sources and recipes


def custom_source_ingest(spark, tables_dir, source="railway") -> DataFrame:
    """Runs the payload parser registered under ``source`` through the shared lineage and
    silver merge, and writes the result."""
    parsed = ing.parse_all(_files(spark, tables_dir), _cells(spark, tables_dir), _aliases(spark, tables_dir),
                           [source])
    state = upsert.merge_silver(parsed.writes)
    written = store.write_table(state, f"silver_{source}", sort_within=["observation_date"])
    return ing.silver_from_state(written)


def custom_feature_recipe(spark, tables_dir, source="gst", start=FEATURE_START, end=FEATURE_END,
                          run_date=RUN_DATE) -> DataFrame:
    """Runs the feature recipe registered under ``source`` with its look-back and merges the
    rows into a feature store, written partitioned by name."""
    rows = feat.run_recipe(current_silver(spark, tables_dir), current_listings(spark, tables_dir), source,
                           start, end, run_date)
    stamped = rows.withColumn("ingested_at", F.current_timestamp())
    merged = upsert.feature_upsert(stamped)
    return store.write_table(merged, f"features_{source}", partition_by=["feature_name"]).drop("ingested_at", "first_write")


def own_source_features(spark, tables_dir, start=FEATURE_START, end=FEATURE_END, run_date=RUN_DATE) -> DataFrame:
    """A user's own feed from landed workbooks to feature vintages, found by its registered name.
    Unreadable payloads are written as a table with their reason."""
    waybills.register()
    parsed = ing.parse_all(_t(spark, tables_dir, "workbook_files"), None, None, [waybills.SOURCE])
    store.write_table(parsed.invalid, "unreadable_payloads")
    silver = store.write_table(upsert.merge_silver(parsed.writes), "silver_waybill", sort_within=["observation_date"])
    rows = feat.run_recipe(ing.silver_from_state(silver), current_listings(spark, tables_dir), waybills.SOURCE,
                           start, end, run_date)
    return _write_vintages(rows, "features_waybill", run_date)


def ingest_audit_totals(spark, tables_dir) -> DataFrame:
    """Per-run totals of the ingest audit: files, parsed rows, empty and quarantined files."""
    return ing.audit_totals(ingest_audit(spark, tables_dir))


def release_gate_totals(spark, tables_dir, start=RELEASE_START, end=RELEASE_END) -> DataFrame:
    """Written and skipped month totals of the release quality gate."""
    return rel.gate_totals(release_quality_gate(spark, tables_dir, start, end))
