"""Monthly long/short factor backtests as table operations, keyed by factor.

For every factor and month-first rebalance date the plan takes the signal each company could
see (point-in-time as-of join), ranks it, forms legs, and joins the as-of closes of the next
rebalance date. The only state that carries from one month to the next is the previous traded
weights; it does not depend on returns, so it becomes a union-and-aggregate over consecutive
traded periods rather than a loop over months. All factors run in one plan, and each factor's rows equal a run for it alone.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlake import store
from pitlake.functions.dates import as_date, month_firsts, month_firsts_list
from pitlake.operators.crosssection import (
    MIN_SIGNALS, long_short_weights, percentile_rank, spearman, summary_ratio)
from pitlake.operators.pit import signal_asof_join
from pitlake.sources.prices import forward_returns, price_asof_monthly, price_normalise, price_panel

# Cost per unit of turnover: half the 10 bp spread plus 5 bp of fees.
COST_PER_TURNOVER = 0.0010 / 2 + 0.0005
PERIODS_PER_YEAR = 12


def rebalance_signals(features: DataFrame, universe: DataFrame, start, end,
                      factors: Sequence[str] | None = None) -> DataFrame:
    """(factor, rebalance_date, ticker, signal): as-of values of listed companies, non-null."""
    sig = signal_asof_join(features, start, end, factors)
    sig = sig.join(universe.select("ticker"), "ticker", "left_semi").where(F.col("value").isNotNull())
    return sig.select(F.col("feature_name").alias("factor"), "rebalance_date", "ticker",
                      F.col("value").alias("signal"))


def backtest_periods(features: DataFrame, closes: DataFrame, universe: DataFrame, start, end,
                     factors: Sequence[str] | None = None) -> DataFrame:
    """One row per factor and period: gross, turnover, net, ic and n_signals.

    ``factors`` None means every feature name in the store; a factor without public rows
    still has its periods, all idle.
    """
    dates = _rebalance_dates(start, end)
    if factors is None:
        factor_list = features.select(F.col("feature_name").alias("factor")).distinct()
    else:
        factor_list = features.sparkSession.createDataFrame([(f,) for f in factors], "factor string")
    sig = rebalance_signals(features, universe, dates[0], dates[-2], factors)
    return periods_of_signals(sig.withColumnRenamed("rebalance_date", "period_start"), factor_list, closes, universe,
                              start, end)


def _rebalance_dates(start, end) -> list:
    dates = month_firsts_list(start, end)
    if len(dates) < 2:
        raise ValueError("a backtest needs two or more rebalance dates")
    return dates


def periods_of_signals(signals: DataFrame, factor_list: DataFrame, closes: DataFrame, universe: DataFrame, start,
                       end) -> DataFrame:
    """:func:`backtest_periods` for signals from any source: one non-null ``signal`` per ``factor``,
    ``period_start`` and ``ticker``. ``factor_list``: the factors that get rows."""
    dates = _rebalance_dates(start, end)
    t1, tn = dates[0], dates[-1]
    spine = factor_list.withColumn("period_start", F.explode(month_firsts(t1, dates[-2])))

    panel_px = price_panel(closes, universe, t1, tn)
    fwd = forward_returns(price_asof_monthly(panel_px, universe, t1, tn, since=t1))
    fwd = fwd.withColumnRenamed("rebalance_date", "period_start")

    # One row per factor, period and company with a signal: the table every output below is
    # aggregated from. It is small next to the feature and price inputs, so it is
    # materialised once instead of re-deriving those inputs for each aggregate. Returns are joined
    # first, so that ranks, weights and everything after need each factor's period together only once.
    ranked = percentile_rank(signals.join(fwd, ["period_start", "ticker"], "left"), ["factor", "period_start"])
    book = long_short_weights(ranked, ["factor", "period_start"], keep_small=True).select(
        "factor", "period_start", "ticker", "signal", "n_signals", "weight", "fwd_ret")
    book = store.checkpoint(book)

    per_period = book.groupBy("factor", "period_start").agg(
        F.count(F.lit(1)).alias("n_signals"),
        F.sum(F.col("weight") * F.coalesce(F.col("fwd_ret"), F.lit(0.0))).alias("gross"))
    ic = spearman(store.deal(book, "factor", "period_start"), ["factor", "period_start"], "signal", "fwd_ret").drop("n_pairs")
    turnover = _turnover(book.where(F.col("weight").isNotNull()))

    out = (spine.join(per_period, ["factor", "period_start"], "left")
           .join(turnover, ["factor", "period_start"], "left")
           .join(ic, ["factor", "period_start"], "left"))
    n = F.coalesce(F.col("n_signals"), F.lit(0)).cast("bigint")
    traded = n >= MIN_SIGNALS
    g = F.when(traded, F.coalesce("gross", F.lit(0.0))).otherwise(F.lit(0.0))
    t = F.when(traded, F.coalesce("turnover", F.lit(0.0))).otherwise(F.lit(0.0))
    return out.select("factor", "period_start", g.alias("gross"), t.alias("turnover"),
                      (g - t * F.lit(COST_PER_TURNOVER)).alias("net"),
                      F.when(traded, F.col("ic")).alias("ic"), n.alias("n_signals"))


def positions(features: DataFrame, universe: DataFrame, factor: str, start, end) -> DataFrame:
    """Weights in force per period of a factor's backtest. A period with too few signals to trade
    carries those of the latest traded period before it."""
    dates = month_firsts_list(start, end)
    signals = rebalance_signals(features, universe, dates[0], dates[-2], [factor])
    ranked = store.checkpoint(percentile_rank(signals, ["factor", "rebalance_date"]))
    weights = long_short_weights(ranked, ["factor", "rebalance_date"]).select("rebalance_date", "ticker", "weight")
    traded = ranked.where(F.col("n_signals") >= MIN_SIGNALS).select("rebalance_date").distinct()
    periods = features.sparkSession.range(1).select(F.explode(month_firsts(dates[0], dates[-2])).alias("period_start"))
    # One row per month of the backtest, so a single window partition stays small.
    so_far = Window.partitionBy(F.lit(0)).orderBy("period_start").rowsBetween(Window.unboundedPreceding, 0)
    in_force = (periods.join(traded, periods["period_start"] == traded["rebalance_date"], "left")
                .select("period_start", F.max("rebalance_date").over(so_far).alias("rebalance_date")))
    return (in_force.join(weights, "rebalance_date").where("weight != 0")
            .select("period_start", "ticker", "weight", (F.col("period_start") != F.col("rebalance_date")).alias("carried")))


def _turnover(weights: DataFrame) -> DataFrame:
    """sum |w - previous traded w| per factor and traded period, starting from zero weights.

    Traded periods are numbered per factor; each weight row contributes as the current weight
    of its own period and as the previous weight of the next traded period. Summing both per
    (factor, ticker, period) gives the change without a dense company-by-period grid.
    """
    periods = weights.select("factor", "period_start").distinct()
    seq = periods.withColumn("seq", F.row_number().over(Window.partitionBy("factor").orderBy("period_start")))
    # One row per factor and month, whatever the number of companies. Weights of zero change nothing.
    held = weights.where("weight != 0").join(F.broadcast(seq), ["factor", "period_start"])
    w = store.deal(held.select("factor", "ticker", "seq", "weight"), "factor", "ticker")
    cur = w.select("factor", "ticker", "seq", F.col("weight").alias("_cur"), F.lit(0.0).alias("_prev"))
    prev = w.select("factor", "ticker", (F.col("seq") + 1).alias("seq"), F.lit(0.0).alias("_cur"),
                    F.col("weight").alias("_prev"))
    per_ticker = cur.unionByName(prev).groupBy("factor", "ticker", "seq").agg(
        F.abs(F.sum("_cur") - F.sum("_prev")).alias("_chg"))
    per_seq = per_ticker.groupBy("factor", "seq").agg(F.sum("_chg").alias("turnover"))
    return per_seq.join(seq, ["factor", "seq"]).select("factor", "period_start", "turnover")


def backtest_readiness(features: DataFrame, closes: DataFrame, universe: DataFrame, factor: str,
                       start, end) -> DataFrame:
    """One row of counts and the first failing check, if any."""
    n_dates = len(month_firsts_list(start, end))
    factor_rows = features.where((F.col("feature_name") == factor)
                                 & (F.col("published_date") <= F.lit(as_date(end))))
    # Rewrites of a vintage are one row of the feature store.
    factor_rows = factor_rows.select("ticker", "feature_date", "published_date").distinct()
    price_rows = price_normalise(closes, universe, start, end)
    tagged = factor_rows.select(F.lit(1).alias("_f"), F.lit(0).alias("_p")).unionByName(
        price_rows.select(F.lit(0).alias("_f"), F.lit(1).alias("_p")))
    both = tagged.agg(F.coalesce(F.sum("_f"), F.lit(0)).cast("bigint").alias("n_factor_rows"),
                      F.coalesce(F.sum("_p"), F.lit(0)).cast("bigint").alias("n_price_rows"))
    reason = (F.when(F.lit(n_dates) < 2, "too_few_dates")
              .when(F.col("n_factor_rows") == 0, "no_factor_data")
              .when(F.col("n_price_rows") == 0, "no_prices"))
    return both.select(F.lit(n_dates).cast("bigint").alias("n_rebalance_dates"), "n_factor_rows",
                       "n_price_rows", reason.isNull().alias("ready"), reason.alias("reason"))


def require_ready(readiness: DataFrame) -> None:
    """Raises when the one-row readiness check failed."""
    row = readiness.select("ready", "reason").first()
    if row is None or not row["ready"]:
        raise ValueError(f"backtest not ready: {row['reason'] if row else 'no data'}")


def compound_growth(periods: DataFrame, group: Sequence[str] = ("factor",)) -> DataFrame:
    """Cumulative and annualised growth: prod(1 + r) - 1 and prod(1 + r) ^ (12 / n) - 1."""
    n = F.count(F.lit(1))
    pg, pn = F.product(1 + F.col("gross")), F.product(1 + F.col("net"))
    agg = periods.groupBy(*group).agg(n.alias("n_periods"), pg.alias("_pg"), pn.alias("_pn"))

    def cagr(p):
        v = F.pow(p, F.lit(float(PERIODS_PER_YEAR)) / F.col("n_periods")) - 1
        return F.when(F.col("n_periods") > 0, F.nanvl(v, F.lit(None)))

    return agg.select(*group, "n_periods", (F.col("_pg") - 1).alias("cum_gross"),
                      (F.col("_pn") - 1).alias("cum_net"), cagr(F.col("_pg")).alias("cagr_gross"),
                      cagr(F.col("_pn")).alias("cagr_net"))


def sharpe_ratio(periods: DataFrame, group: Sequence[str] = ("factor",)) -> DataFrame:
    """mean(net) / sample sd(net) * sqrt(12), null for n < 2 or constant returns."""
    agg = periods.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_periods"), F.avg("net").alias("_m"), F.stddev_samp("net").alias("_sd"),
        (F.min("net") == F.max("net")).alias("_flat"))
    s = summary_ratio(F.col("_m"), F.col("_sd"), F.col("n_periods"), F.col("_flat")) * F.lit(math.sqrt(PERIODS_PER_YEAR))
    return agg.select(*group, "n_periods", s.alias("sharpe"))


def equity_curve(periods: DataFrame, group: Sequence[str] = ("factor",)) -> DataFrame:
    """Running prod(1 + r) - 1 of gross and net, labelled by each period's start."""
    w = Window.partitionBy(*group).orderBy("period_start").rowsBetween(Window.unboundedPreceding, 0)
    return periods.select(*group, "period_start",
                          (F.product(1 + F.col("gross")).over(w) - 1).alias("cum_gross"),
                          (F.product(1 + F.col("net")).over(w) - 1).alias("cum_net"))


def backtest_scorecard(periods: DataFrame, group: Sequence[str] = ("factor",)) -> DataFrame:
    """One row per factor: rebalances, CAGRs, Sharpe, cumulative net return and IC statistics,
    all from one aggregation over the periods."""
    x = F.col("ic")
    agg = periods.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rebalances"),
        F.product(1 + F.col("gross")).alias("_pg"), F.product(1 + F.col("net")).alias("_pn"),
        F.avg("net").alias("_mn"), F.stddev_samp("net").alias("_sdn"), (F.min("net") == F.max("net")).alias("_fn"),
        F.avg(x).alias("mean_ic"), F.stddev_samp(x).alias("_sdi"), F.count(x).alias("ic_periods"),
        (F.min(x) == F.max(x)).alias("_fi"))

    def cagr(p):
        return F.nanvl(F.pow(p, F.lit(float(PERIODS_PER_YEAR)) / F.col("rebalances")) - 1, F.lit(None))

    sharpe = summary_ratio(F.col("_mn"), F.col("_sdn"), F.col("rebalances"), F.col("_fn")) \
        * F.lit(math.sqrt(PERIODS_PER_YEAR))
    ic_t = summary_ratio(F.col("mean_ic"), F.col("_sdi"), F.col("ic_periods"), F.coalesce(F.col("_fi"), F.lit(True))) \
        * F.sqrt("ic_periods")
    return agg.select(*group, "rebalances", cagr(F.col("_pg")).alias("gross_cagr"), cagr(F.col("_pn")).alias("net_cagr"),
                      sharpe.alias("net_sharpe"), (F.col("_pn") - 1).alias("cum_net"), "mean_ic",
                      ic_t.alias("ic_t_stat"), "ic_periods")
