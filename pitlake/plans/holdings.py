"""The daily worth of a long/short portfolio whose holdings drift with prices between trades.

After a trade every holding is a share of the portfolio's value. Until the next trade value grows by a factor
that depends only on those shares and on prices, and the trade itself costs a part that depends only on old
and new shares. So the value at any day is a running product of such factors over the trades before it, times
the growth since the last: sums and joins over all factors at once, without a loop over days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlake import store
from pitlake.functions.dates import month_firsts, month_firsts_list
from pitlake.operators.crosssection import long_short_weights, percentile_rank
from pitlake.plans.backtest import COST_PER_TURNOVER, rebalance_signals
from pitlake.sources.prices import price_asof_dates, price_panel

BORROW_RATE = 0.03
DAYS_PER_YEAR = 365


def _closes_asked(weights: DataFrame, panel: DataFrame, days: DataFrame) -> DataFrame:
    """``ticker, date, close``: the last close on each of ``days`` of every company that is ever held."""
    held = weights.where("weight != 0").select("ticker").distinct()
    asked = held.crossJoin(F.broadcast(days))
    return store.write_table(price_asof_dates(panel, asked).select("ticker", "date", "close"), "held_closes")


def _worth(close: str) -> Column:
    """What a holding bought at ``weight`` is worth at a price. Without a price at either day it keeps its worth."""
    return F.col("weight") * F.coalesce(F.when(F.col("paid") != 0, F.col(close) / F.col("paid")), F.lit(1.0))


def _holdings(weights: DataFrame, trades: DataFrame, closes: DataFrame) -> DataFrame:
    """``factor, traded, until, ticker, weight, paid, worth``: every holding with its price when it was bought
    and its worth at the next trade.

    Tables with a row per company are joined by merging here and below: as files they are so small that
    the planner would send them whole to every task."""
    firsts = closes.where(F.dayofmonth("date") == 1)
    bought = firsts.select("ticker", F.col("date").alias("traded"), F.col("close").alias("paid"))
    sold = firsts.select("ticker", F.col("date").alias("until"), F.col("close").alias("then"))
    held = (weights.where("weight != 0").join(F.broadcast(trades), ["factor", "traded"])
            .join(bought.hint("merge"), ["ticker", "traded"]).join(sold.hint("merge"), ["ticker", "until"]))
    return held.select("factor", "traded", "until", "ticker", "weight", "paid", _worth("then").alias("worth"))


def _daily_gains(held: DataFrame, closes: DataFrame) -> DataFrame:
    """``factor, traded, date, gain, short``: by how much all holdings of a trade have changed on each day up to the
    next one, and the worth of the shorts when sold.

    Holdings meet prices by company and month. The day of the next trade counts to the month before it."""
    within = closes.select("*", F.trunc("date", "MM").alias("month"), F.lit(False).alias("at_end"))
    at_end = closes.where(F.dayofmonth("date") == 1).select("*", F.add_months("date", -1).alias("month"),
                                                            F.lit(True).alias("at_end"))
    months = F.explode(F.sequence("traded", F.add_months("until", -1), F.expr("interval 1 month")))
    daily = held.withColumn("month", months).join(within.unionByName(at_end).hint("merge"), ["ticker", "month"])
    return daily.where(F.col("at_end") == (F.col("date") == F.col("until"))).groupBy("factor", "traded", "date").agg(
        F.sum(_worth("close") - F.col("weight")).alias("gain"),
        F.sum(F.when(F.col("weight") < 0, -F.col("weight")).otherwise(0.0)).alias("short"))


def _values_after_trades(weights: DataFrame, trades: DataFrame, held: DataFrame, growth: DataFrame) -> DataFrame:
    """``factor, traded, start_value``: the portfolio's value once each trade is paid for."""
    before = growth.where("date = until").select("factor", F.col("until").alias("traded"), "growth")
    sold = held.select("factor", F.col("until").alias("traded"), "ticker", F.lit(0.0).alias("weight"), "worth")
    shares = (weights.select("factor", "traded", "ticker", "weight", F.lit(0.0).alias("worth")).unionByName(sold)
              .groupBy("factor", "traded", "ticker").agg(F.sum("weight").alias("weight"), F.sum("worth").alias("worth")))
    steps = (shares.join(F.broadcast(trades.join(before, ["factor", "traded"], "left")), ["factor", "traded"])
             .withColumn("growth", F.coalesce("growth", F.lit(1.0)))
             .groupBy("factor", "traded", "growth")
             .agg(F.sum(F.abs(F.col("weight") - F.try_divide("worth", "growth"))).alias("change")))
    # Nothing can be traded with nothing: a portfolio worth zero stays there.
    step = F.when(F.col("growth") == 0, F.lit(0.0)).otherwise(
        F.col("growth") * (1 - F.lit(COST_PER_TURNOVER) * F.col("change")))
    so_far = Window.partitionBy("factor").orderBy("traded").rowsBetween(Window.unboundedPreceding, 0)
    return steps.withColumn("step", step).select("factor", "traded", F.product("step").over(so_far).alias("start_value"))


def daily_values(features: DataFrame, closes: DataFrame, universe: DataFrame, start, end,
                 factors: Sequence[str] | None = None, borrow_rate: float = BORROW_RATE) -> DataFrame:
    """``factor, date, value, drawdown`` per factor and day with prices, from 1 at the first rebalance date.

    Trades happen at the month firsts on which the factor has enough signals, at the backtest's cost per unit
    of turnover. Shorts pay ``borrow_rate`` a year on their worth when sold. ``drawdown`` is the loss since the
    greatest value so far. ``factors`` None means every feature name in the store."""
    dates = month_firsts_list(start, end)
    if len(dates) < 2:
        raise ValueError("a portfolio needs two or more rebalance dates")
    first, last = dates[0], dates[-1]
    spark = features.sparkSession
    if factors is None:
        names = features.select(F.col("feature_name").alias("factor")).distinct()
    else:
        names = spark.createDataFrame([(f,) for f in factors], "factor string")
    signals = rebalance_signals(features, universe, first, dates[-2], factors)
    ranked = percentile_rank(signals, ["factor", "rebalance_date"])
    weights = store.write_table(long_short_weights(ranked, ["factor", "rebalance_date"]).select(
        "factor", F.col("rebalance_date").alias("traded"), "ticker", "weight"), "traded_weights")
    following = F.lead("traded").over(Window.partitionBy("factor").orderBy("traded"))
    trades = weights.select("factor", "traded").distinct().withColumn("until", F.coalesce(following, F.lit(last)))

    panel = store.write_table(price_panel(closes, universe, first, last), "held_prices")
    priced = panel.select("date").distinct()
    days = priced.union(spark.range(1).select(F.explode(month_firsts(first, last)))).distinct()
    closes_held = _closes_asked(weights, panel, days)
    held = store.write_table(_holdings(weights, trades, closes_held), "holdings")

    fee = F.lit(borrow_rate / DAYS_PER_YEAR) * F.date_diff("date", "traded") * F.coalesce("short", F.lit(0.0))
    growth = (trades.withColumn("date", F.explode(F.sequence("traded", "until"))).join(days, "date", "left_semi")
              .join(_daily_gains(held, closes_held), ["factor", "traded", "date"], "left")
              .select("factor", "traded", "until", "date", (1 + F.coalesce("gain", F.lit(0.0)) - fee).alias("growth")))
    growth = store.write_table(growth, "growth_since_trade")
    # On the day of a trade, the value after it counts.
    values = (growth.where((F.col("date") < F.col("until")) | (F.col("date") == F.lit(last)))
              .join(_values_after_trades(weights, trades, held, growth), ["factor", "traded"])
              .select("factor", "date", (F.col("start_value") * F.col("growth")).alias("value")))

    every = names.withColumn("date", F.explode(F.sequence(F.lit(first), F.lit(last)))).join(priced, "date", "left_semi")
    so_far = Window.partitionBy("factor").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return (every.join(values, ["factor", "date"], "left")
            .select("factor", "date", F.coalesce("value", F.lit(1.0)).alias("value"))
            .withColumn("drawdown", F.col("value") / F.greatest(F.lit(1.0), F.max("value").over(so_far)) - 1))
