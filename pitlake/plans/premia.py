"""What each factor earned, month by month, and a portfolio that learns from it.

Every month, next-month returns are regressed on the companies' standing in several factors at once. A
factor's coefficient, its premium, is what a unit of it earned with the others held equal. Averages over
the months tell whether a factor pays at all (the method of Fama and MacBeth). They also serve as weights
of a blend: at each rebalance only the premia of months that had ended count, so the backtest of the blend
never knows more than an investor did.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlake import store
from pitlake.functions.dates import month_firsts, month_firsts_list
from pitlake.operators.crosssection import summary_ratio
from pitlake.operators.regression import least_squares
from pitlake.operators.timeseries import zscore
from pitlake.plans.backtest import periods_of_signals, rebalance_signals
from pitlake.plans.research import HEADLINE_FACTORS, monthly_forward_returns

MIN_COMPANIES = 5
CONSTANT = "const"
BLEND = "learned_blend"


def standings(features: DataFrame, universe: DataFrame, start, end, factors: Sequence[str]) -> DataFrame:
    """``rebalance_date, ticker`` and one column per factor: the company's z among all that have the factor
    at that date, from what was public then; 0 where it lacks one of them."""
    known = rebalance_signals(features, universe, start, end, factors)
    z = known.withColumn("z", zscore("signal", "rebalance_date", "factor"))
    return z.groupBy("rebalance_date", "ticker").agg(*[
        F.coalesce(F.max(F.when(F.col("factor") == f, F.col("z"))), F.lit(0.0)).alias(f) for f in factors])


def monthly_premia(scores: DataFrame, closes: DataFrame, universe: DataFrame, start, end,
                   factors: Sequence[str]) -> DataFrame:
    """``rebalance_date``, ``const`` and one premium per factor for each month with a unique solution over
    MIN_COMPANIES companies or more. ``scores``: as from :func:`standings`."""
    returns = monthly_forward_returns(closes, universe, start, end).where("fwd_ret is not null")
    both = scores.join(returns.select("rebalance_date", "ticker", "fwd_ret"), ["rebalance_date", "ticker"])
    return least_squares(both, ["rebalance_date"], "fwd_ret", factors, MIN_COMPANIES)


def factor_premia(features: DataFrame, closes: DataFrame, universe: DataFrame, start, end,
                  factors: Sequence[str] = HEADLINE_FACTORS) -> DataFrame:
    """``term, mean_premium, t_stat, n_periods`` for the constant and each factor."""
    premia = monthly_premia(standings(features, universe, start, end, factors), closes, universe, start, end, factors)
    terms = F.explode(F.array(*[F.struct(F.lit(t).alias("term"), F.col(t).alias("premium"))
                                for t in (CONSTANT, *factors)]))
    found = premia.select(terms.alias("t")).groupBy("t.term").agg(
        F.avg("t.premium").alias("mean_premium"), F.stddev_samp("t.premium").alias("_sd"),
        F.count("*").alias("n_periods"), (F.min("t.premium") == F.max("t.premium")).alias("_flat"))
    names = features.sparkSession.createDataFrame([(t,) for t in (CONSTANT, *factors)], "term string")
    ratio = summary_ratio(F.col("mean_premium"), F.col("_sd"), F.col("n_periods"), F.col("_flat"))
    return names.join(found, "term", "left").select(
        "term", "mean_premium", (ratio * F.sqrt("n_periods")).alias("t_stat"),
        F.coalesce("n_periods", F.lit(0)).cast("bigint").alias("n_periods"))


def learned_weights(premia: DataFrame, start, end, factors: Sequence[str]) -> DataFrame:
    """``period_start`` and one weight per factor: its mean premium over the months before, null if there
    is none."""
    months = premia.sparkSession.range(1).select(F.explode(month_firsts(start, end)).alias("period_start"))
    # One row a month, so the single window partition stays small.
    past = Window.partitionBy(F.lit(0)).orderBy("period_start").rowsBetween(Window.unboundedPreceding, -1)
    return months.join(premia.withColumnRenamed("rebalance_date", "period_start"), "period_start", "left").select(
        "period_start", *[F.avg(f).over(past).alias(f) for f in factors])


def learned_blend_backtest(features: DataFrame, closes: DataFrame, universe: DataFrame, start, end,
                           factors: Sequence[str] = HEADLINE_FACTORS) -> DataFrame:
    """The monthly long/short backtest of the sum of weight times standing, with the weights of each period
    (one column per factor) beside its results."""
    dates = month_firsts_list(start, end)
    last = dates[-2]
    scores = store.checkpoint(standings(features, universe, dates[0], last, factors))
    premia = monthly_premia(scores, closes, universe, dates[0], last, factors)
    weights = store.checkpoint(learned_weights(premia, dates[0], last, factors))

    def blend() -> Column:
        total = F.lit(0.0)
        for f in factors:
            total = total + F.col(f"w.{f}") * F.col(f"s.{f}")
        return total

    signals = (scores.alias("s").join(weights.alias("w"), F.col("s.rebalance_date") == F.col("w.period_start"))
               .select(F.lit(BLEND).alias("factor"), "period_start", "ticker", blend().alias("signal"))
               .where("signal is not null"))
    one = features.sparkSession.createDataFrame([(BLEND,)], "factor string")
    return periods_of_signals(signals, one, closes, universe, start, end).drop("factor").join(weights, "period_start")
