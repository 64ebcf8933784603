"""Factor research: information coefficients of stored features and of factor blends."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlake import store
from pitlake.functions.dates import add_months_date, as_date
from pitlake.operators.crosssection import factor_blend, ic_summary, ordered_sum, spearman
from pitlake.operators.pit import pit_read, signal_asof_join, visible
from pitlake.operators.timeseries import zscore
from pitlake.sources.prices import forward_returns, price_asof_dates, price_asof_monthly, price_panel

HEADLINE_FACTORS = ("posoco_industrial_yoy", "gst_eway_composite", "railway_freight_composite")
PRICE_SLACK_DAYS = 40


def monthly_forward_returns(closes: DataFrame, universe: DataFrame, start, end) -> DataFrame:
    """Forward returns from each month first in ``[start, end]`` to the next month first."""
    last = add_months_date(end, 1)
    panel = price_panel(closes, universe, dt.date(1900, 1, 1), last)
    return forward_returns(price_asof_monthly(panel, universe, start, last)).where(
        F.col("rebalance_date") <= F.lit(as_date(end)))


def information_coefficient(features: DataFrame, closes: DataFrame, universe: DataFrame, start, end,
                            names: Sequence[str] | None = None) -> DataFrame:
    """Spearman IC of every feature's as-of value with the next month's return, per date."""
    sig = signal_asof_join(features, start, end, names)
    sig = sig.join(universe.select("ticker"), "ticker", "left_semi")
    fwd = monthly_forward_returns(closes, universe, start, end)
    pairs = sig.join(fwd, ["rebalance_date", "ticker"])
    return spearman(pairs, ["feature_name", "rebalance_date"], "value", "fwd_ret")


def factor_decay(features: DataFrame, closes: DataFrame, universe: DataFrame, start, end,
                 months: int = 12) -> DataFrame:
    """``feature_name, horizon, mean_ic, t_stat, n_periods``: how well each feature's as-of value ranks the
    returns of the first, second, ... month after it.

    Each return meets the values known up to ``months`` - 1 months before its month began. Returns have one
    row per company and month, so repeating them per horizon stays small beside the features."""
    sig = signal_asof_join(features, start, end).join(universe.select("ticker"), "ticker", "left_semi")
    fwd = monthly_forward_returns(closes, universe, start, end).where("fwd_ret is not null")
    ahead = fwd.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(months)))).withColumn(
        "rebalance_date", F.add_months("rebalance_date", 1 - F.col("horizon")))
    group = ["feature_name", "horizon", "rebalance_date"]
    pairs = sig.join(ahead, ["rebalance_date", "ticker"]).select(*group, "value", "fwd_ret")
    ic = spearman(store.deal(pairs, *group), group, "value", "fwd_ret")
    return ic_summary(ic, ["feature_name", "horizon"]).drop("ic_ir")


def pit_blend_ic(features: DataFrame, closes: DataFrame, universe: DataFrame, start, end,
                 factors: Sequence[str] = HEADLINE_FACTORS) -> DataFrame:
    """IC of a point-in-time-safe equal-weight blend: z per factor across the companies that
    have it at T, summed, against next-month returns."""
    sig = signal_asof_join(features, start, end, list(factors))
    sig = sig.join(universe.select("ticker"), "ticker", "left_semi").where(F.col("value").isNotNull())
    z = sig.withColumn("z", zscore("value", "rebalance_date", "feature_name"))
    score = z.groupBy("rebalance_date", "ticker").agg(ordered_sum("feature_name", F.col("z")).alias("score"))
    fwd = monthly_forward_returns(closes, universe, start, end)
    return spearman(score.join(fwd, ["rebalance_date", "ticker"]), ["rebalance_date"], "score", "fwd_ret")


def multifactor_ic(features: DataFrame, closes: DataFrame, universe: DataFrame, start, end,
                   weights: Mapping[str, float] | None = None) -> DataFrame:
    """Descriptive IC summary of a blend read once at ``end``.

    Scores are the blend over the point-in-time read at ``end`` with feature_date in
    ``[start, end]``. Returns run from each scored date to the next scored date, measured from
    the feature date itself, before publication, by design. Closes are as-of the date, using
    prices from ``start`` to ``end`` + 40 days.
    """
    weights = weights or {f: 1.0 for f in HEADLINE_FACTORS}
    public = visible(features, end, list(weights), start, end)
    # Few writes repeat a key, so the rows themselves are shuffled: smaller than partly merged vintages.
    vintages = store.deal(public, "ticker", "feature_date", "feature_name")
    scores = factor_blend(pit_read(vintages, end), weights)
    ic = _blend_ic_by_date(scores, public.select(F.col("feature_date").alias("date")).distinct(), closes, universe,
                           start, as_date(end) + dt.timedelta(days=PRICE_SLACK_DAYS))
    return ic_summary(ic, [])


def _blend_ic_by_date(scores: DataFrame, dates: DataFrame, closes: DataFrame, universe: DataFrame, price_start,
                      price_end) -> DataFrame:
    """IC of the scores on each of ``dates``, all that have one, with the returns to the next of them.

    Scores and closes are both shuffled by company, and stay so until its returns are known. Either has at most
    one row per company and day, so no company holds many."""
    # The dates form a calendar, bounded by days.
    calendar = dates.withColumn("next_date", F.lead("date").over(Window.orderBy("date")))
    scored = scores.withColumnRenamed("feature_date", "date").join(F.broadcast(calendar), "date")
    scored = scored.join(universe.select("ticker"), "ticker", "left_semi")
    # The close on the next date is needed even where the company has no score then.
    company = Window.partitionBy("ticker").orderBy("date")
    gap = ~F.col("next_date").eqNullSafe(F.lead("date").over(company))
    asked = scored.withColumn("days", F.when(gap, F.array("date", "next_date")).otherwise(F.array("date"))).select(
        "ticker", "date", "score", F.explode("days").alias("day"))
    probes = asked.select("ticker", F.col("day").alias("date"),
                          F.when(F.col("day") == F.col("date"), F.col("score")).alias("score"))
    panel = store.deal(price_panel(closes, universe, price_start, price_end), "ticker")
    px = price_asof_dates(panel, probes)
    fwd = F.when(F.col("close") != 0, F.lead("close").over(company) / F.col("close") - 1)
    return spearman(px.select("date", "score", fwd.alias("fwd_ret")), ["date"], "score", "fwd_ret")
