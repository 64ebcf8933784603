"""Backtests on what had arrived by each rebalance, and on nothing else.

Publication dates tell when a figure was public, not when this store had it, and a feature store that has
been computed again holds today's revisions and today's company list. Here the report data and the company
list are taken back to each rebalance date, features are computed from those editions, and the backtest
trades on them. What arrives later, be it a revision or a change of sector, can't alter an earlier trade.

All editions are computed together: ``known_at`` is part of every series' name. Only the newest value of a
state or industry goes on to its companies, so what is copied to them is one row per company, factor and date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlake.functions.dates import as_date, month_firsts_list
from pitlake.operators import timeseries as ts
from pitlake.operators.upsert import dimension_entries, with_entity_metric
from pitlake.plans import features as feat
from pitlake.plans.backtest import periods_of_signals
from pitlake.sources.feeds import POWER_METRIC
from pitlake.sources.listings import has_value

UTC_DAY = 86400  # seconds


def editions(rows: DataFrame, keys: Sequence[str], order: Sequence[str], arrived: str,
             dates: Sequence[dt.date]) -> DataFrame:
    """``known_at``, ``keys`` and ``order``: for each month first of ``dates``, the greatest ``order`` per key
    among rows that arrived before it (UTC). Rows without a time of arrival never count.

    A row is folded at the first date that can know it; what was newest then lasts until a newer one."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(arrived) / UTC_DAY).cast("int"))
    first_known = F.greatest(F.lit(dates[0]), F.add_months(F.trunc(day, "MM"), 1))
    folded = (rows.where(F.col(arrived).isNotNull()).withColumn("known_at", first_known)
              .where(F.col("known_at") <= F.lit(dates[-1]))
              .groupBy(*keys, "known_at").agg(F.max(F.struct(*order)).alias("_newest")))
    by_key = Window.partitionBy(*keys).orderBy("known_at")
    until = F.coalesce(F.add_months(F.lead("known_at").over(by_key), -1), F.lit(dates[-1]))
    lasting = folded.select(*keys, "known_at", until.alias("_until"), F.max("_newest").over(
        by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_newest"))
    months = F.explode(F.sequence("known_at", "_until", F.expr("interval 1 month")))
    return lasting.withColumn("known_at", months).select("known_at", *keys, "_newest.*")


def _newest(values: DataFrame, series: Sequence[str], day: str) -> DataFrame:
    """The value with the greatest ``day`` per series, among those fit for the feature store and public."""
    fit = (F.col("published_date") <= F.col("known_at")) & ~F.isnan("value") & (F.abs("value") != float("inf"))
    return values.where(fit).groupBy("known_at", *series).agg(F.max_by("value", day).alias("signal"))


def _within(day: str, start) -> Column:
    return F.col(day).between(F.lit(as_date(start)), F.col("known_at"))


def as_known_signals(observations: DataFrame, listings: DataFrame, start, dates: Sequence[dt.date]) -> DataFrame:
    """``factor, period_start, ticker, signal``: each company's newest value of every built-in feature, had they
    been computed from ``start`` on with what was known at that date."""
    earliest = as_date(start) - dt.timedelta(days=ts.LOOKBACK_DAYS)
    told = with_entity_metric(observations.where(F.col("observation_date").between(earliest, dates[-1])))
    told = told.withColumn("dims", dimension_entries(F.col("dimensions")))
    silver = editions(told, ["source", "observation_date", "entity", "metric", "dims"],
                      ["ingested_at", "value", "bronze_uri", "published_date"], "ingested_at", dates)
    silver = silver.where(F.col("observation_date") <= F.col("known_at"))
    companies = editions(listings, ["ticker"], ["updated_at", "name", "sector", "state"], "updated_at", dates)

    power = silver.where((F.col("source") == "posoco") & (F.col("metric") == POWER_METRIC))
    power = power.withColumn("entity", F.struct("known_at", "entity"))
    daily = ts.daily_yoy(ts.daily_panel(power)).select(
        "state.known_at", F.col("state.entity").alias("state"), "day", F.col("yoy").alias("value"), "published_date")
    by_state = _newest(daily.where(_within("day", start)), ["state"], "day")
    signals = companies.where(has_value(F.col("state"))).join(by_state, ["known_at", "state"]).select(
        F.lit(feat.POWER_FEATURE).alias("factor"), "known_at", "ticker", "signal")

    for source, metric in feat.MONTHLY_METRIC.items():
        rows = silver.where((F.col("source") == source) & (F.col("metric") == metric))
        table = feat.with_composite(rows.withColumn("source", F.struct("source", "known_at")))
        table = table.withColumn("known_at", F.col("source.known_at")).where(_within("month_end", start))
        by_sector = _newest(feat.monthly_values(table, source, "known_at"), ["industry", "feature_name"], "month_end")
        signals = signals.unionByName(
            companies.where(has_value(F.col("sector"))).withColumnRenamed("sector", "industry")
            .join(by_sector, ["known_at", "industry"])
            .select(F.col("feature_name").alias("factor"), "known_at", "ticker", "signal"))
    return signals.withColumnRenamed("known_at", "period_start")


def as_known_backtests(observations: DataFrame, listings: DataFrame, universe: DataFrame, closes: DataFrame,
                       feature_start, start, end) -> DataFrame:
    """The monthly long/short backtest of every built-in feature on :func:`as_known_signals`. ``universe``: the
    current company list, for prices. Factors without signals have idle periods."""
    signals = as_known_signals(observations, listings, feature_start, month_firsts_list(start, end)[:-1])
    names = observations.sparkSession.createDataFrame([(f,) for f in feat.FEATURE_NAMES], "factor string")
    return periods_of_signals(signals, names, closes, universe, start, end)
