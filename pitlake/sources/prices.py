"""Vendor closing prices: normalisation, folding of repeated fetches, and as-of closes.

One heavily polled symbol can hold a large share of the rows. Every step keys on
(date, ticker) or aggregates per (ticker, month) before anything is keyed by ticker alone, so
the hot symbol is folded map-side and spreads over dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlake.functions.dates import as_date, month_firsts, month_firsts_list, next_month_first

EXCHANGE_SUFFIX = ".NS"


def _vendor_rows(closes: DataFrame, start, end) -> DataFrame:
    df = closes.where(F.col("quote_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
    df = df.where(F.col("symbol").endswith(EXCHANGE_SUFFIX))
    df = df.where(F.col("close").isNotNull() & ~F.isnan("close"))
    ticker = F.expr(f"substring(symbol, 1, length(symbol) - {len(EXCHANGE_SUFFIX)})")
    return df.select(F.col("quote_date").alias("date"), ticker.alias("ticker"), "close")


def price_normalise(closes: DataFrame, universe: DataFrame, start, end) -> DataFrame:
    """(date, ticker, close) rows of listed companies, repeats kept.

    Unknown symbols, symbols without the exchange suffix and null or NaN closes are dropped.
    """
    rows = _vendor_rows(closes, start, end)
    return rows.join(universe.select("ticker"), "ticker", "left_semi").select("date", "ticker", "close")


def price_panel(closes: DataFrame, universe: DataFrame, start, end) -> DataFrame:
    """Mean close per date and ticker with the number of rows averaged.

    Repeated fetches are summed map-side before the company filter, so the join sees one row
    per date and symbol.
    """
    rows = _vendor_rows(closes, start, end)
    folded = rows.groupBy("date", "ticker").agg(F.sum("close").alias("_sum"), F.count("*").alias("n_rows"))
    kept = folded.join(universe.select("ticker"), "ticker", "left_semi")
    return kept.select("date", "ticker", (F.col("_sum") / F.col("n_rows")).alias("close"), "n_rows")


def price_asof_monthly(panel: DataFrame, universe: DataFrame, start, end,
                       since: str | dt.date | None = None) -> DataFrame:
    """Last close on or before each month first in ``[start, end]`` for every listed ticker.

    Prices before ``since`` are ignored when it is given. Each close is assigned to the first
    rebalance date that can see it and reduced there; a running maximum then carries the
    newest close forward with no tolerance. Tickers with no earlier close get nulls.
    """
    dates = month_firsts_list(start, end)
    if not dates:
        raise ValueError("no rebalance dates in range")
    first_t, last_t = dates[0], dates[-1]
    p = panel.where(F.col("date") <= F.lit(last_t))
    if since is not None:
        p = p.where(F.col("date") >= F.lit(as_date(since)))
    p = p.withColumn("rebalance_date", F.greatest(F.lit(first_t), next_month_first(F.col("date"))))
    buckets = p.groupBy("ticker", "rebalance_date").agg(F.max(F.struct("date", "close")).alias("_last"))
    grid = universe.select("ticker").distinct().withColumn(
        "rebalance_date", F.explode(month_firsts(first_t, last_t)))
    joined = grid.join(buckets, ["ticker", "rebalance_date"], "left")
    w = Window.partitionBy("ticker").orderBy("rebalance_date").rowsBetween(Window.unboundedPreceding, 0)
    carried = joined.withColumn("_last", F.max("_last").over(w))
    return carried.select("rebalance_date", "ticker", F.col("_last.date").alias("price_date"),
                          F.col("_last.close").alias("close"))


def forward_returns(asof: DataFrame) -> DataFrame:
    """close(next date) / close(date) - 1 per ticker; no row for the last date."""
    w = Window.partitionBy("ticker").orderBy("rebalance_date")
    nxt = F.lead("close").over(w)
    has_next = F.lead("rebalance_date").over(w).isNotNull()
    out = asof.select("rebalance_date", "ticker", "close", nxt.alias("_next"), has_next.alias("_has"))
    fwd = F.when(F.col("close") != 0, F.col("_next") / F.col("close") - 1)
    return out.where("_has").select("rebalance_date", "ticker", fwd.alias("fwd_ret"))


def price_asof_dates(panel: DataFrame, probes: DataFrame) -> DataFrame:
    """Last close on or before each (ticker, date) probe, for arbitrary probe dates. Other columns of
    ``probes`` are kept.

    Probe rows are unioned with price rows and a running last non-null close is taken per
    ticker in date order; probes sort after prices of the same day.
    """
    prices = panel.select("ticker", "date", F.lit(0).alias("_probe"), F.struct("date", "close").alias("_px"))
    more = [c for c in probes.columns if c not in ("ticker", "date")]
    asks = probes.select("ticker", "date", *more, F.lit(1).alias("_probe"),
                         F.lit(None).cast("struct<date:date,close:double>").alias("_px"))
    w = (Window.partitionBy("ticker").orderBy("date", "_probe")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = prices.unionByName(asks, allowMissingColumns=True).withColumn("_px", F.last("_px", ignorenulls=True).over(w))
    return both.where("_probe = 1").select("ticker", "date", F.col("_px.date").alias("price_date"),
                                           F.col("_px.close").alias("close"), *more)
