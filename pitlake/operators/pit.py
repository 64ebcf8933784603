"""Point-in-time reads of the feature vintage store.

A read at day T sees only rows with ``published_date <= T``; among those, the newest vintage
of each (ticker, feature_date, feature_name) wins. The reads accept the raw write log or the
merged store: the vintage choice and the same-key update rule of the store fold into one
aggregation, ordered by (published_date, ingested_at, value, as_of_date).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlake.functions.dates import as_date, month_firsts_list, next_month_first

PIT_COLUMNS = ["ticker", "feature_date", "feature_name", "value", "published_date",
               "as_of_date", "source", "source_version"]


def visible(features: DataFrame, as_of: str | dt.date, names: Sequence[str] | None = None,
            start: str | dt.date | None = None, end: str | dt.date | None = None) -> DataFrame:
    """Rows public on ``as_of``, optionally restricted to names and a feature_date range.

    The filter sits before any window or aggregation, so the scan prunes by it."""
    df = features.where(F.col("published_date") <= F.lit(as_date(as_of)))
    if names is not None:
        df = df.where(F.col("feature_name").isin(list(names)))
    if start is not None:
        df = df.where(F.col("feature_date") >= F.lit(as_date(start)))
    if end is not None:
        df = df.where(F.col("feature_date") <= F.lit(as_date(end)))
    return df


def _write_order(*lead):
    return F.struct(*lead, "published_date", "ingested_at", "value", "as_of_date")


def pit_read(features: DataFrame, as_of: str | dt.date, names: Sequence[str] | None = None,
             start: str | dt.date | None = None, end: str | dt.date | None = None) -> DataFrame:
    """What was public on ``as_of``: the newest vintage per ticker, feature_date and name."""
    df = visible(features, as_of, names, start, end)
    # source and source_version come from the first write of the winning vintage
    first_order = F.struct(-F.unix_date("published_date"), "ingested_at", "value", "as_of_date")
    out = df.groupBy("ticker", "feature_date", "feature_name").agg(
        F.max_by(F.struct("value", "published_date", "as_of_date"), _write_order()).alias("_l"),
        F.min_by(F.struct("source", "source_version"), first_order).alias("_f"),
    )
    return out.select("ticker", "feature_date", "feature_name", "_l.value", "_l.published_date",
                      "_l.as_of_date", "_f.source", "_f.source_version")


def latest_signal(features: DataFrame, as_of: str | dt.date, name: str) -> DataFrame:
    """Per ticker, the public row of one factor with the newest feature_date, then the newest
    publication, as of ``as_of``."""
    df = visible(features, as_of, [name])
    out = df.groupBy("ticker").agg(
        F.max_by(F.struct("feature_date", "value", "published_date"),
                 _write_order("feature_date")).alias("_l"))
    return out.select("ticker", "_l.feature_date", "_l.value", "_l.published_date")


def signal_asof_join(features: DataFrame, start: str | dt.date, end: str | dt.date,
                     names: Sequence[str] | None = None) -> DataFrame:
    """For each month-first rebalance date T in ``[start, end]``, ticker and feature name:
    the public row with the greatest feature_date, then published_date.

    Each write is assigned to the first rebalance date that can see it and reduced there by
    one partial aggregation; a running maximum over the few dates per ticker and name then
    carries values forward, with no expiry. A late revision of an older period never displaces
    a newer period because the running maximum orders by feature_date first.
    """
    dates = month_firsts_list(start, end)
    if not dates:
        raise ValueError("no rebalance dates in range")
    first_t, last_t = dates[0], dates[-1]
    df = features.where(F.col("published_date") <= F.lit(last_t))
    if names is not None:
        df = df.where(F.col("feature_name").isin(list(names)))
    df = df.withColumn("rebalance_date",
                       F.greatest(F.lit(first_t), next_month_first(F.col("published_date"))))
    order = _write_order("feature_date")
    buckets = df.groupBy("ticker", "feature_name", "rebalance_date").agg(F.max(order).alias("_best"))
    w = Window.partitionBy("ticker", "feature_name").orderBy("rebalance_date")
    carried = buckets.select(
        "ticker", "feature_name", "rebalance_date",
        F.max("_best").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_best"),
        F.lead("rebalance_date").over(w).alias("_next"),
    )
    until = F.coalesce(F.add_months(F.col("_next"), -1), F.lit(last_t))
    filled = carried.withColumn(
        "rebalance_date", F.explode(F.sequence("rebalance_date", until, F.expr("interval 1 month"))))
    return filled.select("rebalance_date", "ticker", "feature_name", "_best.feature_date",
                         "_best.published_date", "_best.value")


def feature_tail(features: DataFrame, as_of: str | dt.date, ticker: str | None = None, limit: int = 500,
                 feature_name: str | None = None) -> DataFrame:
    """The newest ``limit`` public rows, of one ticker or feature or of all, returned in ascending date order."""
    if not 1 <= limit <= 5000:
        raise ValueError("limit must be between 1 and 5000")
    if ticker is not None:
        features = features.where(F.col("ticker") == ticker)
    pit = pit_read(features, as_of, None if feature_name is None else [feature_name])
    order = [F.col("feature_date").desc(), F.col("ticker").asc(), F.col("feature_name").asc()]
    top = pit.orderBy(*order).limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), "ticker", "feature_date", "feature_name",
                         "value", "published_date").orderBy("feature_date", "rank")


def signal_leaderboard(features: DataFrame, as_of: str | dt.date, factor: str) -> DataFrame:
    """Companies ranked by their newest public value of one factor (value desc, then ticker).

    The ranking window has no partition: its input is one row per company, a bounded list.
    """
    latest = latest_signal(features, as_of, factor)
    w = Window.orderBy(F.col("value").desc(), F.col("ticker").asc())
    return latest.select(F.row_number().over(w).cast("int").alias("rank"), "ticker",
                         "feature_date", "value", "published_date")
